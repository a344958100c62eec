"""Data quality checks run directly on the input tables. An empty result means a check passed."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.plans.sky import Sky
from skyloom.quality import book, columns, pins


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and key bridge mappings that are not one-to-one."""
    return columns.unique_keys(Sky.open(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls and blank strings in required columns."""
    return columns.required_values(Sky.open(spark, data_dir))


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range coordinates and magnitudes, and labels outside the accepted values."""
    return columns.value_domains(Sky.open(spark, data_dir))


def check_pinned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected row and category counts, including those that match."""
    return columns.pinned_counts(Sky.open(spark, data_dir))


def check_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in catalogue numbers that should be contiguous from 1."""
    return columns.dense_keys(Sky.open(spark, data_dir))


def reconcile_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are present in only one of two tables."""
    return columns.key_sets(Sky.open(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extracts with row, null and distinct counts for each column."""
    return columns.profile_extracts(Sky.open(spark, data_dir))


def check_contiguous_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book sections whose sequence numbers do not run from 1 to the section size."""
    return book.contiguous_seq(Sky.open(spark, data_dir))


def check_declared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared member counts that differ from the number of book entries."""
    return book.declared_counts(Sky.open(spark, data_dir))


def check_stroke_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strokes that are too short, have a duplicate name or contain invalid points."""
    return book.stroke_rules(Sky.open(spark, data_dir))


def check_undrawn_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figure members that are not part of any stroke."""
    return book.undrawn_members(Sky.open(spark, data_dir))


def check_placement_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually placed entries that do not have exactly one placement kind."""
    return book.placement_kinds(Sky.open(spark, data_dir))


def check_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pinned stars, names and clusters that are missing or have unexpected values."""
    return pins.known_rows(Sky.open(spark, data_dir))


def check_shared_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pinned pairs of entries that do not both map to the expected star."""
    return pins.shared_stars(Sky.open(spark, data_dir))


def check_placements_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual placements that have dangling references, are redundant or are not applied."""
    return pins.placements_resolve(Sky.open(spark, data_dir))


def check_unplaced_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile unplaced entries against the pinned list, and report missing reasons."""
    return pins.unplaced_pins(Sky.open(spark, data_dir))


def check_naming_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile entries that are missing their proper name against the pinned list."""
    return pins.naming_pins(Sky.open(spark, data_dir))
