"""Queries that ingest, validate and publish delivered files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions import text
from skyloom.jobs import deliveries as jobs
from skyloom.jobs.releases import release_deliveries
from skyloom.plans import figures, ingest
from skyloom.quality.deliveries import CuratedFiles, UpstreamFiles
from skyloom.runtime import run_in_parallel, new_scratch_path, union_all
from skyloom.sources.lines import read_deliveries


def ingest_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crosswalk files into typed rows that map book entries to star numbers."""
    return ingest.read_crosswalk(read_deliveries(spark, data_dir, "crosswalk")).accepted


def ingest_bright_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bright-star files: split names, convert positions to degrees, keep ghost rows."""
    return ingest.read_bright_stars(read_deliveries(spark, data_dir, "bright")).accepted


def ingest_astrometry_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the astrometry for only the stars referenced by each delivery's crosswalk."""
    lines = read_deliveries(spark, data_dir, "crosswalk", "astrometry")
    return ingest.read_astrometry(lines, ingest.read_crosswalk(lines).accepted).accepted


def ingest_name_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually exported name files into clean typed rows, in any column order."""
    return ingest.read_names(read_deliveries(spark, data_dir, "names")).accepted.drop(
        "line_no"
    )


def ingest_cluster_sections(
    spark: SparkSession, data_dir: str, only: Collection[str] | None = None
) -> DataFrame:
    """Parse the cluster files and merge the position and magnitude sections for each cluster."""
    records = ingest.read_cluster_lines(
        read_deliveries(spark, data_dir, "clusters"), only
    ).accepted
    return ingest.merge_cluster_sections(records)


def ingest_figure_toml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse constellations from the valid TOML files and summarise their strokes."""
    return ingest.read_figures(
        read_deliveries(spark, data_dir, "figures")
    ).accepted.selectExpr(
        "delivery_id",
        "doc_no",
        "code",
        "name_latin",
        "name_english",
        "stars_figure",
        "stars_unformed",
        f"{text.collapse_whitespace('description')} as description",
        *figures.stroke_summary_columns("stroke", "stars"),
    )


def load_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book files into a typed table, leaving text values unchanged."""
    release = jobs.load_curated_table(
        spark, data_dir, new_scratch_path(spark, "load"), "book_entries"
    )
    return release.table("book_entries")


def load_placement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the placement files into a typed table, tagging each row with its placement kind."""
    release = jobs.load_curated_table(
        spark, data_dir, new_scratch_path(spark, "load"), "placements"
    )
    return release.table("placements")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable line, record or file with its start position and rejection reason."""
    steps = {
        "upstream": lambda: UpstreamFiles.open(spark, data_dir).rejected,
        "curated": lambda: CuratedFiles.open(spark, data_dir).rejected,
    }
    return union_all(run_in_parallel(spark, steps).values())


def source_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in each delivery's upstream files."""
    return UpstreamFiles.open(spark, data_dir).violations()


def seed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in each delivery's manually curated files."""
    return CuratedFiles.open(spark, data_dir).violations()


def prepare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV extracts and summarise each delivery's validation status and output."""
    return jobs.prepare_sources(
        spark, data_dir, new_scratch_path(spark, "extracts")
    ).table("summary")


def build_seed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seed tables and summarise each delivery's validation status and output."""
    release = jobs.build_seed_tables(spark, data_dir, new_scratch_path(spark, "seeds"))
    return release.table("summary").drop("n_violations")


def build_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scenes for each delivery that passes both validations."""
    return jobs.build_from_raw_files(
        spark, data_dir, new_scratch_path(spark, "deliveries")
    ).scenes()


def release_tested_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and export each delivery, and report its failure and payload record counts."""
    return release_deliveries(
        spark, data_dir, new_scratch_path(spark, "releases")
    ).report()
