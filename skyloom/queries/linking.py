"""Queries that link names and book entries to stars."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.plans import bridge, coverage, identity, naming
from skyloom.plans.sky import Sky


def parse_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each proper name's explicit star number, Bayer label and Flamsteed label."""
    return Sky.open(spark, data_dir).designations.distinct()


def name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proper name's best candidate star for each of the three matching routes."""
    return naming.select_route_candidates(Sky.open(spark, data_dir).label_matches)


def resolve_proper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each proper name to a star, preferring explicit numbers over inferred ones."""
    return Sky.open(spark, data_dir).resolved_names


def star_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star's names and its preferred name: proper, Bayer, Flamsteed or number."""
    return Sky.open(spark, data_dir).named_stars.select(
        "hr",
        "n_claims",
        "proper_name",
        "bayer_name",
        "flamsteed_name",
        "name",
        "name_tier",
    )


def name_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each proper name is included in or excluded from the published output."""
    sky = Sky.open(spark, data_dir)
    return naming.audit_name_resolution(
        sky.star_names, sky.name_claims, sky.bright_stars
    )


def key_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each book entry to its keys in three catalogues, choosing the brightest component."""
    return Sky.open(spark, data_dir).key_bridge.select(
        "baily", "hip", "hd", "hr", "n_components"
    )


def propagate_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each measured position from epoch 1991.25 to 2000.0."""
    propagated = bridge.with_j2000_position(Sky.open(spark, data_dir).astrometry)
    return propagated.select("hip", "ra_deg_j2000", "dec_deg_j2000")


def anchor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean direction of each manually placed entry's anchor stars."""
    return Sky.open(spark, data_dir).anchor_positions


def position_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book entry's keys, best available position and position source."""
    return Sky.open(spark, data_dir).position_bridge.drop("placement_note", "vmag_star")


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalogue key coverage of each constellation's entries."""
    return coverage.compute_bridge_coverage(Sky.open(spark, data_dir).member_mart)


def book_magnitude_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the book's brightness classes with the modern magnitudes of the matched stars."""
    sky = Sky.open(spark, data_dir)
    return coverage.compare_magnitudes(sky.crosswalk, sky.astrometry)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all catalogue numbers into one connected component per linked star system."""
    sky = Sky.open(spark, data_dir)
    return identity.find_identity_components(
        sky.crosswalk, sky.astrometry, sky.bright_stars, sky.star_names
    )
