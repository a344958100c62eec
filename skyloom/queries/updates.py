"""Queries on incremental updates after the initial build: revisions and streams."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.jobs import revisions as jobs
from skyloom.jobs.warehouse import build_warehouse
from skyloom.plans import revisions
from skyloom.plans.sky import Sky
from skyloom.runtime import new_scratch_path
from skyloom.streaming import deliveries as delivery_streams
from skyloom.streaming import revisions as revision_streams


def upsert_astrometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revised, new and withdrawn stars into the astrometry table and return it."""
    return jobs.upsert_astrometry(
        spark, data_dir, new_scratch_path(spark, "merge")
    ).table("astrometry")


def astrometry_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the astrometry records that the revisions insert, delete or update."""
    sky = Sky.open(spark, data_dir)
    changes = revisions.compute_release_changes(
        sky.astrometry, sky.astrometry_revisions
    )
    return changes.select("hip", "change_kind", "changed_columns")


def astrometry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored version of each star's measurements with its validity interval."""
    release = jobs.store_history(spark, data_dir, new_scratch_path(spark, "history"))
    return release.table("astrometry_history")


def refresh_scenes_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star, member and scene marts, apply the revisions, and list the changed scenes."""
    root = new_scratch_path(spark, "warehouse")
    build_warehouse(spark, data_dir, root, ("star_mart", "member_mart", "scene_mart"))
    return jobs.refresh_scenes(spark, data_dir, root)


def stream_ingest_bright_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bright-star lines as a stream and return the totals per delivery."""
    release = delivery_streams.ingest_bright_stars(
        spark, data_dir, new_scratch_path(spark, "stream")
    )
    return release.table("totals")


def stream_latest_astrometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revision feed and return the latest valid revision for each star."""
    release = revision_streams.track_latest(
        spark, data_dir, new_scratch_path(spark, "stream")
    )
    return release.table("latest")


def stream_revision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of late, withdrawn and invalid revisions in the stream."""
    release = revision_streams.watch_quality(
        spark, data_dir, new_scratch_path(spark, "stream")
    )
    return release.table("daily_quality")


def stream_entry_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book entry positions from streamed revisions and flag large position shifts."""
    release = revision_streams.follow_entries(
        spark, data_dir, new_scratch_path(spark, "stream")
    )
    return release.table("entry_positions")
