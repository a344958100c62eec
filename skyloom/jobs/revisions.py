"""Upsert astrometry revisions into stored tables and refresh downstream tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.jobs.warehouse import load_stored_sky
from skyloom.operators.joins import matched
from skyloom.plans import bridge, marts, revisions
from skyloom.plans.sky import Sky
from skyloom.runtime import run_in_parallel, materialize, write_scratch_table
from skyloom.schemas import ASTROMETRY_VALUES
from skyloom.sources.store import Draft, Release, open_release
from skyloom.sources.tables import read_table


def upsert_astrometry(
    spark: SparkSession, input_dir: str, target_dir: str, feed_dir: str | None = None
) -> Release:
    """Upsert the revisions in `feed_dir` into the `astrometry` table stored in `target_dir`.

    The table is initialized from the astrometry in `input_dir`, also the default feed location.
    Applying feeds is idempotent and order-independent. Invalid rows go to `invalid_revisions`.
    """
    draft = open_release(spark, target_dir).next()
    if "astrometry" not in draft.tables:
        draft.write("astrometry", _read_base_astrometry(spark, input_dir))
        draft = draft.publish().next()
    feed = read_table(spark, feed_dir or input_dir, "astrometry_revisions")
    _merge_revisions(draft, input_dir, feed, _get_new_revisions(draft, feed))
    return draft.publish()


def refresh_scenes(
    spark: SparkSession, input_dir: str, warehouse_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Apply revisions to a warehouse incrementally and return the scenes that changed.

    Only the entries of revised stars, and those entries' scenes and stroke points, are
    recomputed. The revised astrometry is stored in the same release as its downstream tables.
    """
    warehouse = open_release(spark, warehouse_dir)
    warehouse.require("star_mart", "member_mart", "scene_mart")
    draft = warehouse.next()
    feed = read_table(spark, feed_dir or input_dir, "astrometry_revisions")
    newer = _get_new_revisions(draft, feed)
    tasks = {
        "marts": partial(
            _refresh_marts, draft, load_stored_sky(warehouse, input_dir), newer
        ),
        "astrometry": partial(_merge_revisions, draft, input_dir, feed, newer),
    }
    changed_scenes = run_in_parallel(spark, tasks)["marts"]
    draft.publish()
    return changed_scenes


def store_history(
    spark: SparkSession, input_dir: str, target_dir: str, feed_dir: str | None = None
) -> Release:
    """Publish every version of each star as `astrometry_history`, replacing any existing table."""
    feed = read_table(spark, feed_dir or input_dir, "astrometry_revisions")
    history_df = revisions.build_version_history(
        read_table(spark, input_dir, "astrometry"), feed
    )
    draft = open_release(spark, target_dir).next()
    draft.write("astrometry_history", history_df)
    return draft.publish()


def astrometry_as_of(release: Release, timestamp: datetime) -> DataFrame:
    """Return the astrometry valid at `timestamp`. Naive timestamps are treated as UTC."""
    as_of = F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    not_expired = F.isnull("valid_to") | (as_of < F.col("valid_to"))
    snapshot_df = release.table("astrometry_history").where(has_started & not_expired)
    return snapshot_df.select("hip", *ASTROMETRY_VALUES, "revision_id")


def _refresh_marts(draft: Draft, sky: Sky, newer: DataFrame) -> DataFrame:
    affected_entries = sky.crosswalk.join(newer, "hip", "left_semi")
    active_revisions = newer.where("not is_withdrawn")
    matched_stars = matched(sky.bright_stars, active_revisions, ["hd"])
    revised_sky = sky.using(
        key_bridge=bridge.key_bridge(affected_entries, active_revisions, matched_stars)
    )
    updated_members = write_scratch_table(
        marts.member_mart(
            sky.book_entries, revised_sky.position_bridge, sky.star_mart, sky.star_names
        )
    )
    filter_affected = partial(matched, other=updated_members, keys=["constellation"])
    unchanged_members = filter_affected(sky.member_mart).join(
        updated_members, "baily", "left_anti"
    )
    scene_members = materialize(
        updated_members.unionByName(unchanged_members).select(*marts.SCENE_INPUTS)
    )

    updates = {
        "member_mart": (updated_members, "baily"),
        "scene_mart": (
            marts.scene_mart(sky.constellations, scene_members),
            "constellation",
        ),
        "stroke_point_mart": (
            marts.stroke_point_mart(sky.stroke_points, updated_members),
            "baily",
        ),
    }
    tasks = {
        name: partial(draft.upsert, name, df, [merge_key], replacing=updated_members)
        for name, (df, merge_key) in updates.items()
        if name in draft.tables
    }
    scenes_df = run_in_parallel(draft.spark, tasks)["scene_mart"]
    changed_scenes = revisions.diff_snapshots(
        filter_affected(sky.scene_mart),
        filter_affected(scenes_df),
        "constellation",
        revisions.SCENE_FACTS,
    )
    return changed_scenes.drop("changed_columns")


def _read_base_astrometry(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "astrometry").selectExpr(
        "*", "bigint(null) as revision_id"
    )


def _get_new_revisions(release: Release, feed: DataFrame) -> DataFrame:
    """Return each star's latest revision in the feed if it is newer than those already applied.

    `applied_revisions` tracks the latest revision per star, including withdrawals, so that a
    late-arriving older revision cannot restore a withdrawn star.
    """
    latest_df = revisions.get_latest_revisions(feed)
    if "applied_revisions" in release.tables:
        version_key = "struct(issued_at, revision_id)"
        applied_df = release.table("applied_revisions").selectExpr(
            "hip", f"{version_key} as known"
        )
        latest_df = latest_df.join(applied_df, "hip", "left").where(
            f"known is null or {version_key} > known"
        )
    return write_scratch_table(latest_df.drop("known"))


def _merge_revisions(
    draft: Draft, input_dir: str, feed: DataFrame, newer: DataFrame
) -> None:
    def write_astrometry() -> None:
        updates_df = newer.where("not is_withdrawn").select(
            "hip", *ASTROMETRY_VALUES, "revision_id"
        )
        if "astrometry" in draft.tables:
            draft.upsert(
                "astrometry", updates_df, ["hip"], replacing=newer.where("is_withdrawn")
            )
        else:
            unchanged_df = _read_base_astrometry(draft.spark, input_dir).join(
                newer, "hip", "left_anti"
            )
            draft.write("astrometry", updates_df.unionByName(unchanged_df))

    applied_df = newer.select("hip", "issued_at", "revision_id")
    invalid_df = feed.where(f"not {revisions.IS_VALID}").distinct()
    tasks = {
        "astrometry": write_astrometry,
        "applied": partial(draft.upsert, "applied_revisions", applied_df, ["hip"]),
        "invalid": partial(
            draft.upsert, "invalid_revisions", invalid_df, ["revision_id"]
        ),
    }
    run_in_parallel(draft.spark, tasks)
