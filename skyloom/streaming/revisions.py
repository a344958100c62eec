"""Streaming jobs for astrometry revisions.

Revisions can be redelivered or arrive days late, and none may be dropped or double-counted.
Deduplication therefore uses no watermark: the state store retains every revision ID seen,
partitioned evenly by that ID.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import named
from skyloom.plans import revisions
from skyloom.runtime import run_in_parallel
from skyloom.sources.store import Draft, Release
from skyloom.sources.tables import read_table
from skyloom.streaming.runner import Pace, read_table_stream, run_stream_to_store
from skyloom.streaming.totals import add_to_totals

_CURRENT_VALUES = ("ra_deg", "dec_deg", "plx_mas", "vmag")


def track_latest(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> Release:
    """Upsert each star's latest valid revision into `latest`, keeping withdrawn stars flagged."""
    latest_df = (
        _read_deduplicated_revisions(spark, input_dir, pace, revisions.IS_VALID)
        .groupBy("hip")
        .agg(
            *named(
                newest=revisions.latest_revision_expr(_CURRENT_VALUES),
                n_revisions="count(*)",
            )
        )
        .select(
            "hip",
            *(
                f"newest.{name}"
                for name in ("revision_id", "issued_at", "is_withdrawn")
            ),
            *(f"newest.{name}" for name in _CURRENT_VALUES),
            "n_revisions",
        )
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert("latest", batch_df, ["hip"])

    return run_stream_to_store(latest_df, output_dir, write_batch, pace)


def watch_quality(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> Release:
    """Maintain the counts in `daily_quality` and quarantine invalid rows in `invalid_revisions`."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        invalid_df = batch_df.where(f"not {revisions.IS_VALID}")
        counts_df = revisions.daily_quality(batch_df)
        steps = {
            "invalid": partial(draft.append, "invalid_revisions", invalid_df),
            "counts": partial(
                add_to_totals, draft, "daily_quality", counts_df, "issue_day"
            ),
        }
        run_in_parallel(draft.spark, steps)

    return run_stream_to_store(
        _read_deduplicated_revisions(spark, input_dir, pace),
        output_dir,
        write_batch,
        pace,
    )


def follow_entries(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> Release:
    """For each revision, append the updated positions of its star's entries to `entry_positions`."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        crosswalk_df = read_table(draft.spark, input_dir, "crosswalk")
        astrometry_df = read_table(draft.spark, input_dir, "astrometry")
        draft.append(
            "entry_positions",
            revisions.entry_positions(batch_df, crosswalk_df, astrometry_df),
        )

    predicate = f"not is_withdrawn and {revisions.IS_POSITIONED}"
    stream_df = _read_deduplicated_revisions(spark, input_dir, pace, predicate)
    return run_stream_to_store(stream_df, output_dir, write_batch, pace)


def _read_deduplicated_revisions(
    spark: SparkSession, input_dir: str, pace: Pace, predicate: str = "true"
) -> DataFrame:
    stream_df = read_table_stream(spark, input_dir, "astrometry_revisions", pace)
    return stream_df.where(predicate).dropDuplicates(["revision_id"])
