"""Streaming ingestion of bright-star lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import min_by_with_tie_break, named
from skyloom.plans.ingest import read_bright_stars
from skyloom.runtime import run_in_parallel
from skyloom.sources.lines import Parsed
from skyloom.sources.store import Draft, Release
from skyloom.streaming.runner import Pace, read_table_stream, run_stream_to_store
from skyloom.streaming.totals import add_to_totals


def ingest_bright_stars(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> Release:
    """Append parsed rows to `bright_stars` and `rejected`, and maintain per-delivery `totals`."""
    parsed = read_bright_stars(read_table_stream(spark, input_dir, "raw_lines", pace))
    return run_stream_to_store(parsed.rows, output_dir, _store_lines, pace)


def _store_lines(draft: Draft, lines: DataFrame) -> None:
    is_star = "problem is null and not is_ghost"
    totals_df = lines.groupBy("delivery_id").agg(
        *named(
            n_lines="count(*)",
            n_rejected="count(problem)",
            n_ghosts="count_if(problem is null and is_ghost)",
            n_stars=f"count_if({is_star})",
            **_brightest_star_exprs(f"if({is_star}, vmag, null)", "hr"),
        )
    )
    merge_exprs = _brightest_star_exprs("brightest_vmag", "brightest_hr")
    steps = {
        "bright_stars": partial(draft.append, "bright_stars", Parsed(lines).accepted),
        "rejected": partial(draft.append, "rejected", Parsed(lines).rejected),
        "totals": partial(
            add_to_totals, draft, "totals", totals_df, "delivery_id", merge_exprs
        ),
    }
    run_in_parallel(draft.spark, steps)


def _brightest_star_exprs(vmag: str, hr: str) -> dict[str, str]:
    brightest_expr = min_by_with_tie_break(vmag, hr)
    return {
        "brightest_hr": f"{brightest_expr}.tie_break",
        "brightest_vmag": f"{brightest_expr}.measure",
    }
