"""The command line: `python -m skyloom <command>`.

The exit status is 0 on success, 1 if the data breaks a rule, and 2 if something is missing.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyloom.jobs import deliveries, drafts, payload, releases, revisions, warehouse
from skyloom.quality.columns import PINNED_GHOSTS, PINNED_MIN_NAMES
from skyloom.queries.registry import all_queries
from skyloom.session import build_session
from skyloom.sources.store import (
    MissingTableError,
    Release,
    compact_tables,
    open_release,
)
from skyloom.sources.tables import WRITE_OPTIONS, read_table, write_files
from skyloom.streaming import deliveries as delivery_streams
from skyloom.streaming import revisions as revision_streams
from skyloom.streaming.runner import Pace

SUCCESS, RULE_BROKEN, MISSING = 0, 1, 2

STREAMS = {
    "bright-stars": delivery_streams.ingest_bright_stars,
    "latest-astrometry": revision_streams.track_latest,
    "revision-quality": revision_streams.watch_quality,
    "entry-positions": revision_streams.follow_entries,
}

# The terminal gets a preview; the whole of every report is in the output folder.
_MAX_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = build_session(arguments.pop("master"))
    try:
        return command(spark, **arguments)
    except payload.UnexpectedCountError as error:
        print(f"nothing was written: {error}", file=sys.stderr)
        return RULE_BROKEN
    except (FileNotFoundError, MissingTableError) as error:
        print(error, file=sys.stderr)
        return MISSING


def prepare_sources(
    spark: SparkSession, input_dir: str, output_dir: str, pins_dir: str
) -> int:
    """Validate each delivery's upstream files and publish them as CSV extracts."""
    pins = read_table(spark, pins_dir, "delivery_pins") if pins_dir else None
    return _report_deliveries(
        deliveries.prepare_sources(spark, input_dir, output_dir, pins)
    )


def build_seeds(
    spark: SparkSession, input_dir: str, output_dir: str, counts_dir: str
) -> int:
    """Validate each delivery's hand-edited files and publish them as flat CSV tables."""
    counts = read_table(spark, counts_dir, "seed_counts") if counts_dir else None
    return _report_deliveries(
        deliveries.build_seed_tables(spark, input_dir, output_dir, counts)
    )


def build_from_raw(
    spark: SparkSession, input_dir: str, output_dir: str, alphabet_dir: str
) -> int:
    """Go from delivered files to the gold tables of every delivery that passes."""
    built = deliveries.build_from_raw_files(spark, input_dir, output_dir, alphabet_dir)
    status = max(_report_deliveries(built.extracts), _report_deliveries(built.seeds))
    _show_preview(warehouse.count_table_rows(built.gold))
    return status


def release_tested(spark: SparkSession, certificate_dir: str | None, **folders) -> int:
    """Go from delivered files to the payload of every delivery that passes all stages."""
    certified = (
        releases.read_certificate(spark, certificate_dir) if certificate_dir else {}
    )
    outcome = releases.release_deliveries(spark, **folders, **certified)
    for release in (outcome.build.extracts, outcome.build.seeds):
        _report_deliveries(release)
    _show_preview(outcome.report())
    if "payload_counts" in certified:
        _show_preview(outcome.payloads.table("unmet_counts").orderBy("delivery_id"))
    return _get_exit_code(
        outcome.outcomes().orderBy("delivery_id"), failing="stopped_at is not null"
    )


def certify(spark: SparkSession, output_dir: str, certificate_dir: str) -> int:
    """Record the counts of the released deliveries, which their next edition must have too."""
    releases.certify(spark, output_dir, certificate_dir)
    return SUCCESS


def check_out(spark: SparkSession, **locations) -> int:
    """Copy one published delivery's tables into an input folder of their own."""
    deliveries.export_delivery(spark, **locations)
    return SUCCESS


def load(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> int:
    """Load the delivered entries or placements into a typed table."""
    loaded = deliveries.load_curated_table(spark, input_dir, output_dir, name)
    return _get_exit_code(loaded.table(f"rejected_{name}"), failing="true")


def build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str, delivery: list[str] | None
) -> int:
    """Build the curated and the gold tables, or finish a build that was stopped."""
    inputs = _resolve_inputs(spark, input_dir, delivery)
    _show_preview(
        warehouse.count_table_rows(
            warehouse.build_warehouse(spark, inputs, warehouse_dir)
        )
    )
    return SUCCESS


def test_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    output_dir: str,
    delivery: list[str] | None,
    **choices,
) -> int:
    """Run the data tests on a built warehouse and keep their failing rows."""
    built = open_release(spark, warehouse_dir)
    inputs = _resolve_inputs(spark, input_dir, delivery)
    tests = warehouse.build_data_tests(**choices)
    verdicts = warehouse.run_data_tests(built, inputs, output_dir, tests)
    return _get_exit_code(verdicts, failing="status != 'pass'")


def compare_builds(spark: SparkSession, warehouse_dir: str, against: int | None) -> int:
    """Compare the gold tables with those of an earlier release, by default the one before."""
    current = open_release(spark, warehouse_dir)
    earlier = open_release(spark, warehouse_dir, against or max(current.number - 1, 0))
    compared = warehouse.compare_releases(earlier, current)
    return _get_exit_code(compared, failing="n_only_first + n_only_second > 0")


def export_payload(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    expect: list[tuple[str, int]],
    title: str,
    credit: list[str],
    delivery_id: int | None,
) -> int:
    """Export the gold tables as the viewer's JSON payload."""
    credits = credit or payload.DEFAULT_CREDITS
    exported = payload.export_payload(
        spark, warehouse_dir, output_dir, dict(expect), title, credits, delivery_id
    )
    return _get_exit_code(
        payload.verify_payload(exported), failing="n_records != n_declared"
    )


def lookup(
    spark: SparkSession,
    warehouse_dir: str,
    constellation: str,
    member_type: str,
    seq: int,
) -> int:
    """Fetch a book entry by its natural key."""
    built = open_release(spark, warehouse_dir)
    _show_preview(warehouse.find_members(built, constellation, member_type, seq))
    return SUCCESS


def sql(spark: SparkSession, input_dir: str, warehouse_dir: str, statement: str) -> int:
    """Run Spark SQL over the extracts, the linking models and the stored tables."""
    warehouse.register_views(
        warehouse.load_stored_sky(open_release(spark, warehouse_dir), input_dir)
    )
    _show_preview(spark.sql(statement))
    return SUCCESS


def upsert_astrometry(
    spark: SparkSession, input_dir: str, output_dir: str, feed_dir: str
) -> int:
    """Merge a feed of revisions into the stored astrometry."""
    _report_tables(revisions.upsert_astrometry(spark, input_dir, output_dir, feed_dir))
    return SUCCESS


def refresh(
    spark: SparkSession, input_dir: str, warehouse_dir: str, feed_dir: str
) -> int:
    """Bring a warehouse up to date with a feed of revisions, and show the changed scenes."""
    _show_preview(revisions.refresh_scenes(spark, input_dir, warehouse_dir, feed_dir))
    return SUCCESS


def store_history(
    spark: SparkSession, input_dir: str, output_dir: str, feed_dir: str
) -> int:
    """Store every version of each star's astrometry with the time span in which it held."""
    _report_tables(revisions.store_history(spark, input_dir, output_dir, feed_dir))
    return SUCCESS


def as_of(
    spark: SparkSession, history_dir: str, moment: datetime, **destination
) -> int:
    """Show or save the astrometry as it was at a moment, from its stored history."""
    _write_or_show(
        revisions.astrometry_as_of(open_release(spark, history_dir), moment),
        **destination,
    )
    return SUCCESS


def compact(spark: SparkSession, output_dir: str) -> int:
    """Fold the changes that updates and streams have added to a folder into its tables."""
    _report_tables(compact_tables(spark, output_dir))
    return SUCCESS


def draft_strokes(spark: SparkSession, input_dir: str, output_dir: str) -> int:
    """Draft the shortest lines that join each figure's stars."""
    _report_tables(drafts.draft_spanning_strokes(spark, input_dir, output_dir))
    return SUCCESS


def stream(
    spark: SparkSession, name: str, input_dir: str, output_dir: str, **pace
) -> int:
    """Run a streaming job, resuming where it last stopped."""
    _report_tables(STREAMS[name](spark, input_dir, output_dir, Pace(**pace)))
    return SUCCESS


def query(spark: SparkSession, name: str, input_dir: str, **destination) -> int:
    """Run one of the ready-made queries, and show or save its result."""
    _write_or_show(all_queries()[name](spark, input_dir), **destination)
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *positionals: str, names=None
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        options.set_defaults(command=command)
        if names:
            options.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for positional in positionals:
            options.add_argument(positional)
        return options

    options = add(prepare_sources, "input_dir", "output_dir")
    options.add_argument(
        "--pins-dir", help="holds delivery_pins, which the files must satisfy"
    )
    options = add(build_seeds, "input_dir", "output_dir")
    options.add_argument(
        "--counts-dir", help="holds seed_counts, which the files must have"
    )
    for command in (build_from_raw, release_tested):
        options = add(command, "input_dir", "output_dir")
        options.add_argument(
            "--alphabet-dir", help="holds greek_letters, if the input does not"
        )
    options.add_argument(
        "--certificate-dir", help="holds what certify wrote, or some of it"
    )
    add(certify, "output_dir", "certificate_dir")
    options = add(check_out, "extracts_dir", "seeds_dir", "output_dir")
    options.add_argument("--delivery-id", type=int, required=True)
    add(load, "input_dir", "output_dir", names=deliveries.CURATED_READERS)

    published = {
        "nargs": 3,
        "metavar": ("EXTRACTS_DIR", "SEEDS_DIR", "ID"),
        "help": "read this published delivery in place, and only the rest from the input",
    }
    add(build_warehouse, "input_dir", "warehouse_dir").add_argument(
        "--delivery", **published
    )
    options = add(test_warehouse, "input_dir", "warehouse_dir", "output_dir")
    options.add_argument("--delivery", **published)
    options.add_argument(
        "--ghosts", type=int, default=PINNED_GHOSTS, help="the ghosts expected"
    )
    options.add_argument("--min-names", type=int, default=PINNED_MIN_NAMES)
    options.add_argument(
        "--thorough", action="store_true", help="run all other checks too"
    )
    add(compare_builds, "warehouse_dir").add_argument(
        "--against", type=int, metavar="RELEASE"
    )
    options = add(export_payload, "warehouse_dir", "output_dir")
    options.add_argument(
        "--expect", type=_count, action="append", default=[], metavar="NAME=N"
    )
    options.add_argument("--title", default=payload.DEFAULT_TITLE)
    options.add_argument(
        "--credit", action="append", help="a line of credits; may be repeated"
    )
    options.add_argument(
        "--delivery-id", type=int, help="for gold tables from build-from-raw"
    )
    add(lookup, "warehouse_dir", "constellation", "member_type").add_argument(
        "seq", type=int
    )
    add(sql, "input_dir", "warehouse_dir", "statement")

    for options in (
        add(upsert_astrometry, "input_dir", "output_dir"),
        add(refresh, "input_dir", "warehouse_dir"),
        add(store_history, "input_dir", "output_dir"),
    ):
        options.add_argument(
            "--feed-dir", help="holds astrometry_revisions, if the input does not"
        )
    add(compact, "output_dir")
    add(draft_strokes, "input_dir", "output_dir")
    options = add(stream, "input_dir", "output_dir", names=STREAMS)
    options.add_argument(
        "--interval", help="keep watching for files, such as every '30 seconds'"
    )
    options.add_argument("--bytes-per-batch", type=int, default=Pace.bytes_per_batch)

    in_the_past = add(as_of, "history_dir")
    in_the_past.add_argument(
        "moment", type=datetime.fromisoformat, help="ISO 8601, by default UTC"
    )
    for options in (in_the_past, add(query, "input_dir", names=all_queries())):
        options.add_argument("--save-to", help="a new folder for the whole result")
        options.add_argument("--file-format", choices=WRITE_OPTIONS, default="parquet")
    return parser


def _count(text: str) -> tuple[str, int]:
    name, _, number = text.partition("=")
    return name, int(number)


def _resolve_inputs(
    spark: SparkSession, input_dir: str, delivery: list[str] | None
) -> warehouse.Inputs:
    if not delivery:
        return input_dir
    extracts_dir, seeds_dir, number = delivery
    return deliveries.open_delivery(
        spark, extracts_dir, seeds_dir, int(number), input_dir
    )


def _write_or_show(rows: DataFrame, save_to: str | None, file_format: str) -> None:
    if save_to:
        write_files(rows, save_to, file_format)
    else:
        _show_preview(rows)


def _show_preview(rows: DataFrame) -> None:
    rows.show(_MAX_PREVIEW_ROWS, truncate=60)


def _get_exit_code(report: DataFrame, failing: str) -> int:
    _show_preview(report)
    return SUCCESS if report.where(failing).isEmpty() else RULE_BROKEN


def _report_deliveries(release: Release) -> int:
    passed, total = (
        release.table("summary").selectExpr("count_if(published)", "count(*)").first()
    )
    print(f"{passed} of {total} deliveries published in {release.root}")
    if passed == total:
        return SUCCESS
    _show_preview(
        release.table("violations").orderBy("delivery_id", "file_kind", "problem")
    )
    for report in ("failed_pins", "unmet_counts"):
        if report in release.tables:
            _show_preview(release.table(report).orderBy("delivery_id"))
    return RULE_BROKEN


def _report_tables(release: Release) -> None:
    print(f"release {release.number} of {release.root}")
    for name in release.tables:
        print(f"  {name}: {release.table(name).count()} rows")
