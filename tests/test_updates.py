"""Tests for batch and streaming processing of revisions."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyloom import cli
from skyloom.jobs import revisions, warehouse
from skyloom.plans import ingest
from skyloom.plans.revisions import SCENE_FACTS
from skyloom.queries import updates
from skyloom.queries.statements import load_statement
from skyloom.sources.store import Draft, open_release
from skyloom.sources.tables import read_table
from skyloom.streaming import deliveries as delivery_streams
from skyloom.streaming import revisions as revision_streams
from skyloom.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    read_records,
    settings,
    to_sorted_tuples,
    write_tables,
)

REVISIONS_TABLE = "astrometry_revisions"


def run_reference_sql(input_dir: str, name: str):
    with connect_duckdb(input_dir) as connection:
        return connection.sql(load_statement(name)).to_arrow_table()


def write_revised_copy(input_dir: str, output_dir: Path) -> str:
    shutil.copytree(input_dir, output_dir, copy_function=shutil.copyfile)
    revised = run_reference_sql(input_dir, "upsert_astrometry").drop_columns(
        ["revision_id"]
    )
    pq.write_table(revised, output_dir / "astrometry.parquet")
    return str(output_dir)


def stop_instead_of_publishing(draft: Draft, **meta):
    raise InterruptedError("a stop that is made up for the test")


def test_upsert_is_order_independent_idempotent_and_restartable(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feed = sorted(
        read_records(awkward_dir, REVISIONS_TABLE), key=lambda row: row["issued_at"]
    )
    older_dir = write_tables(
        tmp_path / "older", astrometry_revisions=feed[: len(feed) // 2]
    )
    newer_dir = write_tables(
        tmp_path / "newer", astrometry_revisions=feed[len(feed) // 2 :]
    )
    output_dir = str(tmp_path / "target")

    revisions.upsert_astrometry(spark, awkward_dir, output_dir, newer_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", stop_instead_of_publishing)
        revisions.upsert_astrometry(spark, awkward_dir, output_dir, older_dir)
    revisions.upsert_astrometry(spark, awkward_dir, output_dir, older_dir)
    assert cli.main(["compact", output_dir]) == 0
    release = revisions.upsert_astrometry(spark, awkward_dir, output_dir, newer_dir)

    assert_same_rows(
        release.table("astrometry"), run_reference_sql(awkward_dir, "upsert_astrometry")
    )
    validation_results = run_reference_sql(awkward_dir, "judged_revisions").to_pylist()
    invalid_ids = [
        (row["revision_id"],) for row in validation_results if not row["is_valid"]
    ]
    assert_same_rows(
        release.table("invalid_revisions").select("revision_id"), invalid_ids
    )


def test_history_stores_each_version_and_supports_as_of_queries(spark, tmp_path):
    def make_timestamp(day: int) -> datetime:
        return datetime(2024, 1, day, tzinfo=UTC)

    # A no-op update, two updates with the same timestamp, an invalid revision, two withdrawals,
    # and a reinstatement with the previous value.
    feed = [
        (1, {"vmag": 1.0}),
        (2, {"vmag": 9.0}),
        (2, {"vmag": 2.0}),
        (3, {"ra_deg": 400.0}),
    ]
    feed += [(4, None), (5, None), (6, {"vmag": 2.0})]
    rows = [
        {
            "revision_id": n,
            "hip": 7,
            "issued_at": make_timestamp(day),
            "is_withdrawn": values is None,
        }
        | (values or {"vmag": 5.0})
        for n, (day, values) in enumerate(feed)
    ]
    tables = {"astrometry": [{"hip": 7, "vmag": 1.0}], REVISIONS_TABLE: rows * 2}
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "history")
    assert cli.main(["store-history", input_dir, output_dir]) == 0
    release = revisions.store_history(spark, input_dir, output_dir)
    assert_same_rows(
        release.table("astrometry_history").select(
            "version_no", "revision_id", "valid_from", "valid_to", "vmag"
        ),
        [
            (1, None, None, make_timestamp(2), 1.0),
            (2, 2, make_timestamp(2), make_timestamp(4), 2.0),
            (3, 6, make_timestamp(6), None, 2.0),
        ],
    )
    snapshots = [
        to_sorted_tuples(
            revisions.astrometry_as_of(release, make_timestamp(day)).select("vmag")
        )
        for day in (1, 2, 4, 6)
    ]
    assert snapshots == [[(1.0,)], [(2.0,)], [], [(2.0,)]]
    assert (
        cli.main(
            ["as-of", output_dir, "2024-01-01T23:59", "--save-to", f"{tmp_path}/then"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/then").first().vmag == 1.0


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    revised_dir = write_revised_copy(awkward_dir, tmp_path / "revised")
    warehouse.build_warehouse(spark, awkward_dir, root)
    old_rows, new_rows = (
        to_sorted_tuples(
            run_reference_sql(input_dir, "scene_mart").select(
                ["constellation", *SCENE_FACTS]
            )
        )
        for input_dir in (awkward_dir, revised_dir)
    )
    changes_df = revisions.refresh_scenes(spark, awkward_dir, root)
    assert old_rows != new_rows
    assert_same_rows(changes_df.drop("change_kind"), set(new_rows) - set(old_rows))
    assert revisions.refresh_scenes(spark, awkward_dir, root).isEmpty()
    for name in warehouse.GOLD_TABLES:
        assert_same_rows(
            open_release(spark, root).table(name), run_reference_sql(revised_dir, name)
        )


def test_refresh_reports_added_removed_and_changed_scenes(spark, awkward_dir, tmp_path):
    codes = {1: "Added", 2: "Removed", 3: "Moved", 4: "Restated", 5: "Untouched"}
    position = {"ra_deg": 10.0, "dec_deg": 10.0}
    timestamps = {
        key: read_records(awkward_dir, REVISIONS_TABLE)[0][key]
        for key in ("issued_at", "received_at")
    }
    input_dir = write_tables(
        tmp_path / "in",
        figure_docs=[{"code": code} for code in codes.values()],
        book_entries=[(n, code, "figure", 1) for n, code in codes.items()],
        crosswalk=[(n, n, 1, 1) for n in codes],
        astrometry=[{"hip": n, **position} for n in (2, 3, 4, 5)],
        astrometry_revisions=[
            {
                "revision_id": n,
                "hip": n,
                "is_withdrawn": not values,
                **timestamps,
                **values,
            }
            for n, values in {
                1: position,
                2: {},
                3: position | {"ra_deg": 11.0},
                4: position,
            }.items()
        ],
    )
    assert to_sorted_tuples(updates.refresh_scenes_incrementally(spark, input_dir)) == [
        ("Added", "added", 10.0, 10.0, 12.0, 0, None, None, None),
        ("Moved", "changed", 11.0, 10.0, 12.0, 0, None, None, None),
        ("Removed", "removed", *[None] * len(SCENE_FACTS)),
    ]


@pytest.mark.parametrize(
    ("job", "feed", "tables"),
    [
        (
            delivery_streams.ingest_bright_stars,
            "raw_lines",
            {
                "totals": "stream_ingest_bright_stars",
                "bright_stars": "ingest_bright_stars",
            },
        ),
        (
            revision_streams.track_latest,
            REVISIONS_TABLE,
            {"latest": "stream_latest_astrometry"},
        ),
        (
            revision_streams.watch_quality,
            REVISIONS_TABLE,
            {"daily_quality": "stream_revision_quality"},
        ),
        (
            revision_streams.follow_entries,
            REVISIONS_TABLE,
            {"entry_positions": "stream_entry_positions"},
        ),
    ],
)
def test_streams_resume_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, feed, tables
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    (input_dir / f"{feed}.parquet").mkdir(parents=True)
    for name in ("crosswalk", "astrometry"):
        shutil.copyfile(f"{awkward_dir}/{name}.parquet", input_dir / f"{name}.parquet")
    rows = read_records(awkward_dir, feed)
    original_publish = Draft.publish

    def write_feed_part(part: int) -> None:
        pq.write_table(
            make_arrow_table(feed, rows[part::2]),
            input_dir / f"{feed}.parquet/{part}.parquet",
        )

    def stop_after_publishing(draft: Draft, **meta):
        original_publish(draft, **meta)
        stop_instead_of_publishing(draft)

    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        for part, failing_publish in enumerate(
            (stop_after_publishing, stop_instead_of_publishing)
        ):
            write_feed_part(part)
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="made up"
            ):
                patch.setattr(Draft, "publish", failing_publish)
                job(spark, str(input_dir), output_dir)
        release = job(spark, str(input_dir), output_dir)
    for table, name in tables.items():
        assert_same_rows(release.table(table), run_reference_sql(awkward_dir, name))


def test_streams_read_files_in_micro_batches_and_quarantine_invalid_rows(
    spark, awkward_dir, tmp_path
):
    for feed in (REVISIONS_TABLE, "raw_lines"):
        feed_df = read_table(spark, awkward_dir, feed)
        feed_df.repartition(3).write.parquet(str(tmp_path / f"{feed}.parquet"))
    base_dir = str(tmp_path)
    batch_config = Pace(bytes_per_batch=1)

    quality_release = revision_streams.watch_quality(
        spark, base_dir, f"{base_dir}/watched", batch_config
    )
    validation_results = run_reference_sql(awkward_dir, "judged_revisions").to_pylist()
    invalid_ids = [
        (row["revision_id"],) for row in validation_results if not row["is_valid"]
    ]
    assert quality_release.number == 3
    assert_same_rows(
        quality_release.table("invalid_revisions").select("revision_id"), invalid_ids
    )

    ingest_release = delivery_streams.ingest_bright_stars(
        spark, base_dir, f"{base_dir}/parsed", batch_config
    )
    assert_same_rows(
        ingest_release.table("rejected"), ingest.read_bright_stars(feed_df).rejected
    )


def test_long_running_stream_keeps_part_count_bounded(spark, awkward_dir, tmp_path):
    rows = read_records(awkward_dir, REVISIONS_TABLE)
    feed_dir = tmp_path / f"{REVISIONS_TABLE}.parquet"
    output_dir = f"{tmp_path}/out"
    feed_dir.mkdir()
    for part in range(50):
        pq.write_table(
            make_arrow_table(REVISIONS_TABLE, rows[part::50]),
            feed_dir / f"{part}.parquet",
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        release = revision_streams.track_latest(
            spark, str(tmp_path), output_dir, Pace(bytes_per_batch=1)
        )
    assert release.number == 50
    assert_same_rows(
        release.table("latest"),
        run_reference_sql(awkward_dir, "stream_latest_astrometry"),
    )
    manifest_entries = [
        open_release(spark, output_dir, number).tables["latest"]
        for number in range(1, 51)
    ]
    assert (
        max(
            len(entry["parts"] + entry.get("changes", [])) for entry in manifest_entries
        )
        <= 10
    )


def test_stream_without_input_produces_empty_tables(spark, tmp_path):
    (tmp_path / f"{REVISIONS_TABLE}.parquet").mkdir()
    release = revision_streams.watch_quality(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert (
        release.table("daily_quality").isEmpty()
        and release.table("invalid_revisions").isEmpty()
    )
