"""Tests for the versioned table store and the shared scratch directory."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyloom.runtime import new_scratch_path, scratch_scope, write_scratch_table
from skyloom.sources.lines import Parsed
from skyloom.sources.published import DeliveryTable, publish_by_delivery, read_published
from skyloom.sources.store import MissingTableError, compact_tables, open_release
from tests.support import make_df, to_sorted_tuples

ROW_SCHEMA = "key int, value string"


def test_draft_is_invisible_until_published_and_old_releases_stay_readable(
    spark, tmp_path
):
    root = str(tmp_path)
    draft = open_release(spark, root).next()
    draft.write("t", make_df(spark, ROW_SCHEMA, [(1, "old")]))
    with pytest.raises(MissingTableError):
        open_release(spark, root).table("t")
    draft = draft.publish().next()
    draft.write("t", make_df(spark, ROW_SCHEMA, [(1, "new")]))
    assert to_sorted_tuples(open_release(spark, root).table("t")) == [(1, "old")]
    draft.publish()
    assert to_sorted_tuples(open_release(spark, root).table("t")) == [(1, "new")]
    assert to_sorted_tuples(open_release(spark, root, 1).table("t")) == [(1, "old")]


def test_second_concurrent_writer_cannot_publish(spark, tmp_path):
    first, second = (open_release(spark, str(tmp_path)).next() for _ in range(2))
    first.publish(by="first")
    with pytest.raises(FileExistsError):
        second.publish(by="second")
    assert open_release(spark, str(tmp_path)).meta == {"by": "first"}


def test_upserts_write_only_changes_and_compaction_preserves_rows(spark, tmp_path):
    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    root = str(tmp_path / "with space")
    rng = random.Random(1)
    expected = dict.fromkeys(range(40_000), "first")
    draft = open_release(spark, root).next()
    draft.write("t", make_df(spark, ROW_SCHEMA, expected.items()).repartition(16))
    for batch in range(4):
        keys = rng.sample(range(0, 44_000, 200), 100)
        count_before = count_stored_rows()
        upserts, deleted_keys = dict.fromkeys(keys[:80], f"batch {batch}"), keys[80:]
        draft = draft.publish().next()
        deletes_df = make_df(spark, "key int", [(key,) for key in deleted_keys])
        draft.upsert(
            "t",
            make_df(spark, ROW_SCHEMA, upserts.items()),
            ["key"],
            replacing=deletes_df,
        )
        assert count_stored_rows() - count_before == 100
        expected = {
            key: expected[key] for key in expected.keys() - deleted_keys
        } | upserts
    assert to_sorted_tuples(draft.publish().table("t")) == to_sorted_tuples(
        expected.items()
    )

    compacted = compact_tables(spark, root)
    assert to_sorted_tuples(compacted.table("t")) == to_sorted_tuples(expected.items())
    assert (
        "changes" not in compacted.tables["t"]
        and len(compacted.tables["t"]["parts"]) == 1
    )


def test_parts_are_compacted_incrementally_without_full_rewrite(spark, tmp_path):
    rng, expected, expected_log = (
        random.Random(2),
        dict.fromkeys(range(3000), "first"),
        [],
    )
    draft = open_release(spark, str(tmp_path)).next()
    draft.write("t", make_df(spark, ROW_SCHEMA, expected.items()).coalesce(1))
    base_parts = draft.tables["t"]["parts"]
    for batch in range(18):
        keys = rng.sample(range(2950, 3050), 20)
        upserts, deleted_keys = dict.fromkeys(keys[:15], f"batch {batch}"), keys[15:]
        upserts_df = make_df(spark, ROW_SCHEMA, upserts.items()).coalesce(1)
        draft = draft.publish().next()
        draft.upsert(
            "t",
            upserts_df,
            ["key"],
            make_df(spark, "key int", zip(deleted_keys)).coalesce(1),
        )
        draft.append("log", upserts_df)
        expected = {
            key: expected[key] for key in expected.keys() - deleted_keys
        } | upserts
        expected_log += upserts.items()
        assert (
            max(len(draft.tables["t"]["changes"]), len(draft.tables["log"]["parts"]))
            <= 7
        )
    assert draft.tables["t"]["parts"] == base_parts
    assert to_sorted_tuples(draft.table("t")) == to_sorted_tuples(expected.items())
    assert to_sorted_tuples(draft.table("log")) == to_sorted_tuples(expected_log)
    assert to_sorted_tuples(
        open_release(spark, str(tmp_path), 3).table("log")
    ) == to_sorted_tuples(expected_log[:30])


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    before_df = write_scratch_table(spark.range(1))
    with scratch_scope(spark) as cleanup:
        scoped_df = write_scratch_table(spark.range(2))
    after_df = write_scratch_table(scoped_df)
    cleanup()
    assert [exists_on_disk(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(new_scratch_path(session, "x")).parent == tmp_path
    assert all(
        str(tmp_path) in path
        for path in write_scratch_table(session.range(3)).inputFiles()
    )


def test_read_published_limits_partition_discovery_tasks(spark, tmp_path):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    df = spark.range(sc.defaultParallelism + 40).selectExpr(
        "id as delivery_id", "id as key"
    )
    tables = {"t": DeliveryTable(df, "1", [])}
    draft = open_release(spark, str(tmp_path)).next()
    release = publish_by_delivery(draft, tables, df.select("delivery_id"))
    original_value = spark.conf.get(conf_key)
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        published_df = read_published(release, "t")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        to_sorted_tuples(published_df) == to_sorted_tuples(df)
        and spark.conf.get(conf_key) == original_value
    )
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism


def test_reading_rejected_rows_prunes_value_columns(spark):
    schema = "delivery_id long, line_no long, value string, problem string"
    df = make_df(spark, schema, [(1, 1, "fit", None), (1, 2, "unfit", "bad value")])
    rejected_df = Parsed(df).materialized().rejected
    assert to_sorted_tuples(rejected_df) == [(1, 2, "bad value")]
    assert (
        "value"
        not in rejected_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Scan")[1]
    )
