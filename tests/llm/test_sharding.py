from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from skyloom.llm.sharding import (
    assign_shards,
    build_lookup_table,
    find_rows_to_move,
    write_shards,
)
from tests.llm.support import documents, physical_plan, add_conflicting_columns
from tests.support import to_sorted_tuples

SHARDS = [f"s{i}" for i in range(20)]


def test_lookup_table_is_balanced_and_order_independent():
    table = build_lookup_table(SHARDS, 5003)
    assert set(Counter(table).values()) == {250, 251}
    assert table == build_lookup_table(reversed(SHARDS), 5003)


def test_lookup_table_matches_round_robin_reference():
    weights = {"a": 1, "b": 3, "c": 2}
    size = 101
    expected = {}
    preferences = {}
    for shard in weights:
        offset, step = (xxh64_intdigest(shard.encode(), seed) for seed in (1, 2))
        preferences[shard] = [
            (offset + i * (step % (size - 1) + 1)) % size for i in range(size)
        ]
    for shard in ("abbbcc" * size)[:size]:
        expected[
            min(set(range(size)) - set(expected), key=preferences[shard].index)
        ] = shard
    assert build_lookup_table(weights, size) == [expected[slot] for slot in range(size)]


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_lookup_table({"small": 1, "large": 3}, 401)) == {
        "large": 301,
        "small": 100,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(SHARDS)
    after = build_lookup_table(SHARDS[1:])
    assert sum(
        old != new for old, new in zip(before, after) if old != "s0"
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [(SHARDS, 1000), (SHARDS, 7), ([], 7), ({"a": 0}, 7), (SHARDS, 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(20_000), "id", SHARDS, 5003)
    assert "Exchange hashpartitioning" not in physical_plan(sharded_df)
    rows = to_sorted_tuples(sharded_df)
    table = build_lookup_table(SHARDS, 5003)
    assert all(shard == table[slot] for _, slot, shard in rows)
    assert all(850 < n < 1150 for n in Counter(shard for *_, shard in rows).values())

    target_shards = (
        find_rows_to_move(sharded_df, [*SHARDS, "new"], 5003)
        .toArrow()["new_shard"]
        .to_pylist()
    )
    assert 800 < target_shards.count("new") < 1100 and len(target_shards) < 1500


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "x" * 3_000_000)]
    docs_df = documents(spark, rows + [(None, f"text {i}") for i in range(200)])
    sharded_df = assign_shards(
        add_conflicting_columns(docs_df, "SLOT", "shard", "a.b"), "doc_id", SHARDS, 101
    )
    assert sharded_df.columns == ["doc_id", "text", "a.b", "slot", "shard"]
    actual = to_sorted_tuples(sharded_df.select("doc_id", "shard"))
    assert (
        len(actual) == 204
        and len({shard for doc_id, shard in actual if doc_id == 1}) == 1
    )
    assert len({shard for doc_id, shard in actual if doc_id is None}) > 15
    assert assign_shards(documents(spark, []), "doc_id", SHARDS, 101).count() == 0


def test_written_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100), "id", ["a", "b"], 11)
    write_shards(sharded_df, f"{tmp_path}/out")
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == to_sorted_tuples(
        sharded_df
    )
