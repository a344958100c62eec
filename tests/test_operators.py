"""Tests for the generic operators, focusing on skewed keys and groups that span several blocks."""

import random

import pytest

from skyloom.operators.checks import (
    find_invalid_sequences,
    find_key_gaps,
    profile_columns,
)
from skyloom.operators.comparison import diff_rows
from skyloom.operators.graph import connected_components
from skyloom.operators.joins import lookup
from skyloom.operators.ordered import RunningAggregate, with_running_aggregates
from tests.support import (
    assert_same_rows,
    reference_components,
    make_df,
    settings,
    to_sorted_tuples,
)


def test_lookup_against_aggregated_table_allows_skew_join_optimisation(spark, capsys):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) as key"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        totals_df = (
            joined_df.groupBy("key").sum("id", "count").where("`sum(count)` > 1")
        )
        assert [tuple(row) for row in totals_df.collect()] == [
            (0, 899_970_000, 30_000**2)
        ]
        totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key id"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) as id"), ["id"])


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    groups = {key: sorted(rng.sample(range(-50, 500), 90)) for key in "ab"}
    df = make_df(
        spark,
        "key string, at int",
        [(k, v) for k, values in groups.items() for v in values],
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["at"],
        "shiftright(at, 4)",
        total=RunningAggregate("sum", "at"),
        previous=RunningAggregate("max", "at"),
        following=RunningAggregate("min", "at", after=True),
    )
    expected = [
        (
            key,
            value,
            sum(values[:i]),
            max(values[:i], default=None),
            min(values[i + 1 :], default=None),
        )
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    assert_same_rows(result_df, expected)


def test_key_gaps_at_word_and_block_boundaries(spark):
    keys = [
        -1,
        0,
        2,
        2,
        63,
        *range(64, 192),
        193,
        255,
        257,
        2**22 - 1,
        2**22,
        2**40,
        2**63 - 1,
    ]
    sorted_keys = [0, *sorted({key for key in keys if key > 0})]
    expected = [
        (a + 1, b - 1) for a, b in zip(sorted_keys, sorted_keys[1:]) if b - a > 1
    ]
    assert_same_rows(
        find_key_gaps(make_df(spark, "k bigint", [(k,) for k in keys]), [], "k"),
        expected,
    )


def test_detects_invalid_sequence_even_when_max_equals_row_count(spark):
    sequences = {"sound": [2, 1, 3], "doubled": [1, 2, 2, 4], "shifted": [0, 2**31 - 1]}
    df = make_df(
        spark,
        "name string, seq int",
        [(k, seq) for k, v in sequences.items() for seq in v],
    )
    assert to_sorted_tuples(find_invalid_sequences(df, ["name"], "seq")) == [
        ("doubled", 4, 3, 1, 4, 3),
        ("shifted", 2, 2, 0, 2**31 - 1, 1),
    ]


def test_profile_handles_signed_zeros_empty_strings_and_empty_tables(spark):
    populated_df = make_df(
        spark, "x double, t string", [(0.0, ""), (-0.0, None), (None, "A"), (1.0, "a")]
    )
    assert to_sorted_tuples(
        profile_columns({"filled": populated_df, "empty": make_df(spark, "n int", [])})
    ) == [
        ("empty", "n", 0, 0, 0),
        ("filled", "t", 4, 1, 3),
        ("filled", "x", 4, 1, 2),
    ]


def test_diff_rows_counts_duplicates_and_tolerates_rounding_error(spark):
    shared = [(None, None), ("same", 1.0), ("twice", 2.0)]
    first = [*shared, ("twice", 2.0), ("near", 3.0), ("far", 4.0), ("lost", 5.0)]
    second = [*shared, ("near", 3.0 + 1e-12), ("far", 4.0 + 1e-6), ("lost", None)]
    diff_df = diff_rows(
        *(make_df(spark, "k string, v double", rows) for rows in (first, second))
    )
    assert_same_rows(
        diff_df.drop("v"),
        [
            ("twice", "first"),
            *((k, side) for k in ("far", "lost") for side in ("first", "second")),
        ],
    )


@pytest.mark.parametrize(
    "merge_partitions, few_links",
    [("true", 0), ("false", 0), ("false", 50), ("false", 10_000)],
)
def test_connected_components_of_path_star_and_sparse_graphs(
    spark, merge_partitions, few_links
):
    rng = random.Random(2)
    path_nodes = rng.sample(range(1000, 2000), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(4000, 4400)),
        *((rng.randrange(-300, 300), rng.randrange(300, 600)) for _ in range(250)),
    ]
    components = {}
    edges_df = make_df(spark, "a long, b long", edges)
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": merge_partitions,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2" if few_links else "10000",
    }
    with settings(spark, conf):
        for node, label in to_sorted_tuples(connected_components(edges_df, few_links)):
            components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(label == min(nodes) for label, nodes in components.items())
