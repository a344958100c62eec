import random
from itertools import combinations

import numpy as np

from skyloom.llm import buckets
from skyloom.llm.buckets import link_within_buckets, make_loader
from tests.llm.support import label_components
from tests.support import make_df, to_sorted_tuples


def link_close_values(spark, entries, values, block_weight, **options):
    """Return edges between ids whose values differ by at most 2, and the comparison count."""
    comparison_count = spark.sparkContext.accumulator(0)
    values_df = make_df(spark, "id long, value long", values.items())

    def make_matcher(rows):
        row_values = rows["value"].to_numpy()

        def matches(a, b):
            comparison_count.add(len(a))
            return np.abs(row_values[a] - row_values[b]) <= 2

        return matches

    entries = make_df(
        spark, "bucket long, id long, weight int, indexed boolean", entries
    )
    edges_df = link_within_buckets(
        entries, make_loader(values_df), make_matcher, block_weight, **options
    )
    return to_sorted_tuples(edges_df), comparison_count.value


def test_edges_connect_all_matches_across_blocks(spark):
    rng = random.Random(1)
    values = {i: rng.randrange(500) for i in range(-100, 200)}
    buckets = [rng.sample(sorted(values), size) for size in (1, 2, 5, 30, 200)]
    entries = [
        (b, member, 1, True) for b, members in enumerate(buckets) for member in members
    ]
    probe_entries = [(99, member, 1, False) for member in values]
    edges, _ = link_close_values(
        spark, entries + probe_entries, values, block_weight=16
    )
    pairs = [pair for members in buckets for pair in combinations(members, 2)]
    expected = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 2]
    assert label_components(values, edges) == label_components(values, expected)


def test_large_bucket_of_near_duplicates_scales_linearly(spark):
    values = dict.fromkeys(range(6000), 0) | {6000: 50, 6001: 51}
    edges, n_comparisons = link_close_values(
        spark, [(1, n, 1, True) for n in values], values, 64
    )
    assert set(label_components(values, edges).values()) == {0, 6000}
    assert n_comparisons < 5 * len(values) and len(edges) < 2 * len(values)


def test_many_probes_against_few_indexed_members_scale_linearly(spark):
    values = {i: 10 * i for i in range(6000)} | {6000: 51, 6001: 30_002}
    edges, n_comparisons = link_close_values(
        spark, [(1, n, 1, n >= 6000) for n in values], values, 16
    )
    assert label_components(values, edges) == label_components(
        values, [(5, 6000), (3000, 6001)]
    )
    assert n_comparisons < 15 * len(values)


def test_splits_only_families_meeting_every_members_minimum_size(spark):
    values = {i: 10 * (i // 2) + i % 2 for i in range(120)}
    split_members = []

    def link_families(members_df, contents_df):
        split_members.extend(to_sorted_tuples(members_df.select("bucket", "id")))
        assert contents_df.columns == ["id", "value"]
        return members_df.where("id % 2 = 1").selectExpr("id - 1 as a", "id as b")

    entries = [(i // 60, i, 1, True) for i in values]
    options = {"link_families": link_families, "least_family": "if(value = 51, 61, 60)"}
    edges, _ = link_close_values(spark, entries, values, 8, **options)
    assert sorted(split_members) == [(1, i) for i in range(60, 120)]
    assert label_components(values, edges) == {i: i - i % 2 for i in values}


def test_task_count_scales_with_total_tile_weight(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(buckets, "parallelism", lambda _: 5 * cores)
    for n_members, n_tasks in [
        (0, cores),
        (10 * cores, 2 * cores),
        (1000 * cores, 5 * cores),
    ]:
        assert (
            buckets._choose_num_tasks(
                spark.range(n_members).selectExpr("2 as weight"), 10
            )
            == n_tasks
        )
