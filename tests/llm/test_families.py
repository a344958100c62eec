"""Deduplication of templated texts must find every near-duplicate without comparing all pairs."""

import random
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from skyloom.llm import buckets
from skyloom.llm.edit_distance import Lines
from skyloom.llm.line_dedup import line_classes
from skyloom.llm.line_families import find_balanced_boundaries, rebucket_entries
from skyloom.llm.minhash import SimilarityConfig
from skyloom.llm.near_dedup import find_near_duplicate_groups
from skyloom.llm.text_families import find_near_duplicate_edges
from tests.llm.support import (
    documents,
    apply_random_edits,
    label_components,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


@pytest.fixture
def compared(spark, monkeypatch):
    """Accumulator that counts the candidate pairs passed to any matcher."""
    counter = spark.sparkContext.accumulator(0)
    link_tiles = buckets._link_tiles

    def counting_link_tiles(members, contents, matcher, breadth):
        def counting_matcher(rows):
            matches = matcher(rows)
            return lambda a, b: counter.add(len(a)) or matches(a, b)

        return link_tiles(members, contents, counting_matcher, breadth)

    monkeypatch.setattr(buckets, "_link_tiles", counting_link_tiles)
    return counter


def test_boundaries_split_variable_positions_evenly():
    assert find_balanced_boundaries(
        [f"the same start {c * 6}." for c in "ab𝄞d"], 3
    ) == [0, 17, 19, 22]
    assert find_balanced_boundaries(["only one line"], 1) == [0, 13]
    assert find_balanced_boundaries(["abcdefghi"], 3) == [0, 3, 6, 9]
    assert find_balanced_boundaries(["a-------", "b-------"], 3) == [0, 1, 2, 8]
    assert find_balanced_boundaries(["-------a", "-------b"], 3) == [0, 6, 7, 8]
    shifted_lines = [
        "?the same start aaaaaa",
        "the same ?start bbbbbb",
        "the same start? cccccc",
    ]
    assert find_balanced_boundaries(shifted_lines, 2)[1] > 16


@pytest.mark.parametrize("max_edits", [1, 3])
def test_near_duplicate_lines_share_a_bucket_after_rebucketing(spark, max_edits):
    rng, rows = random.Random(max_edits), []
    for pair_id in range(1500):
        line = generate_text(rng, 8)[: rng.randint(14, 20)]
        for rank, text in enumerate(
            sorted([line, apply_random_edits(rng, line, max_edits)], key=len)
        ):
            rows.append((pair_id % 100, 2 * pair_id + rank, 1, rank == 0, False, text))
    schema = "bucket long, id long, weight int, indexed boolean, settled boolean, text string"
    entries_df = rebucket_entries(make_df(spark, schema, rows), max_edits)
    expected_probes_df = entries_df.where("indexed").withColumn("id", F.col("id") + 1)
    assert (
        expected_probes_df.join(entries_df, ["bucket", "id"])
        .select("id")
        .distinct()
        .count()
        == 1500
    )


def test_templated_line_comparisons_scale_linearly(spark, compared):
    template = "This page was last changed by a member of the staff, in revision {} of the site."
    rng, comparisons_per_line = random.Random(1), []
    for n in (3000, 12_000):
        lines = [
            template.format("".join(rng.choices(ascii_lowercase, k=12)))
            for _ in range(n)
        ]
        lines += [apply_random_edits(rng, line, 2) for line in lines[: n // 20]]
        compared.value = 0
        classes_df = line_classes(documents(spark, enumerate(lines)), block_weight=32)
        assert_same_rows(
            classes_df.selectExpr("doc_id", "first.doc_id as first_doc"),
            [
                (doc_id + offset, doc_id)
                for doc_id in range(n // 20)
                for offset in (0, n)
            ],
        )
        comparisons_per_line.append(compared.value / len(lines))
    assert comparisons_per_line[1] < 1.5 * comparisons_per_line[0]


def test_long_templated_lines_need_few_edit_distance_checks(spark, monkeypatch):
    alignment_count = spark.sparkContext.accumulator(0)
    within_edits = Lines.within_edits
    monkeypatch.setattr(
        Lines,
        "within_edits",
        lambda *args: alignment_count.add(len(args[1])) or within_edits(*args),
    )
    rng, n = random.Random(4), 3000
    parts = [generate_text(rng, 20)[:60] for _ in range(5)]
    lines = [
        "".join(part + "".join(rng.choices(ascii_lowercase, k=20)) for part in parts)
        for _ in range(n)
    ]
    lines += [apply_random_edits(rng, line, 19) for line in lines[:100]]
    assert_same_rows(
        line_classes(documents(spark, enumerate(lines))).selectExpr(
            "doc_id", "first.doc_id as to"
        ),
        [(doc_id + offset, doc_id) for doc_id in range(100) for offset in (0, n)],
    )
    # All pairs would take 1,550 checks per line. A line's first few per tile skip the sketch filter.
    assert 100 <= alignment_count.value < 50 * len(lines)


def test_rare_shingles_connect_all_near_duplicates(spark):
    rng = random.Random(2)
    suffixes = [rng.sample(range(100, 160), rng.randint(0, 9)) for _ in range(400)]
    texts = [
        " ".join(map(str, [*range(rng.randint(0, 4), 24), *suffix]))
        for suffix in suffixes
    ]
    shingle_sets = [shingles(text, 1) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    expected_edges = [
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)
    ]
    texts_df = make_df(spark, "id long, text string", enumerate(texts))
    labels = label_components(
        range(400),
        to_sorted_tuples(
            find_near_duplicate_edges(texts_df, SimilarityConfig(1, 80), 32)
        ),
    )
    assert expected_edges and all(labels[a] == labels[b] for a, b in expected_edges)
    assert (
        len(set(labels.values()))
        > 0.8 * len(set(label_components(labels, expected_edges).values()))
        > 40
    )


@pytest.mark.parametrize("n_own_words", [15, 45])
def test_templated_text_comparisons_scale_linearly(spark, compared, n_own_words):
    n = 3000
    n_near_duplicates = 100
    template = generate_text(random.Random(3), 100)
    texts = [
        " ".join([template, *(f"w{i}-{k}" for k in range(n_own_words))])
        for i in range(n)
    ]
    texts += [f"{text} and more" for text in texts[:n_near_duplicates]]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 85), 16
    )
    expected = [(doc_id, doc_id % n) for doc_id in range(len(texts))]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
    assert compared.value < 400 * len(texts)
