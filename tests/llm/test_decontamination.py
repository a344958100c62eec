"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from skyloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_question_answer,
)
from skyloom.llm.wand import build_index, iter_candidate_blocks, search
from tests.llm.support import (
    documents,
    physical_plan,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("min_score", [0.05, 0.3, 0.6, 0.999])
def test_wand_matches_exhaustive_scoring(min_score):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 200 for _ in range(100)]
    queries = [np.unique(rng.zipf(1.3, rng.integers(1, 200)) % 200) for _ in range(150)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    sizes = np.array([len(entry) for entry in entries])

    def bm25_weights(entry) -> dict:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / sizes.mean())
        idf = {
            t: math.log(1 + (100 - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in entry
        }
        return {
            t: idf[t] * n * 2.2 / (n + length_norm) for t, n in Counter(entry).items()
        }

    expected = [
        (q, e, score)
        for e, weights in enumerate(map(bm25_weights, entries))
        for q, query in enumerate(queries)
        if (score := sum(weights.get(t, 0) for t in query) / sum(weights.values()))
        >= min_score
    ]
    index = build_index(np.concatenate(entries), sizes, 200, min_score)
    query_ids = np.repeat(np.arange(150), [len(query) for query in queries])
    hits = search(index, query_ids, np.concatenate(queries))
    hits = {(q, e): score for q, e, score in zip(*hits)}
    assert expected and all(
        hits.pop((q, e)) == pytest.approx(s, abs=1e-4) for q, e, s in expected
    )
    assert all(score < min_score + 1e-4 for score in hits.values())


def test_common_terms_add_no_candidate_blocks():
    rng = np.random.default_rng(7)
    zipf_weights = 1 / np.arange(3, 50_000)
    texts = rng.choice(
        len(zipf_weights), (21_000, 42), p=zipf_weights / zipf_weights.sum()
    )
    texts[-50:, :21] = texts[:50, :21]
    trigrams = texts[:, 2:] << 32 | texts[:, 1:-1] << 16 | texts[:, :-2]
    # Give every text the same boilerplate prefix.
    trigrams[:, :2] = [0, 1]
    terms = np.unique(trigrams, return_inverse=True)[1]
    query_term_keys = np.unique(np.arange(1000)[:, None] << 32 | terms[-1000:])

    def blocks_per_passage(n_items: int) -> float:
        entries = terms[:n_items, :36].ravel()
        index = build_index(
            entries, np.full(6 * n_items, 6), terms.max() + 1, 0.5, run_terms=3
        )
        candidates = iter_candidate_blocks(
            index, query_term_keys >> 32, query_term_keys & 0xFFFFFFFF
        )
        return sum(len(blocks) for *_, blocks in candidates) / 1000

    assert 0.5 < blocks_per_passage(20_000) < 2 * blocks_per_passage(200) < 5


@pytest.mark.parametrize("max_index_bytes", [10**6, 4000], ids=["one index", "several"])
def test_finds_leaks_at_any_offset(spark, max_index_bytes):
    rng = random.Random(2)
    items = [
        (n, generate_text(rng, rng.randint(12, 70)), generate_text(rng, 3))
        for n in range(30)
    ]
    texts = [
        f"{generate_text(rng, n)} {' '.join(items[n % 30][1:])} {generate_text(rng, n)}"
        for n in range(70)
    ]
    expected = [(n, n % 30, 1.0, 1.0) for n in range(70)]

    question = words(rng, 40)
    items += [
        (30, " ".join(question), "forty two"),
        (31, "山川日月木火水金土人口目耳", None),
    ]
    texts += [
        ",\n".join(question).upper(),
        " ".join([*question[:19], "changed", *question[20:], "Answer: Forty-Two"]),
        "前面山川日月木火水金土人口目耳后面",
        " ".join(sorted(question)),
        " ".join([*question[:6], "forty two"]),
        generate_text(rng, 5000),
    ]
    expected += [(70, 30, 1.0, 0.0), (71, 30, 39 / 40, 1.0), (72, 31, 1.0, 0.0)]
    docs_df = documents(spark, enumerate(texts))
    items_df = make_df(spark, ITEMS_SCHEMA, items)
    leaks_df = find_leaks(docs_df, items_df, max_index_bytes=max_index_bytes)
    assert_same_rows(leaks_df.drop("score"), expected)


def test_sufficient_word_overlap_is_a_leak_regardless_of_item_length(spark):
    rng = random.Random(5)
    long_item = [f"w{n}" for n in range(160)]
    short_item = [f"s{n}" for n in range(6)]
    items = [
        (1, " ".join(long_item[:100]), " ".join(long_item[100:])),
        (2, " ".join(short_item[:5]), short_item[5]),
    ]
    scattered = [*long_item[:5], "and", *long_item[50:55], "and", *long_item[120:125]]
    leaked = [*(long_item[n : n + 13] for n in range(148)), scattered, short_item]
    clean = [long_item[40:52], scattered[:-1], short_item[:5], long_item[::-1]]
    texts = [
        " ".join([*words(rng, n), *part, "end"])
        for n, part in enumerate(leaked + clean)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(
        leaks_df.selectExpr("doc_id", "item_id", "score > 0 as scored"),
        [(n, 2 if part is short_item else 1, True) for n, part in enumerate(leaked)],
    )
    # The first 13 words fully cover two of the 39 index entries, and about half of another.
    assert leaks_df.where("doc_id = 0").first().score == pytest.approx(
        2.5 / 39, abs=1e-3
    )


def test_partial_leaks_match_brute_force(spark):
    rng = random.Random(8)
    items = [
        (words(rng, rng.randint(3, 40)), words(rng, rng.randint(0, 9)))
        for _ in range(25)
    ]

    def sample_excerpts(item: list[str]) -> list[str]:
        starts = [rng.randrange(len(item)) for _ in range(rng.randint(1, 4))]
        return [
            word for n in starts for word in [*item[n : n + rng.randint(4, 14)], "and"]
        ]

    def count_covered_words(part: list[str], text: str, size: int) -> int:
        size = min(size, len(part))
        starts = range(len(part) - size + 1)
        match_starts = [
            n for n in starts if f" {' '.join(part[n : n + size])} " in text
        ]
        return len({n + offset for n in match_starts for offset in range(size)})

    def has_leaked(question: list[str], answer: list[str], text: str) -> bool:
        counts = [
            (count_covered_words(part, text, 5), len(part))
            for part in (question, answer)
        ]
        item_words = question + answer
        has_min_overlap = (
            count_covered_words(item_words, text, 13) > 0
            or count_covered_words(item_words, text, 5) >= 15
        )
        return (
            sum(n for n, size in counts if 2 * n >= size) >= 10
            or len(item_words) >= 5
            and has_min_overlap
        )

    texts = [
        " ".join(
            ["", *words(rng, n % 70), *sample_excerpts(sum(rng.choice(items), [])), ""]
        )
        for n in range(400)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_leaked(*item, text)
    ]
    assert 100 < len(expected) < 300
    items_df = make_df(
        spark, ITEMS_SCHEMA, [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df)
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


def test_scores_are_independent_of_index_shard_count(spark):
    rng = random.Random(6)
    questions = [words(rng, rng.randint(24, 70), ["ka", "to", "mi"]) for _ in range(20)]
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(n, " ".join(text), "") for n, text in enumerate(questions)],
    )
    docs_df = documents(spark, enumerate(" ".join(text[3:18]) for text in questions))
    expected = [tuple(row) for row in find_leaks(docs_df, items_df).collect()]
    assert len(expected) == 20
    assert_same_rows(find_leaks(docs_df, items_df, max_index_bytes=4000), expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    leak = generate_text(rng, 20)
    edge_case_items = [
        (1, leak, ""),
        (1, leak, None),
        (None, None, leak),
        (3, None, None),
        (4, "ka", ""),
    ]
    items_df = add_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, edge_case_items), "doc_id"
    )
    rows = [(1, None), (2, ""), (3, leak), (3, leak), (None, leak), (5, "ka")]
    docs_df = documents(spark, [*rows, (4, f"{generate_text(rng, 300_000)} {leak}")])
    docs_df = add_conflicting_columns(docs_df, "leaks", "item_id")
    assert_same_rows(
        flag_contaminated(docs_df, items_df).select(
            "doc_id", "contaminated", "leaks.item_id"
        ),
        [(key, True, [None, 1]) for key in (3, 3, 4, None)]
        + [(k, False, []) for k in (1, 2, 5)],
    )
    clean_df = drop_contaminated(docs_df, items_df).select("doc_id", "leaks")
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        (key, "mine") for key in (1, 2, 5)
    )
    assert find_leaks(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count() == 0
    assert flag_contaminated(documents(spark, []), items_df).count() == 0


@pytest.mark.parametrize("max_index_bytes", [10**6, 300], ids=["one index", "several"])
def test_drops_rows_by_text_without_a_shuffle(spark, max_index_bytes):
    rng = random.Random(4)
    clean, *leaked = (generate_text(rng, 20) for _ in range(4))
    string_id_items = [(f"item {n}", text, "") for n, text in enumerate(leaked)]
    items_df = make_df(spark, ITEMS_SCHEMA.replace("long", "string"), string_id_items)
    docs_df = documents(
        spark, [(key, text) for key in (1, None) for text in (clean, *leaked)]
    )

    conflicting_df = add_conflicting_columns(docs_df, "found", "given", "contaminated")
    clean_df = drop_contaminated(
        conflicting_df, items_df, max_index_bytes=max_index_bytes
    )
    assert (
        clean_df.columns == conflicting_df.columns
        and "Exchange hashpart" not in physical_plan(clean_df)
    )
    assert_same_rows(
        clean_df, [(key, clean, "mine", "mine", "mine") for key in (1, None)]
    )
    text_only_df = drop_contaminated(
        docs_df.select("text"), items_df, max_index_bytes=max_index_bytes
    )
    assert_same_rows(text_only_df, [(clean,), (clean,)])


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree. "), (2, "Only one."), (3, None)]
    assert_same_rows(
        split_question_answer(make_df(spark, "item_id long, text string", rows)),
        [(1, "One. Two?\n", "Three. "), (2, "", "Only one."), (3, None, None)],
    )
