"""Periodic run detection tests. All repetitive texts are synthetic."""

import hashlib
import math
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from skyloom.llm.periodic_runs import find_periodic_runs
from skyloom.llm.reports import build_periodic_run_report
from skyloom.llm.squares import iter_last_occurrences, find_maximal_runs
from tests.llm.support import documents, physical_plan, add_conflicting_columns
from tests.support import assert_same_rows


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Find (start, length, period) runs by brute force, keeping the smallest period per span."""
    codes = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.diff(
            codes[period:] == codes[:-period], prepend=False, append=False
        )
        for start, stop in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            if stop + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    return (
        len(runs),
        *top_run,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return [rng.choice(["ka", "Ka", "é", "a\xa0b", str(rng.random())])]
    unit = [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: round(len(unit) * rng.choice([1, 1, 1, 2.5, 3.9, 4, 6.2]))]


def test_maximal_runs_match_brute_force_for_all_short_sequences():
    for alphabet, size in (("ab", 12), ("abc", 7)):
        for words in map(list, product(alphabet, repeat=size)):
            assert find_maximal_runs(words) == reference_runs(words, 2, 2), words


def test_last_occurrence_updates_are_bounded_by_n_log_n():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 10_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in (
        "a" * 10_000,
        fibonacci[-1],
        "".join("a" * n + "b" for n in range(150, 0, -1)),
    ):
        assert sum(1 for _ in iter_last_occurrences(words)) < len(words) * math.log2(
            len(words)
        )
    assert find_maximal_runs(fibonacci[12]) == reference_runs(list(fibonacci[12]), 2, 2)


@pytest.mark.parametrize("limits", [(4, 6), (2, 2), (3, 20)])
def test_periodic_runs_match_brute_force(spark, limits):
    texts = [generate_nested_repeats(random.Random(seed)) for seed in range(300)]
    runs_df = find_periodic_runs(
        documents(spark, enumerate(map(" ".join, texts))), *limits
    )
    assert "Exchange" not in physical_plan(runs_df)
    runs = {row.doc_id: list(map(tuple, row.runs)) for row in runs_df.collect()}
    assert runs == {
        doc_id: reference_runs(words, *limits) for doc_id, words in enumerate(texts)
    }


def test_report_selects_earliest_run_with_most_repeats(spark):
    texts = [generate_nested_repeats(random.Random(seed)) for seed in range(300, 500)]
    texts += [[], list("xabababababab" + "cccccc")]
    docs_df = documents(
        spark, [(n, " " + "\r\n".join(words) + "\v") for n, words in enumerate(texts)]
    )
    expected = [
        (doc_id, *reference_report(words)) for doc_id, words in enumerate(texts)
    ]
    assert expected[-1][1:6] == (2, 1, 12, 2, 6000)
    assert_same_rows(build_periodic_run_report(find_periodic_runs(docs_df)), expected)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = " ".join(f"w{n}" for n in range(50_000))
    cases = [
        (1, None, 0, None),
        (2, "", 0, ""),
        *[(3, "ha ha ha", 3, "ha ha ha")] * 2,
        (None, " Title\n\nno no\tno no no no\nEnd ", 8, " Title\n\nno\nEnd "),
        (4, " ".join([passage] * 4), 200_000, passage),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "runs", "n_words", "given"
    )
    runs_df = find_periodic_runs(docs_df.coalesce(1))
    assert runs_df.columns == [
        "doc_id",
        "text",
        "given",
        "n_words",
        "runs",
        "collapsed",
    ]
    assert_same_rows(runs_df.drop("given", "runs"), cases)
    assert build_periodic_run_report(find_periodic_runs(docs_df.limit(1))).first()[
        1:
    ] == reference_report([])
    assert find_periodic_runs(documents(spark, [])).count() == 0
