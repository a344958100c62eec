import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from skyloom.llm import buckets, line_candidates, line_dedup
from skyloom.llm.edit_distance import (
    EditLimit,
    Lines,
    edit_matcher,
    compute_segment_keys,
)
from skyloom.llm.line_dedup import line_classes, remove_duplicate_lines
from skyloom.llm.line_segments import has_spare_segment, extract_segment_heads
from skyloom.llm.steps import hash_joining
from skyloom.llm.words import code_points
from tests.llm.support import (
    documents,
    apply_random_edits,
    label_components,
    physical_plan,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def levenshtein(a: str, b: str) -> int:
    b_codes = code_points(b)
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, a_code in enumerate(code_points(a), 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_codes != a_code)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def within_edits(a: str, b: str, max_edits: int) -> bool:
    return Lines([a, b]).within_edits(*np.array([[0], [1], [max_edits]]))[0]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 7])
def test_banded_edit_distance_matches_full_levenshtein(max_edits):
    rng = random.Random(max_edits)
    for _ in range(1500):
        a = "".join(rng.choices("ab", k=rng.randint(0, 24)))
        b = apply_random_edits(rng, a, rng.randint(0, 2 * max_edits + 2), "ab")
        expected = levenshtein(a, b) <= max_edits
        assert within_edits(a, b, max_edits) == expected, (a, b)


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_probe_keys_match_near_duplicates_of_equal_or_shorter_length(max_edits):
    rng = random.Random(max_edits)
    for _ in range(3000):
        line = generate_text(rng, 40)[: rng.randint(16, 140)]
        pair = sorted([line, apply_random_edits(rng, line, max_edits)], key=len)
        segments, probes = compute_segment_keys(pair, max_edits, 12).to_pylist()
        assert set(segments[: max_edits + 1]) & set(probes), pair


def test_line_classes_match_brute_force(spark):
    rng = random.Random(5)
    bases = [generate_text(rng, 12)[:size] for size in (19, 21, 31, 32, 47)]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 5))
        for _ in range(180)
    ]
    lines_by_pos = {divmod(i, 3): line for i, line in enumerate(lines)}
    docs_df = documents(
        spark, [(n, "\n".join(lines[3 * n : 3 * n + 3])) for n in range(60)]
    )

    def is_match(a: str, b: str) -> bool:
        is_near = (
            min(len(a), len(b)) >= 20
            and abs(len(a) - len(b)) <= 2
            and levenshtein(a, b) <= 2
        )
        return a == b or is_near

    links = [
        (p, q)
        for p, q in combinations(lines_by_pos, 2)
        if is_match(lines_by_pos[p], lines_by_pos[q])
    ]
    labels = label_components(lines_by_pos, links)
    class_sizes = Counter(labels.values())
    assert_same_rows(
        line_classes(docs_df, block_weight=8).selectExpr(
            "doc_id",
            "line_no",
            "first.doc_id as first_doc",
            "first.line_no as first_line",
        ),
        [(*pos, *label) for pos, label in labels.items() if class_sizes[label] > 1],
    )


def test_removes_long_line_differing_by_one_word(spark):
    rng = random.Random(7)
    prefix = generate_text(rng, 30)
    suffix = generate_text(rng, 40)
    docs_df = documents(
        spark, [(1, f"{prefix} anan {suffix}"), (2, f"{prefix} it {suffix}\nown")]
    )
    assert_same_rows(
        remove_duplicate_lines(docs_df).select("doc_id", "text", "n_near_lines"),
        [(1, f"{prefix} anan {suffix}", 0), (2, "own", 1)],
    )


def test_wide_bands_match_full_levenshtein():
    rng = random.Random(8)
    for _ in range(60):
        a = generate_text(rng, 100)
        b = apply_random_edits(rng, a, rng.randint(10, 300))
        distance = levenshtein(a, b)
        assert within_edits(a, b, distance) and not within_edits(a, b, distance - 1)


@pytest.mark.parametrize("most_edits", [6, 14, 30, 150])
def test_batched_edit_distance_matches_full_levenshtein(most_edits):
    rng, pairs = random.Random(most_edits), []
    for alphabet in ["ab", "abcdefgé𝄞"] * 150:
        line = "".join(rng.choices(alphabet, k=rng.randint(1, 4 * most_edits)))
        pairs.append(
            (
                line,
                apply_random_edits(rng, line, rng.randint(0, most_edits), alphabet)
                or "a",
            )
        )
    base = generate_text(rng, 200)
    pairs += [(base[n:] + "?" * n, base) for n in range(most_edits // 2)]
    lines = Lines(sum(pairs, ()))
    distances = np.array([levenshtein(*pair) for pair in pairs])
    a = 2 * np.arange(len(pairs))
    assert lines.within_edits(a, a + 1, distances).all()
    assert not lines.within_edits(a + 1, a, distances - 1).any()


def test_narrow_bands_have_no_false_negatives_or_positives():
    line = generate_text(random.Random(11), 6000)
    distances = {line[900:] + "?" * 900: 1800, line.replace("k", "?"): line.count("k")}
    for edited, distance in distances.items():
        assert within_edits(line, edited, distance) and not within_edits(
            line, edited, distance - 1
        )


def test_prefilter_prunes_repetitive_lines_without_losing_matches(monkeypatch):
    batch_sizes = []
    original_within_edits = Lines.within_edits
    monkeypatch.setattr(
        Lines,
        "within_edits",
        lambda *args: batch_sizes.append(len(args[1])) or original_within_edits(*args),
    )
    # Synthetic low-quality lines that each repeat a few words.
    rng = random.Random(12)
    lines = [
        "".join(f"{word} " * 60 for word in words(rng, 2))[:400] for _ in range(30)
    ]
    lines += [apply_random_edits(rng, line, rng.randint(15, 35)) for line in lines]
    a, b = np.triu_indices(len(lines), 1)
    actual = edit_matcher(pa.record_batch({"text": lines}), EditLimit(2, 5))(a, b)
    expected = [
        20 * levenshtein(*pair) <= max(map(len, pair))
        for pair in combinations(lines, 2)
    ]
    assert actual.tolist() == expected
    assert 10 < sum(expected) <= sum(batch_sizes) < len(expected) / 10


@pytest.mark.parametrize("percent", [1, 5, 20])
def test_evenly_spaced_edits_preserve_enough_segment_heads(percent):
    rng = random.Random(percent)
    limit = EditLimit(2, percent)
    for _ in range(600):
        edited = line = generate_text(rng, 500)[
            : rng.randint(300, rng.choice([600, 3000])) // percent
        ]
        n_edits = int(limit.for_longer(len(line)))
        # Corrupt the line with the maximum number of edits allowed.
        replacements = rng.choice([[""], ["?"], ["", "?"]])
        for i in range(n_edits, 0, -1):
            pos = i * (len(line) // (n_edits + 1)) - rng.randint(1, 3)
            edited = edited[:pos] + rng.choice(replacements) + edited[pos + 1 :]
        heads = extract_segment_heads(pa.array([edited, line]), limit)
        digests = [heads.digest[heads.row == row] for row in (0, 1)]
        matched = heads.indexed & np.concatenate(
            [np.isin(*digests), np.isin(*digests[::-1])]
        )
        has_spare = has_spare_segment(np.array([len(edited), len(line)]), limit)
        assert (np.bincount(heads.row, matched) > has_spare).any()


@pytest.mark.parametrize("limit", [EditLimit(2, 5), EditLimit(0, 20), EditLimit(30, 2)])
def test_worst_case_edits_preserve_guaranteed_segment_heads(limit):
    rng = random.Random(limit.percent)
    min_size = -(-(limit.edits + 1) * (100 - limit.percent) // limit.percent)
    sizes = [*range(min_size, min_size + 250), *range(min_size + 250, 4000, 37)]
    # Synthetic lines, including highly repetitive ones, that are corrupted below.
    lines = [
        text[:size]
        for size in sizes
        for text in (generate_text(rng, size), "ab" * size, "é" * size)
    ]
    heads = extract_segment_heads(pa.array(lines), limit)
    assert (heads.n_whole > has_spare_segment(np.repeat(sizes, 3), limit)).all()
    for row, line in enumerate(lines):
        edited = list(line)
        indexed_mask = heads.indexed & (heads.row == row)
        for pos in rng.sample(
            heads.place[indexed_mask].tolist(), int(limit.for_longer(len(line)))
        ):
            edited[pos] = "?"
        edited_heads = extract_segment_heads(pa.array(["".join(edited)]), limit)
        n_matches = np.isin(heads.digest[indexed_mask], edited_heads.digest).sum()
        n_reverse_matches = np.isin(
            edited_heads.digest[edited_heads.indexed], heads.digest[heads.row == row]
        ).sum()
        assert (
            n_matches >= heads.n_whole[row]
            or n_reverse_matches >= edited_heads.n_whole[0]
        )


def test_segment_head_count_is_bounded_for_long_lines():
    rng = random.Random(14)
    lines = ["".join(rng.choices(ascii_lowercase, k=size)) for size in range(600, 1500)]
    assert (
        len(extract_segment_heads(pa.array(lines), EditLimit(2, 5)).row)
        < sum(map(len, lines)) / 7.5
    )


@pytest.mark.parametrize("size, n_shared", [(150, 20), (400, 36)])
def test_lines_sharing_only_a_phrase_are_not_candidates(spark, size, n_shared):
    rng, rows = random.Random(size), []
    for base_id in range(0, 400, 2):
        phrase = rng.choices(ascii_lowercase, k=n_shared)
        # Pad the two lines from disjoint alphabets so that they share only the phrase.
        for side, alphabet in enumerate(["0123456789", "ABCDEFGHIJ"]):
            padding = rng.choices(alphabet, k=size - n_shared)
            rows.append(
                (base_id + side, "".join(padding[:50] + phrase + padding[50:]), size)
            )
    texts_df = make_df(spark, "id long, text string, size int", rows).coalesce(1)
    assert line_candidates.find_candidate_groups(texts_df, EditLimit(2, 5)).count() == 0


def test_length_filter_skips_most_rows_at_scan(spark):
    text_expr = r"concat(repeat('a', 20 + int(id % 100)), '\n', id)"
    docs_df = spark.range(0, 10_000, 1, 1).selectExpr(
        "id as doc_id", f"{text_expr} as text"
    )
    filtered_df = (
        line_dedup._lines(docs_df).where("size >= 60 and size < 70").select("text")
    )
    assert len(filtered_df.collect()) == 1000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3000


def test_shuffled_hash_join_is_scoped_to_decorated_step(spark):
    config_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    session = spark.newSession()
    session.conf.set(config_key, "0b")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_final_plan(df):
        joined_df = df.join(session.range(10), "id")
        assert len(joined_df.collect()) == 10
        return physical_plan(joined_df)

    assert "ShuffledHashJoin" in hash_joining(get_final_plan)(session.range(100))
    assert "ShuffledHashJoin" not in get_final_plan(session.range(100))


def test_multiple_passes_and_hot_keys_preserve_candidates(spark, monkeypatch):
    for name, value in {
        "_N_TURNS": 3,
        "_MAX_USES": 40,
        "_HEADS_PER_REVIEW": 500,
    }.items():
        monkeypatch.setattr(line_candidates, name, value)
    rng, lines = random.Random(10), []
    for size in range(60, 500):
        line = generate_text(rng, 120)[:size]
        lines += [(size, line[size // 20 :]), (size, line)]
        n_variants = {100: 30, 300: 60, 400: 300}.get(size, 0)
        lines += [
            (size, apply_random_edits(rng, line, size // 20 - 1))
            for _ in range(n_variants)
        ]
    rng.shuffle(lines)
    rows = [(100 * i, text, len(text)) for i, (_, text) in enumerate(lines)]
    texts_df = make_df(spark, "id long, text string, size int", rows).coalesce(1)
    links = to_sorted_tuples(
        line_candidates.find_candidate_groups(texts_df, EditLimit(2, 5))
    )
    labels = label_components([row[0] for row in rows], links).values()
    assert len({(size, label) for (size, _), label in zip(lines, labels)}) == 440
    assert len(set(labels)) > 400


def test_long_line_classes_match_brute_force(spark):
    rng = random.Random(9)
    bases = [generate_text(rng, 80)[:size] for size in (57, 60, 63, 79, 127, 160, 318)]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, len(base) // 9))
        for base in bases * 12
    ]
    hot_key_line = generate_text(rng, 30)[:104]
    lines += [
        hot_key_line[:80]
        + apply_random_edits(rng, hot_key_line[80:], rng.randint(2, 12))
        for _ in range(80)
    ]

    def is_match(a: str, b: str) -> bool:
        max_edits = max(2, max(len(a), len(b)) // 20)
        return abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits

    links = [
        (i, j) for (i, a), (j, b) in combinations(enumerate(lines), 2) if is_match(a, b)
    ]
    labels = label_components(range(len(lines)), links)
    class_sizes = Counter(labels.values())
    classes_df = line_classes(documents(spark, enumerate(lines)), block_weight=8)
    assert_same_rows(
        classes_df.selectExpr("doc_id", "first.doc_id as first_doc"),
        [(doc_id, label) for doc_id, label in labels.items() if class_sizes[label] > 1],
    )


def test_splitting_join_by_length_range_preserves_cross_range_links(spark, monkeypatch):
    rng, lines = random.Random(13), []
    for size in range(40, 200):
        line = generate_text(rng, 60)[:size]
        lines += [line, line[size // 20 :]]
    total_chars = sum(map(len, lines))
    range_sizes = []
    original_links_among = line_dedup._links_among

    def spy_links_among(texts_df, *args):
        range_sizes.append(texts_df.selectExpr("sum(size)").first()[0])
        return original_links_among(texts_df, *args)

    monkeypatch.setattr(line_dedup, "_CHARS_PER_RANGE", total_chars // 2)
    monkeypatch.setattr(line_dedup, "_links_among", spy_links_among)
    classes_df = line_classes(documents(spark, enumerate(lines)))
    assert_same_rows(
        classes_df.selectExpr("doc_id", "first.doc_id as first_doc"),
        [(doc_id, doc_id - doc_id % 2) for doc_id in range(len(lines))],
    )
    assert len(range_sizes) == 2 and max(range_sizes) < 0.65 * total_chars


@pytest.mark.parametrize("most_words", [1 << 18, 0])
def test_line_classes_scans_documents_once_without_shuffling_them(
    spark, monkeypatch, tmp_path, most_words
):
    line = generate_text(random.Random(8), 30)
    plans = []
    original_stored = line_dedup.stored
    rows = [(1, f"{line}\nok"), (2, f"ok\n{line}"), (3, f"{line}!\n{line}!")]
    documents(spark, rows).selectExpr("*", "1 as shelf").write.parquet(
        docs_path := str(tmp_path / "docs"), partitionBy="shelf"
    )

    def spy_stored(df, **kwargs):
        plans.append(physical_plan(df))
        return original_stored(df, **kwargs)

    monkeypatch.setattr(buckets, "_MAX_BROADCAST_WORDS", most_words)
    monkeypatch.setattr(line_dedup, "stored", spy_stored)
    classes_df = line_classes(spark.read.parquet(docs_path))
    assert_same_rows(
        classes_df.selectExpr(
            "doc_id", "line_no", "first.line_no as first_line", "is_copy"
        ),
        [(1, 0, 0, False), (1, 1, 1, False), (2, 0, 1, True), (2, 1, 0, True)]
        + [(3, 0, 0, False), (3, 1, 0, True)],
    )
    (scan_plan,) = (plan for plan in plans if "shelf" in plan)
    assert "Exchange" not in scan_plan


@pytest.mark.parametrize("most_words", [1 << 18, 0])
def test_loads_requested_lines_without_shuffling_other_rows(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(buckets, "_MAX_BROADCAST_WORDS", most_words)
    requested_ids = [0, 63, 64, 127, 2**33, 2**33 + 63]
    rows = [(start + n, str(n)) for start in (0, 2**33) for n in range(200)]
    load = buckets.make_dense_loader(make_df(spark, "id long, text string", rows))
    loaded_df = load(
        make_df(spark, "id long", [(line_id,) for line_id in requested_ids])
    )
    assert not most_words or "Exchange hashpartitioning" not in physical_plan(loaded_df)
    assert_same_rows(loaded_df, [row for row in rows if row[0] in requested_ids])


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    menu = "Home | Products | About us | Contact"
    long_line = generate_text(random.Random(6), 300_000)
    near_duplicate = f"{long_line[:5]}?{long_line[6:-9]}{long_line[-8:]}"
    rows = [
        (7, f"{menu}\n\nown line\nok\n \nok"),
        (8, f"no\n\n{menu}!\n{menu}"),
        (9, menu),
        (3, "twice"),
        (3, "twice"),
        (4, None),
        (5, ""),
        (None, menu),
        (10, long_line),
        (11, f"{near_duplicate}\nend"),
        (12, "\n".join(["again"] * 50_000)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_lines", "removed", "given", "lines", "_spread"
    )
    deduplicated_df = remove_duplicate_lines(docs_df)
    assert_same_rows(
        deduplicated_df.select(
            "doc_id", "text", "n_lines", "n_copied_lines", "n_near_lines", "removed"
        ),
        [
            (7, f"{menu}\n\nown line\nok\n ", 6, 1, 0, "mine"),
            (8, "no\n", 4, 1, 1, "mine"),
            (9, "", 1, 1, 0, "mine"),
            *[(3, "twice", 1, 0, 0, "mine")] * 2,
            (4, None, 0, 0, 0, "mine"),
            (5, "", 1, 0, 0, "mine"),
            (None, menu, 1, 0, 0, "mine"),
            (10, long_line, 1, 0, 0, "mine"),
            (11, "end", 2, 0, 1, "mine"),
            (12, "again", 50_000, 49_999, 0, "mine"),
        ],
    )


def test_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).count() == 0
