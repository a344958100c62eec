"""Conversation prefix trie tests. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

from skyloom.llm.prefix_trie import TURNS_PER_PAGE, build_prefix_trie
from skyloom.llm.reports import build_trie_report
from skyloom.llm.zfast import two_fattest
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [
    ("user", "ab"),
    ("usera", "b"),
    ("assistant", "ab"),
    ("user", "é𝄞"),
    ("", ""),
]


def reference_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected trie report rows by enumerating every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def build_row(node: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(key) for key in ids if len(conversations[key]) == len(node)
        )
        counts = len(ids), n_children[node], n_leaves[node], saved_bytes[node]
        parent = ids_by_prefix[node[:-1]][0] if node else None
        return (
            ids[0],
            len(node),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [build_row(node, ids) for node, ids in ids_by_prefix.items()]


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    """Build randomly ordered turn rows, numbered sparsely so conversations span multiple blocks."""
    rows = [
        (conv_id, 20_000 * (i - 5), *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows)))


def generate_branching_conversations(seed: int, n: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    conversations = [rng.choices(SAMPLE_TURNS, k=3 * TURNS_PER_PAGE)]
    while len(conversations) < n:
        prefix = rng.choice(conversations)[: rng.randint(1, 4 * TURNS_PER_PAGE)]
        conversations.append(
            prefix
            + rng.choices(SAMPLE_TURNS, k=rng.choice([0, 0, 1, 3, TURNS_PER_PAGE]))
        )
    return dict(zip(rng.sample(range(-(10**6), 10**6), n), conversations))


def test_two_fattest_returns_number_with_most_trailing_zeros(spark):
    intervals = [(low, high) for high in range(70) for low in range(high)]
    actual_df = make_df(spark, "a long, b long", intervals).selectExpr(
        "*", two_fattest("a", "b")
    )
    expected = [
        (a, b, max(range(a + 1, b + 1), key=lambda n: n & -n)) for a, b in intervals
    ]
    assert_same_rows(actual_df, expected)


def test_incremental_build_contains_all_prefixes_and_stays_compact(spark):
    conversations = generate_branching_conversations(1, 300)
    first_batch, second_batch = (
        dict(list(conversations.items())[offset::2]) for offset in (0, 1)
    )
    initial_trie = build_prefix_trie(make_turns_df(spark, first_batch))
    trie = build_prefix_trie(make_turns_df(spark, second_batch), earlier=initial_trie)
    expected = reference_nodes(conversations)
    empty_digest = hashlib.sha256().hexdigest()
    assert_same_rows(build_trie_report(trie), expected)
    expected_depths = [
        (depth,)
        for _, depth, _, _, n_children, _, _, terminal_digest in expected
        if depth
        and (
            n_children > 1
            or terminal_digest != empty_digest
            or depth % TURNS_PER_PAGE == 0
        )
    ]
    assert_same_rows(
        trie.compacted.selectExpr("element_at(path, -1).depth"), expected_depths
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    hello = ("user", "hello")
    rows = [
        *[(1, 0, *hello), (1, None, None, None), (2, 5, "", ""), (2, 6, *hello)],
        *[(3, 0, *hello)] * 2,
        *[
            (4, 0, "user", long_text),
            (5, 0, "user", long_text),
            (6, 0, "user", f"{long_text}."),
        ],
        *[(conv_id, 0, *hello) for conv_id in range(10, 3000)],
        (None, 0, "user", "nobody's"),
    ]
    turns_df = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "path", "depth", "high", "n", "_block"
    )
    conversations = {1: [("", ""), hello], 2: [("", ""), hello], 3: [hello] * 2, 7: []}
    conversations |= {row[0]: [row[2:]] for row in rows[6:-1]}
    trie = build_prefix_trie(
        turns_df, make_df(spark, "conv_id long", [(7,), (7,), (1,), (None,)])
    )
    assert_same_rows(build_trie_report(trie), reference_nodes(conversations))


def test_duplicate_turn_numbers_are_ordered_deterministically(spark):
    rows = [(1, 0, *turn) for turn in SAMPLE_TURNS] + [
        (2, 9, *turn) for turn in reversed(SAMPLE_TURNS)
    ]
    (_, first_end), (_, second_end) = to_sorted_tuples(
        build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows)).ends()
    )
    assert first_end == second_end and first_end["depth"] == len(SAMPLE_TURNS)


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_trie_report(build_prefix_trie(make_df(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
