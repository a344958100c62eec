import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyloom.llm import buckets, near_dedup
from skyloom.llm.minhash import SimilarityConfig
from skyloom.llm.near_dedup import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    label_components,
    generate_text,
    shingles,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_a_probe(errors):
    config = SimilarityConfig(chunk_errors=errors)
    rng = random.Random(errors)
    for _ in range(500):
        mismatches = set(rng.sample(range(config.n_hashes), config.max_distance))
        assert any(mismatches.isdisjoint(positions) for positions in config.probes)
    evenly_spread_mismatches = set(range(config.max_distance))
    assert any(
        evenly_spread_mismatches.isdisjoint(positions) for positions in config.probes
    )


def test_signature_distances_are_binomial():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"w{n}-{i}" for i in range(k, k + 90))
        for n in range(2000)
        for k in (0, 10)
    ]
    signatures = config.describe(pa.array(texts))[2].to_pylist()
    hashes = np.array([np.frombuffer(signature, np.uint16) for signature in signatures])
    distances = (hashes[::2] != hashes[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(96 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(96 * 0.2 * 0.8, rel=0.1)
    assert distances.max() <= config.max_distance


def test_hamming_join_is_exact(spark):
    config = SimilarityConfig(bits=4)
    rng = np.random.default_rng(2)
    hashes = np.repeat(rng.integers(0, 16, (40, 96), np.uint16), 3, axis=0)
    for row in hashes[1::3]:
        row[rng.permutation(96)[: config.max_distance]] ^= 1
    for row in hashes[2::3]:
        row[rng.permutation(96)[: config.max_distance + 1]] ^= 2
    signatures_df = make_df(
        spark, "id long, signature binary", enumerate(map(bytes, hashes))
    )
    expected_links = np.argwhere(
        (hashes[:, None] != hashes).sum(axis=2) <= config.max_distance
    )
    labels = label_components(
        range(120), to_sorted_tuples(find_hamming_links(signatures_df, config))
    )
    assert (
        labels == label_components(range(120), expected_links.tolist())
        and len(set(labels.values())) == 80
    )


def test_multi_pass_join_covers_all_probe_keys(spark, monkeypatch):
    config = SimilarityConfig()
    pass_sizes = []
    original_members = buckets._members
    n_probes = len(config.probes)
    hashes = (
        np.random.default_rng(4)
        .integers(0, 1 << 16, (n_probes, 96), np.uint16)
        .repeat(2, 0)
    )
    hashes[1::2, : config.max_distance] ^= 1
    signatures_df = make_df(
        spark, "id long, signature binary", enumerate(map(bytes, hashes))
    )

    def spy_members(entries_df, block_weight):
        pass_sizes.append(entries_df.count())
        return original_members(entries_df, block_weight)

    monkeypatch.setattr(near_dedup, "_KEYS_PER_TURN", len(hashes) * n_probes // 2)
    monkeypatch.setattr(buckets, "_members", spy_members)
    links = set(to_sorted_tuples(find_hamming_links(signatures_df, config)))
    assert links == {(i, i + 1) for i in range(0, len(hashes), 2)}
    assert sum(pass_sizes) == len(hashes) * n_probes and max(pass_sizes) <= 0.6 * sum(
        pass_sizes
    )
    signatures = pa.array(map(bytes, hashes[:1]))
    key_batches = (
        config.keys(signatures, slice(pass_index, None, 3))[0]
        for pass_index in range(3)
    )
    keys = sorted(key for batch in key_batches for key in batch[0].as_py())
    assert keys == sorted(config.keys(signatures)[0][0].as_py())


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    bases = [words(rng, size) for size in (40, 150, 150, 400)]
    texts = []
    for _ in range(200):
        variant = list(rng.choice(bases))
        for _ in range(rng.randint(0, len(variant) // 20)):
            variant[rng.randrange(len(variant))] = generate_text(rng, 1)
        texts.append(rng.choice([" ", "\n", " \t"]).join(variant))
    chain = [f"c{i}" for i in range(60)]
    texts += [" ".join(chain[start : start + 22]) for start in range(30)]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    for name, size in (("at", 22), ("below", 21)):
        texts += [" ".join(f"{name}{i}" for i in range(n)) for n in (size, size - 3)]
    long_text = generate_text(rng, 400_000)
    texts += [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE  Two",
        "two one",
        "É",
        "é",
        "a a a a",
        "a a",
    ]
    texts += [long_text, f"{long_text} more"]

    shingle_sets = [shingles(text, 3) for text in texts]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (n_shared := len(a & b)) >= 85 * (len(a) + len(b) - n_shared)
    ]
    labels = label_components(range(len(texts)), links)
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "one two")])
    docs_df = add_conflicting_columns(docs_df, "kept", "weight", "id", "signature")
    assert_same_rows(
        find_near_duplicate_groups(docs_df, SimilarityConfig(3, 85), block_weight=12),
        [
            (i, len(shingle_sets[i]), label, i == label)
            for i, label in [*labels.items(), (0, 0)]
        ]
        + [(None, 1, None, True)],
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(4), 100)
    docs_df = documents(
        spark, [(5, text), (-2, f"{text} end"), (9, "other"), (11, None)]
    )
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(docs_df, "kept", "given")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "given"]
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        [(-2,), (9,), (11,)]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
