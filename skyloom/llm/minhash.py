"""Shingle sets, b-bit MinHash signatures and multi-index hashing keys."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from skyloom.llm.arrays import (
    to_list_array,
    update_hashes,
    sizes_to_offsets,
    sorted_distinct,
)
from skyloom.llm.buckets import PairMatcher, hamming_distance, compute_parity_sketches
from skyloom.llm.steps import iter_chunk_ranges
from skyloom.llm.words import split_words_lowercase


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent` percent. A signature has `n_hashes` symbols of `bits` bits.
    The symbol-level Hamming distance between two signatures is binomially distributed.
    `max_distance` is chosen so that the false-negative rate is below `miss_rate` for pairs exactly
    at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 96
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "need shingle_words ≥ 1, min_percent of 1 to 100 and bits of 1 to 16"
            )
        if not all(self.probes):
            raise ValueError(
                "the chunks are too short for so many errors; raise n_hashes"
            )

    @cached_property
    def max_distance(self) -> int:
        n = self.n_hashes
        p_mismatch = (1 - self.min_percent / 100) * (1 - 2**-self.bits)
        cdf = accumulate(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k) for k in range(n)
        )
        return sum(probability < 1 - self.miss_rate for probability in cdf)

    @cached_property
    def probes(self) -> list[tuple[int, ...]]:
        """Position sets such that signatures within `max_distance` match exactly on at least one.

        The signature is split into enough chunks that one has at most `chunk_errors` mismatches.
        Each combination of mismatch positions defines a probe (Norouzi, Punjani and Fleet, "Fast
        search in Hamming space with multi-index hashing", 2012).
        """
        n_chunks = ceil((self.max_distance + 1) / (self.chunk_errors + 1))
        chunks = (range(start, self.n_hashes, n_chunks) for start in range(n_chunks))
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk, max(len(chunk) - self.chunk_errors, 0))
        ]

    def suffices(self, intersection_size, total_size):
        """Check the Jaccard threshold, where `total_size` is the sum of the two set sizes."""
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than `shingle_words` is treated as a single shingle.
        """
        words = split_words_lowercase(texts)
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
            words.codes
        ]
        ngram_hashes = [word_hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                update_hashes(
                    ngram_hashes[-1][:-1] * np.uint64(3), word_hashes[offset:]
                )
            )
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            offset = max(min(self.shingle_words, stop - start) - 1, 0)
            sets.append(sorted_distinct(ngram_hashes[offset][start : stop - offset]))
        return sets

    def describe(self, texts: pa.Array) -> list[pa.Array]:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[non_empty]
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(sets), self.n_hashes), np.uint32)
        for position in range(self.n_hashes):
            np.multiply(
                values,
                np.uint32(xxh3_64_intdigest(b"", position) >> 32 | 1),
                out=permuted,
            )
            min_hashes[non_empty, position] = np.minimum.reduceat(permuted, starts)
        symbols = (
            update_hashes(min_hashes, np.uint64(0)) >> np.uint64(64 - self.bits)
        ).astype(np.uint16)
        return [
            pa.array(sizes),
            pa.array([xxh3_128_digest(shingles) for shingles in sets], pa.binary()),
            pa.array([signature.tobytes() for signature in symbols], pa.binary()),
        ]

    def keys(self, signatures: pa.Array, share: slice = slice(None)) -> list[pa.Array]:
        """Return each signature's bucket keys, one per probe in the `share` slice (default all)."""
        symbols = np.ascontiguousarray(self._symbols(signatures).T)
        probes = list(enumerate(self.probes))[share]
        keys = np.empty((len(signatures), len(probes)), np.uint64)
        for column, (probe_id, positions) in enumerate(probes):
            key = np.uint64((probe_id + 1) << 32)
            for position in positions:
                key = update_hashes(key, symbols[position])
            keys[:, column] = key
        return [
            to_list_array(
                np.arange(len(keys) + 1) * len(probes), keys.view(np.int64).ravel()
            )
        ]

    def signature_matcher(self, batch: pa.RecordBatch) -> PairMatcher:
        """Build a matcher that checks whether `signature` pairs are within `max_distance`."""
        symbols = self._symbols(batch["signature"])

        def matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            mismatches = symbols.take(a, 0) != symbols.take(b, 0)
            return mismatches.sum(1, dtype=np.int16) <= self.max_distance

        return matches

    def text_matcher(self, batch: pa.RecordBatch) -> PairMatcher:
        """Build a matcher that verifies `text` pairs by exact shingle-set Jaccard similarity."""
        texts = batch["text"]
        sets = [
            shingles
            for start, stop in iter_chunk_ranges(texts)
            for shingles in self.shingle_sets(texts[start:stop])
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = compute_parity_sketches(
            np.concatenate(sets), sizes, 1 + int(sizes.mean()) // 12
        )

        def matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            total_sizes = sizes[a] + sizes[b]
            is_match = self.suffices(
                (total_sizes - hamming_distance(sketches, a, b)) // 2, total_sizes
            )
            for pair in np.flatnonzero(is_match):
                intersection = np.intersect1d(
                    sets[a[pair]], sets[b[pair]], assume_unique=True
                )
                is_match[pair] = self.suffices(len(intersection), total_sizes[pair])
            return is_match

        return matches

    def _symbols(self, signatures: pa.Array) -> np.ndarray:
        buffer = b"".join(signatures.to_numpy(zero_copy_only=False))
        return np.frombuffer(buffer, np.uint16).reshape(-1, self.n_hashes)
