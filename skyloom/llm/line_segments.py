"""Segment indexing for long lines, whose edit distance threshold grows with their length.

A line that allows k edits is split into k + 1 segments, so any near duplicate contains at least one
of them intact. Probing for every segment at every shift would need O(k^3) keys. Instead, each
position gets a *rank* based on the characters that start there, and a line is split only at
positions up to the lowest rank that yields enough segments. The line is indexed by the *heads*
(fixed-length prefixes) of those segments, and probes with all positions up to that rank. In a
near-duplicate pair, the line with the higher rank threshold therefore probes for every segment of
the other line that it contains. This costs about one key per seven characters.

Most lines have room for one or two *spare* segments, and their rank threshold often yields more.
Each spare guarantees another intact segment, which reduces false-positive candidates.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyloom.llm.arrays import (
    update_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from skyloom.llm.edit_distance import EditLimit
from skyloom.llm.words import to_utf8_buffer

# Longer heads produce fewer false positives, but leave fewer possible split positions.
_HEAD_SHARE = 0.7
_MAX_HEAD = 32
# One odd multiplier with well-distributed bits for each character of an n-gram.
_NGRAM_HASH_MULTIPLIERS = np.array([0x9D, 0x3B, 0xE5], np.uint8)
_RANK_BITS = 3
# Lines are scanned in spans of this many heads, which bounds the iterations for very long lines.
_HEADS_PER_SPAN = 64
_STEPS_PER_BATCH = 6
_WINDOW_BITS = 32
# Allowed edits needed to fit one extra segment while still leaving a choice of split positions.
_EDITS_PER_SPARE_SEGMENT = 6


class SegmentHeads(NamedTuple):
    """Substring hashes by `row` and `place`. All are probe keys; segment starts are also `indexed`.

    `n_whole` is the minimum number of segments per line that stay intact after the allowed edits.
    """

    digest: np.ndarray
    row: np.ndarray
    place: np.ndarray
    indexed: np.ndarray
    n_whole: np.ndarray


def choose_head_size(limit: EditLimit) -> int:
    """Return a head size that fits the segments of any line allowing over `limit.edits` edits."""
    chars_per_edit = (100 - limit.percent) / limit.percent
    head_fraction = min(_HEAD_SHARE, (limit.edits + 1) / (limit.edits + 2))
    return min(int(head_fraction * chars_per_edit), _MAX_HEAD)


def has_spare_segment(lengths: np.ndarray, limit: EditLimit) -> np.ndarray:
    return limit.for_shorter(lengths) >= _EDITS_PER_SPARE_SEGMENT


def extract_segment_heads(lines: pa.Array, limit: EditLimit) -> SegmentHeads:
    """Extract the index and probe heads for each long line.

    In any near-duplicate pair, one line contains at least `n_whole` of the other's indexed heads.
    """
    data = to_utf8_buffer(lines)[0]
    head_size = choose_head_size(limit)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(lengths)
    n_positions = lengths - head_size + 1
    # Represent each character by its last UTF-8 byte. Collisions can only add candidates.
    chars = np.append(
        data[np.roll(data & 0xC0 != 0x80, -1)], np.zeros(head_size + 8, np.uint8)
    )

    ranks = _compute_minimizer_ranks(chars, offsets[-1], head_size)
    segmenter = _LineSegmenter(ranks, offsets[:-1], n_positions, head_size)
    n_edits = limit.for_shorter(lengths)
    max_ranks = np.zeros_like(lengths)
    min_segments = (
        n_edits
        + 1
        + has_spare_segment(lengths, limit)
        + (n_edits >= 2 * _EDITS_PER_SPARE_SEGMENT)
    )
    for bit in reversed(range(_RANK_BITS)):
        max_ranks += (segmenter.count(max_ranks + (1 << bit) - 1) < min_segments) << bit

    is_segment_start = np.zeros(len(ranks), bool)
    n_intact = segmenter.count(max_ranks, is_segment_start) - n_edits
    is_probe = ranks <= np.repeat(max_ranks.astype(np.uint8), lengths)
    is_probe[concat_ranges(offsets[:-1] + n_positions, lengths - n_positions)] = False
    starts = np.flatnonzero(is_probe)
    rows = parent_indices(np.diff(np.searchsorted(starts, offsets)))
    digests = np.uint64(0)
    for byte_offset in range(0, head_size, 8):
        chunk = (
            _sliding_word_view(chars[byte_offset:], "<u8")[starts]
            & (1 << 8 * min(head_size - byte_offset, 8)) - 1
        )
        digests = update_hashes(digests, chunk)
    return SegmentHeads(
        digests, rows, starts - offsets[rows], is_segment_start[starts], n_intact
    )


def _compute_minimizer_ranks(
    chars: np.ndarray, n_positions: int, size: int
) -> np.ndarray:
    """Rank each head by the number of nested windows whose minimizer is not its middle n-gram.

    Minimizers of wide windows cannot be close together, so low-rank positions are evenly spaced.
    Fitting all segments therefore takes far fewer positions than with random sampling (Edgar,
    "Syncmers are more sensitive than minimizers for selecting conserved k-mers", 2021).
    """
    multipliers = _NGRAM_HASH_MULTIPLIERS[: max(size // 4, 1)]
    n_ngrams = size - len(multipliers) + 1
    hashes = sum(
        chars[i : i + n_positions + n_ngrams] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    center_out_order = sorted(range(n_ngrams), key=lambda i: abs(i - n_ngrams // 2))
    ngrams = [hashes[i : i + n_positions] for i in center_out_order]
    min_hashes = ngrams[0].copy()
    ranks = np.zeros(n_positions, np.uint8)
    for prev_width, width in pairwise(
        np.linspace(1, n_ngrams, 1 << _RANK_BITS).round().astype(int)
    ):
        for ngram in ngrams[prev_width:width]:
            np.minimum(min_hashes, ngram, out=min_hashes)
        ranks += (min_hashes < ngrams[0]).view(np.uint8)
    return ranks


class _LineSegmenter:
    """Vectorized greedy segmenter that splits at the earliest low-rank positions a head apart."""

    def __init__(self, ranks, line_starts, n_positions, size: int):
        levels = range(1 << _RANK_BITS)
        bitmaps = [np.packbits(ranks <= level, bitorder="little") for level in levels]
        windows = _sliding_word_view(
            np.concatenate([*bitmaps, np.zeros(8, np.uint8)]), "<u8"
        )
        self._windows = windows[:: _WINDOW_BITS // 8].astype(np.int64)
        self._level_bits = 8 * len(bitmaps[0])
        self._size = size
        span_length = _HEADS_PER_SPAN * size
        n_spans = -(-n_positions // span_length)
        self._rows = parent_indices(n_spans)
        span_indices = concat_ranges(np.zeros_like(n_spans), n_spans)
        self._starts = line_starts[self._rows] + span_length * span_indices
        line_stops = (line_starts + n_positions)[self._rows]
        self._stops = np.minimum(self._starts + span_length - size + 1, line_stops)

    def count(
        self, max_ranks: np.ndarray, start_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each line's segments at its rank threshold, flagging starts in `start_mask`."""
        bit_offsets = max_ranks[self._rows] * self._level_bits
        rows = self._rows
        positions = self._starts + bit_offsets
        stops = self._stops + bit_offsets
        counts = np.zeros_like(max_ranks)
        while rows.size:
            n_found = np.zeros(len(rows), np.uint8)
            for _ in range(_STEPS_PER_BATCH):
                window = self._windows.take(positions // _WINDOW_BITS, mode="clip")
                window = window >> (positions & _WINDOW_BITS - 1) | 1 << _WINDOW_BITS
                trailing_zeros = np.bitwise_count(~window & window - 1)
                positions += trailing_zeros
                found = (trailing_zeros < _WINDOW_BITS) & (positions < stops)
                if start_mask is not None:
                    start_mask[(positions - bit_offsets)[found]] = True
                n_found += found
                positions += found * self._size
            np.add.at(counts, rows, n_found.astype(counts.dtype))
            active = np.flatnonzero(positions < stops)
            rows = rows[active]
            positions = positions[active]
            stops = stops[active]
            bit_offsets = bit_offsets[active]
        return counts


def _sliding_word_view(padded: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the `dtype` word at each byte offset except the last eight."""
    return np.ndarray(len(padded) - 8, dtype, padded, strides=1)
