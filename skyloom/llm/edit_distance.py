"""Segment keys and candidate verification for an edit distance join, measured in code points."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from skyloom.llm.arrays import (
    to_list_array,
    update_hashes,
    sizes_to_offsets,
    parent_indices,
    batch_ranges_by_weight,
    concat_ranges,
)
from skyloom.llm.buckets import PairMatcher, hamming_distance, compute_parity_sketches
from skyloom.llm.words import code_points

_MAX_CHARS = 2**31 - 1
_WORD_BITS = 64
# Below this many pairs, packing the bands into one big integer is faster than an array of words.
_MIN_VECTORIZED_PAIRS = 64
_PAIR_BATCH_SIZE = 4096
_VECTORIZED_COLUMN_BATCH_SIZE = 32
# Sketching a line costs as much as rejecting this many pairs with single-word bands.
_PAIRS_PER_SKETCH = 12
_NGRAM_CHARS = 4
_CHARS_PER_SKETCH_WORD = 40
_SKETCH_LEVELS = 8
_CHARACTER_BINS = 64
# In 8-byte elements. Bounds the size of temporary arrays, except for a single very long line.
_ELEMENT_BATCH_SIZE = 1 << 16
_INITIAL_BAND_MARGIN = 96
# Small enough that a per-batch column count fits in a byte.
_COLUMN_BATCH_SIZE = 128


class EditLimit(NamedTuple):
    """Edit distance threshold: the greater of `edits` and `percent` of the longer line's length."""

    edits: int
    percent: int

    def for_longer(self, sizes):
        """Return the threshold for each pair, given the length of its longer line."""
        return np.maximum(self.edits, np.int64(self.percent) * sizes // 100)

    def for_shorter(self, sizes):
        """Return each pair's largest possible threshold, given the length of its shorter line."""
        return np.maximum(
            self.edits, np.int64(self.percent) * sizes // (100 - self.percent)
        )

    def longest_with(self, edits: int) -> int:
        """Return the maximum line length whose percentage threshold does not exceed `edits`."""
        return (100 * edits + 99) // self.percent if self.percent else _MAX_CHARS

    def for_longer_sql(self, size: str) -> str:
        return f"int(greatest({self.edits}, {self.percent}L * {size} div 100))"

    def for_shorter_sql(self, size: str) -> str:
        return f"int(greatest({self.edits}, {self.percent}L * {size} div {100 - self.percent}))"


def compute_segment_keys(
    lines: list[str], max_edits: int, min_chars: int
) -> pa.ListArray:
    """Return each line's `max_edits` + 1 segment keys, followed by its substring probe keys.

    Up to `max_edits` edits leave at least one segment of the shorter line intact, so a line's
    probes find every match of equal or shorter length. Lines shorter than `min_chars` get no keys.
    """
    plans = {
        size: _plan_segment_keys(size, max_edits, min_chars)
        for size in set(map(len, lines))
    }
    keys = [
        xxh3_64_intdigest(line[start:stop].encode(), index_id)
        for line in lines
        for index_id, start, stop in plans[len(line)]
    ]
    offsets = sizes_to_offsets([len(plans[len(line)]) for line in lines])
    return to_list_array(offsets, np.array(keys, np.uint64).view(np.int64))


def _plan_segment_keys(
    size: int, max_edits: int, min_chars: int
) -> list[tuple[int, int, int]]:
    """Return (index ID, start, stop) for each segment and probe of a line of `size` characters.

    There is one index per length bucket and segment. Lengths in a bucket share segment boundaries,
    except for the last segment, which is aligned to the end of the line. Most probes therefore
    cover several lengths.
    """
    n_segments = max_edits + 1
    segments = []
    probes = []
    for length_diff in range(min(max_edits, size - min_chars) + 1):
        length = size - length_diff
        low_bits = max(length.bit_length() - 4, 0)
        length_bucket = length >> low_bits << low_bits
        width = length_bucket // n_segments
        for segment, shift in iter_segment_shifts(length_diff, max_edits):
            start = shift + (
                length - width if segment == max_edits else segment * width
            )
            key = length_bucket * n_segments + segment, start, start + width
            (probes if length_diff or shift else segments).append(key)
    return list(dict.fromkeys(segments + probes))


def iter_segment_shifts(length_diff: int, max_edits: int) -> Iterator[tuple[int, int]]:
    """Yield the (segment, shift) pairs to probe in a line that is `length_diff` characters longer.

    Segment `i` is probed only at positions reachable with at most `i` edits before it and the
    remaining edits after it (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    for segment in range(max_edits + 1):
        edits_after = max_edits - segment
        for shift in range(
            max(-segment, length_diff - edits_after),
            min(segment, length_diff + edits_after) + 1,
        ):
            yield segment, shift


def edit_matcher(rows: pa.RecordBatch, limit: EditLimit) -> PairMatcher:
    """Build a matcher for row pairs whose `text` is within `limit`. Texts must be non-empty."""
    lines = Lines(rows["text"].to_numpy(zero_copy_only=False).tolist())
    sketches = _Sketches(lines)

    def match_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_edits = limit.for_longer(np.maximum(lines.sizes[a], lines.sizes[b]))
        is_match = np.abs(lines.sizes[a] - lines.sizes[b]) <= max_edits
        for check in (sketches.may_be_within, lines.within_edits):
            is_match[is_match] = check(a[is_match], b[is_match], max_edits[is_match])
        return is_match

    return match_pairs


class _Sketches:
    """Edit distance lower bounds, used to prefilter lines that are expensive to align.

    Each sketched line has n-gram parity sketches of 1, 2, 4, ... words, each XOR-folded from the
    next larger one. Parity is a weak filter for repetitive lines because their n-grams cancel out,
    so character histograms are used to distinguish those.
    """

    def __init__(self, lines: "Lines"):
        self._lines = lines
        self._n_pairs = np.zeros_like(lines.sizes)
        n_lines = len(lines.sizes)
        self._levels = [
            np.zeros((n_lines, 1 << n), np.uint64) for n in range(_SKETCH_LEVELS)
        ]
        self._counts = np.zeros((n_lines, _CHARACTER_BINS), np.int32)

    def may_be_within(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is False only for pairs guaranteed to exceed `max_edits`."""
        has_sketch = self._sketch_costly(np.stack([a, b]), max_edits >= _WORD_BITS)
        is_candidate = ~(has_sketch[a] & has_sketch[b])
        remaining = np.flatnonzero(~is_candidate)
        for lower_bound in (self._edits_by_ngrams, self._edits_by_counts):
            remaining = remaining[
                lower_bound(a[remaining], b[remaining]) <= max_edits[remaining]
            ]
        is_candidate[remaining] = True
        return is_candidate

    def _sketch_costly(
        self, pairs: np.ndarray, has_wide_band: np.ndarray
    ) -> np.ndarray:
        """Sketch lines seen in many pairs or a wide-band pair; return a mask of sketched lines."""
        had_sketch = self._n_pairs > _PAIRS_PER_SKETCH
        self._n_pairs += np.bincount(pairs.ravel(), minlength=len(had_sketch))
        self._n_pairs[pairs[:, has_wide_band]] += _PAIRS_PER_SKETCH
        has_sketch = self._n_pairs > _PAIRS_PER_SKETCH
        new_rows = np.flatnonzero(has_sketch & ~had_sketch)
        for start, stop in batch_ranges_by_weight(
            self._lines.sizes[new_rows] + 2**_SKETCH_LEVELS, _ELEMENT_BATCH_SIZE
        ):
            self._add(new_rows[start:stop])
        return has_sketch

    def _edits_by_ngrams(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sizes = np.maximum(self._lines.sizes[a], self._lines.sizes[b])
        pair_levels = np.searchsorted(
            _CHARS_PER_SKETCH_WORD << np.arange(_SKETCH_LEVELS - 1), sizes
        )
        differences = np.zeros(len(a), np.int64)
        for level, sketches in enumerate(self._levels):
            pairs = np.flatnonzero(pair_levels == level)
            for start in range(
                0, len(pairs), batch_size := _ELEMENT_BATCH_SIZE >> level
            ):
                batch = pairs[start : start + batch_size]
                differences[batch] = hamming_distance(sketches, a[batch], b[batch])
        # One edit removes at most n n-grams and adds at most n.
        return differences / (2 * _NGRAM_CHARS)

    def _edits_by_counts(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differences = np.abs(self._lines.sizes[a] - self._lines.sizes[b])
        for start in range(
            0, len(a), batch_size := _ELEMENT_BATCH_SIZE // _CHARACTER_BINS
        ):
            batch = slice(start, start + batch_size)
            differences[batch] += np.abs(
                self._counts[a[batch]] - self._counts[b[batch]]
            ).sum(1)
        # An edit changes two counts by one, or one count and the length.
        return differences / 2

    def _add(self, rows: np.ndarray) -> None:
        sizes = self._lines.sizes[rows]
        ngrams = points = np.concatenate(
            [self._lines.line(row) for row in rows], dtype=np.uint64
        )
        bin_indices = parent_indices(sizes) * _CHARACTER_BINS + (
            points.view(np.int64) & _CHARACTER_BINS - 1
        )
        counts = np.bincount(bin_indices, minlength=len(rows) * _CHARACTER_BINS)
        self._counts[rows] = counts.reshape(len(rows), -1)
        for _ in range(_NGRAM_CHARS - 1):
            ngrams = np.roll(ngrams, -1)
            ngrams[sizes.cumsum() - 1] = 0
            ngrams = ngrams << 64 // _NGRAM_CHARS ^ points
        folded = compute_parity_sketches(
            update_hashes(ngrams, np.uint64(0)), sizes, 1 << _SKETCH_LEVELS
        )
        for sketches in reversed(self._levels):
            sketches[rows] = folded = np.bitwise_xor(*np.hsplit(folded, 2))


class Lines:
    """Lines stored in one contiguous code point buffer for vectorized pairwise comparison."""

    def __init__(self, lines: list[str]):
        self.sizes = np.array([len(line) for line in lines])
        texts = (
            "".join(lines[start:stop])
            for start, stop in batch_ranges_by_weight(self.sizes, _ELEMENT_BATCH_SIZE)
        )
        chunks = (
            p.astype(np.min_scalar_type(p.max(initial=0)))
            for p in map(code_points, texts)
        )
        # A band may read past the ends of its lines. Those values do not affect the result.
        padding = _WORD_BITS + _COLUMN_BATCH_SIZE
        self._points = np.pad(np.concatenate(list(chunks)), padding)
        self._offsets = sizes_to_offsets(self.sizes) + padding

    def within_edits(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether the edit distance of each row pair is at most `max_edits`.

        Only a band of `max_edits` + 1 diagonals of the DP matrix is needed. Deltas between cells
        are stored as bit vectors, so a column takes a few word operations (Hyyrö, "A bit-vector
        algorithm for computing Levenshtein and Damerau edit distances", 2003). Insertions and
        deletions mostly cancel out, so single-word bands are tried first, then progressively wider
        ones. Any alignment found within a band is also valid in the full matrix.
        """
        a, b = np.where(self.sizes[a] >= self.sizes[b], [a, b], [b, a])
        ends = self._offsets[[a + 1, b + 1]]
        n_columns = self.sizes[b]
        prefix_lengths = _common_prefix_lengths(
            self._points, self._offsets[[a, b]], n_columns
        )
        n_columns = n_columns - prefix_lengths
        n_columns -= _common_prefix_lengths(
            self._points[::-1], len(self._points) - ends, n_columns
        )
        starts = self._offsets[[a, b]] + prefix_lengths
        length_diff = self.sizes[a] - self.sizes[b]

        is_match = n_columns + length_diff <= max_edits
        pending = np.flatnonzero(~is_match & (length_diff <= max_edits))
        narrow_pairs = pending[length_diff[pending] < _WORD_BITS]
        narrow_pairs = narrow_pairs[np.argsort(max_edits[narrow_pairs])]
        is_rejected = np.zeros(len(a), bool)
        for start in range(0, len(narrow_pairs), _PAIR_BATCH_SIZE):
            batch = narrow_pairs[start : start + _PAIR_BATCH_SIZE]
            batch_args = (
                starts[:, batch],
                n_columns[batch],
                length_diff[batch],
                max_edits[batch],
            )
            is_match[batch], is_rejected[batch] = _match_bands_vectorized(
                self._points, *batch_args
            )

        pending = pending[~(is_match | is_rejected & (max_edits < _WORD_BITS))[pending]]
        trial_margin = _INITIAL_BAND_MARGIN
        max_margin = (max_edits - length_diff) // 2
        while pending.size:
            margin = np.where(4 * trial_margin < max_margin, trial_margin, max_margin)
            for start, stop in batch_ranges_by_weight(
                (length_diff + 2 * margin + 16)[pending], _ELEMENT_BATCH_SIZE
            ):
                batch = pending[start:stop]
                batch_args = (
                    starts[:, batch],
                    n_columns[batch],
                    length_diff[batch],
                    max_edits[batch],
                )
                is_match[batch] = _match_bands_packed(
                    self._points, *batch_args, margin[batch]
                )
            pending = pending[(~is_match & (margin < max_margin))[pending]]
            trial_margin = 4 * trial_margin
        return is_match

    def line(self, row: int) -> np.ndarray:
        return self._points[self._offsets[row] : self._offsets[row + 1]]


def _compute_next_column(match_mask, vp, vn):
    """Advance the band by one DP column and return its D0, VP and VN bit vectors.

    In Hyyrö's notation, D0 marks zero diagonal deltas, VP and VN mark positive and negative
    vertical deltas, and HP and HN mark positive and negative horizontal deltas.
    """
    d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(d0 | vp)
    hn = d0 & vp
    d0_shifted = d0 >> 1
    return d0, hn | ~(d0_shifted | hp), d0_shifted & hp


def _match_bands_packed(
    points, starts, n_columns, length_diff, max_edits, margin
) -> np.ndarray:
    """Return a mask of matching pairs, using bands of any width packed into one big integer.

    A band covers the diagonals from the first cell to the last, plus at least `margin` on each
    side. It is padded to whole bytes so that the last cell's diagonal starts a byte, which
    accumulates that diagonal's D0 count. The top bit of a band's last byte is a guard bit that
    stays clear to stop carry propagation.
    """
    n_leading_bytes = (margin + length_diff + 7) // 8
    n_bytes = n_leading_bytes + (margin + 1) // 8 + 1
    pair_ids = parent_indices(n_bytes)
    byte_offsets = concat_ranges(-n_leading_bytes, n_bytes)
    diagonals = length_diff[pair_ids] + 8 * byte_offsets
    band_mask = np.where(
        byte_offsets == (n_bytes - n_leading_bytes - 1)[pair_ids], 0x7F, 0xFF
    )
    vn = (1 << np.clip(-diagonals, 0, 8)) - 1
    state = np.array([band_mask ^ vn, vn, band_mask, byte_offsets == 0], np.uint8)
    longer_windows = sliding_window_view(points, _COLUMN_BATCH_SIZE + 7)
    shorter_windows = sliding_window_view(points, _COLUMN_BATCH_SIZE)
    distance, offset = length_diff.copy(), 0
    while pair_ids.size:
        a = longer_windows[
            (starts[0, pair_ids] + diagonals + offset).clip(0, len(longer_windows) - 1)
        ].T.copy()
        columns = _build_match_masks(
            a, shorter_windows[starts[1, pair_ids] + offset].T.copy(), np.uint8
        )
        # Treat columns past the end of a pair as all matches so its distance stops increasing.
        columns[
            np.arange(offset, offset := offset + _COLUMN_BATCH_SIZE)[:, None]
            >= n_columns[pair_ids]
        ] = 0xFF
        state[0], state[1], d0_counts = _advance_columns(columns & state[2], *state)
        is_counter = state[3].view(bool)
        distance[pair_ids[is_counter]] += _COLUMN_BATCH_SIZE - d0_counts[is_counter]
        is_active = ((distance <= max_edits) & (offset < n_columns))[pair_ids]
        pair_ids = pair_ids[is_active]
        diagonals = diagonals[is_active]
        state = state[:, is_active]
    return distance <= max_edits


def _advance_columns(columns: np.ndarray, *state: np.ndarray) -> list[np.ndarray]:
    """Process `columns` and return VP, VN and the D0 counts. Inputs and outputs are byte arrays."""
    vp, vn, band_mask, counter_mask = (
        int.from_bytes(vector.tobytes(), "little") for vector in state
    )
    d0_counts = 0
    n_bytes = columns.shape[1]
    buffer = columns.tobytes()
    for offset in range(0, len(buffer), n_bytes):
        match_mask = int.from_bytes(buffer[offset : offset + n_bytes], "little")
        d0, vp, vn = _compute_next_column(match_mask, vp & band_mask, vn & band_mask)
        d0_counts += d0 & counter_mask
    results = vp & band_mask, vn & band_mask, d0_counts
    return [
        np.frombuffer(value.to_bytes(n_bytes, "little"), np.uint8) for value in results
    ]


def _match_bands_vectorized(
    points, starts, n_columns, length_diff, max_edits
) -> tuple[np.ndarray, np.ndarray]:
    """Return (matched, rejected) masks using single-word bands.

    Stops when too few pairs remain to vectorize efficiently, leaving those pairs undecided.
    """
    margin = (np.minimum(max_edits, _WORD_BITS - 1) - length_diff) // 2
    n_bytes = -(-int((length_diff + 2 * margin + 1).max()) // 8)
    word_type = np.min_scalar_type((1 << 8 * n_bytes) - 1).type
    vn = (word_type(1) << margin.astype(word_type)) - word_type(1)
    vp = ~vn
    last_diagonal = word_type(1) << (margin + length_diff).astype(word_type)
    longer_windows = sliding_window_view(
        points, _VECTORIZED_COLUMN_BATCH_SIZE + 8 * n_bytes - 1
    )
    shorter_windows = sliding_window_view(points, _VECTORIZED_COLUMN_BATCH_SIZE)
    distance = length_diff.copy()
    active = np.arange(len(max_edits))
    offset = 0
    while len(active) >= _MIN_VECTORIZED_PAIRS:
        a = longer_windows[starts[0, active] - margin[active] + offset].T.copy()
        b = shorter_windows[starts[1, active] + offset].T.copy()
        columns = _build_match_masks(a, b, word_type)
        for i, match_mask in enumerate(columns):
            columns[i], vp, vn = _compute_next_column(match_mask, vp, vn)
        in_bounds = (
            np.arange(offset, offset := offset + _VECTORIZED_COLUMN_BATCH_SIZE)[:, None]
            < n_columns[active]
        )
        distance[active] += (in_bounds & (columns & last_diagonal[active] == 0)).sum(
            0, np.uint8
        )
        is_active = (distance[active] <= max_edits[active]) & (
            offset < n_columns[active]
        )
        active = active[is_active]
        vp = vp[is_active]
        vn = vn[is_active]
    is_match = distance <= max_edits
    is_match[active] = False
    return is_match, distance > max_edits


def _build_match_masks(a: np.ndarray, b: np.ndarray, word_type: type) -> np.ndarray:
    """Return a bitmask for each character `b[i]`, with bit `k` set if `a[i + k]` equals it."""
    masks = np.zeros(b.shape, word_type)
    for bit_offset in range(0, len(a) - len(b) + 1, 8):
        byte = np.zeros(b.shape, np.uint8)
        for diagonal in reversed(range(bit_offset, bit_offset + 8)):
            byte += byte
            byte += (a[diagonal : diagonal + len(b)] == b).view(np.uint8)
        masks |= byte.astype(word_type) << word_type(bit_offset)
    return masks


def _common_prefix_lengths(
    points: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of `starts`, capped at `max_lengths`."""
    windows = sliding_window_view(points, _WORD_BITS)
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    while active.size:
        a, b = starts[:, active] + lengths[active]
        mismatches = np.packbits(windows[a] != windows[b], bitorder="little").view(
            "<u8"
        )
        lengths[active] += np.bitwise_count(~mismatches & mismatches - 1)
        active = active[(mismatches == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
