"""SentencePiece vocabulary and unigram Viterbi segmentation (Kudo, 2018)."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from skyloom.llm.trie import Trie, build_trie
from skyloom.llm.words import split_at_boundaries, to_utf8_buffer

SPACE_MARKER = "▁"

# SentencePiece conventions: the penalty for an unknown character relative to the lowest piece
# score, the surface form of the unknown id, and the format of byte pieces.
_FALLBACK_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ ".encode()
_BYTE_PIECE = "<0x{:02X}>"
# This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class PieceModel:
    """Unigram tokenizer model with `surfaces` and `scores` indexed by piece id.

    The trie stores the space marker as a plain space.
    """

    trie: Trie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    joins_words: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as their best-scoring piece ids, segmenting each distinct word only once."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = to_utf8_buffer(prefixed)
        is_space = data == ord(" ")
        words = split_at_boundaries(
            data, offsets, is_space & ~np.roll(is_space, 1) & (not self.joins_words)
        )
        ids, id_offsets = self._segment(words.vocabulary)
        sizes = np.diff(id_offsets)[words.codes]
        ids = ids[concat_ranges(id_offsets[words.codes], sizes)]
        return to_list_array(
            sizes_to_offsets(sizes)[words.offsets], ids, texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, stripping the leading space added by `encode`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        data, piece_offsets = to_utf8_buffer(self.surfaces.take(flat_ids))
        offsets = piece_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        decoded = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        decoded = pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)
        return pc.if_else(ids.is_null(), None, decoded)

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words and each word's offset into them."""
        data, offsets = to_utf8_buffer(words)
        data = np.insert(data, offsets, _SEPARATOR)
        starts, ends, ids = self.trie.prefixes(data)

        # Use byte fallback for out-of-vocabulary characters, penalizing only the leading byte.
        is_leading_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_leading_byte, dtype=np.int32)
        is_piece = np.zeros(char_indices[-1] + 1, bool)
        start_chars = char_indices.take(starts)
        is_piece[start_chars[char_indices.take(ends) == start_chars + 1]] = True
        fallback_starts = np.flatnonzero(
            ~is_piece[char_indices] & (data != _SEPARATOR)
        ).astype(np.int32)
        fallback_scores = (self.scores.min() - _FALLBACK_PENALTY) * is_leading_byte[
            fallback_starts
        ]
        scores = np.concatenate([fallback_scores, self.scores.take(ids)])
        starts = np.concatenate([fallback_starts, starts])
        ends = np.concatenate([fallback_starts + 1, ends])
        ids = np.concatenate([self.byte_ids[data[fallback_starts]], ids])

        path = _find_viterbi_path(len(data), starts, ends, scores)
        return ids[path], np.searchsorted(
            starts[path], offsets + np.arange(len(offsets))
        )


def build_piece_model(
    pieces: Sequence[str],
    scores: Sequence[float],
    unknown_id: int,
    control_ids: Sequence[int],
) -> PieceModel:
    """Build a model from pieces and log scores indexed by id. All 256 byte pieces are required."""
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    byte_ids = [piece_to_id.get(_BYTE_PIECE.format(byte)) for byte in range(256)]
    if None in byte_ids:
        raise ValueError("the vocabulary has no byte fallback")
    special_surfaces = {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
    }
    special_surfaces |= {unknown_id: _UNKNOWN_SURFACE} | dict.fromkeys(control_ids, b"")
    surfaces = [
        special_surfaces.get(piece_id, piece.replace(SPACE_MARKER, " ").encode())
        for piece_id, piece in enumerate(pieces)
    ]
    normal_pieces = {
        surface: piece_id
        for piece_id, surface in enumerate(surfaces)
        if piece_id not in special_surfaces
    }
    return PieceModel(
        trie=build_trie(normal_pieces),
        scores=np.array(scores, np.float64),
        surfaces=pa.array(surfaces, pa.binary()),
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=unknown_id,
        joins_words=any(re.search(b"[^ ] ", surface) for surface in normal_pieces),
    )


def _find_viterbi_path(
    size: int, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edges of the best lattice path in order, breaking ties by the longer last edge.

    Positions that no edge crosses split the lattice into independent spans, so each Viterbi step
    is vectorized across all spans.
    """
    positions = np.arange(size + 1, dtype=np.int32)
    max_ends = positions.copy()
    np.maximum.at(max_ends, starts + 1, ends)
    is_boundary = np.maximum.accumulate(max_ends) == positions
    depth = positions - np.maximum.accumulate(positions * is_boundary)
    edge_depth = depth.astype(np.min_scalar_type(depth.max())).take(starts)
    order = edge_depth.argsort(kind="stable")

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.full(size + 1, -1)
    for low, high in pairwise(run_offsets(edge_depth[order]).tolist()):
        edges = order[low:high]
        targets = ends[edges]
        path_scores = scores[edges] + (best_scores.take(starts[edges]) if low else 0)
        improved = np.flatnonzero(path_scores > best_scores.take(targets))
        targets = targets[improved]
        best_scores[targets], backpointers[targets] = (
            path_scores[improved],
            edges[improved],
        )

    on_path = np.zeros(size + 1, bool)
    cursors = np.flatnonzero(is_boundary & (backpointers >= 0))
    while cursors.size:
        on_path[cursors] = True
        cursors = starts[backpointers[cursors]]
        cursors = cursors[~is_boundary[cursors]]
    return backpointers[on_path]
