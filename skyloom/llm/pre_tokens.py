"""Batch pre-tokenization for byte-level tokenizers.

A pre-token is an English contraction, a run of letters, numbers or other symbols with at most one
leading space, a run of whitespace, or an added token. Pieces never cross pre-token boundaries.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from sys import maxunicode

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from skyloom.llm.arrays import concat_ranges
from skyloom.llm.words import Words, code_points, split_at_boundaries, to_utf8_buffer

# Suffixes that form a separate pre-token together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {"a": _LETTER, "1": _NUMBER, "!": _SIGN}


class PreTokenizer:
    """Splits at the same boundaries as `tokenizers`, without allocating an object per pre-token."""

    def __init__(self, added_tokens: Sequence[str] = ()):
        longest_first = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def split(self, texts: pa.Array) -> Words:
        data, offsets = to_utf8_buffer(texts)
        char_classes, (starts, stops) = self._kinds(data), self._added_spans(
            data.tobytes(), offsets
        )
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[starts] = is_hard_boundary[
            stops
        ] = True
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split the last character off a whitespace run; a plain space joins the next pre-token.
        next_starts = (
            np.flatnonzero(
                (char_classes[:-1] == _SPACE) & is_start[1:-1] & ~is_hard_boundary[1:-1]
            )
            + 1
        )
        last_whitespace = next_starts - 1
        while (is_continuation_byte := data.take(last_whitespace) & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace], is_start[next_starts] = True, data.take(
            last_whitespace
        ) != ord(" ")

        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[concat_ranges(starts + 1, stops - starts - 1)] = False
        return split_at_boundaries(data, offsets, is_start[:-1])

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        char_classes = np.full(maxunicode + 1, _UNKNOWN, np.uint8)
        char_classes[:0x80] = [
            _classify_code_point(code_point) for code_point in range(0x80)
        ]
        return char_classes

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte."""
        class_cache = self._known_kinds
        non_ascii = np.flatnonzero(data >= 0x80)
        points = code_points(data[non_ascii].tobytes().decode())
        uncached = np.unique(points[class_cache[points] == _UNKNOWN])
        class_cache[uncached] = [
            _classify_code_point(code_point) for code_point in uncached.tolist()
        ]
        char_classes = class_cache.take(data)
        char_classes[non_ascii] = class_cache[points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _added_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        text_bounds = pairwise(offsets.tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._added.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_code_point(code_point: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for example, char_class in _CHAR_CLASS_EXAMPLES.items()
        if len(pre_tokenize(example + chr(code_point))) == 1
    )
    return next(matches, _SPACE)
