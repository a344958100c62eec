"""Split a batch of texts into words without creating a Python object per word."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Class id for characters that always form a single-character word.
_SINGLE_CHAR_CLASS = 255


class Words(NamedTuple):
    """Dictionary-encoded words: text `i` has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_char_class_table(
    patterns: Sequence[str], single_char_pattern: str | None = None
) -> np.ndarray:
    """Map each code point to the 1-based index of the first matching pattern, or 0 if none match.

    Characters that match `single_char_pattern` are never merged into longer words.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    class_patterns = [(_SINGLE_CHAR_CLASS, single_char_pattern)] * bool(
        single_char_pattern
    ) + list(enumerate(patterns, 1))
    class_table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in reversed(class_patterns):
        for match in regex.finditer(f"(?V1){pattern}+", all_chars):
            class_table[match.start() : match.end()] = class_id
    return class_table


def split_words_lowercase(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace."""
    return split_words_cased(pc.ascii_lower(texts))


def split_words_cased(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, preserving case."""
    data, offsets = to_utf8_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return split_at_boundaries(data, offsets, in_word != np.roll(in_word, 1), in_word)


def split_words_by_class(texts: pa.Array, class_table: np.ndarray) -> Words:
    """Split into runs of characters of the same class, dropping class 0."""
    data, offsets = to_utf8_buffer(texts)
    classes = class_table.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    classes[non_ascii] = class_table[code_points(data[non_ascii].tobytes().decode())][
        np.cumsum(is_lead_byte) - 1
    ]
    is_start = classes != np.roll(classes, 1)
    is_start[non_ascii[is_lead_byte & (classes[non_ascii] == _SINGLE_CHAR_CLASS)]] = (
        True
    )
    return split_at_boundaries(data, offsets, is_start, classes != 0)


def split_at_boundaries(
    data: np.ndarray,
    offsets: np.ndarray,
    is_start: np.ndarray,
    in_word: np.ndarray | None = None,
) -> Words:
    """Split before each text and `is_start` byte, keeping segments whose first byte is `in_word`."""
    boundaries = np.append(is_start, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries).astype(np.int32)
    starts = boundaries[:-1]
    segments = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    if in_word is not None:
        word_idx = np.flatnonzero(in_word.take(starts))
        segments = segments.take(word_idx)
        starts = starts[word_idx]
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return Words(encoded.dictionary, codes, np.searchsorted(starts, offsets), starts)
