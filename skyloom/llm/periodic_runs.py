"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence.

Every bigram in a run recurs once per period, so a run cannot contain a bigram that is rare in its
text. The automaton in `squares` therefore only needs to scan the spans between rare bigrams.
Each text is processed within its partition, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyloom.llm.arrays import to_list_array, update_hashes, parent_indices
from skyloom.llm.squares import find_maximal_runs
from skyloom.llm.steps import derive_columns
from skyloom.llm.words import Words, split_words_cased, to_utf8_buffer

MIN_REPEATS = 4
MIN_WORDS = 6

_RUN_FIELDS = ["start", "length", "period"]
_ADDED_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
_COUNTERS_PER_WORD = 4


def find_periodic_runs(
    docs: DataFrame,
    min_repeats: int = MIN_REPEATS,
    min_words: int = MIN_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_words`, `runs` and the `collapsed` text to the columns in `keep` (default all).

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`,
    a `length` and a minimal `period`, and cannot be extended in either direction. All runs of at
    least `min_words` words and `min_repeats` periods are listed, including overlapping ones, sorted
    by start and then period. `collapsed` removes the words after each run's first period, along
    with their leading whitespace, and preserves all other formatting.

    Texts are never truncated, and memory use grows with the longest repetitive span. A null or
    empty text has no words or runs and is returned unchanged. Duplicate rows get identical results,
    empty input produces empty output, and added columns replace existing ones with the same name.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be 2 or more")
    return derive_columns(
        docs,
        "text",
        partial(_detect_and_collapse_runs, min_repeats, min_words),
        _ADDED_SCHEMA,
        keep,
    )


def _detect_and_collapse_runs(
    min_repeats: int, min_words: int, texts: pa.Array
) -> list[pa.Array]:
    words = split_words_cased(texts)
    runs = [
        (span_start + start, length, period)
        for span_start, span_stop in _find_candidate_spans(
            words, min_repeats, min_words
        )
        for start, length, period in find_maximal_runs(
            words.codes[span_start:span_stop].tolist()
        )
        if length >= max(min_words, min_repeats * period)
    ]
    starts, lengths, periods = np.array(runs, np.int64).reshape(-1, 3).T
    offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
    return [
        np.diff(words.offsets),
        to_list_array(
            offsets,
            pa.StructArray.from_arrays(
                [relative_starts, lengths, periods], _RUN_FIELDS
            ),
        ),
        _remove_word_ranges(texts, words, starts + periods, starts + lengths),
    ]


def _find_candidate_spans(
    words: Words, min_repeats: int, min_words: int
) -> Iterator[list[int]]:
    """Yield word ranges in which every bigram is frequent enough in its text to be part of a run.

    Bigrams are counted by hash. Collisions can only overestimate counts, so no run is missed.
    """
    text_indices = parent_indices(np.diff(words.offsets))
    codes = words.codes.astype(np.int64)
    bigram_hashes = update_hashes(
        (text_indices << 32 | codes).view(np.uint64), np.uint64(0)
    )[:-1]
    bigram_hashes = update_hashes(bigram_hashes, codes[1:].view(np.uint64))
    buckets = (bigram_hashes >> np.uint64(34)).view(
        np.int64
    ) * _COUNTERS_PER_WORD * len(codes) >> 30
    is_frequent = (np.bincount(buckets)[buckets] >= min_repeats - 1) & (
        text_indices[1:] == text_indices[:-1]
    )
    bounds = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    yield from bounds[bounds[:, 1] - bounds[:, 0] >= min_words].tolist()


def _remove_word_ranges(
    texts: pa.Array, words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the given word ranges from the texts. No range may start at a text's first word."""
    word_sizes = pc.binary_length(words.vocabulary).to_numpy()
    preceding_words = np.stack([starts, stops], axis=1) - 1
    data, offsets = to_utf8_buffer(texts)
    drop_mask = np.zeros(len(data), bool)
    for start, stop in (
        words.byte_starts[preceding_words] + word_sizes[words.codes[preceding_words]]
    ):
        drop_mask[start:stop] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets).astype(
        np.int32
    )
    result = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets, data[~drop_mask]))
    )
    return pc.if_else(texts.is_valid(), result, None)
