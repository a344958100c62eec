"""Re-segment lines that share a segment because they were generated from the same template.

By the pigeonhole principle, `max_edits` edits leave one of any `max_edits` + 1 segments intact.
Lines in an oversized bucket can therefore be re-segmented to spread their varying positions evenly
across segments. The boundaries affect only the number of candidates, never the matches found.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.llm.buckets import BLOCK_WEIGHT
from skyloom.llm.edit_distance import EditLimit
from skyloom.llm.steps import derive_columns, stored
from skyloom.llm.words import code_points
from skyloom.operators.joins import lookup

_SAMPLE_LINES = 32
_NGRAM_CHARS = 4
# Entropy of a position where all lines agree. Keeps boundaries evenly spaced when nothing varies.
_MIN_ENTROPY = 1e-9
# At these edit limits, a single segment is not selective enough. An extra segment leaves two intact,
# which form a composite key. At higher limits this would require too many probes.
_PAIRED_EDITS = (3, 4, 5)


def rebucket_entries(
    members: DataFrame, max_edits: int, edit_percent: int = 0
) -> DataFrame:
    """Reassign entries to smaller buckets. The entries must also have `text` and `settled`.

    An indexed line still shares a bucket with every near-duplicate of equal or greater length from
    its original bucket.
    """
    limit = EditLimit(max_edits, edit_percent)
    probes = (
        members.selectExpr("*", f"{limit.for_longer_sql('length(text)')} as edits")
        .selectExpr("*", "explode(sequence(0, edits)) as surplus")
        .selectExpr("*", "length(text) - surplus as length")
    )
    # Same bounds as `iter_segment_shifts`. If a line has more segments, the first ones suffice.
    min_shift = "greatest(-segment, surplus - edits + segment)"
    max_shift = "least(segment, surplus + edits - segment)"
    is_paired = f"{limit.for_shorter_sql('length')} in {_PAIRED_EDITS}"
    second_segments = (
        f"if({is_paired}, sequence(segment + 1, edits + 1), array(segment))"
    )
    n_between = "greatest(second - segment - 1, 0)"
    n_after = "(edits + 1 - second)"
    second_shifts = (
        f"sequence(greatest(shift - {n_between}, surplus - {n_after}),"
        f" least(shift + {n_between}, surplus + {n_after}))"
    )
    segment_expr = "substring(text, 1 + cuts[{0}] + {1}, cuts[{0} + 1] - cuts[{0}])"
    key_segments = f"{segment_expr.format('segment', 'shift')}, {segment_expr.format('second', 'second_shift')}"
    return stored(
        lookup(
            probes,
            _compute_bucket_boundaries(members, limit),
            ["bucket", "length"],
            "inner",
        )
        .selectExpr("*", "explode(sequence(0, edits)) as segment")
        .selectExpr("*", f"explode(sequence({min_shift}, {max_shift})) as shift")
        .selectExpr("*", f"explode({second_segments}) as second")
        .selectExpr("*", f"explode({second_shifts}) as second_shift")
        .selectExpr(
            f"xxhash64(bucket, length, segment, second, {key_segments}) as bucket",
            "id",
            "weight",
            "indexed and surplus = 0 and shift = 0 and second_shift = 0 as indexed",
        )
    )


def find_balanced_boundaries(lines: list[str], n_segments: int) -> list[int]:
    """Return boundaries splitting equal-length `lines` into non-empty segments of similar entropy."""
    char_matrix = code_points("".join(lines)).reshape(len(lines), -1)
    n_matches = np.maximum(
        sum(char_matrix == line for line in char_matrix),
        _count_lines_sharing_ngrams(lines),
    ).sum(axis=0)
    entropy = np.log(len(lines) ** 2 / n_matches) + _MIN_ENTROPY
    indices = np.arange(1, n_segments)
    length = len(entropy)
    boundaries = np.searchsorted(
        entropy.cumsum() - entropy / 2, entropy.sum() * indices / n_segments
    )
    boundaries = (
        np.maximum.accumulate((boundaries - indices).clip(0, length - n_segments))
        + indices
    )
    return [0, *boundaries.tolist(), length]


def _count_lines_sharing_ngrams(lines: list[str]) -> np.ndarray:
    """For each character, return the highest line frequency among the n-grams that cover it.

    N-grams match at any position, so template text shifted by an insertion does not appear to vary.
    """
    ngram_size, length = _NGRAM_CHARS, len(lines[0])
    ngrams = [
        [line[start : start + ngram_size] for start in range(length - ngram_size + 1)]
        for line in lines
    ]
    line_counts = Counter(ngram for line_ngrams in ngrams for ngram in set(line_ngrams))
    counts = np.pad(
        [[line_counts[ngram] for ngram in line_ngrams] for line_ngrams in ngrams],
        [(0,), (ngram_size - 1,)],
    )
    return sliding_window_view(counts, ngram_size, axis=1).max(axis=2)[:, :length]


def _compute_bucket_boundaries(members: DataFrame, limit: EditLimit) -> DataFrame:
    """Compute `cuts` per `bucket` and indexed `length` from a sample favouring non-`settled` lines."""

    def count_segments(length: int) -> int:
        edits = int(limit.for_shorter(length))
        return edits + 1 + (edits in _PAIRED_EDITS)

    def compute_boundaries(samples: pa.Array) -> list[pa.Array]:
        boundaries = [
            find_balanced_boundaries(lines, count_segments(len(lines[0])))
            for lines in samples.to_pylist()
        ]
        return [pa.array(boundaries, pa.list_(pa.int32()))]

    sample_slot = (
        f"pmod(xxhash64(id), least({_SAMPLE_LINES}, 2 + {BLOCK_WEIGHT} div weight))"
    )
    samples = (
        members.where("indexed")
        .groupBy("bucket", *named(length="length(text)", slot=sample_slot))
        .agg(*named(text="min_by(text, struct(settled, id))"))
        .groupBy("bucket", "length")
        .agg(*named(sample="collect_list(text)"))
    )
    return stored(
        derive_columns(
            samples,
            "sample",
            compute_boundaries,
            "cuts array<int>",
            ["bucket", "length"],
        )
    )
