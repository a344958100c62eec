"""Generate candidate pairs among texts whose signatures collide because they share a template.

Uses prefix filtering: with shingles sorted rarest first, the first shingle shared by two near
duplicates must appear early in both, because enough shared shingles must follow it (Xiao, Wang, Lin
and Yu, "Efficient similarity joins for near duplicate detection", 2008). Template shingles sort
last, so they only pair texts with little other content. No filter here produces false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.llm.arrays import to_list_array, sizes_to_offsets
from skyloom.llm.buckets import (
    PairMatcher,
    hamming_distance,
    link_within_buckets,
    make_loader,
    compute_parity_sketches,
)
from skyloom.llm.minhash import SimilarityConfig
from skyloom.llm.steps import derive_columns, stored
from skyloom.operators.joins import lookup

# A text may appear in one bucket per few words, so buckets receive only a fixed-size sketch of it.
_SKETCH_WORDS = 32


def find_near_duplicate_edges(
    texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all ids with near-duplicate `text`, with few false positives."""
    added_schema = "size long, shingles array<long>, sketch array<long>"
    shingle_sets = stored(
        derive_columns(
            texts,
            "text",
            partial(_compute_shingle_features, similarity),
            added_schema,
            ["id"],
        )
    )
    return link_within_buckets(
        _prefix_filter_shingles(shingle_sets, similarity.min_percent),
        make_loader(shingle_sets.drop("shingles")),
        partial(_make_sketch_filter, similarity),
        block_weight,
    )


def _prefix_filter_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return a bucket entry for each shingle that could be the rarest shared with a near duplicate.

    The smaller set of a pair is indexed, and needs more remaining shingles than the larger set.
    """

    def overlap_condition(other_size: str) -> str:
        return f"100L * n_left >= {min_percent} * (size + {other_size} - n_left)"

    shingles = shingle_sets.selectExpr("id", "size", "explode(shingles) as bucket")
    shared_shingles = (
        shingles.groupBy("bucket").agg(*named(n_sets="count(*)")).where("n_sets > 1")
    )
    n_remaining_expr = (
        "row_number() over (partition by id order by n_sets desc, bucket)"
    )
    prefix_shingles = stored(
        lookup(shingles, shared_shingles, ["bucket"], "inner")
        .selectExpr("bucket", "id", "size", f"{n_remaining_expr} as n_left")
        .where(overlap_condition("n_left"))
    )
    min_sizes = (
        prefix_shingles.where(overlap_condition("size"))
        .groupBy("bucket")
        .agg(*named(smallest="min(size)"))
    )
    return (
        lookup(prefix_shingles, stored(min_sizes), ["bucket"], "inner")
        .where(overlap_condition("smallest"))
        .selectExpr(
            "bucket", "id", "1 as weight", f"{overlap_condition('size')} as indexed"
        )
    )


def _compute_shingle_features(
    similarity: SimilarityConfig, texts: pa.Array
) -> list[pa.Array]:
    shingle_sets = similarity.shingle_sets(texts)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    sketches = compute_parity_sketches(shingles, sizes, _SKETCH_WORDS)
    return [
        pa.array(sizes),
        to_list_array(sizes_to_offsets(sizes), shingles.view(np.int64)),
        to_list_array(
            np.arange(len(shingle_sets) + 1) * _SKETCH_WORDS,
            sketches.view(np.int64).ravel(),
        ),
    ]


def _make_sketch_filter(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> PairMatcher:
    sizes = rows["size"].to_numpy()
    sketches = (
        rows["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    )

    def may_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total_sizes = sizes[a] + sizes[b]
        return similarity.suffices(
            (total_sizes - hamming_distance(sketches, a, b)) // 2, total_sizes
        )

    return may_match
