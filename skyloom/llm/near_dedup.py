"""Group near-duplicate documents using a Hamming-distance join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, so each distinct set is processed once.
2. Use a multi-index join to connect signatures within the distance threshold into components.
3. Load each component's texts once and verify candidate links on the full shingle sets. A large
   component that does not resolve to a single group is first split by its rare shingles.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.llm.buckets import (
    BLOCK_WEIGHT,
    TEXT_WEIGHT,
    link_within_buckets,
    make_loader,
)
from skyloom.llm.minhash import SimilarityConfig
from skyloom.llm.steps import derive_columns, stored, exclude_documents
from skyloom.llm.text_families import find_near_duplicate_edges
from skyloom.operators.graph import connected_components
from skyloom.operators.joins import lookup
from skyloom.runtime import parallelism

# For short texts the keys are larger than the texts themselves, so probes run in multiple passes.
_KEYS_PER_TURN = 1 << 23
_MAX_PASSES = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the minimum `doc_id` in a connected component of near duplicates, and that
    document is kept. Words are split on ASCII whitespace, and only A-Z are lowercased. Texts are
    compared without truncation. A null text or one without words forms a singleton group. Duplicate
    rows count as one document, so different texts need different ids. A row with a null `doc_id` is
    kept and has no group. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("doc_id", "text", f"{TEXT_WEIGHT} as weight")
    added_schema = "n_shingles long, fingerprint binary, signature binary"
    signatures = stored(
        derive_columns(
            texts, "text", similarity.describe, added_schema, ["doc_id", "weight"]
        )
    )
    deduplicated = stored(
        signatures.where("n_shingles > 0 and doc_id is not null")
        .groupBy("fingerprint", "signature")
        .agg(*named(id="min(doc_id)", weight="min_by(weight, doc_id)"))
    )
    links = _verify_candidate_links(
        _bucket_by_component(
            find_hamming_links(deduplicated, similarity, block_weight), deduplicated
        ),
        texts.selectExpr("doc_id as id", "make_valid_utf8(text) as text"),
        similarity,
        block_weight,
    )
    groups = deduplicated.join(
        connected_components(links).toDF("id", "component"), "id", "left"
    )
    groups = groups.selectExpr("fingerprint", "coalesce(component, id) as first_id")
    component_expr = "if(doc_id is null, null, coalesce(first_id, doc_id))"
    return lookup(signatures, groups, ["fingerprint"]).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} as component_id",
        f"doc_id <=> {component_expr} as kept",
    )


def find_hamming_links(
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return links (`a`, `b`) that connect all ids whose signatures are within `max_distance`.

    Other ids are linked only in oversized buckets, where several blocks of dissimilar signatures
    share a key. Passing such a bucket downstream as one component is cheaper than testing all pairs.
    """
    signatures = signatures.select("id", "signature")
    # Each signature explodes into about 100 rows, so input size is a poor guide to partition count.
    repartitioned = signatures.repartition(parallelism(signatures.sparkSession), "id")
    n_probes = len(similarity.probes)
    n_passes = min(
        ceil(signatures.count() * n_probes / _KEYS_PER_TURN) or 1, _MAX_PASSES, n_probes
    )

    def build_bucket_entries(pass_index: int) -> DataFrame:
        key_fn = partial(similarity.keys, share=slice(pass_index, None, n_passes))
        keyed = derive_columns(
            repartitioned, "signature", key_fn, "keys array<long>", ["id"]
        )
        return keyed.selectExpr(
            "explode(keys) as bucket", "id", "1 as weight", "true as indexed"
        )

    return link_within_buckets(
        [build_bucket_entries(pass_index) for pass_index in range(n_passes)],
        make_loader(signatures),
        similarity.signature_matcher,
        block_weight,
        lambda members, _: _link_all_members(members),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).where("not kept")
    )


def _link_all_members(members: DataFrame) -> DataFrame:
    min_ids = members.groupBy("bucket").agg(*named(a="min(id)"))
    return lookup(members, min_ids, ["bucket"], "inner").selectExpr("a", "id as b")


def _bucket_by_component(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    """Return bucket entries, with one bucket per connected component of the candidate links."""
    return (
        connected_components(candidates)
        .toDF("id", "bucket")
        .join(weights.select("id", "weight"), "id")
        .selectExpr("bucket", "id", "weight", "true as indexed")
    )


def _verify_candidate_links(
    candidate_buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    matcher = similarity.text_matcher

    def split_and_link(members: DataFrame, loaded_texts: DataFrame) -> DataFrame:
        loader = make_loader(loaded_texts)
        candidates = find_near_duplicate_edges(
            loader(members), similarity, block_weight
        )
        sub_buckets = _bucket_by_component(candidates, members)
        return link_within_buckets(sub_buckets, loader, matcher, block_weight)

    return link_within_buckets(
        candidate_buckets, make_loader(texts), matcher, block_weight, split_and_link
    )
