"""Remove exact and near-duplicate lines across a corpus.

Identical lines are first deduplicated by fingerprint. Of the distinct lines, short ones are joined
on segment keys and long ones on segment heads, and only the resulting candidates are compared.
When many lines share a segment without being near-duplicates, they are re-segmented.

False-positive candidates per line grow with corpus size, and each needs a copy of the line's text.
Large corpora are therefore joined one range of line lengths at a time, keeping only the links.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.sql import literal, named
from skyloom.llm.buckets import (
    BLOCK_WEIGHT,
    TEXT_WEIGHT,
    Loader,
    make_dense_loader,
    link_within_buckets,
    make_loader,
    exclude_dense_ids,
)
from skyloom.llm.edit_distance import EditLimit, edit_matcher, compute_segment_keys
from skyloom.llm.line_candidates import (
    find_candidate_groups,
    split_balanced_ranges,
    compute_size_histogram,
)
from skyloom.llm.line_families import rebucket_entries
from skyloom.llm.steps import (
    passthrough_columns,
    derive_columns,
    hash_joining,
    let,
    stored,
    pack_metadata,
    tidy,
    unpack_metadata,
)
from skyloom.operators.graph import connected_components
from skyloom.operators.joins import lookup
from skyloom.runtime import union_all

MAX_EDITS = 2
EDIT_PERCENT = 5
MIN_NEAR_CHARS = 20

# Each rebucketing uses up part of a group's variation. Buckets that are still oversized at this
# depth are compared exhaustively.
_MAX_REBUCKET_DEPTH = 4
# Comparing a line against a full block costs about as much as this many rebucketing probes.
_PROBES_PER_BLOCK = 32
_CHARS_PER_RANGE = 3 << 26
# Adjacent ranges overlap by the edit limit, so narrower ranges would mostly duplicate work.
_MAX_RANGES = 16
_SPLIT_LINES_EXPR = r"split(text, '\n')"
_BLANKS = literal(" \t\v\f\r")


@hash_joining
@tidy
def line_classes(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    block_weight: int = BLOCK_WEIGHT,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, zero-based `line_no`, `size`, `first` and `is_copy` per duplicated line.

    Lines belong to the same equivalence class if they are identical or transitively connected by
    near-duplicate pairs. Such pairs differ by at most `max_edits` edits or `edit_percent` of the
    longer line's length, whichever is greater. Lines shorter than `min_near_chars` only match
    exactly, since a few edits can change them completely. `first` is the minimum
    (`doc_id`, `line_no`) in the class, and `is_copy` marks exact duplicates of an earlier line.

    Lines are split on LF. Blank lines, null texts and rows with a null `doc_id` are ignored.
    Repeated rows count as one document, not as duplicates. Distinct texts must have distinct ids.
    """
    if not 0 <= max_edits <= 30 or min_near_chars < 2 * (max_edits + 1):
        raise ValueError(
            "max_edits must be 0 to 30, and leave segments of two characters or more"
        )
    if not 0 <= edit_percent <= 20:
        raise ValueError("edit_percent must be 0 to 20")
    lines = _lines(docs.select("doc_id", "text").where("doc_id is not null"))
    repeated = _find_exact_duplicate_lines(lines)
    limit = EditLimit(max_edits, edit_percent)
    near_duplicates = _find_near_duplicate_lines(
        lines, repeated, limit, min_near_chars, block_weight
    )
    repeated = repeated.drop("id")
    near_only = near_duplicates.join(
        repeated.where("place = original"), "original", "left_anti"
    )
    return (
        lookup(repeated, near_duplicates.drop("size"), ["original"])
        .unionByName(near_only.selectExpr("*", "original as place"))
        .withColumn("first", F.coalesce("first", "original"))
        .selectExpr("place.*", "size", "first", "place != original as is_copy")
    )


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Deduplicate the lines in `text`, keeping the first of each class from `line_classes`.

    All rows and other columns are preserved. Adds or replaces `n_lines` (the original count), and
    `n_copied_lines` and `n_near_lines` (exact and near-duplicates removed). A null text stays null
    and has no lines; a text whose lines are all removed becomes empty. Lines and texts are never
    truncated for comparison. Empty input returns an empty DataFrame.
    """
    classes = line_classes(docs, max_edits, min_near_chars, edit_percent=edit_percent)
    return remove_lines_by_class(docs, classes)


def find_copied_documents(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each `doc_id` whose lines mostly duplicate an earlier `source` document.

    At least two of its lines in `classes` must first occur in the source and together cover more
    than half of each text. Removing those lines would leave only the most heavily edited fragments.
    """
    doc_lengths = stored(docs.groupBy("doc_id").agg(*named(length="max(length(text))")))
    overlaps = (
        classes.where("doc_id != first.doc_id")
        .groupBy("doc_id", "first")
        .agg(*named(size="max(size)"))
        .groupBy("doc_id", *named(source="first.doc_id"))
        .agg(*named(n_lines="count(*)", n_chars="sum(size)"))
        .where("n_lines > 1")
    )
    for join_key in ("doc_id", "source"):
        overlaps = lookup(
            overlaps, doc_lengths.toDF(join_key, "length"), [join_key], "inner"
        )
        overlaps = overlaps.where("2 * n_chars > length").drop("length")
    return overlaps.select("doc_id", "source")


def remove_lines_by_class(
    docs: DataFrame, classes: DataFrame, excluded_docs: DataFrame | None = None
) -> DataFrame:
    """Deduplicate lines like `remove_duplicate_lines`, using precomputed `classes`.

    Documents whose `doc_id` is in `excluded_docs` are dropped in the same shuffle of the texts.
    """
    removals = (
        classes.where("struct(doc_id, line_no) != first")
        .groupBy("doc_id")
        .agg(
            *named(
                removed="collect_set(line_no)",
                n_copies="size(collect_set(line_no) filter (where is_copy))",
            )
        )
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    deduped_text = let(
        "lines", _SPLIT_LINES_EXPR, rf"array_join({remaining_lines}, '\n')"
    )
    counts = {
        "n_lines": r"octet_length(text) - octet_length(replace(text, '\n')) + 1",
        "n_copied_lines": "n_copies",
        "n_near_lines": "size(removed) - n_copies",
    }
    if excluded_docs is not None:
        drop_flags = excluded_docs.selectExpr("doc_id", "true as goes").distinct()
        removals = stored(removals.join(drop_flags, "doc_id", "full"))
    joined = lookup(pack_metadata(docs), removals, ["doc_id"], scatter_by="text")
    if excluded_docs is not None:
        joined = joined.where("goes is null")
    return joined.selectExpr(
        "given",
        f"if(removed is null, text, {deduped_text}) as text",
        *(f"coalesce(bigint({count}), 0) as {name}" for name, count in counts.items()),
    ).select(*unpack_metadata(passthrough_columns(docs, list(counts))), *counts)


def _lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with `id`, `place`, `text`, `size`, `weight` and hashes.

    Each file is sorted by size, so a size range maps to contiguous runs of ids and data pages.
    """
    lines = (
        docs.selectExpr("doc_id", f"posexplode({_SPLIT_LINES_EXPR}) as (line_no, line)")
        .where(f"trim(leading {_BLANKS} from line) != ''")
        .select(*named(place="struct(doc_id, line_no)", text="make_valid_utf8(line)"))
        .selectExpr("*", "length(text) as size", f"{TEXT_WEIGHT} as weight")
        .sortWithinPartitions("size")
        .selectExpr("*", "xxhash64(1, text) as high", "xxhash64(2, text) as low")
    )
    return stored(lines.withColumn("id", F.monotonically_increasing_id()), compact=True)


def _find_exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return `id`, `place`, `size` and first occurrence (`original`) of exactly duplicated lines."""
    duplicate_hashes = (
        lines.groupBy("high", "low")
        .agg(*named(original="min(place)", last="max(place)"))
        .where("original != last")
    )
    repeated = lookup(lines, duplicate_hashes, ["high", "low"], "inner")
    return stored(repeated.select("id", "place", "size", "original"))


@tidy
def _find_near_duplicate_lines(
    lines: DataFrame,
    repeated: DataFrame,
    limit: EditLimit,
    min_near_chars: int,
    block_weight: int,
) -> DataFrame:
    """Return each `original` line with a near-duplicate, its `size` and the `first` of its class."""
    texts = lines.where(f"size >= {min_near_chars}").select(
        "id", "text", "size", "weight"
    )
    copies = repeated.where("place != original")
    options = limit, min_near_chars, block_weight
    links = union_all(
        _links_among(
            texts.where(size_filter), copies.where(size_filter), histogram, *options
        )
        for size_filter, histogram in _iter_length_ranges(texts, limit, min_near_chars)
    )
    components = connected_components(links).toDF("id", "component")
    positions = make_dense_loader(lines.selectExpr("id", "place as original", "size"))(
        components
    )
    components = stored(components.join(positions, "id"))
    # Lines from repeated input rows link to themselves, so drop classes with a single position.
    classes = components.groupBy("component").agg(
        *named(first="min(original)", last="max(original)")
    )
    classes = classes.where("first != last")
    return (
        lookup(components, classes, ["component"], "inner")
        .drop("component", "id")
        .distinct()
    )


def _iter_length_ranges(
    texts: DataFrame, limit: EditLimit, min_chars: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield overlapping `size` predicates such that every near-duplicate pair falls within one.

    Each predicate is paired with its slice of the `compute_size_histogram` result.
    """
    lower_bounds, chars = histogram = compute_size_histogram(texts)
    n_ranges = min(int(chars.sum()) // _CHARS_PER_RANGE, _MAX_RANGES)
    if n_ranges <= 1:
        yield f"size >= {min_chars}", histogram
        return
    for low, high in split_balanced_ranges(lower_bounds, chars, n_ranges):
        stop = high + limit.for_shorter(high)
        yield f"size >= {low} and size < {stop}", histogram[
            :, (lower_bounds >= low) & (lower_bounds < stop)
        ]


@tidy
def _links_among(
    lines: DataFrame,
    copies: DataFrame,
    histogram: np.ndarray,
    limit: EditLimit,
    min_near_chars: int,
    block_weight: int,
) -> DataFrame:
    texts = exclude_dense_ids(lines, copies)
    entries = [_bucket_long_lines(texts, limit, histogram)] if limit.percent else []
    if not entries or (limit.for_longer(histogram[0]) == limit.edits).any():
        entries.append(_bucket_short_lines(texts, limit, min_near_chars))
    load = make_dense_loader(lines.select("id", "text"))
    return _link_near_duplicates(union_all(entries), load, limit, block_weight)


def _bucket_short_lines(
    texts: DataFrame, limit: EditLimit, min_near_chars: int
) -> DataFrame:
    """Build segment index and probe entries for lines that use the fixed edit limit."""

    def compute_keys(lines: pa.Array) -> list[pa.Array]:
        return [compute_segment_keys(lines.to_pylist(), limit.edits, min_near_chars)]

    # Predicate pushdown can only skip pages of longer lines when the size bound is a literal.
    short_lines = texts.where(f"size <= {limit.longest_with(limit.edits)}")
    return (
        stored(
            derive_columns(
                short_lines, "text", compute_keys, "keys array<long>", ["id", "weight"]
            )
        )
        .selectExpr("id", "weight", "posexplode(keys) as (key_no, bucket)")
        .selectExpr("bucket", "id", "weight", f"key_no <= {limit.edits} as indexed")
    )


@tidy
def _bucket_long_lines(
    texts: DataFrame, limit: EditLimit, histogram: np.ndarray
) -> DataFrame:
    """Build bucket entries for lines whose length-based edit limit exceeds the fixed limit."""
    long_lines = texts.where(f"{limit.for_shorter_sql('size')} > {limit.edits}")
    return (
        find_candidate_groups(long_lines.select("id", "text", "size"), limit, histogram)
        .join(long_lines.where("weight > 1").select("id", "weight"), "id", "left")
        .selectExpr("bucket", "id", "coalesce(weight, 1) as weight", "true as indexed")
    )


def _link_near_duplicates(
    entries: DataFrame,
    load: Loader,
    limit: EditLimit,
    block_weight: int,
    remaining_depth: int = _MAX_REBUCKET_DEPTH,
) -> DataFrame:
    def rebucket_and_link(members: DataFrame, texts: DataFrame) -> DataFrame:
        rebucketed = rebucket_entries(members.join(texts, "id"), *limit)
        return _link_near_duplicates(
            rebucketed, make_loader(texts), limit, block_weight, remaining_depth - 1
        )

    # Rebucketing probes grow cubically with the edit limit; small groups are cheaper to compare.
    n_probes = f"pow({limit.for_longer_sql('length(text)')}, 3)"
    return link_within_buckets(
        entries,
        load,
        partial(edit_matcher, limit=limit),
        block_weight,
        link_families=rebucket_and_link if remaining_depth else None,
        breadth=4,
        least_family=f"{n_probes} * {block_weight} / {_PROBES_PER_BLOCK}",
    )
