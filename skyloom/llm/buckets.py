"""Candidate generation for a similarity join: link the matching members of each bucket.

The links form the same connected components as all matching pairs would, with far fewer edges:
members that are already connected are not compared. No task holds more than two blocks of a
bucket, regardless of skew. The unit of work is a *tile*: a single block or a pair of blocks.

1. Each block is compared internally and with the bucket's pivot, its minimum id. This completes
   single-block buckets, and marks the members connected to the pivot as `settled`.
2. If few members remain unsettled, they are compared with each other and with the settled members
   in a block nested loop.
3. If many remain, the bucket holds a *family*: members that are similar but do not match, such as
   pages generated from one template. Comparing all pairs would take quadratic time, so these are
   delegated to a finer-grained strategy supplied by the caller.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.sql import named
from skyloom.llm.arrays import (
    parent_indices,
    batch_ranges_by_weight,
    concat_ranges,
    run_offsets,
)
from skyloom.llm.steps import stored
from skyloom.operators.graph_kernels import lowest_connected
from skyloom.operators.joins import lookup, matched
from skyloom.runtime import parallelism, union_all

# Takes two equal-length arrays of row indices and returns which of the pairs match.
PairMatcher = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Enriches a DataFrame of `id` with the columns that a matcher needs.
Loader = Callable[[DataFrame], DataFrame]
# Builds links from the families' entries (each with a `settled` flag) and the loaded columns.
FamilyLinker = Callable[[DataFrame, DataFrame], DataFrame]

BLOCK_WEIGHT = 2048
# Weight of a member with a `text` column, chosen to cap a block at about 4 MB.
TEXT_WEIGHT = "1 + octet_length(text) div 2048"

_MAX_PROBE_BLOCKS = 2
_PAIR_BATCH_SIZE = 1 << 14
# Each bitmap word is a 16-byte row covering 64 consecutive ids.
_MAX_BROADCAST_WORDS = 1 << 18
_MEMBER_COLUMNS = ["bucket", "id", "weight", "indexed"]
_TILE_KEY = ["bucket", "low", "high"]


def link_within_buckets(
    entries: DataFrame | Sequence[DataFrame],
    load: Loader,
    matcher: Callable[[pa.RecordBatch], PairMatcher],
    block_weight: int = BLOCK_WEIGHT,
    link_families: FamilyLinker | None = None,
    breadth: int = 1,
    least_family: str = "0",
) -> DataFrame:
    """Return links (`a`, `b`) that transitively connect all matching members of each bucket.

    `entries` has `bucket`, `id`, `weight` and `indexed`. Non-indexed entries only probe the bucket
    and need not be compared with each other. Entries may be split across several DataFrames with
    disjoint buckets, which are materialized one at a time to limit disk usage. `load` is called
    only for members that share a bucket.

    Without `link_families`, families are also compared block by block. The same applies to a family
    smaller than its members' maximum `least_family`, a SQL expression over the loaded columns.
    `breadth` scales the tile and pair batch sizes, for matchers that benefit from larger arrays.
    """
    entry_dfs = [entries] if isinstance(entries, DataFrame) else entries
    members = union_all(
        stored(_members(entry_df, block_weight)) for entry_df in entry_dfs
    )
    loaded = stored(load(members.select("id").distinct()), compact=True)
    contents = loaded.selectExpr("*", f"{least_family} as least_family")

    blocks_expr = (
        "if(id = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(id), n_blocks)))"
    )
    single_block_tiles = members.selectExpr(
        "*", f"explode({blocks_expr}) as block"
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "block",
        "block as other",
        "id as root",
        "n_blocks > 1 as crowded",
    )
    linked = stored(
        _link_tiles(single_block_tiles, contents, matcher, breadth).where(
            "crowded or moved"
        )
    )
    links = [_get_new_links(linked)]
    if linked.where("crowded and not settled").isEmpty():
        return links[0]

    # The pivot was replicated to every block, so deduplicate it back to one row per bucket.
    state_columns = ("weight", "indexed", "settled", "root", "least_family")
    agg_exprs = {name: f"max({name})" for name in state_columns}
    skewed_members = stored(
        linked.where("crowded").groupBy("bucket", "id").agg(*named(**agg_exprs))
    )
    sizes = stored(_get_unresolved_buckets(skewed_members, block_weight))
    is_family = (
        f"large and n_seeking > {_MAX_PROBE_BLOCKS}" if link_families else "false"
    )
    if not (non_family_buckets := sizes.where(f"not ({is_family})")).isEmpty():
        tiles = _build_cross_block_tiles(skewed_members, non_family_buckets)
        # Materialize the ids so that a small set is broadcast, avoiding another shuffle of contents.
        tile_contents = make_loader(contents)(
            stored(skewed_members.select("id").distinct())
        )
        links.append(
            _get_new_links(_link_tiles(tiles, tile_contents, matcher, breadth))
        )
    if not (family_buckets := sizes.where(is_family)).isEmpty():
        links.append(
            link_families(matched(skewed_members, family_buckets, ["bucket"]), loaded)
        )
    return union_all(links)


def make_loader(table: DataFrame) -> Loader:
    """Return a loader that semi-joins `table` on `id`."""
    return lambda ids: table.join(ids, "id", "left_semi")


def make_dense_loader(table: DataFrame) -> Loader:
    """Return a loader that avoids shuffling a table whose ids form consecutive runs.

    The requested ids are broadcast as a bitmap. A bitmap too large for that uses a regular join.
    """
    return lambda ids: _join_bitmap(table, ids, "semi")


def exclude_dense_ids(table: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `table` with `excluded_ids`; the complement of `make_dense_loader`."""
    return _join_bitmap(table, excluded_ids, "anti")


def _join_bitmap(table: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    word, bit = "shiftright(id, 6)", "int(id & 63)"
    by_word = ids.groupBy(*named(_word=word))
    bitmap = stored(by_word.agg(*named(_bits=f"bit_or(shiftleft(1L, {bit}))")))
    if bitmap.count() <= _MAX_BROADCAST_WORDS:
        bitmap = F.broadcast(bitmap)
    return table.join(
        bitmap, F.expr(f"_word = {word} and getbit(_bits, {bit}) = 1"), how
    )


def _members(entries: DataFrame, block_weight: int) -> DataFrame:
    """Return the entries of buckets with a candidate pair, adding `pivot` and `n_blocks`."""
    buckets = (
        entries.groupBy("bucket")
        .agg(
            *named(
                pivot="min(id)",
                last="max(id)",
                weight="sum(weight)",
                found="max(indexed)",
            )
        )
        .where("found and pivot < last")
        .selectExpr("bucket", "pivot", f"ceil(weight / {block_weight}) as n_blocks")
    )
    return lookup(entries, buckets, ["bucket"], "inner")


def _get_new_links(linked: DataFrame) -> DataFrame:
    return linked.where("moved").selectExpr("root as a", "id as b")


def _get_unresolved_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return buckets with unsettled members, with block counts for the driving side and the rest.

    Every pair left to compare has an unsettled member and an indexed one. The smaller of these two
    groups is the *driving side* (`n_seeking` blocks), which is compared with all members. A `large`
    bucket is worth splitting further.
    """

    def block_count_sql(condition: str) -> str:
        return f"ceil(sum(if({condition}, weight, 0)) / {block_weight})"

    by_index = f"{block_count_sql('indexed')} < {block_count_sql('not settled')}"
    sizes = members.groupBy("bucket").agg(
        *named(
            large="count(*) >= max(least_family)",
            by_index=by_index,
            n_seeking=f"if({by_index}, {block_count_sql('indexed')}, {block_count_sql('not settled')})",
            n_rest=f"if({by_index}, {block_count_sql('not indexed')}, {block_count_sql('settled')})",
        )
    )
    return sizes.where("n_seeking > 0")


def _build_cross_block_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Hash members into blocks, driving side first, and pair each driving block with all blocks."""
    block_expr = "if(seeks, pmod(xxhash64(id), n_seeking), n_seeking + pmod(xxhash64(id), n_rest))"
    return (
        lookup(members, sizes, ["bucket"], "inner")
        .selectExpr("*", "if(by_index, indexed, not settled) as seeks")
        .selectExpr(
            *_MEMBER_COLUMNS,
            f"{block_expr} as block",
            "explode(sequence(0, n_seeking + if(seeks, n_rest, 0) - 1)) as other",
            "root",
            "true as crowded",
        )
    )


def _link_tiles(
    members: DataFrame,
    contents: DataFrame,
    matcher: Callable[[pa.RecordBatch], PairMatcher],
    breadth: int,
) -> DataFrame:
    """Co-locate each `block` with its `other` block and set `root` to its component's minimum."""
    passthrough = [*_MEMBER_COLUMNS, "crowded", "least_family"]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, breadth * BLOCK_WEIGHT):
            match_columns = _match_within_tiles(
                batch, matcher(batch), breadth * _PAIR_BATCH_SIZE
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough} | match_columns
            )

    enriched = members.join(contents, "id")
    output_template = enriched.selectExpr(
        *passthrough, "root", "true as moved", "true as settled"
    )
    return (
        enriched.selectExpr(
            "*", "least(block, other) as low", "greatest(block, other) as high"
        )
        # A tile's cost depends on its pair count, so partitions must not be coalesced by byte size.
        .repartition(_choose_num_tasks(members, breadth * BLOCK_WEIGHT), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "id")
        .mapInArrow(link_partition, output_template.schema.toNullable())
    )


def _choose_num_tasks(members: DataFrame, weight: int) -> int:
    """Use one task per core, adding more only while each gets a full batch `weight` of tiles."""
    spark = members.sparkSession
    min_tasks = spark.sparkContext.defaultParallelism
    max_tasks = parallelism(spark)
    if min_tasks == max_tasks:
        return max_tasks
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    return min(max(-(-total_weight // weight), min_tasks), max_tasks)


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEY))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, combining small tiles into one batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        offsets = _tile_offsets(combined)
        weights = np.add.reduceat(combined["weight"].to_numpy(), offsets[:-1])
        chunks = [
            combined[offsets[a] : offsets[b]]
            for a, b in batch_ranges_by_weight(weights, weight)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _match_within_tiles(
    batch: pa.RecordBatch, match_pairs: PairMatcher, pair_batch_size: int
) -> dict[str, np.ndarray]:
    """Compare rows with their candidates in vectorized rounds, skipping already connected pairs.

    In a single-block tile, a row's candidates are the rows before it. In a two-block tile, each
    row of the high block has the rows of the low block as candidates.
    """
    offsets = _tile_offsets(batch)
    starts = offsets[:-1]
    tile_ids = parent_indices(np.diff(offsets))
    block = batch["block"].to_numpy()
    other = batch["other"].to_numpy()
    n_low = np.bincount(tile_ids[block < other], minlength=len(starts))
    n_candidates = np.select(
        [block == other, block > other],
        [np.arange(len(batch)) - starts[tile_ids], n_low[tile_ids]],
    )
    roots, initial_labels = np.unique(batch["root"].to_numpy(), return_inverse=True)
    labels = initial_labels
    active = np.flatnonzero(n_candidates)
    n_checked = 0
    while active.size:
        stride = min(n_checked + 1, max(1, pair_batch_size // active.size))
        sizes = np.minimum(n_candidates[active] - n_checked, stride)
        a = np.repeat(active, sizes)
        b = concat_ranges(starts[tile_ids[active]] + n_checked, sizes)
        unconnected = np.flatnonzero(labels[a] != labels[b])
        matches = unconnected[match_pairs(a[unconnected], b[unconnected])]
        labels = lowest_connected(len(roots), labels[a[matches]], labels[b[matches]])[
            labels
        ]
        n_checked += stride
        unresolved = np.minimum.reduceat(labels, starts) != np.maximum.reduceat(
            labels, starts
        )
        active = active[
            (n_candidates[active] > n_checked) & unresolved[tile_ids[active]]
        ]
    settled = labels == labels[starts[tile_ids]]
    return {
        "root": roots[labels],
        "moved": labels != initial_labels,
        "settled": settled,
    }


def compute_parity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a sketch of `n_words` 64-bit words per row of `hashes`, flipping one bit per element.

    The Hamming distance of two sketches is a lower bound on the number of differing elements, so it
    prunes pairs with no false negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    word = ((hashes >> np.uint64(32)) % np.uint64(n_words)).astype(np.int64)
    bit = np.uint64(1) << ((hashes >> np.uint64(26)) & np.uint64(63))
    np.bitwise_xor.at(sketches, parent_indices(sizes) * n_words + word, bit)
    return sketches.reshape(len(sizes), n_words)


def hamming_distance(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches.take(a, 0) ^ sketches.take(b, 0)).sum(
        1, dtype=np.int64
    )
