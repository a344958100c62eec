"""Find candidate long lines that share a segment head (prefix) at a similar length and position.

Heads far outnumber lines and almost none have a match, so they are not shuffled as separate rows.
Each task packs its heads into eight bytes each and sends one binary payload to each hash bin.
Each bin sorts the occurrences of a head by line length and position. An occurrence with few
neighbours votes for a link to each. Those with many skip pairing and link to one representative.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.llm.arrays import parent_indices, concat_ranges, run_offsets
from skyloom.llm.edit_distance import EditLimit
from skyloom.llm.line_segments import extract_segment_heads
from skyloom.llm.steps import iter_chunk_ranges, stored
from skyloom.llm.words import to_utf8_buffer
from skyloom.operators.joins import lookup
from skyloom.runtime import union_all

# Heads take more space than the text, so shorter and longer lines are processed in separate passes.
_N_TURNS = 2
_CHARS_PER_TASK = 1 << 23
_MIN_BINS = 512
# A head with more occurrences than this is a hot key. The excess is salted across tasks.
_MAX_USES = 4096
_MAX_NEIGHBOURS = 16
_HEAD_BATCH_SIZE = 1 << 18
_HEADS_PER_REVIEW = 1 << 21

# Bit fields of a packed head, as (offset, width). The payload's `first_id` holds the id's high bits.
_DIGEST = (34, 30)
_SIZE = (26, 8)
_PLACE = (18, 8)
_WHOLE = (15, 3)
_LINE = (0, 15)
_MAX_INTACT_SEGMENTS = (1 << _WHOLE[1]) - 1
# Votes a link needs from one of its lines. Each of n intact segments contributes 1/n of the total.
_VOTE_THRESHOLD = math.lcm(*range(1, _MAX_INTACT_SEGMENTS + 1))
_VOTE_WEIGHTS = np.append(0, _VOTE_THRESHOLD // np.arange(1, _MAX_INTACT_SEGMENTS + 1))
# Sizes are log-encoded so that the codes of near-duplicate lines differ by at most this much.
_MAX_SIZE_GAP = 3
_PACKED_HEADS_SCHEMA = "bin long, salt long, first_id long, heads binary"


def find_candidate_groups(
    texts: DataFrame, limit: EditLimit, histogram: np.ndarray | None = None
) -> DataFrame:
    """Return candidate (`bucket`, `id`) rows for long lines with `id`, `text` and `size`.

    Every near-duplicate pair shares a bucket. Buckets are keyed by their minimum line id, so many
    shared heads usually collapse into one bucket. Ids must be non-negative, and pack best when they
    are dense within a partition. Passing the `compute_size_histogram` result for these lines, or a
    superset of them, saves a scan.
    """
    lower_bounds, chars = (
        compute_size_histogram(texts) if histogram is None else histogram
    )
    if not len(lower_bounds):
        return texts.selectExpr("id as bucket", "id")
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(int(chars.sum()) // _N_TURNS // _CHARS_PER_TASK, n_cores)
    links = union_all(
        stored(_link_size_range(texts, limit, low, high, n_tasks))
        for low, high in split_balanced_ranges(lower_bounds, chars, _N_TURNS)
    )
    if not (hot_key_links := links.where("a < 0")).isEmpty():
        min_ids = hot_key_links.groupBy("a").agg(*named(lowest="min(b)"))
        links = links.where("a >= 0").union(
            lookup(hot_key_links, min_ids, ["a"]).select("lowest", "b")
        )
    members = links.selectExpr("a as bucket", "explode(array(a, b)) as id")
    return _drop_contained_buckets(stored(members.distinct()))


def compute_size_histogram(texts: DataFrame) -> np.ndarray:
    """Return the minimum and total line `size` of each narrow log-scale bin, in ascending order."""
    by_size = texts.groupBy(*named(code="floor(32 * ln(size))"))
    sizes = (
        by_size.agg(*named(low="min(size)", chars="sum(size)")).drop("code").collect()
    )
    return np.array(sorted(sizes), np.int64).reshape(-1, 2).T


def split_balanced_ranges(
    lower_bounds: np.ndarray, chars: np.ndarray, n: int
) -> Iterator[tuple[int, int]]:
    """Split a size histogram into at most `n` size ranges with similar character counts."""
    range_starts = run_offsets((chars.cumsum() - chars) * n // chars.sum())[:-1]
    return pairwise([*lower_bounds[range_starts].tolist(), 2**31])


def _drop_contained_buckets(members: DataFrame) -> DataFrame:
    """Drop redundant buckets whose lines all share another bucket as their minimum bucket."""
    min_buckets = members.groupBy("id").agg(*named(home="min(bucket)"))
    required_buckets = (
        lookup(members, min_buckets, ["id"], "inner")
        .groupBy("bucket")
        .agg(*named(lowest="min(home)", highest="max(home)"))
        .where("lowest < highest or lowest = bucket")
    )
    return lookup(members, required_buckets, ["bucket"], "left_semi")


def _link_size_range(
    texts: DataFrame, limit: EditLimit, low: int, high: int, n_tasks: int
) -> DataFrame:
    """Link pairs whose shorter line has a size in [`low`, `high`). A negative `a` is a hot key."""
    n_bins = max(n_tasks, _MIN_BINS)
    return (
        # Predicate pushdown can only skip pages when the size bounds are literals.
        texts.where(f"size >= {low} and size < {high + limit.for_shorter(high - 1)}")
        .mapInArrow(
            partial(_serialize_heads, limit=limit, least_size=low, n_bins=n_bins),
            _PACKED_HEADS_SCHEMA,
        )
        .repartition(n_tasks, "bin", "salt")
        .sortWithinPartitions("bin", "salt")
        .mapInArrow(
            partial(_search_bins, limit=limit), "a long, b long, of_a long, of_b long"
        )
        .groupBy("a", "b")
        .agg(*named(votes="greatest(sum(of_a), sum(of_b))"))
        .where(f"votes >= {_VOTE_THRESHOLD}")
        .select("a", "b")
    )


def _serialize_heads(
    batches: Iterator[pa.RecordBatch], limit: EditLimit, least_size: int, n_bins: int
) -> Iterator[pa.RecordBatch]:
    def iter_encoded_chunks() -> Iterator[tuple]:
        n_heads = 0
        for batch in batches:
            first_ids = batch["id"].to_numpy() >> _LINE[1] << _LINE[1]
            for start, stop in pairwise(run_offsets(first_ids)):
                for a, b in iter_chunk_ranges(batch["text"][start:stop]):
                    bins, heads = _encode_heads(
                        batch[start:stop][a:b], limit, least_size, n_bins
                    )
                    yield (first_ids[start], n_heads // _HEAD_BATCH_SIZE), bins, heads
                    n_heads += len(heads)

    for (first_id, batch_number), chunks in groupby(
        iter_encoded_chunks(), lambda chunk: chunk[0]
    ):
        bins, heads = map(np.concatenate, zip(*(chunk[1:] for chunk in chunks)))
        order = np.argsort(bins, kind="stable")
        bins, heads = bins.take(order), heads.take(order)
        if (bins[_MAX_USES:] == bins[:-_MAX_USES]).any():
            is_excess = _get_excess_occurrences(
                bins.astype(np.uint64) << 32 | _extract_bit_field(heads, _DIGEST)
            )
            if is_excess.any():
                yield _pack_by_bin(
                    bins[is_excess],
                    heads[is_excess],
                    first_id + batch_number + 1,
                    first_id,
                )
                bins, heads = bins[~is_excess], heads[~is_excess]
        yield _pack_by_bin(bins, heads, 0, first_id)


def _pack_by_bin(
    bins: np.ndarray, heads: np.ndarray, salt: int, first_id: int
) -> pa.RecordBatch:
    """Pack `heads` into one binary payload per run of equal `bins`."""
    offsets = run_offsets(bins)
    buffers = [None, *map(pa.py_buffer, (8 * offsets.astype(np.int32), heads))]
    n_payloads = len(offsets) - 1
    return pa.record_batch(
        {
            "bin": bins[offsets[:-1]].astype(np.int64),
            "salt": np.full(n_payloads, salt),
            "first_id": np.full(n_payloads, first_id),
            "heads": pa.Array.from_buffers(pa.binary(), n_payloads, buffers),
        }
    )


def _encode_heads(
    lines: pa.RecordBatch, limit: EditLimit, least_size: int, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bin and bit-packed fields of each segment head."""
    digests, rows, positions, indexed, n_intact = extract_segment_heads(
        lines["text"], limit
    )
    sizes = lines["size"].to_numpy()
    log_step = -math.log1p(-limit.percent / 100) * 1.001 / _MAX_SIZE_GAP
    codes = np.minimum(
        np.log(sizes / least_size) / log_step, (1 << _SIZE[1]) - 1
    ).astype(np.int64)
    heads = (codes << _SIZE[0] | lines["id"].to_numpy() % (1 << _LINE[1]))[rows]
    heads |= ((positions << _PLACE[1]) / sizes[rows]).astype(np.int64) << _PLACE[0]
    heads |= indexed * (n_intact.clip(1, _MAX_INTACT_SEGMENTS) << _WHOLE[0])[rows]
    bins = ((digests & 0xFFFFFFFF) * n_bins >> 32).astype(np.min_scalar_type(n_bins))
    return bins, heads.view(np.uint64) | digests >> _DIGEST[0] << _DIGEST[0]


def _search_bins(
    batches: Iterator[pa.RecordBatch], limit: EditLimit
) -> Iterator[pa.RecordBatch]:
    unpacked = (part for batch in batches for part in _deserialize_heads(batch))
    for (bin_number, salt), parts in groupby(unpacked, lambda part: part[:2]):
        chunks = (part[2:] for part in parts)
        if salt:
            yield from (_link_hot_keys(bin_number, *chunk) for chunk in chunks)
        else:
            yield from _search_bin(bin_number, chunks, limit)


def _deserialize_heads(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield (bin, salt, heads, line ids) for each run of payloads with the same bin and salt."""
    bins, salts, first_ids = (
        batch[name].to_numpy() for name in ("bin", "salt", "first_id")
    )
    for start, stop in pairwise(run_offsets(bins, salts)):
        data, offsets = to_utf8_buffer(batch["heads"][start:stop])
        heads = data.view(np.uint64)
        ids = np.repeat(first_ids[start:stop], np.diff(offsets) // heads.itemsize)
        yield bins[start], salts[start], heads, ids + _extract_bit_field(
            heads, _LINE
        ).view(np.int64)


def _search_bin(
    number: int, chunks: Iterable, limit: EditLimit
) -> Iterator[pa.RecordBatch]:
    buffered, n_new = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        if (n_new := n_new + len(chunk[0])) > _HEADS_PER_REVIEW:
            heads, ids = map(np.concatenate, zip(*buffered))
            hot_mask = _get_excess_occurrences(_extract_bit_field(heads, _DIGEST))
            yield _link_hot_keys(number, heads[hot_mask], ids[hot_mask])
            buffered = [(heads[~hot_mask], ids[~hot_mask])]
            n_new = 0

    heads, ids = map(np.concatenate, zip(*buffered))
    if (hot_mask := _is_hot_key((heads >> _DIGEST[0]).astype(np.uint32))).any():
        yield _link_hot_keys(number, heads[hot_mask], ids[hot_mask])
        heads, ids = heads[~hot_mask], ids[~hot_mask]
    yield pa.concat_batches(_link_neighbours(heads, ids, limit))


def _link_neighbours(heads: np.ndarray, ids: np.ndarray, limit: EditLimit) -> Iterator:
    """Yield link votes for occurrences of a head in adjacent cells of a (size, position) grid."""
    max_position_gap = math.ceil((1 << _PLACE[1]) * limit.percent / 100)
    max_gaps = {_SIZE: _MAX_SIZE_GAP, _PLACE: max_position_gap}
    indices, sizes = _cluster_heads(heads, max_gaps.items())
    cells = parent_indices(sizes)
    for field, max_gap in max_gaps.items():
        cells = (
            cells << 9
            | _extract_bit_field(heads[indices], field).view(np.int64) // max_gap
        )
    order = np.argsort(cells)
    cells = cells[order]
    heads = heads[indices[order]]
    ids = ids[indices[order]]
    centre_cells = cells + (np.arange(-1, 2)[:, None] << 9)
    starts = np.searchsorted(cells, centre_cells - 1)
    counts = np.searchsorted(cells, centre_cells + 2) - starts
    if (is_dense := counts.sum(0) > _MAX_NEIGHBOURS).any():
        indices, sizes = _cluster_heads(heads[is_dense], [*max_gaps.items()] * 2)
        members = ids[is_dense][indices]
        min_ids = np.minimum.reduceat(members, sizes.cumsum() - sizes)
        yield _build_link_batch(np.repeat(min_ids, sizes), members)
        counts[:, is_dense] = 0

    a = parent_indices(counts.sum(0))
    b = concat_ranges(starts.T.ravel(), counts.T.ravel())
    is_candidate = is_dense[b] | (a < b)
    for field, max_gap in max_gaps.items():
        codes = _extract_bit_field(heads, field).view(np.int64)
        is_candidate &= np.abs(codes[a] - codes[b]) <= max_gap
    pairs = np.where(ids[a] < ids[b], [a, b], [b, a])[:, is_candidate]
    yield _build_link_batch(
        *ids[pairs],
        _VOTE_WEIGHTS[_extract_bit_field(heads[pairs], _WHOLE).view(np.int64)],
    )


def _cluster_heads(
    heads: np.ndarray, max_gaps: Iterable[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Group heads by digest and split at gaps in each field. Return indices and cluster sizes."""
    indices = np.arange(len(heads))
    groups = _extract_bit_field(heads, _DIGEST)
    for field, max_gap in max_gaps:
        order, sizes = _split_groups_at_gaps(
            groups, _extract_bit_field(heads[indices], field), max_gap
        )
        indices = indices[order]
        groups = parent_indices(sizes).view(np.uint64)
    return indices, sizes


def _split_groups_at_gaps(
    groups: np.ndarray, codes: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split groups at code gaps over `reach`. Return indices and sizes of non-singleton groups."""
    indices = np.arange(len(groups), dtype=np.uint64)
    sorted_entries = np.sort(groups << _DIGEST[0] | codes << _SIZE[0] | indices)
    keys = sorted_entries >> _SIZE[0]
    same_group = (keys[1:] - keys[:-1] <= reach) & (
        keys[1:] ^ keys[:-1] < 1 << _SIZE[1]
    )
    same_group = np.concatenate([[False], same_group, [False]])
    members = np.flatnonzero(same_group[1:] | same_group[:-1])
    sizes = np.diff(np.flatnonzero(~same_group[members]), append=len(members))
    return (
        _extract_bit_field(sorted_entries[members], (0, _SIZE[0])).view(np.int64),
        sizes,
    )


def _is_hot_key(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[_MAX_USES:]
    return np.isin(
        keys, np.unique(shifted_keys[shifted_keys == sorted_keys[:-_MAX_USES]])
    )


def _get_excess_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return a mask of each key's occurrences beyond those needed to detect it as a hot key."""
    indices = np.flatnonzero(_is_hot_key(keys))
    n_retained = _MAX_USES + 1
    indices = indices[np.argsort(keys[indices], kind="stable")]
    is_excess = np.zeros(len(keys), bool)
    is_excess[indices[n_retained:]] = (
        keys[indices[n_retained:]] == keys[indices[:-n_retained]]
    )
    return is_excess


def _link_hot_keys(
    bin_number: int, heads: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    hot_key_ids = bin_number << _DIGEST[1] | _extract_bit_field(heads, _DIGEST).view(
        np.int64
    )
    return _build_link_batch(-1 - hot_key_ids, ids)


def _build_link_batch(
    a: np.ndarray, b: np.ndarray, votes=_VOTE_THRESHOLD
) -> pa.RecordBatch:
    votes_a, votes_b = np.broadcast_to(votes, (2, len(a)))
    is_valid = (a != b) & (votes_a + votes_b > 0)
    columns = {"a": a, "b": b, "of_a": votes_a, "of_b": votes_b}
    return pa.record_batch({name: values[is_valid] for name, values in columns.items()})


def _extract_bit_field(heads: np.ndarray, field: tuple[int, int]) -> np.ndarray:
    return heads >> field[0] & (1 << field[1]) - 1
