"""A BM25 inverted index, searched by block-max WAND for all entries above a threshold.

Scores are normalised by the entry's BM25 score against itself. All posting lists are split into
blocks at the same entry ids, and each block stores its maximum impact (Ding and Suel, "Faster
top-k document retrieval using block-max indexes", 2011). An entry's most frequent terms together
score below its threshold, so a match must contain one of the remaining, *essential* terms. Only
those select candidate entry ranges: a frequent term selects none, however long its posting list.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)

K1, B = 1.2, 0.75
# Impacts are integers so that bounds and scores sum exactly. Every threshold is scaled to this.
_THRESHOLD = 1 << 20

_BLOCK_ENTRIES = 8
_RANGES_PER_BATCH = 1 << 12


class InvertedIndex(NamedTuple):
    """Postings sorted by entry range, term and entry; `*_offsets` hold each segment's start."""

    n_entries: int
    own_scores: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    block_offsets: np.ndarray
    block_terms: np.ndarray
    block_maxima: np.ndarray
    range_offsets: np.ndarray
    essential_offsets: np.ndarray
    essential_ranges: np.ndarray


class CollectionStats(NamedTuple):
    """A collection's entry count, total term occurrences and per-term document frequencies."""

    n_entries: int
    n_uses: int
    spreads: np.ndarray


def build_index(
    terms: np.ndarray,
    entry_sizes: np.ndarray,
    n_terms: int,
    min_score: float,
    run_terms: int | None = None,
    stats: CollectionStats | None = None,
) -> InvertedIndex:
    """Index entries given as concatenated zero-based term ids, using global `stats` if provided.

    An entry's threshold is `min_score`, or less if any `run_terms` consecutive terms score less.
    """
    n_entries = len(entry_sizes)
    entry_ids = parent_indices(entry_sizes)
    keys = (
        entry_ids // _BLOCK_ENTRIES * n_terms + terms
    ) * _BLOCK_ENTRIES + entry_ids % _BLOCK_ENTRIES
    _, first_idx, postings, term_freq = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    terms = terms[first_idx].astype(np.int64)
    entries = entry_ids[first_idx]
    stats = stats or CollectionStats(n_entries, entry_sizes.sum(), np.bincount(terms))
    doc_freq = stats.spreads[terms]
    idf = np.log(1 + (stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_ratio = entry_sizes[entries] * stats.n_entries / max(stats.n_uses, 1)
    weights = idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * length_ratio))

    thresholds = min_score * np.bincount(entries, weights)
    if run_terms:
        n_runs = entry_sizes - run_terms + 1
        starts = concat_ranges(sizes_to_offsets(entry_sizes)[:-1], n_runs)
        run_scores = sum(
            (weights / term_freq)[postings[starts + i]] for i in range(run_terms)
        )
        np.minimum.at(thresholds, parent_indices(n_runs), run_scores)
    impacts = np.floor(_THRESHOLD * weights / thresholds[entries]).astype(np.int64) + 1
    own_scores = np.bincount(entries, impacts).astype(np.int64)

    order = np.lexsort([-doc_freq, entries])
    cumulative_impacts = (
        impacts[order].cumsum() - sizes_to_offsets(own_scores)[entries[order]]
    )
    essential = order[cumulative_impacts >= _THRESHOLD]
    essential = sorted_distinct(
        terms[essential] << 32 | entries[essential] // _BLOCK_ENTRIES
    )
    offsets = run_offsets(entries // _BLOCK_ENTRIES, terms)
    block_starts = offsets[:-1]
    return InvertedIndex(
        n_entries=n_entries,
        own_scores=own_scores,
        entries=entries,
        impacts=impacts,
        block_offsets=offsets,
        block_terms=terms[block_starts],
        block_maxima=np.maximum.reduceat(impacts, block_starts),
        range_offsets=run_offsets(entries[block_starts] // _BLOCK_ENTRIES),
        essential_offsets=np.searchsorted(essential >> 32, np.arange(n_terms + 1)),
        essential_ranges=essential & 0xFFFFFFFF,
    )


def search(
    index: InvertedIndex, queries: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query, entry and score of every match that reaches the threshold.

    The (query, term) pairs must be sorted and distinct. A candidate range is pruned unless the
    query's block maxima in it sum to at least the threshold. WAND then runs vectorised over the
    remaining ranges of all queries.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_ids, searches, blocks in iter_candidate_blocks(index, queries, terms):
        active = (np.bincount(searches, index.block_maxima[blocks]) >= _THRESHOLD)[
            searches
        ]
        for hits, entries, scores in _wand_search(
            index, searches[active], blocks[active]
        ):
            results.append((query_ids[hits], entries, scores))
    queries, entries, scores = map(np.concatenate, zip(*results))
    return queries, entries, scores / index.own_scores[entries]


def iter_candidate_blocks(
    index: InvertedIndex, queries: np.ndarray, terms: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of (query id per range search, search id per block, block ids)."""
    query_keys = queries << 32 | terms
    n_ranges = np.diff(index.essential_offsets)[terms]
    candidates = index.essential_ranges[
        concat_ranges(index.essential_offsets[terms], n_ranges)
    ]
    candidates = sorted_distinct(np.repeat(queries, n_ranges) << 32 | candidates)
    for offset in range(0, len(candidates), _RANGES_PER_BATCH):
        query_ids, range_ids = np.divmod(
            candidates[offset : offset + _RANGES_PER_BATCH], 1 << 32
        )
        starts, stops = index.range_offsets[[range_ids, range_ids + 1]]
        searches = parent_indices(stops - starts)
        blocks = concat_ranges(starts, stops - starts)
        block_keys = query_ids[searches] << 32 | index.block_terms[blocks]
        in_query = (
            query_keys[np.searchsorted(query_keys[:-1], block_keys)] == block_keys
        )
        yield query_ids, searches[in_query], blocks[in_query]


def _wand_search(index: InvertedIndex, searches: np.ndarray, blocks: np.ndarray):
    """Yield the search ids, entries and scores of the hits, using one cursor per search and block.

    With cursors sorted by entry, the pivot is the first at which the cumulative block maxima reach
    the threshold, so no earlier entry can match. The pivot is scored once the first cursor points
    to it; until then the preceding cursors are advanced.
    """
    cursors = index.block_offsets[blocks]
    while searches.size:
        order = np.argsort(searches * index.n_entries + index.entries[cursors])
        searches = searches[order]
        blocks = blocks[order]
        cursors = cursors[order]
        offsets = run_offsets(searches)
        starts = offsets[:-1]
        group_idx = parent_indices(np.diff(offsets))
        entries = index.entries[cursors]
        maxima = index.block_maxima[blocks]
        upper_bounds = maxima.cumsum()
        upper_bounds -= (upper_bounds - maxima)[starts][group_idx]
        pivot_candidates = np.where(
            upper_bounds >= _THRESHOLD, entries, index.n_entries
        )
        pivots = np.minimum.reduceat(pivot_candidates, starts)
        aligned = entries[starts] == pivots
        at_pivot = np.flatnonzero(aligned[group_idx] & (entries == pivots[group_idx]))
        scores = np.bincount(
            group_idx[at_pivot], index.impacts[cursors[at_pivot]], len(starts)
        )
        hits = np.flatnonzero(scores >= _THRESHOLD)
        yield searches[starts[hits]], pivots[hits], scores[hits]

        targets = (pivots + aligned)[group_idx]
        ends = index.block_offsets[blocks + 1]
        unfinished = targets < index.n_entries
        to_advance = np.flatnonzero(unfinished & (entries < targets))
        while to_advance.size:
            cursors[to_advance] += 1
            to_advance = to_advance[cursors[to_advance] < ends[to_advance]]
            to_advance = to_advance[
                index.entries[cursors[to_advance]] < targets[to_advance]
            ]
        active = np.flatnonzero(unfinished & (cursors < ends))
        searches = searches[active]
        blocks = blocks[active]
        cursors = cursors[active]
