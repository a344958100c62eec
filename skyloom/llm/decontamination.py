"""Find benchmark items that have leaked into training documents.

Items are indexed as short, overlapping entries so that every n-gram is fully contained in one.
Terms are word trigrams, and each entry's score threshold is low enough for any of its n-grams to
reach. Each document is split into overlapping passages, and each passage is used as a query. Any
passage that shares an n-gram with an item therefore retrieves it. Candidates are then verified by
the overlap of the surrounding text with the question and the answer. The index is shipped to the
executors that scan the documents.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyloom.functions.sql import literal, named
from skyloom.llm.arrays import (
    to_list_array,
    update_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)
from skyloom.llm.steps import (
    passthrough_columns,
    derive_columns,
    pack_columns,
    stored,
    unpack_metadata,
)
from skyloom.llm.wand import CollectionStats, InvertedIndex, build_index, search
from skyloom.llm.words import Words, build_char_class_table, split_words_by_class
from skyloom.operators.joins import lookup
from skyloom.runtime import union_all

NGRAMS_PER_ENTRY = 4
PASSAGE_STRIDE = 56
# A larger benchmark is indexed and searched in several shards of about this size.
MAX_INDEX_BYTES = 16 << 20

_MEASURES = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds that define a leak.

    A passage retrieves an entry if it reaches `min_score` times the entry's own BM25 score, or the
    score of the entry's lowest-scoring n-gram of `ngram_words` words. The overlap of a part (the
    question or the answer) is the fraction of its words covered by n-grams shared with the text; a
    part shorter than an n-gram must match in full. An item has leaked if its parts with at least
    `min_overlap` have a total of at least `min_words` such words, which rules out chance matches.

    Regardless of overlap, it has also leaked if the text contains `min_run_words` of its words
    consecutively, `min_copied_words` of them in shared n-grams, or the whole item. Only items
    shorter than an n-gram are never flagged, as any text may contain them by chance.
    """

    min_score: float = 0.5
    ngram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10
    min_run_words: int = 13
    min_copied_words: int = 15

    def __post_init__(self) -> None:
        if min(self.min_run_words, self.min_copied_words) < self.ngram_words:
            raise ValueError(
                "min_run_words and min_copied_words must be ngram_words or more"
            )
        if self.min_words < 2 * self.ngram_words - 1:
            raise ValueError(
                "min_words must be more than two parts without an n-gram can have"
            )
        if not 0 < self.min_score <= 1 or self.ngram_words < 1:
            raise ValueError(
                "min_score must be above 0 and at most 1, and ngram_words positive"
            )

    @property
    def term_words(self) -> int:
        return min(self.ngram_words, 3)

    @property
    def entry_words(self) -> int:
        return self.ngram_words + NGRAMS_PER_ENTRY - 1


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark shard.

    In `words`, item `i` has its question at position `2 * i` and its answer at `2 * i + 1`.
    """

    item_ids: pa.Array
    words: Words
    word_digests: np.ndarray
    term_digests: np.ndarray
    entry_items: np.ndarray
    index: InvertedIndex
    classes: np.ndarray


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`; the last sentence is the answer."""
    question = f"regexp_extract(text, {literal(r'(?s)^.*[.?!:\n]\s+(?=\S)')}, 0)"
    answer = f"substring(text, length({question}) + 1)"
    return items.select("item_id", *named(question=question, answer=answer))


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    max_index_bytes: int = MAX_INDEX_BYTES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, a `contaminated` flag and the `leaks` found in its `text`.

    `items` has `item_id`, `question` and `answer`. Leaks are sorted by item, and each has
    `item_id`, `question_overlap`, `answer_overlap` and `score`, the mean over the item's entries of
    their best retrieval scores. Words are lowercased runs of letters and digits, so punctuation and
    layout do not hide a leak. Texts are searched in full and every item that reaches the threshold
    is verified, ties included.

    Null texts are treated as empty, and an empty question or answer has overlap 0. Items are
    deduplicated. Rows are evaluated independently, regardless of id, so duplicate rows get the same
    result and empty input gives empty output. The added columns replace those of the same names.
    """
    keep_columns = passthrough_columns(docs, ["contaminated", "leaks"], keep)
    return _with_leaks(docs, keep_columns, items, rules, max_index_bytes).select(
        *unpack_metadata(keep_columns),
        *named(contaminated="size(leaks) > 0", leaks="sort_array(leaks)"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per leak found by `flag_contaminated`, with its `doc_id`."""
    flagged = flag_contaminated(docs, items, rules, max_index_bytes)
    return flagged.selectExpr("doc_id", "inline(leaks)")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    docs_with_leaks = _with_leaks(docs, docs.columns, items, rules, max_index_bytes)
    return docs_with_leaks.where("size(leaks) = 0").select(
        *unpack_metadata(docs.columns)
    )


def _with_leaks(
    docs: DataFrame,
    keep_columns: Sequence[str],
    items: DataFrame,
    rules: ContaminationRules,
    max_index_bytes: int,
) -> DataFrame:
    """Return each row's `leaks` and `keep_columns`, with all but `text` packed by `pack_columns`."""
    char_classes = build_char_class_table(
        [r"[\p{L}\p{M}\p{N}]"], r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    )
    measure_fields = ", ".join(f"{measure} double" for measure in _MEASURES)
    leaks_type = f"array<struct<item_id {items.schema['item_id'].dataType.simpleString()}, {measure_fields}>>"
    items, n_shards = _partition_items(items, max_index_bytes)
    doc_freqs, n_entries, n_terms = _count_terms(items, char_classes, rules)

    def search_shard(df: DataFrame, shard_id: int, passthrough: list[str]) -> DataFrame:
        shard_items = (
            items.where(f"part = {shard_id}").orderBy(*items.columns).toArrow()
        )
        term_stats = (
            doc_freqs.where(f"array_contains(parts, {shard_id})")
            .drop("parts")
            .toArrow()
        )
        benchmark = _index_items(
            shard_items, char_classes, rules, term_stats, n_entries, n_terms
        )
        search_batch = partial(_search_texts, benchmark, rules)
        return derive_columns(
            df, "text", search_batch, f"leaks {leaks_type}", passthrough
        )

    packed_docs = docs.select(
        pack_columns([name for name in keep_columns if name != "text"]), "text"
    )
    passthrough = ["given", "text"] if "text" in keep_columns else ["given"]
    *earlier_shards, last_shard = range(n_shards)
    if not earlier_shards:
        return search_shard(packed_docs, last_shard, passthrough)

    # For all shards but the last, materialize only the leaks, keyed by the hash of the text.
    packed_docs = packed_docs.selectExpr(
        "*", "unhex(sha2(coalesce(text, ''), 256)) as digest"
    )
    hits = union_all(
        stored(
            search_shard(packed_docs, shard_id, ["digest"])
            .where("size(leaks) > 0")
            .distinct()
        )
        for shard_id in earlier_shards
    )
    hits = stored(
        hits.groupBy("digest").agg(*named(earlier="flatten(collect_list(leaks))"))
    )
    docs_with_leaks = search_shard(
        lookup(packed_docs, hits, ["digest"]), last_shard, [*passthrough, "earlier"]
    )
    return docs_with_leaks.selectExpr(
        *passthrough, "coalesce(earlier, array()) || leaks as leaks"
    )


def _partition_items(items: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Deduplicate items and hash-partition them into shards of up to about `max_bytes`.

    Returns the items, with their shard id in `part`, and the number of shards.
    """
    items = items.select(
        "item_id",
        *(F.make_valid_utf8(name).alias(name) for name in ("question", "answer")),
    )
    items = items.fillna("", ["question", "answer"]).distinct()
    (n_bytes,) = items.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 16)"
    ).first()
    n_shards = ceil((n_bytes or 1) / max_bytes)
    shard_expr = f"pmod(xxhash64(item_id, question, answer), {n_shards})"
    return items.selectExpr("*", f"{shard_expr} as part"), n_shards


def _count_terms(
    items: DataFrame, char_classes: np.ndarray, rules: ContaminationRules
) -> tuple[DataFrame, int, int]:
    """Compute BM25 collection statistics across all shards.

    Returns each `term` with its document frequency over entries (`spread`) and the shards that
    contain it (`parts`), followed by the total numbers of entries and term occurrences.
    """

    def build_entries(texts: pa.Array) -> list[pa.Array]:
        words = split_words_by_class(pc.utf8_lower(texts), char_classes)
        n_entries, sizes, terms = _build_index_entries(
            _hash_vocabulary(words)[words.codes], words.offsets, rules
        )
        return [
            to_list_array(
                sizes_to_offsets(n_entries),
                to_list_array(sizes_to_offsets(sizes), terms),
            )
        ]

    texts = items.selectExpr("part", "concat(question, ' ', answer) as text")
    entries = derive_columns(
        texts, "text", build_entries, "entries array<array<long>>", ["part"]
    )
    entries = stored(entries.selectExpr("part", "explode(entries) as terms"))
    doc_freqs = (
        entries.selectExpr("part", "explode(array_distinct(terms)) as term")
        .groupBy("term")
        .agg(*named(spread="count(*)", parts="collect_set(part)"))
    )
    return (
        stored(doc_freqs),
        *entries.selectExpr("count(*)", "coalesce(sum(size(terms)), 0)").first(),
    )


def _hash_vocabulary(words: Words) -> np.ndarray:
    """Hash each vocabulary word. Unlike dictionary codes, hashes are consistent across shards."""
    word_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    return np.array([xxh3_64_intdigest(word) for word in word_bytes], np.uint64)


def _hash_terms_at(
    digests: np.ndarray, positions: np.ndarray, rules: ContaminationRules
) -> np.ndarray:
    terms = np.uint64(0)
    for offset in range(rules.term_words):
        terms = update_hashes(terms, digests[positions + offset])
    return terms.view(np.int64)


def _build_index_entries(
    digests: np.ndarray, offsets: np.ndarray, rules: ContaminationRules
) -> tuple[np.ndarray, ...]:
    """Return the entry count per item, the term count per entry, and the term digests."""
    n_ngrams = np.maximum(np.diff(offsets) - rules.ngram_words + 1, 0)
    n_entries = -(-n_ngrams // NGRAMS_PER_ENTRY)
    items = parent_indices(n_entries)
    starts = offsets[items] + NGRAMS_PER_ENTRY * concat_ranges(
        np.zeros_like(n_entries), n_entries
    )
    sizes = (
        np.minimum(rules.entry_words, offsets[items + 1] - starts)
        - rules.term_words
        + 1
    )
    return (
        n_entries,
        sizes,
        _hash_terms_at(digests, concat_ranges(starts, sizes), rules),
    )


def _index_items(
    items: pa.Table,
    char_classes: np.ndarray,
    rules: ContaminationRules,
    term_stats: pa.Table,
    total_entries: int,
    total_terms: int,
) -> _BenchmarkIndex:
    """Index one benchmark shard, weighting terms by the global statistics from `_count_terms`."""
    qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    texts = pa.array([text for pair in qa_pairs for text in pair], pa.string())
    words = split_words_by_class(pc.utf8_lower(texts), char_classes)
    digests = _hash_vocabulary(words)
    n_entries, sizes, terms = _build_index_entries(
        digests[words.codes], words.offsets[::2], rules
    )
    term_digests, doc_freqs = (
        column.to_numpy() for column in term_stats.sort_by("term").columns
    )
    global_stats = CollectionStats(total_entries, total_terms, doc_freqs)
    terms = np.searchsorted(term_digests, terms)
    terms_per_ngram = rules.ngram_words - rules.term_words + 1
    index = build_index(
        terms, sizes, len(term_digests), rules.min_score, terms_per_ngram, global_stats
    )
    ids = items["item_id"].combine_chunks()
    return _BenchmarkIndex(
        ids,
        words,
        digests,
        term_digests,
        parent_indices(n_entries),
        index,
        char_classes,
    )


def _search_texts(
    benchmark: _BenchmarkIndex, rules: ContaminationRules, texts: pa.Array
) -> list[pa.Array]:
    leak_records = np.array(sorted(_iter_leaks(benchmark, rules, texts))).reshape(
        -1, 2 + len(_MEASURES)
    )
    rows, items, *measures = leak_records.T
    ids = benchmark.item_ids.take(items.astype(np.int64))
    leaks = pa.StructArray.from_arrays([ids, *measures], ["item_id", *_MEASURES])
    return [to_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), leaks)]


def _iter_leaks(
    benchmark: _BenchmarkIndex, rules: ContaminationRules, texts: pa.Array
) -> Iterator[tuple]:
    """Yield the row index, item index and measures of each leak in `texts`."""
    words = split_words_by_class(pc.utf8_lower(texts), benchmark.classes)
    benchmark_codes = pc.index_in(
        words.vocabulary, benchmark.words.vocabulary
    ).fill_null(-1)
    codes = benchmark_codes.to_numpy().take(words.codes)
    n_passages = -(-np.diff(words.offsets) // PASSAGE_STRIDE)
    rows = parent_indices(n_passages)
    starts = words.offsets[rows] + PASSAGE_STRIDE * concat_ranges(
        np.zeros_like(n_passages), n_passages
    )
    stops = np.minimum(
        starts + PASSAGE_STRIDE + rules.entry_words - 1, words.offsets[rows + 1]
    )
    hits = search(
        benchmark.index, *_build_passage_queries(benchmark, rules, codes, starts, stops)
    )

    candidates = defaultdict(lambda: (set(), {}))
    for passage, entry, score in zip(*(column.tolist() for column in hits)):
        passages, scores = candidates[rows[passage], benchmark.entry_items[entry]]
        passages.add(passage)
        scores[entry] = max(scores.get(entry, 0), score)

    for (row, item), (passages, scores) in candidates.items():
        item_start, answer_start, item_end = benchmark.words.offsets[
            2 * item : 2 * item + 3
        ].tolist()
        if len(scores) * rules.entry_words < _min_overlap_words(
            answer_start - item_start, item_end - answer_start, rules
        ):
            continue
        window_bounds = np.array(
            [
                (starts[n] - (item_end - item_start), stops[n] + item_end - item_start)
                for n in passages
            ]
        )
        windows = [
            codes[a:b].tolist()
            for a, b in window_bounds.clip(*words.offsets[row : row + 2])
        ]
        question = benchmark.words.codes[item_start:answer_start]
        answer = benchmark.words.codes[answer_start:item_end]
        leaked, overlaps = _verify_leak(
            question.tolist(), answer.tolist(), windows, rules
        )
        if leaked:
            (n_entries,) = np.diff(
                np.searchsorted(benchmark.entry_items, [item, item + 1])
            )
            yield row, item, fsum(scores.values()) / n_entries, *overlaps


def _build_passage_queries(
    benchmark: _BenchmarkIndex,
    rules: ContaminationRules,
    codes: np.ndarray,
    starts: np.ndarray,
    stops,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (passage, term id) pairs for the indexed terms, as two parallel arrays.

    Out-of-vocabulary words have the code -1.
    """
    oov_cumsum = sizes_to_offsets(codes < 0)
    positions = np.flatnonzero(
        oov_cumsum[rules.term_words :] == oov_cumsum[: -rules.term_words]
    )
    digests = _hash_terms_at(
        np.append(benchmark.word_digests, np.uint64(0))[codes], positions, rules
    )
    term_ids = np.searchsorted(benchmark.term_digests, digests)
    in_index = term_ids < len(benchmark.term_digests)
    in_index[in_index] = benchmark.term_digests[term_ids[in_index]] == digests[in_index]
    term_starts, term_stops = np.searchsorted(
        positions[in_index], [starts, stops - rules.term_words + 1]
    )
    sizes = np.maximum(term_stops - term_starts, 0)
    pairs = sorted_distinct(
        parent_indices(sizes) << 32
        | term_ids[in_index][concat_ranges(term_starts, sizes)]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _min_overlap_words(
    question_words: int, answer_words: int, rules: ContaminationRules
) -> int:
    """Return the minimum number of an item's words that shared n-grams must cover for a leak."""
    # A question or answer shorter than an n-gram counts toward `min_words` without sharing one.
    short_part_words = sum(
        size for size in (question_words, answer_words) if size < rules.ngram_words
    )
    thresholds = (
        rules.min_words - short_part_words,
        rules.min_run_words,
        rules.min_copied_words,
    )
    return min(question_words + answer_words, *thresholds)


def _verify_leak(
    question: list[int],
    answer: list[int],
    windows: list[list[int]],
    rules: ContaminationRules,
) -> tuple[bool, list[float]]:
    """Return whether an item leaked into the text `windows`, and its question and answer overlaps."""
    parts = (question, answer)
    full_item = question + answer
    overlap_counts = [
        _count_overlap_words(part, windows, rules.ngram_words) for part in parts
    ]
    overlaps = [
        n_words / max(len(part), 1) for n_words, part in zip(overlap_counts, parts)
    ]
    n_matched_words = sum(
        n
        for n, overlap in zip(overlap_counts, overlaps)
        if overlap >= rules.min_overlap
    )
    leaked = n_matched_words >= rules.min_words
    if not leaked and len(full_item) >= rules.ngram_words:
        leaked = (
            _count_overlap_words(full_item, windows, rules.min_run_words) > 0
            or _count_overlap_words(full_item, windows, rules.ngram_words)
            >= rules.min_copied_words
        )
    return leaked, overlaps


def _count_overlap_words(
    item_words: list[int], windows: list[list[int]], ngram_words: int
) -> int:
    """Count the `item_words` covered by an n-gram that also occurs in one of the `windows`."""
    size = min(ngram_words, len(item_words))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(size)))

    window_ngrams = {ngram for window in windows for ngram in iter_ngrams(window)}
    match_starts = (
        start
        for start, ngram in enumerate(iter_ngrams(item_words))
        if ngram in window_ngrams
    )
    return len({start + shift for start in match_starts for shift in range(size)})
