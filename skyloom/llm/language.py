"""Span-level language identification.

A word is a run of letters in a single script. Its candidates are the languages that used that
script in training, and they are scored with character n-grams. Viterbi decoding with a language
switch penalty then turns the word scores into spans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.llm.arrays import (
    to_list_array,
    update_hashes,
    sizes_to_offsets,
    concat_ranges,
)
from skyloom.llm.steps import derive_columns, iter_chunk_ranges
from skyloom.llm.switching import viterbi_spans
from skyloom.llm.words import (
    build_char_class_table,
    split_words_by_class,
    code_points,
    to_utf8_buffer,
)

UNDETERMINED = "und"
# The model has a fixed size per language, so this bounds what is collected and sent to the tasks.
MAX_LANGUAGES = 256

# Unicode names of the supported scripts. All other letters are grouped into one extra script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Ethiopic Khmer Mongolian "
    "Han Hiragana Katakana Hangul"
).split()

_LONGEST_GRAM = 3
_GRAM_BITS = 16
_N_GRAMS = 1 << _GRAM_BITS
# Each language's count vector holds hashed n-gram counts, followed by letter counts per script.
_N_COUNTS = _N_GRAMS + len(SCRIPTS) + 2
# Scores are fixed-point integers in units of 1/16 nat, so decoding is exact.
_LOG_PROB_SCALE = 16
# Weight of the uniform distribution mixed into each language's n-gram probabilities.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and script usage for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    script_of: np.ndarray


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.05
) -> LanguageModel:
    """Train a model from the n-gram and script counts of `text`, grouped by `lang`.

    A language uses a script if that script accounts for at least `min_script_share` of its letters.
    Rows with no language or no letters are ignored. Rows are not deduplicated.
    """
    labelled_df = docs.selectExpr("lang", "make_valid_utf8(text) as text").where(
        "lang is not null"
    )
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    script_patterns = [rf"[\p{{scx={script}}}&&[\p{{L}}\p{{M}}]]" for script in SCRIPTS]
    script_of = build_char_class_table([*script_patterns, r"\p{L}"])
    totals = (
        labelled_df.mapInArrow(
            partial(_count_ngrams_and_scripts, labels, script_of), "cell long, n double"
        )
        .groupBy("cell")
        .agg(*named(n="sum(n)"))
        .toArrow()
    )
    counts = np.zeros((len(labels), _N_COUNTS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed_ids = np.flatnonzero(counts.any(axis=1))
    ngram_probs, script_shares = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[observed_ids], [_N_GRAMS])
    )
    log_probs = np.log(
        (1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT / _N_GRAMS
    ).astype(np.float32)
    languages = [labels[label_id] for label_id in observed_ids]
    return LanguageModel(
        languages, log_probs, script_shares >= min_script_share, script_of
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    max_word_evidence: float = 6.0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` to the columns in `keep` (all columns by default).

    `spans` (`lang`, `start`, `end`) cover the whole text without overlap, using code point offsets.
    `lang_pred` is the language whose spans contain the most letters, with ties broken
    alphabetically, and `score` is its fraction of all letters. Letters in a script that no language
    uses are not attributed to any language. A language switch costs `switch_penalty` nats and each
    word's evidence is capped at `max_word_evidence` nats, so a name or loanword does not start a
    new span.

    If the text is null or has no letters, or the model has no languages, the result is "und" with
    a score of 0 and no spans. Rows are classified independently, so duplicates get the same result
    and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    predict = partial(
        _predict_languages,
        model,
        round(switch_penalty * _LOG_PROB_SCALE),
        round(max_word_evidence * _LOG_PROB_SCALE),
    )
    output_schema = "lang_pred string, score double, spans array<struct<lang string, start long, end long>>"
    return derive_columns(docs, "text", predict, output_schema, keep)


def _count_ngrams_and_scripts(
    labels: list[str], script_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(labels), _N_COUNTS))
    for batch in batches:
        for label in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            label_counts = counts[labels.index(label.as_py())]
            for start, stop in iter_chunk_ranges(texts):
                words = split_words_by_class(
                    pc.utf8_lower(texts[start:stop]), script_of
                )
                word_counts = np.bincount(words.codes)
                for ngrams, sizes in _hash_ngrams(words.vocabulary):
                    label_counts += np.bincount(
                        ngrams, np.repeat(word_counts, sizes), _N_COUNTS
                    )
                scripts, sizes = _get_scripts_and_lengths(words.vocabulary, script_of)
                label_counts += np.bincount(
                    _N_GRAMS + scripts, word_counts * sizes, _N_COUNTS
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hashed n-grams of the space-padded words and the count per word."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    points = code_points(to_utf8_buffer(padded)[0].tobytes().decode())
    sizes = pc.utf8_length(padded).to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]
    hashes = np.zeros(len(points) + 1, np.uint64)
    for offset in range(_LONGEST_GRAM):
        hashes = update_hashes(hashes[:-1], points[offset:])
        ngrams = (hashes >> np.uint64(64 - _GRAM_BITS)).view(np.int64)
        yield ngrams[concat_ranges(starts, sizes - offset)], sizes - offset


def _get_scripts_and_lengths(
    words: pa.Array, script_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_chars = code_points(
        to_utf8_buffer(pc.utf8_slice_codeunits(words, 0, 1))[0].tobytes().decode()
    )
    return script_of[first_chars].astype(np.int64), pc.utf8_length(words).to_numpy()


def _score_words(
    model: LanguageModel, words: pa.Array, max_evidence: int, script_penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return language-by-word scores, word lengths and a mask of words in a known script."""
    scripts, sizes = _get_scripts_and_lengths(words, model.script_of)
    has_known_script = model.uses_script.any(axis=0)[scripts]
    is_candidate = model.uses_script[:, scripts]
    scores = np.zeros(is_candidate.shape, np.float32)
    for ngrams, counts in _hash_ngrams(words):
        starts = sizes_to_offsets(counts)[:-1]
        for language in np.flatnonzero(is_candidate.any(axis=1)):
            scores[language] += np.add.reduceat(
                model.log_probabilities[language][ngrams], starts
            )
    best_scores = np.where(is_candidate, scores, scores.min()).max(axis=0)
    # Each character appears in n-grams of every order, so divide to avoid overcounting evidence.
    relative_scores = np.maximum(
        np.rint((scores - best_scores) * _LOG_PROB_SCALE / _LONGEST_GRAM), -max_evidence
    )
    return (
        np.where(
            is_candidate, relative_scores, -script_penalty * has_known_script
        ).astype(np.int32),
        sizes,
        has_known_script,
    )


def _predict_languages(
    model: LanguageModel, penalty: int, max_evidence: int, texts: pa.Array
) -> list:
    labels = pa.array([*model.languages, UNDETERMINED])
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    lowercased = pc.utf8_lower(pc.if_else(is_classifiable, texts, ""))
    words = split_words_by_class(lowercased, model.script_of)
    first_word_indices = span_langs = letter_counts = known_letter_counts = np.zeros(
        0, np.int64
    )
    if words.codes.size:
        # A script mismatch must cost more than switching language for one word and switching back.
        script_penalty = 2 * penalty + max_evidence + 1
        scores, sizes, has_known_script = _score_words(
            model, words.vocabulary, max_evidence, script_penalty
        )
        first_word_indices, span_langs = viterbi_spans(
            scores, words.codes, words.offsets, penalty
        )
        letter_counts = np.add.reduceat(sizes[words.codes], first_word_indices)
        known_letter_counts = np.add.reduceat(
            (sizes * has_known_script)[words.codes], first_word_indices
        )
    span_rows = np.searchsorted(words.offsets, first_word_indices, "right") - 1
    total_letters = np.bincount(span_rows, letter_counts, len(texts))
    letters_by_lang = np.zeros((len(texts), len(labels)))
    np.add.at(letters_by_lang, (span_rows, span_langs), known_letter_counts)
    predictions = np.where(
        total_letters > 0, letters_by_lang.argmax(axis=1), len(model.languages)
    )

    data, offsets = to_utf8_buffer(lowercased)
    starts = np.where(
        first_word_indices == words.offsets[span_rows],
        offsets[span_rows],
        words.byte_starts[first_word_indices],
    )
    stops = np.minimum(np.append(starts, len(data))[1:], offsets[span_rows + 1])
    positions = np.stack([offsets[span_rows], starts, stops]).astype(np.int64)
    positions -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), positions)
    fields = [labels.take(span_langs), *(positions[1:] - positions[0])]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return [
        labels.take(predictions),
        pa.array(letters_by_lang.max(axis=1) / np.maximum(total_letters, 1)),
        to_list_array(np.searchsorted(first_word_indices, words.offsets), spans),
    ]
