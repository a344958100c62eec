"""Classify text quality using interpretable rules learned from labelled documents.

Statistics and predictions are row-level Spark SQL expressions, so they need no shuffle or Python
UDFs. Words are split on ASCII whitespace, and lines are split on LF.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.sql import literal, named, struct
from skyloom.llm.decision_list import DecisionList, learn_decision_list
from skyloom.llm.steps import passthrough_columns, column, let, pack_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# Features available to the rules, derived from the text statistics.
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "word_variety": "ln(1 + n_distinct_words) / ln(1 + greatest(n_words, 1))",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def add_text_statistics(
    docs: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add counts over the full `text` and the `FEATURES` to the columns in `keep` (default all).

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any repeated word trigram. A null text is treated
    as empty and produces zeros. Added columns replace existing ones with the same name.
    """

    def count_matches(pattern: str) -> str:
        return f"regexp_count(coalesce(text, ''), {literal(pattern)})"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr("words"),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches("[0-9]"),
    }
    stats_expr = struct(
        **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
    )
    stats_expr = let(
        "words", r"array_remove(split(coalesce(text, ''), '\\s'), '')", stats_expr
    )
    stats_expr = let(
        "lines",
        r"filter(split(coalesce(text, ''), '\n'), line -> line rlike '\\S')",
        stats_expr,
    )
    passthrough = pack_columns(
        passthrough_columns(docs, [*count_exprs, *FEATURES], keep)
    )
    # Use a generator so the counts are evaluated once, however many features and filters use them.
    with_counts = docs.select(passthrough, "text").selectExpr(
        "given", f"inline(array({stats_expr}))"
    )
    return with_counts.select("given.*", *count_exprs, *named(**FEATURES))


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> DecisionList:
    """Learn a decision list from `docs` and `labels` (`doc_id`, `quality`: 1 is good, 0 is bad).

    Training samples the `max_examples` labelled documents with the lowest id hashes, which bounds
    the data broadcast and collected. Null labels are ignored, conflicting labels resolve to bad,
    and duplicate rows count once. With no examples, no rules are learned and all texts pass.
    """
    sample = (
        labels.where("quality is not null")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*named(good="min(int(quality)) > 0"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = ["n_words", *FEATURES]
    rows = sorted(
        add_text_statistics(labelled, ["doc_id", "good"])
        .groupBy("doc_id")
        .agg(F.min(F.struct("good", *features)).alias("example"))
        .select(F.xxhash64("doc_id"), "example.*")
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in features}
    is_good = np.array([row.good for row in rows], bool)
    return learn_decision_list(examples, is_good, min_precision, min_support)


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, keep: Sequence[str] | None = None
) -> DataFrame:
    """Extend `add_text_statistics` with `base_failed`, `kept` and the matching `rule`, if any.

    A text fails regardless of the learned rules if it has fewer than `MIN_WORDS` words (including
    null and empty texts) or more than `MAX_REPEAT_PERCENT` percent repeated words. Rows are
    evaluated independently, so duplicates get identical results and empty input gives empty output.
    """
    base_failed_expr = f"(n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words)"
    result_exprs = {
        "base_failed": base_failed_expr,
        "kept": f"not {base_failed_expr} and {rules.verdict_sql()}",
        "rule": rules.reason_sql(),
    }
    with_stats = add_text_statistics(
        docs, passthrough_columns(docs, list(result_exprs), keep)
    )
    return with_stats.select(*map(column, with_stats.columns), *named(**result_exprs))


def _repeated_words_expr(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting packed (hash, position) integers first leaves few trigrams to compare as strings.
    """
    trigram = f"{words}[i], {words}[i + 1], {words}[i + 2]"
    packed_key = f"shiftleft(bigint(hash({trigram})), 32) + i"
    packed_keys = (
        f"transform(slice({words}, 3, size({words})), (third, i) -> {packed_key})"
    )
    candidate_positions = f"transform({_duplicates_expr(packed_keys, 'shiftright({}, 32)')}, n -> int(n & 2147483647))"
    candidate_trigrams = f"transform({candidate_positions}, i -> struct(concat_ws(' ', {trigram}) as spelling, i as at))"
    covered_positions = f"transform({_duplicates_expr(candidate_trigrams, '{}.spelling')}, w -> sequence(w.at, w.at + 2))"
    return f"size(array_distinct(flatten({covered_positions})))"


def _duplicates_expr(array_expr: str, key_template: str) -> str:
    """Build a SQL expression that selects the array elements with a duplicate key.

    `key_template` is a format string that must extract an element's leading sort key.
    """
    key, prev_key, next_key = map(
        key_template.format, ("one", "get(sorted, k - 1)", "get(sorted, k + 1)")
    )
    filter_expr = (
        f"filter(sorted, (one, k) -> ({key}) = ({prev_key}) or ({key}) = ({next_key}))"
    )
    return let("sorted", f"sort_array({array_expr})", filter_expr)
