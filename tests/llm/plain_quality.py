"""Pure-Python reference text features and sequential covering with exhaustive condition search."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from skyloom.llm.decision_list import _choose_round_threshold

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text: str) -> tuple:
    words = _WORD.findall(text)
    lines = list(filter(_WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_features(text: str) -> dict[str, float]:
    """Compute quality features for a text with at least one word."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = reference_statistics(
        text
    )
    n_lines = len(list(filter(_WORD.search, text.split("\n"))))
    return {
        "n_words": n_words,
        "mean_word_chars": n_chars / n_words,
        "symbols_per_word": n_symbols / n_words,
        "capital_share": sum(map(str.isupper, text)) / n_chars,
        "digit_share": sum(map(text.count, "0123456789")) / n_chars,
        "word_variety": math.log(1 + len(set(_WORD.findall(text))))
        / math.log(1 + n_words),
        "repeat_word_share": n_repeat_words / n_words,
        "dup_line_share": n_dup_lines / n_lines,
        "words_per_line": n_words / n_lines,
    }


def holds(rule: list[tuple], features: dict) -> bool:
    return all((features[name] > threshold) == above for name, above, threshold in rule)


def reference_rules(examples: list[dict], labels: list[bool]) -> list[list[tuple]]:
    """Learn rules for the positive class, each with at least 3 true positives and 75% precision."""

    def filter_covered(rule: list[tuple], indices: list[int]) -> list[int]:
        return [i for i in indices if holds(rule, examples[i])]

    def count_positives(indices: list[int]) -> int:
        return sum(labels[i] for i in indices)

    def score_conditions(indices: list[int]) -> Iterator[tuple[float, tuple]]:
        base_rate = count_positives(indices) / len(indices)
        for name in examples[0]:
            values = sorted({examples[i][name] for i in indices})
            for above in (False, True):
                for low, high in pairwise(values):
                    condition = name, above, _choose_round_threshold(low, high)
                    if n_positives := count_positives(
                        subset := filter_covered([condition], indices)
                    ):
                        margin_bonus = 1 + (high - low) / (values[-1] - values[0])
                        yield n_positives * math.log2(
                            n_positives / len(subset) / base_rate
                        ) * margin_bonus, condition

    def holdout_precision(rule: list[tuple]) -> float:
        holdout = [i for i in filter_covered(rule, remaining) if i % 3 == 2]
        return (count_positives(holdout) + 1) / (len(holdout) + 2)

    rules, remaining = [], list(range(len(examples)))
    while True:
        conditions, grow_set = [], [i for i in remaining if i % 3 != 2]
        while 0 < count_positives(grow_set) < len(grow_set):
            conditions.append(
                max(score_conditions(grow_set), key=lambda candidate: candidate[0])[1]
            )
            grow_set = filter_covered(conditions, grow_set)
        if not conditions:
            return rules
        rule = max(
            (conditions[: n + 1] for n in range(len(conditions))), key=holdout_precision
        )
        covered = filter_covered(rule, remaining)
        if (
            count_positives(covered) < 3
            or min(holdout_precision(rule), count_positives(covered) / len(covered))
            < 0.75
        ):
            return rules
        rules.append(rule)
        remaining = [i for i in remaining if i not in covered]
