"""Decision lists: ordered rules of threshold conditions, learned by sequential covering.

Rules are grown by information gain on two thirds of the examples and pruned on the other third
(Cohen, "Fast effective rule induction", 1995). Rules predict the minority class, and the majority
class is the default.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that predicts the label `verdict`.

    `n_covered` counts the examples that match this rule and no earlier one; `n_right` counts those
    it classifies correctly.
    """

    conditions: tuple[Condition, ...]
    verdict: bool
    n_covered: int
    n_right: int

    def sql(self) -> str:
        return " and ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """A binary classifier in which the first matching rule determines the prediction."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict_sql(self) -> str:
        return self._choose(
            [str(rule.verdict) for rule in self.rules], str(self.default)
        )

    def reason_sql(self) -> str:
        """Return SQL for the text of the first matching rule, or null if the default applies."""
        return self._choose([f"'{rule.sql()}'" for rule in self.rules], "string(null)")

    def _choose(self, outcomes: Sequence[str], otherwise: str) -> str:
        cases = [
            f"when {rule.sql()} then {outcome}"
            for rule, outcome in zip(self.rules, outcomes)
        ]
        return f"case {' '.join(cases)} else {otherwise} end" if cases else otherwise


def learn_decision_list(
    examples: Examples, labels: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Learn rules until the next one falls below `min_precision` or `min_support`.

    Support is the number of correct predictions. The examples must be in random order. Ties between
    conditions go to the earlier feature; if the classes are balanced, the default is true.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    in_prune_set = np.arange(len(labels)) % 3 == 2
    rules, uncovered = [], np.ones(len(labels), bool)
    while conditions := _grow_rule(examples, is_target, uncovered & ~in_prune_set):
        prefix_masks = np.logical_and.accumulate(
            [condition.holds(examples) for condition in conditions]
        )
        prune_masks = prefix_masks & uncovered & in_prune_set
        # Laplace-smoothed precision of each prefix; ties go to the shortest prefix.
        precision = ((prune_masks & is_target).sum(axis=1) + 1) / (
            prune_masks.sum(axis=1) + 2
        )
        best = int(precision.argmax())
        covered = prefix_masks[best] & uncovered
        n_covered = int(covered.sum())
        n_correct = int((covered & is_target).sum())
        if (
            n_correct < min_support
            or min(precision[best], n_correct / n_covered) < min_precision
        ):
            break
        rules.append(
            Rule(tuple(conditions[: best + 1]), not default, n_covered, n_correct)
        )
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until the rule is pure or no split has any gain."""
    conditions = []
    while (covered & is_target).any() and (covered & ~is_target).any():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[covered], is_target[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_splits(feature: str, values: np.ndarray, is_target: np.ndarray):
    """Yield (gain, condition) for the best upper bound and the best lower bound on a feature.

    Splits with a wide margin get a bonus, so that a threshold is not placed right next to the other
    class just to cover one or two more examples.
    """
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return
    n_below, n_target_below = (
        np.bincount(level_indices, w).cumsum()[:-1] for w in (None, is_target)
    )
    counts_by_side = {
        False: (n_below, n_target_below),
        True: (len(values) - n_below, is_target.sum() - n_target_below),
    }
    for above, (n_covered, n_target) in counts_by_side.items():
        gains = n_target * np.log2(
            np.maximum(n_target, 1) / n_covered / is_target.mean()
        )
        gains *= 1 + np.diff(levels) / np.ptp(levels)
        best = gains.argmax()
        yield gains[best], Condition(
            feature, above, _choose_round_threshold(*levels[best : best + 2].tolist())
        )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of [`low`, `high`]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )
