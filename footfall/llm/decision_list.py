"""Decision lists of threshold rules, learned by sequential covering (IREP*; Cohen, 1995)."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Every third example is held out of the growing set and used to prune the rules.
PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_rules: int,
    min_support: int,
) -> list[Rule]:
    """Learn rules that cover the positive examples. The examples must be in random order.

    Each rule is grown until it covers no negatives and pruned on held-out examples, and then the
    examples it covers are removed. Learning stops at the first rule that covers fewer than
    ``min_support`` positives, or has an error rate above 50% on the pruning set.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    is_holdout = np.arange(len(labels)) % PRUNING_STRIDE == PRUNING_STRIDE - 1
    while len(rules) < max_rules:
        conditions = _grow_rule(features, labels, uncovered & ~is_holdout)
        if not conditions:
            break
        prefixes = [Rule(conditions[: length + 1]) for length in range(len(conditions))]
        prune_set = uncovered & is_holdout
        scores = [
            _pruning_score(labels[prefix.holds(features) & prune_set])
            for prefix in prefixes
        ]
        rule = prefixes[np.argmax(scores)]
        covered = rule.holds(features) & uncovered
        if (
            max(scores) < 0
            or _pruning_score(labels[covered]) <= 0
            or labels[covered].sum() < min_support
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _pruning_score(covered_labels: np.ndarray) -> float:
    """Return the fraction of positive examples minus the fraction of negative examples."""
    return 2 * covered_labels.mean() - 1 if len(covered_labels) else 0.0


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    conditions = []
    while labels[covered].any() and not labels[covered].all():
        candidates = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], labels[covered])
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda split: split[:2])[2])
        covered = covered & conditions[-1].holds(features)
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (FOIL gain, relative gap width, condition) for the best split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(labels) - total_below),
    }
    splits = []
    for above, (positives, total) in counts_by_direction.items():
        gain = positives * np.log2(np.maximum(positives, 1) / total / labels.mean())
        if gain.max(initial=0) > 0:
            low, high = unique_values[gain.argmax() :][:2]
            gap = (high - low) / (unique_values[-1] - unique_values[0])
            splits.append(
                (gain.max(), gap, Condition(name, above, _round_between(low, high)))
            )
    return splits


def _round_between(low: float, high: float) -> float:
    """Return a rounded threshold near the midpoint, always within ``[low, high)``."""
    midpoint = round(float(low + high) / 2, math.ceil(-math.log10((high - low) / 2)))
    return midpoint if low <= midpoint < high else float(low)
