"""Decision lists of threshold rules, learned by sequential covering.

Rules are grown by FOIL's information gain and pruned on a holdout set, as in Fürnkranz and Widmer,
"Incremental Reduced Error Pruning" (1994).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column

from funnelworks.functions.expressions import case_when

Examples = Mapping[str, np.ndarray]

# Hold out every Nth uncovered example of each class for pruning the next rule.
_HOLDOUT_DIVISOR = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds[Values: (np.ndarray, Column)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression returning the text of the first matching rule, or null if none match."""
    return case_when((rule.holds(features), str(rule)) for rule in rules).cast("string")


def learn_rules(
    examples: Examples, target: np.ndarray, min_precision: float, min_support: int
) -> tuple[Rule, ...]:
    """Learn an ordered list of rules that predict the positive examples, where ``target`` is true.

    Each rule is fitted on the examples not covered by earlier rules. Learning stops when the next
    rule would cover fewer than ``min_support`` positives or have precision below ``min_precision``.
    """
    rules = []
    while target.sum() >= max(min_support, 1):
        is_holdout = (
            np.where(target, np.cumsum(target), np.cumsum(~target)) % _HOLDOUT_DIVISOR
            == 0
        )
        conditions = _grow_rule(
            _select_examples(examples, ~is_holdout), target[~is_holdout]
        )
        rule = _prune_rule(
            conditions, examples, target, is_holdout, min_precision, min_support
        )
        if rule is None:
            break
        rules.append(rule)
        uncovered = ~rule.holds(examples)
        examples = _select_examples(examples, uncovered)
        target = target[uncovered]
    return tuple(rules)


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, target: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no split has positive gain."""
    conditions = []
    while not target.all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, target)
        ]
        if not splits:
            break
        _, best_condition = max(splits, key=operator.itemgetter(0))
        conditions.append(best_condition)
        covered = best_condition.holds(examples)
        examples, target = _select_examples(examples, covered), target[covered]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best positive-gain condition in each direction, scored by gain and then normalized margin."""
    unique_values, bin_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    counts_below = np.cumsum(np.bincount(bin_indices))[:-1]
    positives_below = np.cumsum(np.bincount(bin_indices, weights=target))[:-1]
    sides = {
        False: (positives_below, counts_below),
        True: (target.sum() - positives_below, len(target) - counts_below),
    }
    splits = []
    for above, (positives, counts) in sides.items():
        gains = positives * np.log2(np.maximum(positives, 1) / counts / target.mean())
        best_idx = int(gains.argmax())
        low, high = unique_values[best_idx : best_idx + 2]
        if gains[best_idx] > 0:
            threshold = min((low + high) / 2, np.nextafter(high, low))
            splits.append(
                (
                    (gains[best_idx], (high - low) / values.std()),
                    Condition(feature, above, float(threshold)),
                )
            )
    return splits


def _prune_rule(
    conditions: Sequence[Condition],
    examples: Examples,
    target: np.ndarray,
    is_holdout: np.ndarray,
    min_precision: float,
    min_support: int,
) -> Rule | None:
    """Return the best prefix of ``conditions`` that meets the support and precision thresholds, if any.

    The score is true positives minus false positives on the holdout set. Ties go to the shortest prefix.
    """
    scores = {}
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered = rule.holds(examples)
        if (
            target[covered].sum() >= min_support
            and target[covered].mean() >= min_precision
        ):
            holdout_target = target[covered & is_holdout]
            scores[rule] = holdout_target.sum() - (~holdout_target).sum()
    return max(scores, key=scores.get, default=None)
