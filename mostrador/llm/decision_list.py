"""Ordered threshold rules, learned by sequential covering.

Based on Fürnkranz and Widmer, "Incremental reduced error pruning" (1994), and Cohen, "Fast
effective rule induction" (1995). Each rule is grown one condition at a time on two thirds of the
examples not covered by earlier rules, then pruned to the best prefix on the held-out third.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of target-class examples that a condition must cover.
MIN_SUPPORT = 2


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of NumPy columns or on a Spark struct."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


class DecisionList(NamedTuple):
    """Ordered rejection rules.

    A row is rejected by the first rule whose conditions all hold. Unmatched rows are kept if
    `default` is true.
    """

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Column) -> Column:
        """Return whether to keep a row, given its feature struct."""
        return self._first_match(
            features, [False] * len(self.rules), F.lit(self.default)
        )

    def reason(self, features: Column) -> Column:
        """Return a description of the rule that rejects the row, or null if no rule matches."""
        descriptions = [" AND ".join(map(str, rule)) for rule in self.rules]
        return self._first_match(features, descriptions, F.lit(None).cast("string"))

    def _first_match(
        self, features: Column, outcomes: Sequence, otherwise: Column
    ) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(_coverage_mask(rule, features), outcome)
        return case_expr.otherwise(otherwise)


def learn_decision_list(features: Features, is_good: np.ndarray) -> DecisionList:
    """Learn rules that reject examples where `is_good` is false. Examples must be in random order.

    Training stops when no new rule has more true than false positives on held-out examples. The
    default is the majority class of the uncovered examples, or to keep the row if none remain.
    """
    rules: list[Rule] = []
    while rule := _learn_next_rule(features, ~is_good):
        rules.append(rule)
        uncovered = ~_coverage_mask(rule, features)
        features = _subset_features(features, uncovered)
        is_good = is_good[uncovered]
    return DecisionList(tuple(rules), bool(2 * is_good.sum() >= len(is_good)))


def _learn_next_rule(features: Features, is_bad: np.ndarray) -> Rule:
    """Grow and prune the next rule, returning an empty rule if none survives pruning.

    Each of three stratified folds is held out in turn, since a rare defect may be absent from one.
    """
    fold_ids = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3
    for held_out in (fold_ids == fold for fold in range(3)):
        rule = _grow_rule(_subset_features(features, ~held_out), is_bad[~held_out])
        if pruned_rule := _prune_rule(
            rule, _subset_features(features, held_out), is_bad[held_out]
        ):
            return pruned_rule
    return ()


def _grow_rule(features: Features, is_bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while is_bad.any() and not is_bad.all():
        candidates = [
            _find_best_condition(name, above, values, is_bad)
            for name, values in features.items()
            for above in (False, True)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(features)
        features, is_bad = _subset_features(features, covered), is_bad[covered]
    return rule


def _find_best_condition(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Find the threshold with the highest FOIL gain and return `((gain, gap), condition)`.

    `gap` is the normalized distance between the values on either side, for use as a tie-breaker.
    """
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = np.cumsum(is_bad[order])[:-1]
    num_covered = np.arange(1, len(values))
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / is_bad.mean()
    )
    gains[
        (sorted_values[:-1] == sorted_values[1:]) | (true_positives < MIN_SUPPORT)
    ] = 0
    best = gains.argmax()
    gap = abs(sorted_values[best + 1] - sorted_values[best]) / (values.std() or 1)
    return (gains[best], gap), Condition(
        name, above, float(sorted_values[best : best + 2].mean())
    )


def _prune_rule(rule: Rule, features: Features, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix that maximizes true positives minus false positives.

    The result is empty if no prefix scores above zero.
    """
    prefixes = [rule[:length] for length in range(len(rule) + 1)]
    scores = np.where(is_bad, 1, -1)
    return max(
        prefixes,
        key=lambda prefix: (
            scores[_coverage_mask(prefix, features)].sum() if prefix else 0
        ),
    )


def _coverage_mask(rule: Rule, features):
    covered = rule[0].holds(features)
    for condition in rule[1:]:
        covered = covered & condition.holds(features)
    return covered


def _subset_features(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}
