"""Ordered threshold rules for two classes, learned by sequential covering.

One rule at a time is grown on two thirds of the rows that are left, by adding the condition with
the best information gain, and then cut back to the prefix that does best on the other third. The
rows it covers are removed. Rules describe the rarer class; the commoner one is the default.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)
FeatureTable = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A feature is ``above`` a threshold, or else at most that."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """The test on arrays or on columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """A row that meets all conditions of some rule does not have the ``default`` label."""

    rules: tuple[Rule, ...]
    default: int

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """The number, from 1, of the first rule that a row meets, or null."""
        matched = when(lit(False), 0)
        for number, rule in enumerate(self.rules, 1):
            matched = matched.when(_matches_rule(rule, features), number)
        return matched

    def __str__(self) -> str:
        """The label as a SQL expression over the features."""
        tests = [" AND ".join(map(str, rule)) for rule in self.rules] or ["false"]
        branches = [f"  WHEN {test} THEN {1 - self.default}" for test in tests]
        return "\n".join(["CASE", *branches, f"  ELSE {self.default}", "END"])


def learn_decision_list(
    features: FeatureTable,
    labels: np.ndarray,
    weights: np.ndarray,
    min_support: int = 2,
) -> DecisionList:
    """Add rules while they are mostly right on held-out rows and explain ``min_support`` rows.

    Rows should come in random order. Without rows, or with classes of equal weight, the default
    is 1. Of equally good conditions, that on the first feature wins.
    """
    default = int(weights[labels == 1].sum() >= weights[labels == 0].sum())
    wanted = labels != default
    right, wrong = weights * wanted, weights * ~wanted
    left, rules = np.ones(len(labels), bool), []
    while (left & wanted).any():
        held_out = np.zeros(len(labels), bool)
        for group in (left & wanted, left & ~wanted):
            held_out[np.flatnonzero(group)[2::3]] = True
        grown = _grow_rule(features, right, wrong, left & ~held_out)
        if not grown:
            break
        rule, worth = _prune_rule(grown, features, right * held_out, wrong * held_out)
        covered = left & _matches_rule(rule, features)
        mostly_right = worth >= 0 and right[covered].sum() > wrong[covered].sum()
        if not mostly_right or (covered & wanted).sum() < min_support:
            break
        rules.append(rule)
        left &= ~covered
    return DecisionList(tuple(rules), default)


def _matches_rule(rule: Rule, features: Mapping[str, Values]) -> Values:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _grow_rule(
    features: FeatureTable, right: np.ndarray, wrong: np.ndarray, covered: np.ndarray
) -> Rule:
    rule = ()
    while wrong[covered].any():
        options = [
            option
            for name, values in features.items()
            for option in _find_best_splits(
                name, values[covered], right[covered], wrong[covered]
            )
        ]
        gain, condition = max(
            options, key=lambda option: option[0], default=(0.0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & condition.holds(features)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, right: np.ndarray, wrong: np.ndarray
) -> list[tuple[float, Condition]]:
    """For each direction, the threshold with the greatest FOIL gain, midway between two values."""
    levels, places = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    sums = np.cumsum(
        [np.bincount(places, right), np.bincount(places, right + wrong)], axis=1
    )
    below, total = sums[:, :-1], sums[:, -1:]
    cuts = []
    for above, (hits, rows) in ((True, total - below), (False, below)):
        lift = np.maximum(hits / rows, 1e-12) / (total[0] / total[1])
        gains = np.round(hits / total[0] * np.log2(lift), 9)
        best = int(gains.argmax())
        cuts.append(
            (gains[best], Condition(name, above, float(levels[best : best + 2].mean())))
        )
    return cuts


def _prune_rule(
    rule: Rule, features: FeatureTable, right: np.ndarray, wrong: np.ndarray
) -> tuple[Rule, float]:
    """The shortest prefix with the most weight right over wrong, and that margin."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    margins = [
        (right - wrong)[_matches_rule(prefix, features)].sum() for prefix in prefixes
    ]
    best = int(np.argmax(margins))
    return prefixes[best], margins[best]
