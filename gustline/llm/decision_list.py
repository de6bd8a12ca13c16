"""Learn a decision list of threshold rules by sequential covering, using only Spark aggregations.

Each rule is grown on two thirds of the examples, one condition at a time, then pruned to the prefix that performs best
on the held-out third. The examples it covers are removed, and the next rule is learned from the rest.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log, pmod, when, xxhash64

# Candidate thresholds lie between log-scale bins (this many per factor of e), so histograms don't grow with row count.
_BINS_PER_E = 32
_MIN_SUPPORT = 2


class Condition(NamedTuple):
    """A predicate of the form `statistic > threshold` or `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a boolean Spark expression."""
        return (
            col(self.statistic) > self.threshold
            if self.above
            else col(self.statistic) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A conjunction of conditions. Its string representation is valid SQL."""

    conditions: tuple[Condition, ...] = ()

    def holds(self) -> Column:
        """Return the rule as a boolean Spark expression."""
        return reduce(
            and_, (condition.holds() for condition in self.conditions), lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a `CASE WHEN` expression that returns the SQL text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


def learn_rules(examples: DataFrame, feature_cols: Sequence[str]) -> list[Rule]:
    """Learn rules that select the examples whose `target` is true, from non-null, non-negative features.

    `examples` must be materialized and include `doc_id`, whose hash splits it into growing and pruning sets. Learning
    stops when the next rule has more false positives than true positives on the pruning set. A rule stops growing when
    its next condition would save fewer bits in encoding the labels than it costs to encode. Ties in gain are broken by
    the widest gap around the threshold, then by purity, then by the feature name that sorts last.
    """
    in_pruning_set = pmod(xxhash64("doc_id"), lit(3)) == 0
    rules: list[Rule] = []
    while True:
        grown_rule = _grow_rule(examples.filter(~in_pruning_set), feature_cols)
        rule = (
            _prune_rule(examples.filter(in_pruning_set), grown_rule)
            if grown_rule.conditions
            else None
        )
        if rule is None:
            return rules
        rules.append(rule)
        examples = examples.filter(~rule.holds())


class _Split(NamedTuple):
    """A candidate condition with its ranking criteria, in priority order, and its entropy reduction in bits."""

    gain: float
    gap: float
    is_pure: bool
    condition: Condition
    saved_bits: float


def _grow_rule(examples: DataFrame, feature_cols: Sequence[str]) -> Rule:
    rule = Rule()
    while True:
        histograms = groupby(
            _collect_histograms(examples.filter(rule.holds()), feature_cols),
            lambda row: row.statistic,
        )
        splits = [
            split for _, bins in histograms for split in _generate_splits(list(bins))
        ]
        best = max(splits, default=None)
        if (
            best is None
            or best.gain <= 0
            or (rule.conditions and best.saved_bits <= math.log2(len(splits)))
        ):
            return rule
        rule = Rule((*rule.conditions, best.condition))
        if best.is_pure:
            return rule


def _collect_histograms(examples: DataFrame, feature_cols: Sequence[str]) -> list[Row]:
    values = examples.unpivot(
        "target",
        [col(name).cast("double") for name in feature_cols],
        "statistic",
        "value",
    )
    bins = values.groupBy("statistic", floor(log("value") * _BINS_PER_E)).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        count_if("target").alias("targets"),
        F.count("*").alias("rows"),
    )
    return sorted(bins.collect(), key=lambda row: (row.statistic, row.least))


def _generate_splits(bins: list[Row]) -> Iterator[_Split]:
    """Yield the `<=` and `>` splits between adjacent bins of a feature's histogram, with their FOIL information gain."""
    positives = sum(row.targets for row in bins)
    total = sum(row.rows for row in bins)
    positives_below = total_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        positives_below = positives_below + lower_bin.targets
        total_below = total_below + lower_bin.rows
        sides = {
            False: (positives_below, total_below),
            True: (positives - positives_below, total - total_below),
        }
        saved_bits = _entropy_bits(positives, total) - sum(
            _entropy_bits(*side) for side in sides.values()
        )
        for is_above, (true_positives, covered) in sides.items():
            if true_positives >= _MIN_SUPPORT:
                condition = Condition(
                    lower_bin.statistic,
                    is_above,
                    _round_between(lower_bin.greatest, upper_bin.least),
                )
                gain = true_positives * math.log2(
                    true_positives * total / (covered * positives)
                )
                yield _Split(
                    gain,
                    1 - lower_bin.greatest / upper_bin.least,
                    true_positives == covered,
                    condition,
                    saved_bits,
                )


def _entropy_bits(positives: int, total: int) -> float:
    """Return the number of bits needed to encode the labels of `total` examples with the given positive count."""
    return -sum(
        count * math.log2(count / total)
        for count in (positives, total - positives)
        if count
    )


def _round_between(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(examples: DataFrame, grown_rule: Rule) -> Rule | None:
    """Return the shortest prefix that maximizes true minus false positives, or None if that margin is negative."""
    prefixes = [
        Rule(grown_rule.conditions[: i + 1]) for i in range(len(grown_rule.conditions))
    ]
    margins = [
        2 * count_if(rule.holds() & col("target")) - count_if(rule.holds())
        for rule in prefixes
    ]
    margins = list(examples.agg(*margins).first())
    return prefixes[margins.index(max(margins))] if max(margins) >= 0 else None
