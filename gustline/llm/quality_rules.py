"""Interpretable quality filtering: two fixed rules, followed by a decision list learned from labelled documents."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gustline.llm.decision_list import Rule, first_matching_rule, learn_rules
from gustline.llm.labelled import get_training_labels
from gustline.llm.lookups import broadcast_if_small
from gustline.llm.text_statistics import RATIO_COLUMNS, text_statistics
from gustline.storage.scratch import materialize

STATISTICS = ("n_words", *RATIO_COLUMNS)


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds that apply regardless of the labels."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a predicate matching texts with too few words, or too many words in repeated windows."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive


class RuleResults(NamedTuple):
    """The learned rejection rules and the output of `apply_rules`."""

    rules: list[Rule]
    rows: DataFrame


def learn_and_apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    base_rules: BaseRules = BaseRules(),
) -> RuleResults:
    """Learn rules that predict label 0 from text statistics, and apply them to every document.

    Training uses all labels except held-out, null and conflicting ones. With no usable labels, only the base rules
    apply. Null and empty texts fail the base rules, and duplicate rows get the same result. If several rules match, the
    one learned first is reported. Long texts are processed without truncation, in O(n log n) time for n words.
    """
    statistics = materialize(text_statistics(docs), "statistics")
    training_labels = broadcast_if_small(
        get_training_labels(statistics, labels, label_col)
    )
    examples = statistics.filter(~base_rules.failed()).join(training_labels, "doc_id")
    examples = examples.select(
        "doc_id", *STATISTICS, (col("label") == 0).alias("target")
    )
    rules = learn_rules(materialize(examples, "examples"), STATISTICS)
    return RuleResults(rules, apply_rules(statistics, rules, base_rules))


def apply_rules(
    statistics: DataFrame, rules: list[Rule], base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Add `base_failed`, `rule` (the first matching rejection rule, if any) and `kept` columns to text statistics."""
    evaluated = statistics.withColumns(
        {"base_failed": base_rules.failed(), "rule": first_matching_rule(rules)}
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())
