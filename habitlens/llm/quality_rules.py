"""Quality filtering with interpretable rules learned from labelled documents.

Statistics and rules are native Spark expressions, evaluated during the scan without a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from habitlens.functions.arrays import evaluate_once
from habitlens.llm.columns import with_struct_fields
from habitlens.llm.decision_list import DecisionList, learn_decision_list
from habitlens.llm.samples import compute_class_weights, sample_rows
from habitlens.llm.text_statistics import RATIOS, features, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 4000,
) -> DecisionList:
    """Fit a decision list on up to ``rows_per_class`` documents per class: good (1) and bad (0).

    Documents that fail the base checks are excluded from training, since no rule can override those
    checks. Without usable labels the list has no rules; see ``sample_rows`` for how null and
    duplicate labels are handled.
    """
    sample_df, class_sizes = sample_rows(docs, labels, label, rows_per_class, key, text)

    def build_feature_array(stats: Column) -> Column:
        return array(
            _fails_base_checks(stats).cast("double"), *features(stats).values()
        )

    features_df = sample_df.select(
        "draw", "label", evaluate_once(text_statistics("text"), build_feature_array)
    )
    rows = sorted(features_df.collect())
    targets = np.array([row[1] for row in rows], int)
    base_failed, *feature_columns = (
        np.array([row[2] for row in rows]).reshape(-1, len(RATIOS) + 1).T
    )
    base_passed = base_failed == 0
    feature_table = {
        name: column[base_passed] for name, column in zip(RATIOS, feature_columns)
    }
    return learn_decision_list(
        feature_table,
        targets[base_passed],
        compute_class_weights(targets, class_sizes)[base_passed],
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add the ``text_statistics`` columns, ``base_failed``, the first matching ``rule`` and ``kept``.

    A text fails the base checks if it has fewer than 20 words or over 30% of its words are in
    repeated n-grams, so null and empty texts always fail. ``kept`` is true if the text passes the
    base checks and the rules classify it as good. Rows are processed independently, so IDs and
    duplicates have no effect, and empty input returns no rows. Existing columns with these names
    are overwritten.
    """

    def evaluate_rules(stats: Column) -> Column:
        base_failed = _fails_base_checks(stats)
        rule = rules.first_match(features(stats))
        is_good = rule.isNull() if rules.default else rule.isNotNull()
        result = stats.withField("base_failed", base_failed).withField("rule", rule)
        return result.withField("kept", ~base_failed & is_good)

    return with_struct_fields(
        docs, evaluate_once(text_statistics(text), evaluate_rules)
    )


def _fails_base_checks(stats: Column) -> Column:
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    return (stats["n_words"] < MIN_WORDS) | is_repetitive
