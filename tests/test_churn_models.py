import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from habitlens.churn import queries
from habitlens.ml.splits import stratified_split
from habitlens.plans.staging import checkpoint, get_shared_dir
from habitlens.sources.parquet import read_table
from tests import brute_force
from tests.comparing import collect_sorted_rows


def collect_with_features(query, spark, tables_dir):
    """Return the query result joined with customer features and tenure, sorted by customer ID."""
    features = queries.churn_features(spark, tables_dir).toPandas()
    rows = features.merge(query(spark, tables_dir).toPandas(), "outer", validate="1:1")
    assert len(rows) == len(features)
    return rows.assign(tenure=rows.features.str[0]).sort_values("customer_id")


def split_train_test(rows):
    return rows[rows.split == "train"], rows[rows.split == "test"]


def stack_features(rows):
    return np.stack(rows.features.tolist())


def auc_gain_over_tenure(rows):
    return brute_force.auc(rows.label, rows.probability) - brute_force.auc(
        rows.label, -rows.tenure
    )


def assert_metrics_match_predictions(predictions, accuracy, precision, recall, auc):
    predicted_churn = predictions.predicted == 1
    actual_churn = predictions.label == 1
    assert accuracy == pytest.approx((predicted_churn == actual_churn).mean())
    assert precision == pytest.approx(
        actual_churn[predicted_churn].mean() if predicted_churn.any() else 0
    )
    assert recall == pytest.approx(predicted_churn[actual_churn].mean())
    assert auc == pytest.approx(
        brute_force.auc(predictions.label, predictions.probability)
    )


def assert_only_best_trial_has_test_metrics(trials, score_column, predictions):
    test_metrics = trials.filter(like="test_")
    assert list(trials.index[trials.chosen]) == [trials[score_column].idxmax()]
    assert test_metrics[~trials.chosen].isna().all(axis=None)
    assert_metrics_match_predictions(predictions, *test_metrics[trials.chosen].iloc[0])


def exact_cv_auc(train, c):
    aucs = []
    for fold in range(5):
        val_rows = train[train.fold == fold]
        train_rows = train[train.fold != fold]
        weights = brute_force.fit_logistic_regression(
            stack_features(train_rows), train_rows.label.to_numpy(), c
        )
        aucs.append(
            brute_force.auc(
                val_rows.label, (stack_features(val_rows) @ weights[:-1]).round(9)
            )
        )
    return np.mean(aucs)


def read_predictions(output_dir, model_name):
    return pd.read_parquet(
        output_dir / "predictions" / f"{model_name}.parquet"
    ).sort_values("id")


def test_split_is_stratified_and_uncorrelated_with_id_order(spark, medium_dir):
    rows = collect_with_features(queries.churn_split_and_folds, spark, medium_dir)
    for _, group in rows.groupby("label"):
        train, test = split_train_test(group)
        assert abs(len(test) - 0.3 * len(group)) < 1
        assert test.fold.isna().all()
        assert sorted(train.fold.unique()) == [0, 1, 2, 3, 4]
        assert np.ptp(train.fold.value_counts()) <= 1
    assert abs(np.corrcoef(rows.split == "test", range(len(rows)))[0, 1]) < 0.1


def test_split_depends_on_seed_but_not_on_partitioning(spark, configure):
    examples = spark.range(300).withColumn("label", (col("id") < 70).cast("int"))
    expected = collect_sorted_rows(stratified_split(examples))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(
            stratified_split(examples.orderBy(desc("id")).repartition(5))
        )
        == expected
    )
    assert collect_sorted_rows(stratified_split(examples, seed=18)) != expected
