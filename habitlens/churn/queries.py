"""Churn analytics queries, run with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from habitlens.churn import customers, profile
from habitlens.ml.splits import get_holdout_rows, stratified_split, get_train_rows
from habitlens.plans.staging import new_scratch_path
from habitlens.sources.parquet import read_table


def churn_clean_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned customers and return their raw and parsed totals with the cleaning flags."""
    written_df = customers.write_cleaned_customers(
        _load_customers(spark, tables_dir), new_scratch_path(spark, "customers")
    )
    return written_df.select(
        "customer_id", "raw_total", "total_charges", "repaired", "is_new"
    )


def churn_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric columns."""
    return profile.summarize_numeric_columns(_load_customers(spark, tables_dir))


def churn_describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mode and role of each categorical column."""
    return profile.summarize_categorical_columns(_load_customers(spark, tables_dir))


def churn_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations between tenure, monthly charges and total charges."""
    return profile.compute_correlations(_load_customers(spark, tables_dir))


def churn_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 20-bin histograms of tenure and charges for churned and retained customers."""
    return profile.compute_histograms(_load_customers(spark, tables_dir))


def churn_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the churn rate for each level of each categorical feature."""
    return profile.compute_churn_by_level(_load_customers(spark, tables_dir))


def churn_feature_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank categorical features by the range of churn rates across their levels."""
    return profile.rank_features_by_churn_spread(_load_customers(spark, tables_dir))


def churn_service_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate customer counts by ``phone_service`` and ``multiple_lines``."""
    return profile.build_phone_crosstab(_load_customers(spark, tables_dir))


def churn_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run consistency checks across the service columns."""
    return profile.check_service_consistency(_load_customers(spark, tables_dir))


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the label and feature array for each trainable customer."""
    examples, _ = customers.build_training_examples(_load_customers(spark, tables_dir))
    return _select_customer_columns(examples, "features")


def churn_split_and_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trainable customer's holdout split and cross-validation fold assignment."""
    trainable_df = customers.filter_trainable_customers(
        _load_customers(spark, tables_dir)
    ).select("id", "label")
    return _select_customer_columns(stratified_split(trainable_df), "split", "fold")


def _load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.clean_customers(read_table(spark, tables_dir, "subscribers"))


def _select_customer_columns(examples: DataFrame, *columns: str) -> DataFrame:
    return examples.select(col("id").alias("customer_id"), "label", *columns)
