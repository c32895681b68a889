"""Exploratory data analysis of the cleaned customer dataset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, when

from habitlens.churn.customers import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    INTERNET_SERVICES,
    NO_INTERNET,
    label_customers,
)
from habitlens.functions.numbers import percent, rounded_sort_key
from habitlens.operators import profiling, statistics
from habitlens.operators.ranking import top_k
from habitlens.operators.reshaping import crosstab, unpivot_categorical, unpivot_numeric


def summarize_numeric_columns(customers: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each numeric column."""
    return profiling.describe_numeric(customers, ["senior_citizen", *NUMERIC_COLUMNS])


def summarize_categorical_columns(customers: DataFrame) -> DataFrame:
    """Return each categorical column's mode and ``role`` (id, target, binary or categorical)."""
    column_name = col("column_name")
    role = (
        when(column_name == "customer_id", "id")
        .when(column_name == "churn", "target")
        .when(col("distinct_count") == 2, "binary")
        .otherwise("categorical")
    )
    columns = ["customer_id", *CATEGORICAL_COLUMNS, "churn"]
    return profiling.describe_categorical(customers, columns).withColumn("role", role)


def compute_correlations(customers: DataFrame) -> DataFrame:
    """Compute pairwise correlations between tenure, monthly charges and total charges."""
    return statistics.correlations(customers, NUMERIC_COLUMNS)


def compute_histograms(customers: DataFrame, bins: int = 20) -> DataFrame:
    """Compute tenure and charge histograms for churned and retained customers with shared bin edges."""
    unpivoted_df = unpivot_numeric(
        label_customers(customers), NUMERIC_COLUMNS, "column_name", ["label"]
    )
    series = {"churned": col("label") == 1, "retained": col("label") == 0}
    return profiling.histogram(unpivoted_df, "column_name", series, bins)


def compute_churn_by_level(customers: DataFrame) -> DataFrame:
    """Compute churn and retention percentages for each level of each categorical feature."""
    customer_count = count("*")
    churned_count = F.sum("label")
    return (
        unpivot_categorical(
            label_customers(customers), CATEGORICAL_COLUMNS, "feature", ["label"]
        )
        .dropna(subset="level")
        .groupBy("feature", "level")
        .agg(
            customer_count.alias("customer_count"),
            percent(churned_count, customer_count).alias("churned_pct"),
            percent(customer_count - churned_count, customer_count).alias(
                "retained_pct"
            ),
        )
    )


def rank_features_by_churn_spread(
    customers: DataFrame, skip_zero_churn_levels: bool = False
) -> DataFrame:
    """Rank categorical features by the range (max - min) of churn rates across their levels.

    Levels with no churned customers count as 0% unless ``skip_zero_churn_levels`` is set.
    """
    churn_rate = col("churned_pct")
    levels_df = compute_churn_by_level(customers)
    if skip_zero_churn_levels:
        levels_df = levels_df.filter(churn_rate > 0)
    spreads_df = levels_df.groupBy("feature").agg(
        (F.max(churn_rate) - F.min(churn_rate)).alias("spread_pct")
    )
    ranked_df = top_k(
        spreads_df,
        [rounded_sort_key(col("spread_pct")).desc(), "feature"],
        len(CATEGORICAL_COLUMNS),
    )
    return ranked_df.withColumn(
        "median_spread", median("spread_pct").over(Window.partitionBy())
    )


def build_phone_crosstab(customers: DataFrame) -> DataFrame:
    """Cross-tabulate customer counts by ``phone_service`` and ``multiple_lines``."""
    return crosstab(customers, "phone_service", "multiple_lines", "customer_count")


def check_service_consistency(customers: DataFrame) -> DataFrame:
    """Check that the phone and internet columns are consistent with their dependent service columns."""
    phone_service = col("phone_service")
    multiple_lines = col("multiple_lines")
    has_no_internet = col("internet_service") == "No"
    checks = {
        "no_phone": (phone_service == "No", multiple_lines == "No phone service"),
        "has_phone": (phone_service == "Yes", multiple_lines.isin("Yes", "No")),
        **{
            service: (has_no_internet, col(service) == NO_INTERNET)
            for service in INTERNET_SERVICES
        },
    }
    return profiling.compare_conditions(customers, checks)
