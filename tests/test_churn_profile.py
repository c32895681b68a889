import pytest
from pyspark.sql.functions import col, lit

from habitlens.churn import customers, profile, queries, sql
from habitlens.sources.parquet import read_table
from tests.comparing import collect_sorted_rows


def test_standard_categories_encode_to_32_features(spark, medium_dir):
    _, encoding = customers.build_training_examples(
        customers.clean_customers(read_table(spark, medium_dir, "subscribers"))
    )
    assert len(encoding.names) == 32


def test_invalid_total_charges_are_logged_with_imputed_values(spark, tmp_path):
    rows = [("a", 0, " "), ("b", 2, "x"), ("c", 2, "39.5"), ("d", 2, None)]
    raw_df = spark.createDataFrame(rows, ["customer_id", "tenure", "total_charges"])
    raw_df = raw_df.withColumns({"monthly_charges": lit(20.0), "saved_index": lit(0)})
    cleaned_df = customers.write_cleaned_customers(
        customers.clean_customers(raw_df), str(tmp_path)
    )
    assert "saved_index" not in cleaned_df.columns
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "repairs")) == [
        ("a", " ", 0),
        ("b", "x", 40),
    ]


@pytest.mark.parametrize(
    ("skip_loyal_levels", "spread"), [(False, 100.0), (True, 50.0)]
)
def test_category_without_churn_counts_as_zero_rate_unless_skipped(
    spark, skip_loyal_levels, spread
):
    outcomes = [("a", "Yes"), ("b", "Yes"), ("b", "No"), ("c", "No")]
    df = spark.createDataFrame(outcomes, ["kind", "churn"])
    df = df.withColumns(dict.fromkeys(customers.CATEGORICAL_COLUMNS, col("kind")))
    spreads = profile.rank_features_by_churn_spread(df, skip_loyal_levels)
    assert set(collect_sorted_rows(spreads, "spread_pct")) == {(spread,)}
