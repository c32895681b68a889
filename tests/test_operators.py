import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from habitlens.errors import TooManyValues
from habitlens.operators import (
    cleaning,
    profiling,
    quantiles,
    ranking,
    reshaping,
    statistics,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with about two thirds of rows in one group and a third of values tied."""
    rng = np.random.default_rng(0)
    values = np.where(rng.random(900) < 1 / 3, 0.5, rng.normal(size=900).round(2))
    groups = rng.choice(["hot", "hot", "hot", "hot", "cold", None], 900)
    return pd.DataFrame({"id": range(900), "kind": groups, "amount": values})


@pytest.mark.usefixtures("many_slices")
class TestInSlices:
    def test_ranks_are_contiguous_across_slices(self, spark, skewed):
        order_by = [desc("amount"), "id"]
        ranked_df = ranking.rank_rows(spark.createDataFrame(skewed), ["kind"], order_by)
        expected = skewed.groupby("kind", dropna=False).amount.rank(
            "first", ascending=False
        )
        assert collect_sorted_rows(ranked_df, "id", "rank") == list(expected.items())

    def test_top_k_is_independent_of_window_group_limit_threshold(
        self, spark, skewed, configure
    ):
        args = (spark.createDataFrame(skewed), ["kind"], ["amount", "id"], 200)
        expected = collect_sorted_rows(ranking.top_k_within(*args))
        configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
        assert collect_sorted_rows(ranking.top_k_within(*args)) == expected

    def test_percentiles_match_numpy(self, spark, skewed):
        distribution_df = quantiles.compute_distribution(
            spark.createDataFrame(skewed), ["kind"], "amount"
        )
        percentiles_df = quantiles.percentile_table(distribution_df, ["kind"]).orderBy(
            "kind", "percentile"
        )
        groups = skewed.fillna("").groupby("kind").amount
        expected = np.concatenate(
            [np.percentile(group, range(1, 100)) for _, group in groups]
        )
        assert list(percentiles_df.toPandas()["quantile"]) == pytest.approx(expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.integers(-3, 3), min_size=1, max_size=12),
    fraction=st.floats(0, 1),
)
def test_discrete_quantiles_match_numpy(spark, values, fraction):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "days int")
    summary_df = quantiles.compute_discrete_distribution(df, [], "days").agg(
        quantiles.median(), quantiles.quantile(fraction), quantiles.mean()
    )
    expected = (np.median(values), np.quantile(values, fraction), np.mean(values))
    assert tuple(summary_df.first()) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("values", "kept"), [([30] * 19 + [130], 19), ([30], 1), ([30, 30], 2)]
)
def test_three_sigma_filter_removes_only_outliers(spark, values, kept):
    ages_df = spark.createDataFrame([(value,) for value in values], "age int")
    assert ages_df.where(cleaning.is_within_stddevs(ages_df, "age", 3)).count() == kept


def test_single_row_and_constant_groups_have_no_outliers(spark):
    groups = {"mixed": [1.0, 1.0, 1.0, 9.0], "lone": [5.0], "equal": [0.1] * 7}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, ["kind", "days"])
    assert collect_sorted_rows(
        cleaning.find_high_outliers(df, ["kind"], "days", 1, "limit")
    ) == [("mixed", 9, 7)]


def test_empty_table_profiles_have_one_row_per_column(spark):
    empty_df = spark.range(0)
    assert collect_sorted_rows(profiling.null_profile(empty_df)) == [
        ("id", "bigint", 0, 0, None)
    ]
    assert collect_sorted_rows(profiling.profile_ranges(empty_df)) == [
        ("id", 0, 0, None, None, "int")
    ]
    assert collect_sorted_rows(profiling.describe_numeric(empty_df, ["id"])) == [
        ("id", 0, *[None] * 7)
    ]
    assert collect_sorted_rows(profiling.describe_categorical(empty_df, ["id"])) == [
        ("id", 0, 0, None, 0)
    ]


def test_null_percentages_round_half_to_even(spark):
    df = spark.range(200).selectExpr(
        "if(id < 1, NULL, 1) AS a", "if(id < 3, NULL, 1) AS b"
    )
    assert collect_sorted_rows(
        profiling.null_profile(df), "column_name", "null_pct"
    ) == [("a", 0), ("b", 2)]


def test_high_cardinality_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyValues, match="distinct values in id"):
        reshaping.collect_distinct_levels(spark.range(reshaping.MAX_LEVELS + 1), ["id"])


def test_cardinality_limit_is_configurable_and_applies_per_column(spark):
    df = spark.range(3).selectExpr("id AS a", "id % 2 AS b")
    assert reshaping.collect_distinct_levels(df, ["a", "b"], 3) == {
        "a": [*"012"],
        "b": [*"01"],
    }
    with pytest.raises(TooManyValues):
        reshaping.collect_distinct_levels(df, ["a", "b"], 2)


def test_crosstab_has_no_cardinality_limit(spark):
    num_levels = reshaping.MAX_LEVELS + 1
    df = spark.range(num_levels).selectExpr("id % 2 AS side", "string(id) AS level")
    expected = [
        (side, str(n), int(n % 2 == side)) for side in (0, 1) for n in range(num_levels)
    ]
    assert collect_sorted_rows(reshaping.crosstab(df, "side", "level", "n")) == sorted(
        expected
    )


def test_median_interval_and_welch_test_match_hand_computed_values(spark):
    # For 30 values, the rank bounds 15 - 5.37 and 15 + 5.37 round outward to ranks 9 and 21.
    values_df = spark.range(1, 31).selectExpr("'all' AS name", "10.0 * id AS value")
    assert collect_sorted_rows(
        statistics.median_confidence_intervals(values_df, ["name"])
    ) == [("all", 30, 155, 90, 210)]

    # The squared standard errors are 1/3 and 1, so t = -3 / sqrt(4/3) with 32/19 degrees of freedom.
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 6.0)]
    welch_df = statistics.welch_test(
        spark.createDataFrame(rows, ["by", "value"]), [], "by", "ab"
    )
    assert tuple(welch_df.first()) == pytest.approx(
        (3, 2, 2, 5, -3 / (4 / 3) ** 0.5, 32 / 19)
    )
