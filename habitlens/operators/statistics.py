"""Correlations, confidence intervals, outlier fences and two-sample tests.

Except for ``correlations``, these take long-format tables with a finite ``value`` in every row,
as produced by ``reshaping.unpivot_numeric``.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_samp,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from habitlens.functions.arrays import typed_lit
from habitlens.functions.numbers import TOLERANCE, finite_or_null, sample_variance
from habitlens.operators import quantiles
from habitlens.operators.reshaping import fill_gaps
from habitlens.plans.staging import materialize_lookup

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over rows where both are finite.

    The result is null if there are fewer than two such rows or either column is constant on them.
    """
    num_columns = len(columns)
    pair_ids = [
        a * num_columns + b
        for a, b in combinations_with_replacement(range(num_columns), 2)
    ]
    all_pairs = typed_lit(pair_ids, "array<int>")
    x_index = floor(col("pair") / num_columns).cast("int")
    y_index = col("pair") % num_columns
    x, y = col("x"), col("y")
    stddev_product = sqrt(sample_variance(x)) * sqrt(sample_variance(y))
    pair_stats_df = (
        df.select(
            array(*(finite_or_null(col(name)) for name in columns)).alias("values")
        )
        .withColumn("pair", explode(all_pairs))
        .select(
            "pair", get("values", x_index).alias("x"), get("values", y_index).alias("y")
        )
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            try_divide(covar_samp(x, y), stddev_product).alias("correlation"),
        )
    )
    column_names = typed_lit(list(columns), "array<string>")
    symmetric_pairs = array(
        *(
            struct(
                get(column_names, a).alias("column_a"),
                get(column_names, b).alias("column_b"),
            )
            for a, b in ((x_index, y_index), (y_index, x_index))
        )
    )
    coefficient = col("correlation")
    return fill_gaps(pair_stats_df, [], "pair", all_pairs, {"pair_count": 0}).select(
        inline(array_distinct(symmetric_pairs)),
        "pair_count",
        (coefficient / greatest(F.abs(coefficient), lit(1.0))).alias("correlation"),
    )


def mean_confidence_intervals(
    values_df: DataFrame, keys: Sequence[str], z: float = Z_95
) -> DataFrame:
    """Compute each group's mean with a normal-approximation confidence interval."""
    margin = z * col("stddev") / sqrt("value_count")
    return (
        values_df.groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            avg("value").alias("mean"),
            sqrt(sample_variance(col("value"))).alias("stddev"),
        )
        .withColumns({"ci_low": col("mean") - margin, "ci_high": col("mean") + margin})
    )


def median_confidence_intervals(
    values_df: DataFrame, keys: Sequence[str], z: float = Z_95
) -> DataFrame:
    """Compute each group's median with a distribution-free confidence interval.

    The bounds are the order statistics at ranks ``n / 2 +/- z * sqrt(n) / 2``, rounded outwards.
    """
    n = col("total")
    rank_margin = z / 2 * sqrt(n)
    lower_rank = greatest(floor(n / 2 - rank_margin), lit(1))
    upper_rank = least(ceil(n / 2 + rank_margin), n)
    return (
        quantiles.compute_distribution(values_df, keys, "value")
        .groupBy(*keys)
        .agg(
            quantiles.value_count().alias("value_count"),
            quantiles.median().alias("median"),
            quantiles.value_at(lower_rank - 1).alias("ci_low"),
            quantiles.value_at(upper_rank - 1).alias("ci_high"),
        )
    )


def count_iqr_outliers(
    values_df: DataFrame, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Count each group's values that lie more than ``iqr_multiplier`` IQRs outside the quartiles."""
    margin = iqr_multiplier * (col("p75") - col("p25"))
    fences_df = (
        quantiles.compute_distribution(values_df, keys, "value")
        .groupBy(*keys)
        .agg(
            quantiles.value_count().alias("value_count"),
            quantiles.quantile(0.25).alias("p25"),
            quantiles.quantile(0.75).alias("p75"),
        )
        .withColumns(
            {"lower_fence": col("p25") - margin, "upper_fence": col("p75") + margin}
        )
    )
    return (
        values_df.join(materialize_lookup(fences_df), list(keys))
        .groupBy(*fences_df.columns)
        .agg(
            count_if(col("lower_fence") - col("value") > TOLERANCE).alias(
                "low_outliers"
            ),
            count_if(col("value") - col("upper_fence") > TOLERANCE).alias(
                "high_outliers"
            ),
        )
    )


def normal_quantile_table(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each group's percentiles from 1 to 99 with those of the standard normal distribution."""
    normal_quantiles = typed_lit(
        [NormalDist().inv_cdf(p / 100) for p in range(1, 100)], "array<double>"
    )
    return quantiles.percentile_table(
        quantiles.compute_distribution(values_df, keys, "value"), keys
    ).select(
        *keys,
        "percentile",
        col("quantile").alias("sample_quantile"),
        element_at(normal_quantiles, col("percentile")).alias("normal_quantile"),
    )


def approx_percentiles(
    values_df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each group's percentiles in one pass with a fixed-size sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates_df = values_df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        percentile_approx("value", fractions, int(1 / rank_error)).alias("estimate"),
    )
    labeled_df = estimates_df.withColumn(
        "percentile", typed_lit(list(percentiles), "array<int>")
    )
    exploded_df = labeled_df.select(
        *keys, "value_count", inline(arrays_zip("percentile", "estimate"))
    )
    return exploded_df.select(*keys, "percentile", "value_count", "estimate")


def welch_test(
    values_df: DataFrame,
    keys: Sequence[str],
    group_column: str,
    groups: tuple[str, str],
) -> DataFrame:
    """Run Welch's unequal-variance t-test between the two ``groups`` in ``group_column``.

    The statistic and its degrees of freedom are null if either group has fewer than two values or
    both have zero variance.
    """

    def build_group_aggregates(group: str) -> list[Column]:
        value = when(col(group_column) == group, col("value"))
        return [
            count(value).alias(f"n_{group}"),
            avg(value).alias(f"mean_{group}"),
            try_divide(sample_variance(value), count(value)).alias(f"error_{group}"),
        ]

    (n_a, n_b), (mean_a, mean_b), (se2_a, se2_b) = (
        [col(f"{stat}_{group}") for group in groups] for stat in ("n", "mean", "error")
    )
    has_variance = se2_a + se2_b > 0
    dof = (
        (se2_a + se2_b)
        * (se2_a + se2_b)
        / (se2_a * se2_a / (n_a - 1) + se2_b * se2_b / (n_b - 1))
    )
    return (
        values_df.groupBy(*keys)
        .agg(*build_group_aggregates(groups[0]), *build_group_aggregates(groups[1]))
        .select(
            *keys,
            n_a,
            n_b,
            mean_a,
            mean_b,
            when(has_variance, (mean_a - mean_b) / sqrt(se2_a + se2_b)).alias(
                "t_statistic"
            ),
            when(has_variance, dof).alias("degrees_of_freedom"),
        )
    )
