"""Column profiling. Each profile aggregates all columns together and returns one row per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from habitlens.functions.bins import bin_edge, equal_width_bin
from habitlens.functions.nulls import is_true
from habitlens.functions.numbers import percent, sample_variance, nan_to_null
from habitlens.operators import quantiles
from habitlens.operators.reshaping import (
    fill_gaps,
    unpivot_categorical,
    unpivot_numeric,
)
from habitlens.plans.staging import materialize_lookup

_INT_RANGE = (-(2**31), 2**31 - 1)


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``data_type``, ``row_count``, ``null_count`` and rounded ``null_pct`` per column."""
    row_count = count("*").alias("row_count")
    counts_df = _aggregate_to_rows(
        df,
        [
            struct(
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                row_count,
                count_if(isnull(name)).alias("null_count"),
            )
            for name, data_type in df.dtypes
        ],
    )
    null_pct = percent(col("null_count"), col("row_count"))
    return counts_df.withColumn("null_pct", rint(null_pct).cast("int"))


def profile_ranges(df: DataFrame) -> DataFrame:
    """Return the null count, range and downcast type (``narrow_type``) of each numeric column.

    Fractional types downcast to ``float``. Integers downcast to ``int`` only if all values fit.
    """
    row_count = count("*")
    profiles = []
    for field in df.schema:
        value = nan_to_null(col(field.name))
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - count(value)).alias("null_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    overflows_int = (col("min_value") < _INT_RANGE[0]) | (
        col("max_value") > _INT_RANGE[1]
    )
    narrow_type = (
        when(~col("column_name").isin(integer_columns), "float")
        .when(overflows_int, "bigint")
        .otherwise("int")
    )
    return _aggregate_to_rows(df, profiles).withColumn("narrow_type", narrow_type)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column's finite values: count, mean, sample stddev, range, exact quartiles."""
    values_df = unpivot_numeric(df, columns, "column_name")
    moments_df = values_df.groupBy("column_name").agg(
        count("*").alias("value_count"),
        avg("value").alias("mean"),
        sqrt(sample_variance(col("value"))).alias("stddev"),
    )
    order_stats_df = (
        quantiles.compute_distribution(values_df, ["column_name"], "value")
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            *(quantiles.quantile(p / 100).alias(f"p{p}") for p in (25, 50, 75)),
            F.max("value").alias("max_value"),
        )
    )
    summary_df = moments_df.join(order_stats_df, "column_name")
    return fill_gaps(summary_df, [], "column_name", columns, {"value_count": 0})


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode (the smallest value on ties)."""
    mode = F.min(struct((-col("count")).alias("rarity"), "level"))
    summary_df = (
        unpivot_categorical(df, columns, "column_name")
        .dropna(subset="level")
        .groupBy("column_name", "level")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("distinct_count"),
            mode["level"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    defaults = dict.fromkeys(["value_count", "distinct_count", "top_count"], 0)
    return fill_gaps(summary_df, [], "column_name", columns, defaults)


def histogram(
    values_df: DataFrame, key: str, series: Mapping[str, Column], num_bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of ``value`` for each ``key``, including empty bins.

    Each entry in ``series`` becomes a column counting the bin's rows that match its condition, so
    all series of a key share the same bin edges.
    """
    low, high = col("_low"), col("_high")
    ranges_df = values_df.groupBy(key).agg(
        F.min("value").alias("_low"), F.max("value").alias("_high")
    )
    counts_df = (
        values_df.join(materialize_lookup(ranges_df), key)
        .groupBy(
            key,
            low,
            high,
            equal_width_bin(col("value"), low, high, num_bins).alias("bin"),
        )
        .agg(*(count_if(condition).alias(name) for name, condition in series.items()))
    )
    all_bins = sequence(lit(1), lit(num_bins))
    filled_df = fill_gaps(
        counts_df, [key, "_low", "_high"], "bin", all_bins, dict.fromkeys(series, 0)
    )
    return filled_df.select(
        key,
        "bin",
        bin_edge(col("bin") - 1, low, high, num_bins).alias("lower_edge"),
        bin_edge(col("bin"), low, high, num_bins).alias("upper_edge"),
        *series,
    )


def compare_conditions(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count the matches of each named pair of conditions and check that they match the same rows."""
    counts_df = _aggregate_to_rows(
        df,
        [
            struct(
                lit(name).alias("check_name"),
                count_if(left).alias("left_count"),
                count_if(right).alias("right_count"),
                count_if(is_true(left) != is_true(right)).alias("mismatch_count"),
            )
            for name, (left, right) in checks.items()
        ],
    )
    return counts_df.withColumn("holds", col("mismatch_count") == 0)


def _aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
