"""Data cleaning: numeric parsing, imputation, outlier detection and type casting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, struct, when

from habitlens.functions.numbers import TOLERANCE, parse_decimal
from habitlens.operators import quantiles
from habitlens.plans.staging import materialize_lookup


def parse_number_with_fallback(
    df: DataFrame, column: str, fallback: Column, raw_col: str
) -> DataFrame:
    """Parse a string column as numbers, using ``fallback`` where parsing fails.

    The original string is kept in ``raw_col``, and ``repaired`` flags the rows that used the
    fallback. Nulls are preserved.
    """
    text = col(column)
    parsed = parse_decimal(text)
    return df.withColumns(
        {
            raw_col: text,
            column: when(text.isNotNull(), coalesce(parsed, fallback)),
            "repaired": text.isNotNull() & parsed.isNull(),
        }
    )


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill the column's nulls with the exact median of its non-null values."""
    median = (
        quantiles.compute_distribution(df, [], column).agg(quantiles.median()).scalar()
    )
    return df.withColumn(column, coalesce(column, median))


def is_within_stddevs(df: DataFrame, column: str, num_stddevs: float) -> Column:
    """Check whether a value is within ``num_stddevs`` sample standard deviations of the mean.

    The statistics are computed over ``df``. Bounds are inclusive, and a single value passes.
    """
    stddev = coalesce(stddev_samp(column), lit(0.0))
    stats = df.agg(struct(avg(column).alias("mean"), stddev.alias("spread"))).scalar()
    return (
        F.abs(col(column) - stats["mean"]) <= num_stddevs * stats["spread"] + TOLERANCE
    )


def find_high_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    num_stddevs: float,
    threshold_col: str,
) -> DataFrame:
    """Return the rows more than ``num_stddevs`` sample standard deviations above their group mean.

    The group's threshold is added as ``threshold_col``. Single-row groups have no outliers.
    """
    upper_bound = avg(column) + num_stddevs * stddev_samp(column)
    thresholds = materialize_lookup(
        df.groupBy(*keys).agg(upper_bound.alias(threshold_col))
    )
    return df.join(thresholds, list(keys)).filter(
        col(column) - col(threshold_col) > TOLERANCE
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns and leave the others unchanged."""
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in types.items()}
    )
