"""Exact medians and quantiles without collecting a group's values in one task.

Spark's ``median`` and ``percentile`` buffer each group in memory. Here the rows are first reduced
to a *distribution*: one row per group and distinct ``value``, with its ``frequency``, the number
of values ``preceding`` it and the group's ``total``. Any order statistic is then an ordinary
aggregate over that table::

    compute_distribution(df, ["course"], "days").groupBy("course").agg(median(), quantile(0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from habitlens.operators.ranking import assign_range_slices, add_running_total


def compute_distribution(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the per-group distribution of a column's non-null values, at any cardinality."""
    sliced_df = assign_range_slices(
        _count_frequencies(df, keys, column), keys, ["value"]
    )
    return add_running_total(sliced_df, keys, ["value"], col("frequency"))


def compute_discrete_distribution(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the distribution of a low-cardinality column, such as hours, ages or whole days.

    Counting reduces even the most skewed group to a few rows, so no range partitioning is needed.
    """
    return accumulate_frequencies(_count_frequencies(df, keys, column), keys)


def accumulate_frequencies(frequencies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a distribution from the per-group ``frequency`` of a low-cardinality ``value``."""
    group_window = Window.partitionBy(*keys)
    return frequencies_df.withColumns(
        {
            "preceding": F.sum("frequency").over(group_window.orderBy("value"))
            - col("frequency"),
            "total": F.sum("frequency").over(group_window),
        }
    )


def value_count() -> Column:
    """Aggregate a distribution to its number of values."""
    return zeroifnull(F.sum("frequency"))


def mean() -> Column:
    """Aggregate a distribution to its mean."""
    return F.sum(col("value").cast("double") * col("frequency")) / F.sum("frequency")


def value_at(position: Column) -> Column:
    """Aggregate a distribution to the value at a 0-based integer position derived from ``total``."""
    return F.max(when(col("preceding") <= position, col("value"))).cast("double")


def quantile(fraction: Column | float) -> Column:
    """Aggregate a distribution to the linearly interpolated value at ``fraction * (n - 1)``."""
    position = (col("total") - 1) * fraction
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(upper > lower, interpolated).otherwise(lower)


def median() -> Column:
    """Aggregate a distribution to its median, averaging the two middle values for an even count."""
    return quantile(0.5)


def summary_aggregates(suffix: str) -> list[Column]:
    """Return a distribution's min, max, mean and median aggregates, named ``<stat>_<suffix>``."""
    return [
        F.min("value").alias(f"min_{suffix}"),
        F.max("value").alias(f"max_{suffix}"),
        mean().alias(f"mean_{suffix}"),
        median().alias(f"median_{suffix}"),
    ]


def percentile_table(distribution_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and ``percentile`` from 1 to 99, with its ``quantile``.

    Each value is exploded only to the percentiles adjacent to its positions in the distribution.
    """
    pct_per_position = 100.0 / greatest(col("total") - 1, lit(1))
    first_percentile = floor((col("preceding") - 1) * pct_per_position).cast("int")
    last_percentile = ceil(
        (col("preceding") + col("frequency")) * pct_per_position
    ).cast("int")
    return (
        distribution_df.withColumn(
            "percentile", explode(sequence(first_percentile, last_percentile))
        )
        .filter(col("percentile").between(1, 99))
        .groupBy(*keys, "percentile")
        .agg(quantile(col("percentile") / 100).alias("quantile"))
    )


def _count_frequencies(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("frequency")
    )
