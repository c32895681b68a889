"""Ranks and running totals that stay parallel under data skew.

A window sends a whole group to one task. Here a group is either pruned to its top rows before
the shuffle, or range-partitioned into slices that are processed separately and combined by offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from habitlens.plans.staging import materialize

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"

_GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows of the whole table, with a 1-based ``rank``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_within(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle. It
    applies up to a threshold on ``k``; above that, groups are ranked in range-partitioned slices.
    """
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD_KEY)):
        rank_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
    top_df = rank_rows(df, keys, order_by).filter(col("rank") <= k)
    return top_df.withColumn("rank", col("rank").cast("int"))


def rank_rows(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``rank`` within each group, or over the whole table if ``keys`` is empty."""
    running_count_df = add_running_total(
        assign_range_slices(df, keys, order_by), keys, order_by, lit(1)
    )
    return running_count_df.withColumn("rank", col("preceding") + 1).drop(
        "preceding", "total"
    )


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the table into slices of similar size, numbered in ``SLICE_COLUMN``.

    Spark samples the range boundaries, so the result is materialized to keep all reads consistent.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def add_running_total(
    sliced_df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add ``preceding``, the summed weight of the group's earlier rows, and the group's ``total``.

    Within a group, ``SLICE_COLUMN`` must be non-decreasing in ``order_by`` order. The only window
    over a whole group processes one row per slice.
    """
    slice_key = struct(*keys, SLICE_COLUMN).alias("_place")
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_size"))
        .select(
            slice_key,
            (
                F.sum("_size").over(group_window.orderBy(SLICE_COLUMN)) - col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.select("*", slice_key)
        .join(offsets_df, "_place")
        .withColumn(
            "preceding", col("_offset") + F.sum(weight).over(running_window) - weight
        )
        .drop("_place", "_offset", SLICE_COLUMN)
    )
