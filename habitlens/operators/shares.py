"""Group totals for computing shares."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_group_total(
    counts_df: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Add the per-group ``total`` of ``amount`` to an aggregated table.

    Each group is processed by one task, so it should hold one row per category level, not raw rows.
    """
    return counts_df.withColumn("total", F.sum(amount).over(Window.partitionBy(*keys)))
