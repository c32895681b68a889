"""Unpivoting, pivoting and gap filling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from habitlens.errors import TooManyValues
from habitlens.functions.arrays import typed_lit
from habitlens.functions.numbers import finite_or_null
from habitlens.plans.staging import collect_at_most

# Default cardinality limit for a column that is expanded into columns or vector elements.
MAX_LEVELS = 10_000

_LEVELS_PER_BLOCK = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with ``schema`` from a few driver-side rows; missing values are null."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_lit(list(rows), f"array<struct<{schema}>>"))
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    variable_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per finite number: ``id_columns``, ``variable_column`` and ``value``."""
    numeric_df = df.select(
        *id_columns, *(finite_or_null(col(column)).alias(column) for column in columns)
    )
    return numeric_df.unpivot(
        list(id_columns), list(columns), variable_column, "value"
    ).dropna(subset="value")


def unpivot_categorical(
    df: DataFrame,
    columns: Sequence[str],
    variable_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell: ``id_columns``, ``variable_column`` and a string ``level``."""
    string_df = df.select(
        *id_columns, *(col(column).cast("string") for column in columns)
    )
    return string_df.unpivot(list(id_columns), list(columns), variable_column, "level")


def collect_distinct_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values as strings, in code point order."""
    levels_df = (
        unpivot_categorical(df, columns, "column").dropna(subset="level").distinct()
    )
    return collect_levels(levels_df, columns, "level", max_levels)


def collect_levels(
    levels_df: DataFrame, columns: Sequence[str], sort_column: str, max_levels: int
) -> dict[str, list[str]]:
    """Collect each ``column``'s ``level`` values by ``sort_column``; raise above ``max_levels``."""
    description = f"distinct values in {', '.join(columns)}"
    rows = collect_at_most(levels_df, max_levels * len(columns), description)
    rows.sort(key=lambda row: row[sort_column])
    levels_by_column = {
        name: [row.level for row in rows if row.column == name] for name in columns
    }
    for name, values in levels_by_column.items():
        if len(values) > max_levels:
            raise TooManyValues(f"more than {max_levels} distinct values in {name}")
    return levels_by_column


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    index_column: str,
    index_values: Column | Sequence[str],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Reindex each group to one row per entry in ``index_values``, such as months, bins or names.

    ``df`` must have at most one row per group and index value, which bounds the group size. A row
    with a null index only ensures that its group appears. Added rows are filled from ``defaults``,
    or else with null. Without keys, all index values are returned even for an empty table.
    """
    if not isinstance(index_values, Column):
        index_values = typed_lit(list(index_values), "array<string>")
    value_columns = [
        column for column in df.columns if column not in (*keys, index_column)
    ]
    map_entry = when(
        col(index_column).isNotNull(), struct(index_column, struct(*value_columns))
    )
    matched_values = try_element_at("_present", col(index_column))
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("_present"))
        .withColumn(index_column, explode(index_values))
        .select(*keys, index_column, matched_values.alias("_found"))
        .select(*keys, index_column, "_found.*")
        .fillna(dict(defaults))
    )


def crosstab(
    df: DataFrame, row_key: str, column_key: str, count_column: str
) -> DataFrame:
    """Count every combination of ``row_key`` and the string ``column_key``, including zeros.

    Rows with a null in either are dropped. Both can have any cardinality: ``column_key`` values are
    hashed into blocks, and each ``row_key`` value is zero-filled one block at a time.
    """
    counts_df = (
        df.dropna(subset=[row_key, column_key])
        .groupBy(row_key, column_key)
        .agg(count("*").alias(count_column))
    )
    levels_df = counts_df.select(column_key).distinct()
    num_blocks = levels_df.agg(floor(count("*") / _LEVELS_PER_BLOCK) + 1).scalar()
    block_levels_df = (
        levels_df.withColumn("_block", pmod(xxhash64(column_key), num_blocks))
        .groupBy("_block")
        .agg(collect_list(column_key).alias("_levels"))
    )
    zero_counts_df = (
        counts_df.select(row_key, num_blocks.alias("_blocks"))
        .distinct()
        .withColumn("_block", explode(sequence(lit(0), col("_blocks") - 1)))
        .join(block_levels_df, "_block")
        .select(row_key, explode("_levels"), lit(0))
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy(row_key, column_key)
        .agg(F.sum(count_column).alias(count_column))
    )


def pivot_to_matrix(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value_column: str,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Pivot on the string ``column_key``, summing ``value_column`` for each ``row_key``.

    Spark column names are case-insensitive, so a level that would collide with an earlier column
    name gets a numeric suffix.
    """
    levels = collect_distinct_levels(df, [column_key], max_levels)[column_key]
    column_names = {row_key.lower(): row_key}
    for level in levels:
        name, suffix = level, 1
        while not name or name.lower() in column_names:
            suffix += 1
            name = f"{level} ({suffix})"
        column_names[name.lower()] = name
    pivoted_df = df.groupBy(row_key).pivot(column_key, levels).sum(value_column)
    return pivoted_df.toDF(*column_names.values())
