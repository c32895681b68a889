"""Joining a narrow lookup table to a large table without shuffling the large table.

The hash table of a broadcast join takes several times the size of a narrow row. Packed into pages
of arrays, millions of such rows stay small enough to broadcast. The large table is then neither
shuffled nor sorted, and keeps the row order that makes it compress well.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from habitlens.plans.staging import materialize

# 160 MB of 64-bit values. Larger lookups fall back to a regular, splittable join.
MAX_PACKED_VALUES = 20_000_000

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

_PAGE_ROWS = 16


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` with a numeric ``lookup`` table on ``key``, using null-safe equality.

    Always uses a regular join if broadcast joins are disabled for the session.
    """
    lookup_df = materialize(lookup.withColumnRenamed(key, "_key"))
    row_count = lookup_df.count()
    value_cols = lookup.drop(key).columns
    join_condition = col(key).eqNullSafe(col("_key"))
    broadcast_disabled = df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY).startswith(
        "-"
    )
    if broadcast_disabled or row_count * len(lookup_df.columns) > MAX_PACKED_VALUES:
        return df.join(lookup_df, join_condition).select(*df.columns, *value_cols)

    # Cast to a common type, since equal values of different types can hash differently.
    common_type = df.select(key).union(lookup_df.select("_key")).schema[key].dataType
    probe_page, lookup_page = (
        pmod(xxhash64(col(name).cast(common_type)), lit(row_count // _PAGE_ROWS + 1))
        for name in (key, "_key")
    )
    pages = (
        lookup_df.groupBy(lookup_page.alias("_page"))
        .agg(collect_list(struct(*lookup_df.columns)).alias("_rows"))
        .select(
            "_page",
            col("_rows._key").alias("_keys"),
            *(f"_rows.{name}" for name in value_cols),
        )
    )
    return (
        df.join(broadcast(pages), probe_page == col("_page"))
        .select(*df.columns, *value_cols, posexplode("_keys").alias("_place", "_key"))
        .filter(join_condition)
        .select(
            *df.columns, *(get(name, col("_place")).alias(name) for name in value_cols)
        )
    )
