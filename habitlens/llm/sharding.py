"""Shard assignment by weighted rendezvous hashing.

Each shard's score is a hash of the record key and the shard number, scaled by the shard's weight,
and the record is assigned to the highest-scoring shard. Scores are independent across shards, so
adding a shard only moves records into it, and draining a shard only moves its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from habitlens.errors import InvalidInput
from habitlens.functions.arrays import typed_lit, evaluate_once
from habitlens.llm.columns import (
    SIDE_TABLE_BYTES,
    unique_column_name,
    deterministic_uniform,
)
from habitlens.plans.staging import materialize_lookup, materialize


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard of a key. Expected shard sizes are proportional to ``weights``.

    A shard with weight 0 receives no records. Keys are hashed as strings, so widening the key type
    does not change the assignment.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise InvalidInput("shard weights must be finite, not negative, and not all 0")
    shards = typed_lit(
        [
            {"number": shard_id, "weight": weight}
            for shard_id, weight in enumerate(weights)
            if weight
        ],
        "array<struct<number: int, weight: double>>",
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            score = (
                log(deterministic_uniform(key_hash, shard["number"])) / shard["weight"]
            )
            return struct(score.alias("height"), shard["number"].alias("number"))

        return array_max(transform(shards, score_shard))["number"]

    return evaluate_once(xxhash64(lit(seed), key.cast("string")), select_shard)


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
    slice_rows: int = 200_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, so the order is pseudorandom but reproducible. Rows with
    the same key, including null, share a shard and get distinct slots in unspecified order. Texts
    are not inspected. Empty input returns no rows, and existing ``shard`` and ``slot`` columns are
    overwritten.

    The rows are shuffled once. Each shard is numbered in slices of at most about ``slice_rows``
    rows. Slice sizes are precomputed from the keys, so ``docs`` must return the same rows on every
    evaluation.
    """
    slice_col = unique_column_name(docs, "place")
    offset_col = unique_column_name(docs, "start")
    shard = rendezvous_shard(col(key), weights, seed)
    sort_key = deterministic_uniform(lit("slot"), lit(seed), col(key).cast("string"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = math.ceil(
        8 * max(num_partitions, docs.count() / slice_rows) * max(weights) / sum(weights)
    )
    sliced_df = docs.withColumn(
        slice_col,
        struct(
            shard.alias("shard"),
            floor(sort_key * num_slices).alias("slice"),
            lit(0).cast("long").alias("salt"),
        ),
    )
    slice_sizes_df = materialize(sliced_df.groupBy(slice_col).count())
    if not slice_sizes_df.filter(col("count") > slice_rows).isEmpty():
        sliced_df = _salt_skewed_slices(
            sliced_df, slice_sizes_df, slice_col, slice_rows
        )
        slice_sizes_df = sliced_df.groupBy(slice_col).count()

    shard_window = Window.partitionBy(col(slice_col)["shard"]).orderBy(slice_col)
    offsets_df = slice_sizes_df.select(
        slice_col, (F.sum("count").over(shard_window) - col("count")).alias(offset_col)
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(slice_col).orderBy(sort_key, key)) - 1
    )
    return (
        sliced_df.join(materialize_lookup(offsets_df, SIDE_TABLE_BYTES), slice_col)
        .withColumns(
            {"shard": col(slice_col)["shard"], "slot": col(offset_col) + index_in_slice}
        )
        .drop(slice_col, offset_col)
    )


def _salt_skewed_slices(
    sliced_df: DataFrame, slice_sizes_df: DataFrame, slice_col: str, slice_rows: int
) -> DataFrame:
    """Salt slices with hot keys, materializing the result because the salt is nondeterministic."""
    num_salts_col = unique_column_name(sliced_df, "hands")
    salt_counts_df = slice_sizes_df.select(
        slice_col, ceil(col("count") / slice_rows).alias(num_salts_col)
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), col(num_salts_col))
    joined_df = sliced_df.join(
        materialize_lookup(salt_counts_df, SIDE_TABLE_BYTES), slice_col
    )
    return materialize(
        joined_df.withColumn(slice_col, col(slice_col).withField("salt", salt)).drop(
            num_salts_col
        )
    )
