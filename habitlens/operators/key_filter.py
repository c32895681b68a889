"""Filtering a large table by a set of keys without shuffling the rows that cannot match.

Small key sets are broadcast. Large ones are hashed into a Bloom filter of bounded size, and only
the rows that pass it take part in the exact join. All columns of the key table form the join key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from habitlens.functions.nulls import any_null
from habitlens.plans.staging import materialize

BROADCAST_KEYS = 10_000

# 32 MB, sized for 16 million keys. Beyond that, more false positives reach the exact join.
MAX_WORDS = 2**22

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_PAGE_BITS = 10


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` with the materialized ``keys``."""
    count = keys.count()
    if count <= BROADCAST_KEYS:
        return df.join(broadcast(keys), keys.columns, "left_anti").select(*df.columns)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, keys, count)
    return unmatched_df.unionByName(
        materialize(candidates_df).join(keys, keys.columns, "left_anti")
    )


def filter_known_keys(df: DataFrame, known: DataFrame) -> DataFrame:
    """Keep the rows whose key is in ``known``. Optimized for tables where nearly all rows match."""
    non_null_df = df.filter(~any_null(known.columns))
    unknown_keys = (
        non_null_df.select(*known.columns)
        .distinct()
        .join(known, known.columns, "left_anti")
    )
    return exclude_keys(non_null_df, materialize(unknown_keys))


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match the materialized ``keys``, possibly with some false positives."""
    count = keys.count()
    if count <= BROADCAST_KEYS:
        return df.join(broadcast(keys), keys.columns, "left_semi").select(*df.columns)
    return _split_by_bloom_filter(df, keys, count)[0]


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, count: int
) -> list[DataFrame]:
    """Build a Bloom filter of the ``count`` keys and split ``df`` into possible matches and the rest."""
    num_words = min(MAX_WORDS, count // _KEYS_PER_WORD + 1)
    digest = col("_digest")
    # Cast to common types, since equal values of different types can hash differently.
    common_schema = df.select(*keys.columns).union(keys).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    bit_positions = (
        shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = shiftrightunsigned(digest, 6 * _BITS_PER_KEY) % num_words
    pages = materialize(
        keys.withColumn("_digest", key_hash)
        .select(word_index.alias("word"), mask.alias("bits"))
        .union(keys.sparkSession.range(num_words).withColumn("bits", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(shiftright("word", _PAGE_BITS).alias("_page"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words"))
    )
    join_condition = shiftright(word_index, _PAGE_BITS) == col("_page")
    joined_df = df.withColumn("_digest", key_hash).join(
        broadcast(pages), join_condition
    )
    might_contain = (
        get("_words", (word_index % 2**_PAGE_BITS).cast("int")).bitwiseAND(mask) == mask
    )
    return [
        joined_df.filter(condition).select(*df.columns)
        for condition in (might_contain, ~might_contain)
    ]
