import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from habitlens.errors import InvalidInput
from habitlens.llm import queries
from habitlens.llm.sharding import assign_shards, rendezvous_shard
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def assert_contiguous_slots(sharded_df: DataFrame) -> None:
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    layouts = [1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4]
    shard_columns = [rendezvous_shard(col("id"), weights) for weights in layouts]
    rows = spark.range(40_000).select(*shard_columns).collect()
    for shards, weights in zip(zip(*rows), layouts):
        fractions = [shards.count(shard) / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        after_add in (shard, 4) and shard in (after_drain, 1)
        for shard, after_add, after_drain in rows
    )


def test_slots_depend_only_on_key_values(spark):
    docs = spark.range(2000).toDF("doc_id")
    sharded_df = assign_shards(docs, [1, 3, 2])
    assert_contiguous_slots(sharded_df)
    int_key_df = docs.select(col("doc_id").cast("int")).repartition(5)
    assert collect_sorted_rows(
        assign_shards(int_key_df, [1, 3, 2], slice_rows=100)
    ) == collect_sorted_rows(sharded_df)


def test_hot_key_slot_assignment_is_spread_across_tasks(spark, many_slices):
    docs = spark.range(3000).select(when(col("id") % 3 > 0, col("id")).alias("doc_id"))
    sharded_df = assign_shards(docs, [1, 1], slice_rows=50).withColumn(
        "task", spark_partition_id()
    )
    assert_contiguous_slots(sharded_df)
    hot_key_rows = [row for row in sharded_df.collect() if row.doc_id is None]
    assert len(hot_key_rows) == 1000 and len({row.shard for row in hot_key_rows}) == 1
    assert max(Counter(row.task for row in hot_key_rows).values()) < 500


def test_shard_layout_matches_source_documents(spark, medium_dir):
    layout = queries.shard_layout(spark, medium_dir)
    assert_contiguous_slots(layout)
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    encoded = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in sorted(encoded.items())
    ]
    assert (
        collect_sorted_rows(layout, "doc_id", "size", "text_crc32", "law") == expected
    )
    shard_pairs = collect_sorted_rows(layout, "shard", "grown_shard")
    assert {after for before, after in shard_pairs if before != after} == {40}


def test_handles_edge_case_rows_and_empty_input(spark):
    sharded_df = assign_shards(
        corpora.add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "shard", "slot"
        ),
        [1, 1],
    )
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "source"
    ) == collect_sorted_rows(documents(spark, EDGE_CASE_ROWS))
    corpora.assert_conflicting_columns_preserved(sharded_df)
    assert (
        assign_shards(documents(spark, []), [1]).select("shard", "slot").collect() == []
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(InvalidInput):
        assign_shards(documents(spark, []), weights)
