"""Tests for cluster scalability: shared storage, pruning and skew handling."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from habitlens.basket import history, lists
from habitlens.basket.queries import product_features, user_top_products
from habitlens.courses.facts import join_enrollments
from habitlens.operators import merge, ranking
from habitlens.plans import staging
from habitlens.plans.parallel import map_jobs
from tests.comparing import get_physical_plan
from tests.shuffling import NO_BROADCAST, measure_shuffles


@pytest.fixture
def large_cluster(configure):
    """Disable auto-broadcast and lower AQE thresholds so Spark treats the test tables as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def get_shuffle_keys(plan):
    """Return the first key of each hash-partitioning exchange in the final executed plan."""
    return re.findall(
        r"Exchange hashpartitioning\((\w+)", plan.split("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("large_cluster")
class TestHotKeys:
    def test_last_order_holdout_uses_skew_join_for_hot_user(self, skewed):
        lines_df = skewed.toDF("order_number", "user_id")
        assert "skew=true" in get_executed_plan(history.hold_out_last_orders(lines_df))

    def test_join_enrollments_uses_skew_join_for_hot_enrollment(self, spark, skewed):
        enrollments_df = spark.range(30_000).selectExpr(
            "id", "id AS student_id", "id AS course_id"
        )
        courses_df = spark.range(5).selectExpr(
            "id", "'title' AS title", "'field' AS field"
        )
        attempts_df = join_enrollments(
            skewed.toDF("attempt", "progress_id"), enrollments_df, courses_df
        )
        assert "skew=true" in get_executed_plan(attempts_df)

    @pytest.mark.usefixtures("many_slices")
    def test_recommendations_shuffle_user_rows_three_times_and_use_skew_join(
        self, spark, skewed
    ):
        weights_df = staging.materialize(
            skewed.selectExpr("id user_id", "key product_id", "1 weight")
        )
        self_neighbors_df = spark.range(30_000).selectExpr(
            "id product_id", "id neighbor_id", "0d distance"
        )
        ranked_df = lists.rank_candidates(
            history.top_products(weights_df), self_neighbors_df, 10
        )
        plan = get_executed_plan(lists.collect_recommendation_lists(ranked_df))
        assert sorted(get_shuffle_keys(plan)) == [
            "product_id",
            "product_id",
            "user_id",
            "user_id",
        ]
        assert "skew=true" in plan

    def test_product_features_scan_order_lines_twice(self, spark, small_dir):
        plan = get_physical_plan(product_features(spark, small_dir))
        assert len(re.findall(r"FileScan .*(user_id|order_dow)", plan)) == 2

    def test_lookup_is_broadcast_only_within_size_limit(self, skewed, monkeypatch):
        key_counts_df = skewed.groupBy("key").count()
        assert "BroadcastHashJoin" in get_executed_plan(
            skewed.join(staging.materialize_lookup(key_counts_df), "key")
        )
        monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 1000)
        plan = get_executed_plan(
            skewed.join(staging.materialize_lookup(key_counts_df), "key")
        )
        assert "Broadcast" not in plan and "skew=true" in plan

    @pytest.mark.usefixtures("many_slices")
    def test_skewed_group_is_split_into_balanced_range_slices(self, skewed):
        slice_counts_df = (
            ranking.assign_range_slices(skewed, ["key"], ["id"])
            .groupBy(ranking.SLICE_COLUMN)
            .count()
        )
        assert slice_counts_df.agg(F.max("count")).first()[0] < 30_000 / 10


def test_user_top_products_prunes_columns_and_limits_rows_before_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(user_top_products(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint>" in plan
    assert "row_number(), 10, Partial" in plan


def test_small_upserts_do_not_shuffle_target_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    target_df = staging.materialize(
        spark.range(200_000).selectExpr("id", "hash(id) AS value")
    )
    for file_no in (2, 1, 3):
        updates_df = spark.range(100).selectExpr(
            "id", f"{file_no} AS value", f"{file_no} AS file_no"
        )
        merged_df = merge.upsert(
            target_df, merge.get_accepted_rows(merge.screen(updates_df, ["id"])), ["id"]
        )
        assert get_shuffle_keys(get_executed_plan(merged_df)) == []
        target_df = staging.materialize(merged_df)
    assert (
        target_df.filter("value = 3 AND file_no = 3").count() == 100
        and target_df.count() == 200_000
    )


def test_scratch_scope_deletes_only_its_own_intermediates(spark):
    outer_df = staging.materialize(spark.range(3))
    paths_before = set(Path(staging.get_shared_dir(spark)).iterdir())
    with staging.scratch_scope(spark):
        map_jobs(spark, staging.materialize, [outer_df, outer_df])
        assert (
            len(set(Path(staging.get_shared_dir(spark)).iterdir()) - paths_before) == 2
        )
    assert (
        set(Path(staging.get_shared_dir(spark)).iterdir()) == paths_before
        and outer_df.count() == 3
    )


def test_materialize_writes_files_to_shared_dir(spark):
    files = staging.materialize(spark.range(10)).inputFiles()
    assert files and all(
        staging.get_shared_dir(spark).split(":")[-1] in file for file in files
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_map_jobs_preserves_order_and_propagates_exceptions(spark):
    assert map_jobs(spark, lambda size: spark.range(size).count(), range(8)) == list(
        range(8)
    )
    with pytest.raises(ZeroDivisionError):
        map_jobs(spark, lambda size: 1 / size, range(8))


def test_large_upsert_shuffles_only_candidate_matches(spark, configure):
    configure(NO_BROADCAST)
    target_df = spark.range(300_000).selectExpr("id", "0 AS value")
    updates_df = spark.range(0, 300_020, 20).selectExpr(
        "id", "1 AS value", "1 AS file_no"
    )
    merged_df = merge.upsert(target_df, updates_df, ["id"])
    assert 0 < measure_shuffles(merged_df).rows < 35_000
    assert dict(merged_df.groupBy("value").count().collect()) == {0: 285_000, 1: 15_001}


def test_candidates_outside_top_k_are_pruned_before_shuffle(spark, configure):
    configure(NO_BROADCAST)
    seeds_df = spark.range(10_000).selectExpr(
        "id div 10 user_id", "id % 10 product_id", "1 weight"
    )
    neighbors_df = spark.range(100).selectExpr(
        "id % 10 AS product_id", "id AS neighbor_id", "double(id div 10) AS distance"
    )
    ranked_df = lists.rank_candidates(seeds_df, neighbors_df, 10)
    assert 0 < measure_shuffles(ranked_df).size < 10_000 * 250
    assert [
        row.products for row in lists.collect_recommendation_lists(ranked_df).collect()
    ] == [list(range(10))] * 1000
    missing_seed_df = lists.rank_candidates(
        seeds_df, neighbors_df.filter("product_id > 0"), 10
    )
    assert lists.collect_recommendation_lists(missing_seed_df).first().products == [
        *range(1, 10),
        11,
    ]


@pytest.mark.usefixtures("many_slices")
def test_with_recency_keeps_each_user_in_one_partition(spark, configure):
    configure(NO_BROADCAST)
    lines_df = spark.range(600).selectExpr(
        "id div 6 AS user_id", "int(id % 6 * 2) AS order_number"
    )
    rows = history.with_recency(lines_df, 3).select("*", spark_partition_id()).collect()
    assert {row[1:3] for row in rows} == {
        (10, 1),
        (8, 2),
        (6, 3),
        (4, 4),
        (2, 4),
        (0, 4),
    }
    assert len(rows) == 600 and len({(row.user_id, row[-1]) for row in rows}) == 100
