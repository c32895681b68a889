from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date

from habitlens.basket.model import Recommender
from habitlens.basket.sql import LISTS_BETWEEN_TRAININGS, USER_TOP_PRODUCTS
from habitlens.churn.queries import churn_features
from habitlens.churn.scoring import ChurnModel
from habitlens.courses import sql as courses_sql
from habitlens.courses.facts import DIMENSION_TABLES, CourseDimensions
from habitlens.engagement.sql import LATEST_POSTS
from habitlens.operators import key_filter, merge
from habitlens.plans.staging import get_shared_dir
from habitlens.sources.parquet import read_table, read_tables, table_path
from habitlens.sources.stored import StoredTable
from habitlens.store.sql import MERGED_PRODUCTS, MERGED_PURCHASES
from habitlens.streaming.basket_lists import BasketListsJob
from habitlens.streaming.churn_scores import ChurnScoringJob
from habitlens.streaming.course_counts import HomeworkLoadJob, NewStudentsJob
from habitlens.streaming.folded import MergeOnReadTable
from habitlens.streaming.latest_posts import LatestPostsJob
from habitlens.streaming.store_updates import StoreUpdatesJob
from habitlens.streaming.top_products import TopProductsJob
from tests import brute_force
from tests.awkward import POST_IDS_BY_BODY
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.shuffling import NO_BROADCAST, make_large_order_history, measure_shuffles


def split_into_random_batches(tables_dir, table_name):
    table = pq.read_table(table_path(tables_dir, table_name))
    shuffled_indices = np.random.default_rng(1).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(shuffled_indices, 3)]


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a function that streams input files through a job and restarts it after the first.

    By default, the first run fails after writing its batch but before committing it.
    """
    input_dir = tmp_path / "inbox"
    file_counter = count()
    original_add = MergeOnReadTable.add
    input_dir.mkdir()

    def add_then_fail(table, df, batch_id):
        original_add(table, df, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    def run_job(job_cls, spark, batches, *job_args, inject_failure=True):
        def create_job():
            return job_cls(spark, str(tmp_path / "job"), *job_args)

        pq.write_table(batches[0], input_dir / f"{next(file_counter)}.parquet")
        if inject_failure:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(MergeOnReadTable, "add", add_then_fail)
                create_job().catch_up(str(input_dir))
        else:
            create_job().catch_up(str(input_dir))
        assert not create_job().result().isEmpty()
        for batch in batches[1:]:
            pq.write_table(batch, input_dir / f"{next(file_counter)}.parquet")
        resumed_job = create_job()
        staging_dir = Path(get_shared_dir(spark))
        paths_before = set(staging_dir.iterdir())
        resumed_job.catch_up(str(input_dir), files_per_batch=len(batches) // 2)
        assert set(staging_dir.iterdir()) == paths_before
        return create_job()

    return run_job


def test_top_products_match_batch_result(spark, awkward_dir, deliver):
    products = read_table(spark, awkward_dir, "products")
    job = deliver(
        TopProductsJob,
        spark,
        split_into_random_batches(awkward_dir, "purchases"),
        products,
    )
    assert_matches_sql(job.result(), USER_TOP_PRODUCTS, awkward_dir)


@pytest.mark.parametrize("kind", [NewStudentsJob, HomeworkLoadJob])
def test_monthly_counts_match_batch_result(spark, awkward_dir, deliver, kind):
    reference_sql = {
        NewStudentsJob: courses_sql.PLANNED_FIRST_HOMEWORK_STARTERS,
        HomeworkLoadJob: courses_sql.BUSY_MONTH_HOMEWORK_LOAD,
    }
    dimensions = CourseDimensions(*read_tables(spark, awkward_dir, *DIMENSION_TABLES))
    job = deliver(
        kind,
        spark,
        split_into_random_batches(awkward_dir, "progress_phases"),
        dimensions,
    )
    assert_matches_sql(job.result(), reference_sql[kind], awkward_dir)
    if kind is NewStudentsJob:
        single_month_df = job.counted.read().where(unix_date("month").isin([17532]))
        assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
            single_month_df
        )


def test_late_page_does_not_overwrite_newer_counts(spark, awkward_dir, deliver):
    job = deliver(
        LatestPostsJob, spark, split_into_random_batches(awkward_dir, "post_pages")
    )
    assert_matches_sql(job.result(), LATEST_POSTS, awkward_dir)
    assert collect_sorted_rows(job.unreadable.read(), "page_id") == [
        (page_id,) for page_id in range(14, 25)
    ]


def test_streamed_pages_are_accepted_only_if_entire_body_is_valid_json(spark, deliver):
    fetched_at = [datetime(2021, 1, 1)] * len(POST_IDS_BY_BODY)
    columns = [list(range(len(fetched_at))), fetched_at, list(POST_IDS_BY_BODY)]
    pages = pa.table(columns, ["page_id", "fetched_at", "body"])
    job = deliver(LatestPostsJob, spark, [pages[:3], pages[3:]], inject_failure=False)
    assert collect_sorted_rows(job.result(), "post_id", "times_seen") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert job.unreadable.read().count() == len(pages) - 2


def test_basket_lists_reflect_merged_history_without_retraining(
    spark, awkward_dir, tmp_path, deliver
):
    training_tables = read_tables(spark, awkward_dir, "purchases", "products")
    model = Recommender(spark, str(tmp_path / "model")).train(*training_tables)
    updates = pq.read_table(table_path(awkward_dir, "store_updates"))
    batches = [
        updates.filter(pc.field("file_no") == file_no)
        for file_no in (4, 7, 2, 4, 1, 6, 1)
    ]
    job = deliver(BasketListsJob, spark, batches, awkward_dir, model.folder)
    assert_matches_sql(job.result(), LISTS_BETWEEN_TRAININGS, awkward_dir)
    assert not job.result().where("changed").isEmpty()


def test_store_updates_handle_late_and_duplicate_files(spark, awkward_dir, deliver):
    updates = pq.read_table(table_path(awkward_dir, "store_updates"))
    batches = [
        updates.filter(pc.field("file_no") == file_no)
        for file_no in (4, 7, 2, 4, 1, 6, 1)
    ]
    job = deliver(StoreUpdatesJob, spark, batches, awkward_dir)
    assert_matches_sql(job.result(), MERGED_PURCHASES, awkward_dir)
    assert_matches_sql(job.table("products"), MERGED_PRODUCTS, awkward_dir)
    assert job.rejects("products").read().select("reason").distinct().count() == 2

    purchase_changes = replace(job.changes("purchases"), compact_after=3)
    purchase_changes.add(job.result().where("file_no = 1"), batch_id=99)
    assert len(purchase_changes.table.version().folders) == 1
    assert_matches_sql(job.result(), MERGED_PURCHASES, awkward_dir)


def test_streamed_churn_scores_match_batch_scoring(
    spark, tables_dir, tmp_path, deliver
):
    subscribers = read_table(spark, tables_dir, "subscribers")
    model = ChurnModel.fit(subscribers)
    model.save(spark, str(tmp_path / "model"))
    batches = split_into_random_batches(tables_dir, "subscribers")
    job = deliver(
        ChurnScoringJob, spark, batches, str(tmp_path / "model"), inject_failure=False
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        model.score(subscribers.drop("churn"))
    )

    labeled_pdf = (
        churn_features(spark, tables_dir).join(job.result(), "customer_id").toPandas()
    )
    features = np.stack(labeled_pdf.features)
    weights = brute_force.fit_logistic_regression(
        features, labeled_pdf.label.to_numpy(), 1.0
    )
    assert labeled_pdf.scored.all()
    assert (
        labeled_pdf.probability - brute_force.predict_probabilities(features, weights)
    ).abs().mean() < 0.01

    for column, value in (
        ("contract", "Lifetime"),
        ("gender", "X"),
        ("monthly_charges", np.inf),
    ):
        unscored_df = model.score(subscribers.withColumn(column, lit(value)))
        assert set(collect_sorted_rows(unscored_df.drop("customer_id"))) == {
            (False, None, None)
        }


def test_merge_on_read_table_auto_compacts_and_ignores_replayed_batches(
    spark, tmp_path
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    totals = MergeOnReadTable(
        StoredTable(spark, str(tmp_path)), "id bigint", sum_ids, compact_after=2
    )
    assert collect_sorted_rows(totals.read()) == []
    for batch_id in (0, 1, 1, 2, 2):
        totals.add(spark.range(5), batch_id)
    assert len(totals.table.version().folders) == 1
    assert collect_sorted_rows(totals.read()) == [(30,)]
    for batch_id in (3, 4, 5):
        base_folder = totals.table.version().folders[0]
        totals.add(spark.range(5), batch_id)
        assert totals.table.version().folders[0] == base_folder
    assert len(totals.table.version().folders) == 2
    assert collect_sorted_rows(totals.read()) == [(60,)]


def test_basket_lists_filter_user_history_without_shuffle(
    spark, awkward_dir, tmp_path, configure, monkeypatch
):
    training_tables = read_tables(spark, awkward_dir, "purchases", "products")
    model = Recommender(spark, str(tmp_path / "model")).train(*training_tables)
    job = BasketListsJob(spark, str(tmp_path / "job"), awkward_dir, model.folder)
    shuffled_row_counts = []
    original_upsert = merge.upsert

    def spy_upsert(stored, updates, key):
        shuffled_row_counts.append(measure_shuffles(stored).rows)
        return original_upsert(stored, updates, key)

    configure(NO_BROADCAST)
    monkeypatch.setattr(merge, "upsert", spy_upsert)
    monkeypatch.setattr(key_filter, "BROADCAST_KEYS", 0)
    read_table(spark, awkward_dir, "store_updates").write.parquet(
        str(tmp_path / "files")
    )
    job.catch_up(str(tmp_path / "files"))
    assert shuffled_row_counts == [0]
    assert_matches_sql(job.result(), LISTS_BETWEEN_TRAININGS, awkward_dir)


def test_large_streamed_update_does_not_shuffle_full_history(
    spark, tmp_path, configure
):
    configure(NO_BROADCAST)
    make_large_order_history(spark).write.parquet(
        table_path(str(tmp_path), "purchases")
    )
    updates = make_large_order_history(spark).selectExpr(
        "*", "1 AS file_no", "'purchases' AS target_table"
    )
    updates.where("order_id % 20 = 0").write.parquet(str(tmp_path / "files"))
    job = StoreUpdatesJob(spark, str(tmp_path / "job"), str(tmp_path))
    job.catch_up(str(tmp_path / "files"))
    merged_df = job.result()
    assert 0 < measure_shuffles(merged_df).rows < 35_000
    assert dict(merged_df.groupBy("file_no").count().collect()) == {
        None: 285_000,
        1: 15_000,
    }


def test_weight_aggregation_partitions_scale_with_stored_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("habitlens.streaming.top_products.TASK_ROWS", (100, 100))
    job = TopProductsJob(spark, str(tmp_path), spark.range(10).toDF("product_id"))
    batch_df = spark.range(1000).selectExpr(
        "id div 10 user_id", "id % 10 product_id", "1L weight"
    )
    for batch_id in range(3):
        job.weights.add(batch_df, batch_id)
        assert job.weights.read().rdd.getNumPartitions() == 10 * (batch_id + 1)
    assert collect_sorted_rows(job.result(), "weight") == [(3,)] * 1000
