from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from habitlens.errors import InvalidInput
from habitlens.operators import merge
from habitlens.sources import schemas
from habitlens.sources.parquet import read_table, write_table
from habitlens.store import exports, queries, sql
from habitlens.store.tables import Store
from habitlens.store.updates import PRODUCTS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.shuffling import NO_BROADCAST, make_large_order_history

EXPECTED_SQL_BY_QUERY = {
    queries.merge_purchases: sql.MERGED_PURCHASES,
    queries.merge_products: sql.MERGED_PRODUCTS,
    queries.sync_full_catalogue: sql.CATALOGUE_CHANGES,
    queries.merge_report: sql.MERGE_REPORT,
    queries.basket_input_check: sql.INPUT_VALIDATION_REPORT,
    queries.products_csv_round_trip: sql.EXPORTED_CATALOGUE,
    queries.purchases_profile: sql.PURCHASES_PROFILE,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), EXPECTED_SQL_BY_QUERY[query], tables_dir
    )


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return Store(spark, str(tmp_path), awkward_dir)


@pytest.fixture(scope="module")
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "store_updates")


def test_merge_is_idempotent_and_handles_late_arriving_files(
    spark, awkward_dir, store, updates
):
    product_updates_df = PRODUCTS.rows_in(updates)
    store.merge("products", product_updates_df.where("file_no = 4"))
    store.merge("products", product_updates_df.where("file_no = 2"))
    assert_matches_sql(store.table("products").read(), sql.MERGED_PRODUCTS, awkward_dir)
    reopened_store = Store(spark, store.folder, awkward_dir)
    assert_matches_sql(
        reopened_store.merge("products", product_updates_df),
        sql.MERGED_PRODUCTS,
        awkward_dir,
    )
    reasons_df = reopened_store.rejects("products").read().select("reason").distinct()
    assert collect_sorted_rows(reasons_df) == [
        (merge.REASON_CONFLICT,),
        (merge.REASON_NULL_KEY,),
    ]


def test_merge_rejects_invalid_input_before_writing(store, updates):
    with pytest.raises(InvalidInput, match="unknown target"):
        store.merge("suppliers", updates)
    with pytest.raises(InvalidInput, match="has no rows and lacks the columns aisle"):
        store.merge("products", updates.limit(0).drop("aisle"))
    assert store.table("products").version().number == 1


def test_sync_persists_non_deleted_rows_and_action_counts(store, updates):
    changes = store.sync_catalogue(updates)
    remaining_df = changes.products.where("action != 'deleted'").drop("action")
    assert collect_sorted_rows(
        store.table("products").read(), *PRODUCTS.columns
    ) == collect_sorted_rows(remaining_df)
    assert changes.counts == dict(changes.products.groupBy("action").count().collect())
    assert store.table("products").version().properties == changes.counts


def test_sync_without_full_snapshot_keeps_all_products(store, updates):
    changes = store.sync_catalogue(updates.where("target_table = 'products'"))
    assert changes.counts == {"updated": 0, "inserted": 0, "deleted": 0, "kept": 40}


def test_replayed_files_do_not_restore_deleted_products(spark, medium_dir, tmp_path):
    store = Store(spark, str(tmp_path), medium_dir)
    updates_df = read_table(spark, medium_dir, "store_updates")
    store.merge("products", PRODUCTS.rows_in(updates_df))
    store.sync_catalogue(updates_df)
    synced_df = store.table("products").read()
    assert collect_sorted_rows(
        store.merge("products", PRODUCTS.rows_in(updates_df))
    ) == collect_sorted_rows(synced_df)
    assert_matches_sql(synced_df, sql.REPLAYED_CATALOGUE, medium_dir)


@pytest.mark.parametrize("arrival", ["abcde", "edcba", "dbeac"])
def test_catalogue_is_independent_of_file_arrival_order(spark, tmp_path, arrival):
    files = {
        "a": ("products", 1, [(2, "a"), (5, "a"), (6, "a")]),
        "b": ("products_full", 1, [(1, "b"), (2, "x"), (2, "y"), (4, "b"), (6, "b")]),
        "c": ("products", 2, [(4, "c"), (7, "c"), (None, "c")]),
        "d": (
            "products_full",
            3,
            [(1, "d"), *((n, name) for n in (2, 3, 6, 7) for name in "xy")],
        ),
        "e": ("products", 4, [(1, "e"), (5, "e")]),
    }
    rows = [
        dict(
            target_table=target_table,
            file_no=file_no,
            received_at=received_at,
            product_id=n,
            product_name=name,
        )
        for arrival_index, (target_table, file_no, records) in enumerate(
            map(files.get, arrival)
        )
        for received_at in [datetime(2021, 1, 1) + timedelta(arrival_index)]
        for n, name in records
    ]
    initial_rows = [{"product_id": n, "product_name": "old"} for n in (1, 2, 3, 4)]
    base_dir = str(tmp_path)
    write_table(
        spark.createDataFrame(initial_rows, schemas.PRODUCTS), base_dir, "products"
    )
    updates_df = write_table(
        spark.createDataFrame(rows, schemas.STORE_UPDATES), base_dir, "files"
    )
    catalogue_df = Store(spark, f"{base_dir}/store", base_dir).receive_catalogue_files(
        updates_df
    )
    expected = [(1, "e", 4), (2, "a", 1), (5, "e", 4), (6, "b", 1), (7, "c", 2)]
    assert (
        collect_sorted_rows(catalogue_df, "product_id", "product_name", "file_no")
        == expected
    )


def test_merge_metrics_match_hand_computed_values(spark):
    target_df = spark.createDataFrame([(1, "old")], "id int, value string")
    first_file_rows = [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (3, "b"), (None, "a")]
    rows = [*((*row, 1) for row in first_file_rows), (2, "c", 2), (3, "c", 2)]
    validated_df = merge.screen(
        spark.createDataFrame(rows, ["id", "value", "file_no"]), ["id"]
    )
    # Each row is the file number, then its total, duplicate, rejected, updated and inserted counts.
    assert collect_sorted_rows(merge.account(target_df, validated_df, ["id"])) == [
        (1, 6, 1, 3, 1, 1),
        (2, 2, 0, 0, 1, 1),
    ]


def test_upsert_compares_composite_keys_column_by_column(spark):
    target_df = spark.createDataFrame([(1, 23, "old")], "a int, b int, value string")
    updates_df = spark.createDataFrame(
        [(12, 3, "new", 1)], "a int, b int, value string, file_no int"
    )
    merged_df = merge.upsert(target_df, updates_df, ["a", "b"])
    assert collect_sorted_rows(merged_df) == [(1, 23, "old", None), (12, 3, "new", 1)]


def test_downcasting_preserves_integer_values(spark, tmp_path):
    lines_df = spark.range(2**31 - 1, 2**31 + 1).select(
        "id",
        (col("id") - 1).alias("fits"),
        (-col("id")).alias("lowest"),
        lit(0.5).alias("x"),
    )
    exports.export_downcast_purchases(lines_df, str(tmp_path))
    written_df = read_table(spark, str(tmp_path), "lines")
    assert written_df.dtypes == [
        ("id", "bigint"),
        ("fits", "int"),
        ("lowest", "int"),
        ("x", "float"),
    ]
    assert collect_sorted_rows(written_df) == collect_sorted_rows(lines_df)


def test_large_merge_preserves_order_of_unchanged_rows(spark, tmp_path, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history_df = write_table(
        make_large_order_history(spark), str(tmp_path), "purchases"
    )
    updates_df = history_df.where("order_id < 15000").withColumn("file_no", lit(1))
    merged_df = Store(spark, str(tmp_path / "store"), str(tmp_path)).merge(
        "purchases", updates_df
    )
    unchanged_ids = (
        merged_df.where("file_no IS NULL")
        .select("order_id")
        .toArrow()
        .to_pandas()
        .order_id
    )
    assert (
        sorted(unchanged_ids) == list(range(15_000, 300_000))
        and merged_df.count() == 300_000
    )
    assert (unchanged_ids.diff() == 1).mean() > 0.95
