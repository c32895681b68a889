"""Store maintenance queries over a read-only directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.basket.history import join_product_categories
from habitlens.plans.staging import new_scratch_path
from habitlens.sources.parquet import read_table, read_tables
from habitlens.store import exports, updates
from habitlens.store.tables import Store

_TABLES = ("products", "purchases", "store_updates")


def merge_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the order history after merging its update files."""
    return _merge_updates(spark, tables_dir, updates.PURCHASES)


def merge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the catalogue after merging its update files."""
    return _merge_updates(spark, tables_dir, updates.PRODUCTS)


def sync_full_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest full catalogue snapshot and return each product with its ``action``."""
    pending_updates = read_table(spark, tables_dir, "store_updates")
    return _create_store(spark, tables_dir).sync_catalogue(pending_updates).products


def merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the duplicate, rejected, updated and inserted rows of each update file."""
    return updates.build_merge_report(*read_tables(spark, tables_dir, *_TABLES))


def basket_input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether the tables and their updates are valid for merging and training."""
    return updates.validate_inputs(*read_tables(spark, tables_dir, *_TABLES))


def products_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue to CSV and read it back."""
    export_dir = new_scratch_path(spark, "catalogue")
    exports.export_catalogue(read_table(spark, tables_dir, "products"), export_dir)
    return exports.import_catalogue(spark, export_dir)


def purchases_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the null count, value range and narrowest type of each order line column."""
    order_lines = join_product_categories(
        *read_tables(spark, tables_dir, "purchases", "products")
    )
    return exports.export_downcast_purchases(
        order_lines, new_scratch_path(spark, "narrowed")
    )


def _create_store(spark: SparkSession, tables_dir: str) -> Store:
    return Store(spark, new_scratch_path(spark, "store"), tables_dir)


def _merge_updates(
    spark: SparkSession, tables_dir: str, target: updates.MergeTarget
) -> DataFrame:
    source = target.rows_in(read_table(spark, tables_dir, "store_updates"))
    return _create_store(spark, tables_dir).merge(target.name, source)
