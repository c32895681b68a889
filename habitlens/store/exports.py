"""Import and export store tables for use with external tools."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.operators.cleaning import cast_columns
from habitlens.operators.profiling import profile_ranges
from habitlens.sources import schemas
from habitlens.sources.csv import csv_path, read_csv, write_csv
from habitlens.sources.parquet import write_table


def export_catalogue(products: DataFrame, output_dir: str) -> None:
    """Export the catalogue as plain CSV, writing both empty strings and nulls as empty fields."""
    catalogue = products.select(*schemas.PRODUCTS.names)
    write_csv(catalogue, csv_path(output_dir, "products"), keep_empty_text=False)


def import_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the catalogue from ``products.csv`` in ``input_dir``."""
    return read_csv(spark, csv_path(input_dir, "products"), schemas.PRODUCTS)


def import_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the order lines from ``purchases.csv`` in ``input_dir``."""
    return read_csv(spark, csv_path(input_dir, "purchases"), schemas.PURCHASES)


def export_downcast_purchases(order_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write order lines downcast to 32-bit types where they fit, and return the profile used."""
    profile = write_table(profile_ranges(order_lines), output_dir, "profile")
    target_types = dict(profile.select("column_name", "narrow_type").collect())
    write_table(cast_columns(order_lines, target_types), output_dir, "lines")
    return profile
