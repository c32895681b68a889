"""Helpers for exporting Parquet tables as input for the CSV jobs."""

from pathlib import Path

from pyspark.sql import SparkSession

from habitlens.sources.csv import csv_path, write_csv
from habitlens.sources.parquet import read_table


def export_csv_tables(
    spark: SparkSession, tables_dir: str, output_dir: Path | str, *table_names: str
) -> None:
    """Export the named Parquet tables to ``output_dir`` as CSV."""
    for name in table_names:
        write_csv(read_table(spark, tables_dir, name), csv_path(str(output_dir), name))


def list_written_tables(report_dir: Path) -> set[str]:
    """Return the names of the Parquet tables in ``report_dir`` that have a _SUCCESS marker."""
    return {marker.parent.stem for marker in report_dir.glob("*.parquet/_SUCCESS")}
