"""Read and write the Parquet tables used as query inputs and report outputs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from habitlens.plans.parallel import map_jobs
from habitlens.sources.files import join_path, require_replaceable


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, running file listing and schema inference concurrently."""
    return map_jobs(spark, lambda name: read_table(spark, base_dir, name), names)


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write a table, overwriting any previous output, and return a DataFrame that reads it."""
    path = table_path(base_dir, name)
    require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, base_dir: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return the written tables by name."""
    tables = map_jobs(
        spark, lambda name: write_table(builders[name](), base_dir, name), builders
    )
    return dict(zip(builders, tables))
