"""Entry points that run the engagement queries with default settings on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.engagement import pages, report, tags, views
from habitlens.plans.staging import new_scratch_path


def post_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full engagement report and return its hashtag rankings."""
    return report.write_report(
        spark, tables_dir, new_scratch_path(spark, "post-report")
    )


def post_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the flattened posts table."""
    return pages.ingest_pages(
        pages.read_pages(spark, tables_dir), new_scratch_path(spark, "posts")
    )


def post_tags_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten tags by mean views."""
    return tags.tags_by_views(_posts(spark, tables_dir))


def post_monthly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean views per month, in UTC."""
    return views.aggregate_by_month(_posts(spark, tables_dir))


def post_views_by_daypart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean views per daypart, in UTC."""
    return views.aggregate_by_daypart(_posts(spark, tables_dir))


def post_views_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean views by text length, in 100-character buckets."""
    return views.aggregate_by_text_length(_posts(spark, tables_dir))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.flatten_posts(pages.parse_pages(pages.read_pages(spark, tables_dir)))
