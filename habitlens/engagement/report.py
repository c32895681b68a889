"""Build the engagement report tables from raw feed pages."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.engagement import tags, views
from habitlens.engagement.pages import ingest_pages, read_pages
from habitlens.sources.parquet import write_tables


def write_report(
    spark: SparkSession, pages_dir: str, report_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write the posts and every report table, and return the three hashtag rankings.

    Months and dayparts are computed in ``time_zone``.
    """
    posts = ingest_pages(read_pages(spark, pages_dir), report_dir)
    builders = {
        "top_tags": lambda: tags.top_tags(posts),
        "tags_by_views": lambda: tags.tags_by_views(posts),
        "views_by_month": lambda: views.aggregate_by_month(posts, time_zone),
        "views_by_daypart": lambda: views.aggregate_by_daypart(posts, time_zone),
        "views_by_length": lambda: views.aggregate_by_text_length(posts),
    }
    return write_tables(spark, report_dir, builders)["top_tags"]
