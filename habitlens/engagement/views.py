"""Aggregate post views by publication time and text length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, element_at

from habitlens.functions.arrays import typed_lit
from habitlens.functions.bins import band_number
from habitlens.functions.dates import utc_to_local, month_label, month_start
from habitlens.functions.numbers import percent
from habitlens.operators.reshaping import fill_gaps
from habitlens.operators.shares import add_group_total

# Inclusive start hour of each daypart.
DAYPART_START_HOURS = {"night": 0, "morning": 7, "afternoon": 13, "evening": 19}


def aggregate_by_month(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the post count and mean views for each month that has posts."""
    month = month_start(utc_to_local(col("posted_at"), time_zone))
    return _aggregate_views(posts, month, "month").select(
        "month",
        month_label(col("month")).alias("month_label"),
        "post_count",
        "mean_views",
    )


def aggregate_by_daypart(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the post count, mean views and share of the summed means for all four dayparts."""
    names = list(DAYPART_START_HOURS)
    start_hours = list(DAYPART_START_HOURS.values())
    hour = F.hour(utc_to_local(col("posted_at"), time_zone))
    daypart = element_at(
        typed_lit(names, "array<string>"), band_number(hour, start_hours[1:])
    )
    defaults = {"post_count": 0, "mean_views": 0.0}
    stats = fill_gaps(
        _aggregate_views(posts, daypart, "daypart"), [], "daypart", names, defaults
    )
    return add_group_total(stats, [], col("mean_views")).select(
        *stats.columns, percent(col("mean_views"), col("total")).alias("share_pct")
    )


def aggregate_by_text_length(posts: DataFrame, bucket_width: int = 100) -> DataFrame:
    """Return the post count and mean views per text length bucket, keyed by ``min_length``."""
    length = col("text_length")
    return _aggregate_views(posts, length - length % bucket_width, "min_length")


def _aggregate_views(posts: DataFrame, group_key: Column, key_name: str) -> DataFrame:
    return (
        posts.groupBy(group_key.alias(key_name))
        .agg(count("*").alias("post_count"), avg("views").alias("mean_views"))
        .dropna(subset=key_name)
    )
