"""Hashtag rankings. Tags are case-insensitive, and every occurrence is counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, explode, lower

from habitlens.operators.ranking import top_k, top_k_within
from habitlens.plans.staging import materialize


def top_tags(
    posts: DataFrame,
    k: int = 10,
    likes_threshold: int = 100,
    comments_threshold: int = 3,
) -> DataFrame:
    """Return the ``k`` most frequent tags in the ``all``, ``liked`` and ``commented`` segments.

    A post is ``liked`` or ``commented`` if it exceeds the corresponding threshold. ``share`` is
    relative to all tag occurrences in the segment, not just the top ``k``.
    """
    tag_counts = materialize(
        _explode_tags(posts)
        .groupBy("tag")
        .agg(
            count("*").alias("all"),
            count_if(col("likes") > likes_threshold).alias("liked"),
            count_if(col("comments") > comments_threshold).alias("commented"),
        )
        .unpivot("tag", None, "segment", "occurrences")
        .filter(col("occurrences") > 0)
    )
    segment_totals = tag_counts.groupBy("segment").agg(
        F.sum("occurrences").alias("total")
    )
    share = col("occurrences") / col("total")
    return (
        top_k_within(tag_counts, ["segment"], [desc("occurrences"), "tag"], k)
        .join(segment_totals, "segment")
        .select("segment", "rank", "tag", "occurrences", share.alias("share"))
    )


def tags_by_views(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by mean post views, with no minimum occurrence count."""
    tag_stats = (
        _explode_tags(posts.dropna(subset="views"))
        .groupBy("tag")
        .agg(count("*").alias("occurrences"), avg("views").alias("mean_views"))
    )
    return top_k(tag_stats, [desc("mean_views"), "tag"], k).select(
        "rank", *tag_stats.columns
    )


def _explode_tags(posts: DataFrame) -> DataFrame:
    return posts.withColumn("tag", explode("tags")).withColumn("tag", lower("tag"))
