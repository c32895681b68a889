"""Deduplicate overlapping and late-arriving feed pages into the latest row per post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter

from habitlens.engagement.pages import flatten_posts, parse_pages, unreadable_pages
from habitlens.plans.parallel import run_jobs
from habitlens.sources import schemas
from habitlens.sources.files import join_path
from habitlens.sources.stored import StoredTable
from habitlens.streaming.folded import MergeOnReadTable
from habitlens.streaming.job import StreamingJob

# The first three columns are the sort key for a post's entries; the rest come from the latest entry.
_ENTRY_COLUMN_TYPES = {
    "fetched_at": "timestamp_ntz",
    "page_id": "bigint",
    "item_no": "int",
    "posted_at": "timestamp_ntz",
    "views": "bigint",
    "likes": "bigint",
    "comments": "bigint",
}


class LatestPostsJob(StreamingJob):
    """Keep each post's most recently fetched entry and quarantine malformed pages."""

    schema = schemas.POST_PAGES

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        entry_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _ENTRY_COLUMN_TYPES.items()
        )
        self._posts = MergeOnReadTable(
            StoredTable(spark, join_path(folder, "posts")),
            f"post_id bigint, {entry_ddl}, times_seen bigint",
            _get_latest_entries,
        )
        self.unreadable = MergeOnReadTable(
            StoredTable(spark, join_path(folder, "unreadable_pages")),
            self.schema.toDDL(),
        )

    def result(self) -> DataFrame:
        """Return each post's latest engagement counts and the number of times it was fetched."""
        return self._posts.read().drop("page_id", "item_no")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_pages(stream).writeStream.foreachBatch(self._store)

    def _store(self, parsed_pages: DataFrame, batch_id: int) -> None:
        parsed_pages.persist()
        entries = (
            flatten_posts(parsed_pages)
            .dropna(subset="post_id")
            .withColumn("times_seen", lit(1))
        )
        try:
            run_jobs(
                self.spark,
                lambda: self._posts.add(_get_latest_entries(entries), batch_id),
                lambda: self.unreadable.add(unreadable_pages(parsed_pages), batch_id),
            )
        finally:
            parsed_pages.unpersist()


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("post_id")
        .agg(
            F.max(struct(*_ENTRY_COLUMN_TYPES)).alias("last"),
            F.sum("times_seen").alias("times_seen"),
        )
        .select("post_id", "last.*", "times_seen")
    )
