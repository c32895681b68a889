"""Parse raw JSON feed pages and flatten them into a posts table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    isnull,
    length,
    lit,
    posexplode_outer,
    sha2,
    transform,
    when,
    xxhash64,
)

from habitlens.functions.arrays import evaluate_once
from habitlens.functions.dates import from_epoch, to_utc_ntz
from habitlens.functions.text import hashtags
from habitlens.plans.staging import materialize
from habitlens.sources import files, schemas
from habitlens.sources.parquet import read_table, table_path, write_tables
from habitlens.sources.validation import require_columns

# The schemas cover only the fields we use. Items and numbers are read as strings first, so a type
# mismatch nulls out only the affected value.
PAGE_SCHEMA = "response: struct<items: array<string>>"
ITEM_SCHEMA = """
    id string,
    date string,
    text string,
    views struct<count: string>,
    likes struct<count: string>,
    comments struct<count: string>
"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``post_pages`` table, falling back to ``*.json`` files with one page per file.

    For JSON files, ``page_id`` is a hash of the file name and ``fetched_at`` is the modification
    time.
    """
    if files.exists(spark, table_path(input_dir, "post_pages")):
        return read_table(spark, input_dir, "post_pages")
    return spark.read.text(input_dir, wholetext=True, pathGlobFilter="*.json").select(
        xxhash64("_metadata.file_name").alias("page_id"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``items``. Malformed pages get null items and keep their ``body``."""
    parsed_pages = pages.select(
        *schemas.POST_PAGES.names, _parse_items(col("body")).alias("items")
    )
    return parsed_pages.withColumn("body", when(isnull("items"), col("body")))


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return pages whose body is null, is invalid JSON or has no items array."""
    return parsed_pages.filter(isnull("items")).drop("items")


def flatten_posts(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per item. Posts are not deduplicated across pages."""
    text = col("item.text")
    metric_names = ("views", "likes", "comments")
    # With plain posexplode, Spark infers a filter on the array that would parse each page again.
    exploded = parsed_pages.select(
        "*", posexplode_outer("items").alias("place", "item")
    )
    return exploded.dropna(subset="place").select(
        "page_id",
        "fetched_at",
        (col("place") + 1).alias("item_no"),
        _try_cast_bigint("item.id").alias("post_id"),
        from_epoch(_try_cast_bigint("item.date")).alias("posted_at"),
        text.alias("text"),
        length(text).alias("text_length"),
        hashtags(text).alias("tags"),
        *(_try_cast_bigint(f"item.{name}.count").alias(name) for name in metric_names),
    )


def ingest_pages(pages: DataFrame, output_dir: str) -> DataFrame:
    """Parse the pages once, write the posts and the malformed pages, and return the posts."""
    require_columns(pages, "pages", schemas.POST_PAGES.names)
    parsed_pages = materialize(parse_pages(pages))
    builders = {
        "posts": lambda: flatten_posts(parsed_pages).drop("fetched_at"),
        "unreadable_pages": lambda: unreadable_pages(parsed_pages),
    }
    return write_tables(pages.sparkSession, output_dir, builders)["posts"]


def _parse_items(body: Column) -> Column:
    """Parse the items array, or return null unless the body is exactly one valid JSON value.

    For duplicate keys, the last value wins. The parser ignores anything after the first JSON
    value, so the body is wrapped in a two-element array with a sentinel as the second element.
    The sentinel is the body's own hash, so a body that closes the array early cannot forge it.
    """
    sentinel = sha2(body, 256)
    envelope = concat(lit('{"parts":['), body, lit(',{"seal":"'), sentinel, lit('"}]}'))
    schema = f"broken string, parts array<struct<seal: string, {PAGE_SCHEMA}>>"

    def extract_items_if_valid(parsed: Column) -> Column:
        parts = parsed["parts"]
        has_sentinel = (array_size(parts) == 2) & (get(parts, 1)["seal"] == sentinel)
        return when(
            isnull(parsed["broken"]) & has_sentinel, parts[0]["response"]["items"]
        )

    items = evaluate_once(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_items_if_valid
    )
    return transform(items, lambda item: from_json(item, ITEM_SCHEMA))


def _try_cast_bigint(field: str) -> Column:
    return col(field).try_cast("decimal(20,0)").try_cast("bigint")
