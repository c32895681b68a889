"""Merging numbered update files into a keyed table.

Each update row carries the ``file_no`` of its source file. The version of a key with the highest
number takes precedence, so merges are idempotent and independent of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from habitlens.functions.nulls import any_null
from habitlens.operators.key_filter import exclude_keys
from habitlens.operators.ranking import top_k_within
from habitlens.plans.staging import materialize

REASON_NULL_KEY = "null key"
REASON_CONFLICT = "differing rows share the key"
REASON_OUTDATED = "a later complete listing replaces the row"


def screen(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate and validate each file's rows, adding ``copies`` and a rejection ``reason``.

    A row is rejected if its key contains a null or if the same file has a conflicting row for that
    key. ``reason`` is null for accepted rows.
    """
    deduped_df = materialize(
        updates.groupBy(*updates.columns).agg(count("*").alias("copies"))
    )
    file_key = ["file_no", *key]
    conflicts_df = deduped_df.groupBy(*file_key).count().filter(col("count") > 1)
    reason = when(any_null(key), REASON_NULL_KEY).when(
        col("count").isNotNull(), REASON_CONFLICT
    )
    flagged_df = deduped_df.join(materialize(conflicts_df), file_key, "left")
    return flagged_df.select(*deduped_df.columns, reason.alias("reason"))


def get_accepted_rows(screened_df: DataFrame) -> DataFrame:
    """Return the update rows that passed ``screen``."""
    return screened_df.filter(col("reason").isNull()).drop("copies", "reason")


def rejected(screened_df: DataFrame) -> DataFrame:
    """Return the update rows that failed ``screen``, with the rejection reason."""
    return screened_df.filter(col("reason").isNotNull())


def latest_versions(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate accepted updates, keeping the row with the highest ``file_no`` per key."""
    return top_k_within(updates, key, [desc("file_no")], 1).drop("rank")


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert accepted updates into the stored table, recording each row's source ``file_no``.

    An updated key keeps only its latest row. All other stored rows are preserved, including
    duplicates. Only stored rows that an update may replace are ever shuffled.
    """
    key = list(key)
    latest_df = materialize(latest_versions(updates, key))
    if "file_no" in stored.columns:
        latest_df = materialize(_drop_stale_updates(latest_df, stored, key))
    unchanged_df = exclude_keys(stored, latest_df.select(*key))
    return latest_df.unionByName(unchanged_df, allowMissingColumns=True)


def diff_snapshot(
    stored: DataFrame, screened_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff the stored table against a single screened full-snapshot file.

    ``action`` is ``updated`` or ``inserted`` for accepted rows. A stored row is ``deleted`` if its
    key is missing from the snapshot, and ``kept`` if its key appears only in rejected rows or if it
    came from a later file. An empty snapshot keeps every row.
    """
    key = list(key)
    if "file_no" not in stored.columns:
        stored = stored.withColumn("file_no", lit(None).cast("int"))
    existing_keys = stored.select(*key, lit(True).alias("_known")).distinct()
    upserts_df = materialize(
        _drop_stale_updates(get_accepted_rows(screened_df), stored, key)
        .join(existing_keys, key, "left")
        .withColumn("action", when(col("_known"), "updated").otherwise("inserted"))
        .drop("_known")
    )
    snapshot_keys = screened_df.select(*key, lit(True).alias("_named")).distinct()
    snapshot_file_no = screened_df.agg(F.max("file_no")).scalar()
    is_deleted = isnull("_named") & (
        coalesce("file_no", snapshot_file_no) <= snapshot_file_no
    )
    unmatched_df = (
        stored.join(upserts_df, key, "left_anti")
        .join(snapshot_keys, key, "left")
        .withColumn("action", when(is_deleted, "deleted").otherwise("kept"))
        .drop("_named")
    )
    return upserts_df.unionByName(unmatched_df, allowMissingColumns=True)


def reject_outdated(
    screened_df: DataFrame,
    key: Sequence[str],
    later_snapshots: Column,
    retained_keys: DataFrame,
) -> DataFrame:
    """Reject the rows that a later full snapshot has already replaced or deleted.

    ``later_snapshots`` holds the file numbers of the snapshots that follow each row. A row remains
    valid only if ``retained_keys`` lists its key for every one of them, meaning that the key
    appeared only in that snapshot's rejected rows.
    """
    retaining_files = retained_keys.groupBy(*key).agg(
        collect_set("file_no").alias("_sparing")
    )
    superseding_files = array_except(later_snapshots, coalesce("_sparing", array()))
    reason = coalesce("reason", when(size(superseding_files) > 0, REASON_OUTDATED))
    flagged_df = screened_df.join(
        materialize(retaining_files), list(key), "left"
    ).withColumn("reason", reason)
    return flagged_df.select(*screened_df.columns)


def account(stored: DataFrame, screened_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute per-file merge metrics, as if the files were merged sequentially.

    A key that is not yet stored counts as an insert for the first file in which it is accepted.
    Every other accepted row counts as an update.
    """
    insert_counts = (
        get_accepted_rows(screened_df)
        .groupBy(*key)
        .agg(F.min("file_no").alias("file_no"))
        .join(_find_existing_keys(stored, screened_df, key), list(key), "left_anti")
        .groupBy("file_no")
        .agg(count("*").alias("inserted_rows"))
    )
    file_counts = screened_df.groupBy("file_no").agg(
        F.sum("copies").alias("source_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count("reason").alias("rejected_rows"),
        count_if(col("reason").isNull()).alias("accepted_rows"),
    )
    inserted_rows = zeroifnull("inserted_rows")
    return file_counts.join(insert_counts, "file_no", "left").select(
        "file_no",
        "source_rows",
        "repeated_rows",
        "rejected_rows",
        (col("accepted_rows") - inserted_rows).alias("updated_rows"),
        inserted_rows.alias("inserted_rows"),
    )


def _drop_stale_updates(
    updates: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Drop updates whose key has a stored row from a later file. Expects one update per key."""
    update_versions = updates.select(*key, col("file_no").alias("_offered"))
    newer_df = stored.join(update_versions, key).filter(
        col("file_no") > col("_offered")
    )
    return updates.join(materialize(newer_df.select(*key)), key, "left_anti").select(
        *updates.columns
    )


def _find_existing_keys(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored keys present in ``updates``. Small updates avoid shuffling the table."""
    return stored.select(*key).join(updates, list(key), "left_semi").distinct()
