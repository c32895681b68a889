"""Streaming upserts from update files into the product catalogue and order history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from habitlens.operators import merge
from habitlens.plans.parallel import map_jobs, run_jobs
from habitlens.sources import schemas
from habitlens.sources.files import join_path
from habitlens.sources.parquet import read_table
from habitlens.sources.stored import StoredTable
from habitlens.store.updates import PURCHASES, TARGETS, MergeTarget, get_target
from habitlens.streaming.folded import MergeOnReadTable
from habitlens.streaming.job import StreamingJob, foreach_batch_with_cleanup


class StoreUpdatesJob(StreamingJob):
    """Apply update files on top of the read-only base tables in ``initial_dir``.

    Files may arrive out of order or more than once, but all rows of a ``file_no`` must be in one
    batch. Only accepted rows are stored and compacted; the base tables are never copied.
    """

    schema = schemas.STORE_UPDATES

    def __init__(self, spark: SparkSession, folder: str, initial_dir: str) -> None:
        super().__init__(spark, folder)
        self._initial_dir = initial_dir

    def result(self) -> DataFrame:
        """Return the current order history."""
        return self.table(PURCHASES.name)

    def table(self, name: str) -> DataFrame:
        """Return the current ``products`` or ``purchases``, with the ``file_no`` of updated rows."""
        target = get_target(name)
        base_df = read_table(self.spark, self._initial_dir, name)
        merged_df = merge.upsert(base_df, self.changes(name).read(), target.key)
        return target.with_file_numbers(merged_df)

    def changes(self, name: str) -> MergeOnReadTable:
        """Return the change table, which holds the latest accepted row for each updated key."""
        target = get_target(name)
        stored_table = StoredTable(self.spark, join_path(self.folder, name))
        deduplicate = partial(merge.latest_versions, key=target.key)
        return MergeOnReadTable(stored_table, self._columns(target), deduplicate)

    def rejects(self, name: str) -> MergeOnReadTable:
        """Return the table of rejected update rows and their rejection reasons."""
        schema_ddl = f"{self._columns(get_target(name))}, copies bigint, reason string"
        stored_table = StoredTable(self.spark, join_path(self.folder, "rejected", name))
        return MergeOnReadTable(stored_table, schema_ddl, DataFrame.distinct)

    def _columns(self, target: MergeTarget) -> str:
        return ", ".join(
            self.schema[name].simpleString() for name in (*target.columns, "file_no")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch_with_cleanup(stream, self._take_in)

    def _take_in(self, updates: DataFrame, batch_id: int) -> None:
        map_jobs(self.spark, partial(self._apply, updates, batch_id), TARGETS)

    def _apply(self, updates: DataFrame, batch_id: int, target: MergeTarget) -> None:
        validated_df = target.screen(target.rows_in(updates))
        run_jobs(
            self.spark,
            lambda: self.changes(target.name).add(
                merge.get_accepted_rows(validated_df), batch_id
            ),
            lambda: self.rejects(target.name).add(
                merge.rejected(validated_df), batch_id
            ),
        )
