"""Versioned catalogue and order history tables, maintained by upserts and snapshot syncs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from habitlens.functions.arrays import typed_lit
from habitlens.operators import merge
from habitlens.plans.parallel import map_jobs, run_jobs
from habitlens.plans.staging import materialize, scratch_scope
from habitlens.sources.files import join_path
from habitlens.sources.parquet import table_path
from habitlens.sources.stored import StoredTable
from habitlens.sources.validation import require_columns, require_valid_input
from habitlens.store.updates import (
    FULL_CATALOGUE,
    PRODUCTS,
    TARGETS,
    MergeTarget,
    get_target,
)

ACTIONS = ("updated", "inserted", "deleted", "kept")


@dataclass(frozen=True)
class CatalogueChanges:
    """Result of a sync: existing and new products with their ``action``, and counts per action."""

    products: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class Store:
    """The products and purchases tables under ``folder``.

    Each table is initialized from the table of the same name in ``initial_dir``, which is never
    modified. Merged rows retain their source ``file_no``. Merges are idempotent and independent
    of arrival order: the result equals applying each file once in ascending ``file_no`` order,
    with an incremental file applied before a full snapshot of the same number.
    """

    spark: SparkSession
    folder: str
    initial_dir: str

    def table(self, name: str) -> StoredTable:
        """Return the ``products`` or ``purchases`` table, initializing it if needed."""
        table = StoredTable(self.spark, join_path(self.folder, get_target(name).name))
        return table.starting_from(table_path(self.initial_dir, name))

    def rejects(self, name: str) -> StoredTable:
        """Return the table of rejected update rows and their reasons; each merge adds a version."""
        return StoredTable(
            self.spark, join_path(self.folder, "rejected", get_target(name).name)
        )

    def merge(self, name: str, source: DataFrame) -> DataFrame:
        """Upsert update rows into a table and return the merged table.

        ``source`` must be non-empty and contain the table's columns and ``file_no``; other columns
        are ignored.
        """
        target = get_target(name)
        require_valid_input(source, target.updates_name, [*target.columns, "file_no"])
        with scratch_scope(self.spark):
            validated = target.screen(source)
            if target is PRODUCTS:
                validated = self._without_outdated(validated, col("file_no"))
            merged = merge.upsert(
                self._rows(target), merge.get_accepted_rows(validated), target.key
            )
            return self._publish(target, merged, validated)

    def merge_all(self, updates: DataFrame) -> None:
        """Merge updates into both tables, skipping any table that has no updates."""
        required_columns = {"target_table", "file_no"}.union(
            *(target.columns for target in TARGETS)
        )
        require_columns(updates, "updates", required_columns)

        def merge_if_nonempty(target: MergeTarget) -> None:
            source = target.rows_in(updates)
            if not source.isEmpty():
                self.merge(target.name, source)

        map_jobs(self.spark, merge_if_nonempty, TARGETS)

    def sync_catalogue(self, updates: DataFrame) -> CatalogueChanges:
        """Sync the catalogue to the latest full snapshot, deleting products missing from it."""
        require_columns(
            updates, "updates", [*PRODUCTS.columns, "target_table", "file_no"]
        )
        snapshots = updates.filter(col("target_table") == FULL_CATALOGUE)
        latest = snapshots.filter(
            col("file_no") == snapshots.agg(F.max("file_no")).scalar()
        )
        validated = self._without_outdated(PRODUCTS.screen(latest), col("file_no") + 1)
        self._record_listing(validated)
        products = materialize(
            merge.diff_snapshot(self._rows(PRODUCTS), validated, PRODUCTS.key)
        )
        counts = dict.fromkeys(ACTIONS, 0) | dict(
            products.groupBy("action").count().collect()
        )
        self._publish(
            PRODUCTS, products.filter(col("action") != "deleted"), validated, **counts
        )
        return CatalogueChanges(products.select(*PRODUCTS.columns, "action"), counts)

    def receive_catalogue_files(self, updates: DataFrame) -> DataFrame:
        """Apply incremental product files and full snapshots one at a time, in arrival order.

        The stored catalogue is updated after each file. Return the final catalogue.
        """
        require_columns(updates, "updates", ["target_table", "file_no", "received_at"])
        arrivals = (
            updates.filter(col("target_table").isin(PRODUCTS.name, FULL_CATALOGUE))
            .groupBy("target_table", "file_no")
            .agg(F.max("received_at").alias("received_at"))
        )
        for target_table, file_no, _ in arrivals.orderBy(
            "received_at", "file_no", "target_table"
        ).collect():
            file_df = updates.filter(
                (col("target_table") == target_table) & (col("file_no") == file_no)
            )
            if target_table == FULL_CATALOGUE:
                with scratch_scope(self.spark):
                    self.sync_catalogue(file_df)
            else:
                self.merge(PRODUCTS.name, file_df)
        return PRODUCTS.with_file_numbers(self._rows(PRODUCTS))

    @property
    def _listings(self) -> StoredTable:
        """Log of product keys exempt from deletion because they had conflicting snapshot rows.

        The ``file_nos`` table property lists the file numbers of all recorded snapshots.
        """
        return StoredTable(self.spark, join_path(self.folder, "listings"))

    def _record_listing(self, validated: DataFrame) -> None:
        (file_no,) = validated.agg(F.max("file_no")).first()
        version = self._listings.version()
        recorded_file_nos = version.properties["file_nos"] if version else []
        if file_no is not None and file_no not in recorded_file_nos:
            conflicts = validated.filter(col("reason") == merge.REASON_CONFLICT)
            exempt_keys = conflicts.select(*PRODUCTS.key, "file_no")
            self._listings.append(exempt_keys, file_nos=[*recorded_file_nos, file_no])

    def _without_outdated(
        self, validated: DataFrame, min_snapshot_no: Column
    ) -> DataFrame:
        if not (version := self._listings.version()):
            return validated
        snapshot_nos = typed_lit(version.properties["file_nos"], "array<int>")
        later_snapshot_nos = F.filter(
            snapshot_nos, lambda file_no: file_no >= min_snapshot_no
        )
        return merge.reject_outdated(
            validated, PRODUCTS.key, later_snapshot_nos, self._listings.read()
        )

    def _rows(self, target: MergeTarget) -> DataFrame:
        df = self.table(target.name).read()
        require_columns(df, target.name, target.columns)
        return df

    def _publish(
        self, target: MergeTarget, df: DataFrame, validated: DataFrame, **counts: int
    ) -> DataFrame:
        table = self.table(target.name)
        rejects = self.rejects(target.name)
        run_jobs(
            self.spark,
            lambda: table.replace(df.select(*target.columns, "file_no"), **counts),
            lambda: rejects.replace(merge.rejected(validated)),
        )
        return table.read()
