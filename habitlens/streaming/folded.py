"""An exactly-once, merge-on-read sink whose write cost scales with batch size, not table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from habitlens.operators.reshaping import create_small_table
from habitlens.sources.stored import StoredTable

COMPACTION_THRESHOLD = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends batches on write and merges them with ``fold`` on read.

    ``fold`` must accept its own output. Compaction is tiered: once a tier has more than
    ``compact_after`` parts, they are merged into one part in the next tier, so a row is rewritten
    only a logarithmic number of times. ``columns`` is the DDL schema used while the table is empty.
    """

    table: StoredTable
    columns: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = COMPACTION_THRESHOLD

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it was already committed before a restart."""
        version = self.table.version()
        if version and version.properties.get("batch_id", -1) >= batch_id:
            return
        tiers = [*(version.properties.get("tiers", []) if version else []), 0]
        merge_factor = self.compact_after + 1
        self.table.append(df, batch_id=batch_id, tiers=tiers)
        while tiers[-merge_factor:] == [tiers[-1]] * merge_factor:
            tiers = [*tiers[:-merge_factor], tiers[-1] + 1]
            self.table.compact(
                merge_factor, self._folded, batch_id=batch_id, tiers=tiers
            )

    def read(self) -> DataFrame:
        """Return the merged rows of all committed batches."""
        if self.table.version() is None:
            return create_small_table(self.table.spark, [], self.columns)
        return self._folded(self.table.read())

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df) if self.fold else df
