"""A versioned Parquet table that can be overwritten safely while it is being read.

Spark cannot overwrite a directory that the same job reads, and a failed overwrite loses the old
data. Each write therefore goes to a new directory and is committed by creating a numbered
manifest that lists the table's data directories. An interrupted write leaves the previous version
current. Old versions are never deleted here; retention is left to the storage owner.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from habitlens.sources import files


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table."""

    number: int
    folders: list[str]
    schema: dict[str, Any]
    properties: dict[str, Any]


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path`` that supports a single writer and concurrent readers.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def version(self, version_number: int | None = None) -> TableVersion | None:
        """Return the given committed version (latest by default), or None if it does not exist."""
        manifest_path = files.find_last_glob_match(
            self.spark, self._manifest(version_number)
        )
        return (
            TableVersion(**json.loads(files.read_text(self.spark, manifest_path)))
            if manifest_path
            else None
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version (latest by default); later writes do not affect the result."""
        version = self.version(version_number)
        if version is None:
            raise FileNotFoundError(f"no such table is stored in {self.path}")
        return self._scan(version, version.folders)

    def starting_from(self, parquet_path: str) -> "StoredTable":
        """Initialize a new table from existing Parquet data without copying it, and return self.

        Has no effect if the table already has a version.
        """
        if self.version() is None:
            self._publish(
                [parquet_path], self.spark.read.parquet(parquet_path).schema, {}
            )
        return self

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._publish([self._write(df)], df.schema, properties)

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append ``df`` to the table. Newly added columns read as null for existing rows."""
        current = self.version()
        existing_dirs = current.folders if current else []
        self._publish([*existing_dirs, self._write(df)], df.schema, properties)

    def compact(
        self,
        num_dirs: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        **properties: Any,
    ) -> None:
        """Compact the last ``num_dirs`` data directories into one, applying ``merge_fn``."""
        current = self.version()
        merged = merge_fn(self._scan(current, current.folders[-num_dirs:]))
        self._publish(
            [*current.folders[:-num_dirs], self._write(merged)],
            merged.schema,
            properties,
        )

    def _scan(self, version: TableVersion, data_dirs: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not self.partition_by:
            return self.spark.read.schema(schema).parquet(*data_dirs)
        dfs = (
            self.spark.read.schema(schema).parquet(data_dir) for data_dir in data_dirs
        )
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _manifest(self, version_number: int | None) -> str:
        """Return a version's manifest path, or a glob for all manifests if no version is given."""
        return files.join_path(
            self.path,
            "manifests",
            f"{version_number:012}.json" if version_number else "*.json",
        )

    def _write(self, df: DataFrame) -> str:
        data_dir = files.join_path(self.path, f"rows-{uuid.uuid4().hex}")
        df.write.parquet(data_dir, partitionBy=list(self.partition_by) or None)
        return data_dir

    def _publish(
        self, data_dirs: list[str], schema: StructType, properties: dict[str, Any]
    ) -> None:
        current = self.version()
        next_version = current.number + 1 if current else 1
        manifest = json.dumps(
            asdict(
                TableVersion(next_version, data_dirs, schema.jsonValue(), properties)
            )
        )
        files.create_text_atomically(self.spark, self._manifest(next_version), manifest)
