"""Base class and helpers for streaming jobs: startup, checkpointing and file ingestion."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from habitlens.plans.staging import scratch_scope
from habitlens.sources.files import join_path


def foreach_batch_with_cleanup(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on each batch and its ID, then frees intermediate data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


class StreamingJob(ABC):
    """A job that stores its tables and checkpoint in ``folder``; reuse the folder to resume it."""

    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream from any source that has the columns of ``schema``."""
        writer = self._writer(stream).option(
            "checkpointLocation", join_path(self.folder, "progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def arrivals(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read Parquet files from ``input_dir`` and its subdirectories as a stream."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark ignores files that are more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(
            self.arrivals(input_dir, files_per_batch), availableNow=True
        ).awaitTermination()
