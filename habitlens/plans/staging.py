"""Staging of intermediate results in shared storage, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from habitlens.errors import TooManyValues
from habitlens.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 2**20

# A thread's scope is stored as a Spark local property so that its parallel jobs inherit it.
_SCOPE_PROPERTY = "habitlens.scratchScope"
_folders_by_scope: dict[str, list[str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which every node in the cluster can read and write.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="habitlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    return files.join_path(
        get_shared_dir(spark), f"habitlens-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and return a DataFrame that reads it back.

    Besides truncating lineage, this gives Spark accurate size statistics. A later join broadcasts
    the result only if it is under the broadcast threshold, and can otherwise split its skewed keys,
    which Spark does not do for a side that comes directly from an aggregation. The output directory
    is created here and removed when the enclosing ``scratch_scope``, or else the application, ends.
    """
    return _stage_to_parquet(df)[0]


def materialize_lookup(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize per-group aggregates that will be joined back to the groups' rows.

    A small result is broadcast to avoid shuffling the rows by a low-cardinality key. Above
    ``max_bytes`` on disk (default ``MAX_BROADCAST_BYTES``), it gets no broadcast hint and takes
    part in a regular join, where Spark can split skewed partitions.
    """
    staged_df, path = _stage_to_parquet(df)
    should_broadcast = files.size_in_bytes(df.sparkSession, path) <= (
        max_bytes or MAX_BROADCAST_BYTES
    )
    return broadcast(staged_df) if should_broadcast else staged_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    checkpointed_df = df.checkpoint()
    _schedule_cleanup(
        spark,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )
    return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediates created in this context on exit; they cannot be read afterwards."""
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    parent_scope_id = sc.getLocalProperty(_SCOPE_PROPERTY)
    _folders_by_scope[scope_id] = []
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope_id)
        for own_folder in _folders_by_scope.pop(scope_id):
            files.remove_scratch_dir(spark, own_folder)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValues(f"more than {limit} {description}")
    return rows


def _stage_to_parquet(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    _schedule_cleanup(spark, path)
    return spark.read.schema(df.schema).parquet(path), path


def _schedule_cleanup(spark: SparkSession, own_folder: str) -> None:
    files.remove_at_exit(spark, own_folder)
    scope_id = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    _folders_by_scope.get(scope_id, []).append(own_folder)
