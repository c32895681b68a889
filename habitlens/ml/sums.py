"""Single-pass aggregation of fixed-size statistics, used by each step of an iterative fit."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_CHUNK_VALUES = 16_384

# Collect up to this many partial sums directly; above that, aggregate them with a shuffle first.
MAX_FETCHED_VALUES = 2_000_000


def sum_over_batches(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Sum ``compute_stats`` over all batches. It must return one array per entry in ``shapes``."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    size = int(end_offsets[-1])
    chunk_size = _CHUNK_VALUES

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += np.concatenate([np.ravel(stat) for stat in compute_stats(batch)])
        for start in range(0, size, chunk_size):
            yield pa.record_batch(
                {"start": [start], "sums": [total[start : start + chunk_size]]}
            )

    partial_sums_df = df.mapInArrow(sum_partition, "start bigint, sums array<double>")
    if df.rdd.getNumPartitions() * size > MAX_FETCHED_VALUES:
        elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
        partial_sums_df = partial_sums_df.groupBy("start").agg(
            elementwise_sum.alias("sums")
        )
    collected = partial_sums_df.toArrow()
    total = np.zeros(size)
    for start, sums in zip(collected["start"].to_pylist(), collected["sums"]):
        total[start : start + chunk_size] += sums.values.to_numpy()
    return [
        stat.reshape(shape) for stat, shape in zip(np.split(total, end_offsets), shapes)
    ]
