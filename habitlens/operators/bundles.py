"""High-cardinality group counts with low shuffle volume and bounded memory.

A plain aggregation keeps every group of an input split in memory and shuffles each as a row that
is mostly overhead. Here each task pre-aggregates one chunk of rows at a time and shuffles the
partial counts as arrays, with one row per *bundle* (a hash bucket of groups). The number of reduce
tasks scales with the input size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    inline,
    lit,
    pmod,
    xxhash64,
)

from habitlens.plans.parallel import compute_task_count

BUNDLE_COLUMN = "_bundle"

# Minimum and maximum number of input rows per reduce task.
TASK_ROWS = (50_000, 1_000_000)

CHUNK_ROWS = 2_000_000

_BUNDLES_PER_TASK = 16


def count_in_bundles(
    df: DataFrame,
    size: int,
    together: Sequence[Column | str],
    groupings: Sequence[Sequence[str]],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``count`` per group for several grouping sets over about ``size`` input rows.

    ``grouping`` is the index into ``groupings``; keys outside that grouping set are null. The
    ``sums`` columns are summed for the first grouping set only. ``together`` must be determined by
    the grouping keys. Groups with equal ``together`` values share a ``BUNDLE_COLUMN`` value, and
    the result is partitioned by that column.
    """
    # With a single partition, Spark would run every downstream aggregation and window in one task.
    num_tasks = max(2, compute_task_count(df.sparkSession, size, *TASK_ROWS))
    chunk_rows = CHUNK_ROWS
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    agg_schema = (
        df.groupBy(*keys).agg(count("*").cast("int").alias("count"), *sum_exprs).schema
    )
    array_fields = (
        f"{field.name} array<{field.dataType.simpleString()}>" for field in agg_schema
    )
    output_cols = [BUNDLE_COLUMN, "grouping", *agg_schema.names]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_rows):
            partials = [
                _aggregate_into_bundles(
                    chunk, grouping_index, grouping, () if grouping_index else sums
                )
                for grouping_index, grouping in enumerate(groupings)
            ]
            yield from pa.concat_tables(partials, promote_options="default").select(
                output_cols
            ).to_batches()

    bundle_id = pmod(xxhash64(*together), lit(num_tasks * _BUNDLES_PER_TASK)).cast(
        "int"
    )
    return (
        df.select(bundle_id.alias(BUNDLE_COLUMN), *keys, *sums)
        .mapInArrow(
            pre_aggregate,
            ", ".join([f"{BUNDLE_COLUMN} int", "grouping int", *array_fields]),
        )
        .repartition(num_tasks, BUNDLE_COLUMN)
        .withColumns({name: coalesce(name, array()) for name in agg_schema.names})
        .select(BUNDLE_COLUMN, "grouping", inline(arrays_zip(*agg_schema.names)))
        .groupBy(BUNDLE_COLUMN, "grouping", *keys)
        .agg(F.sum("count").alias("count"), *sum_exprs)
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _aggregate_into_bundles(
    chunk: pa.Table, grouping_index: int, keys: Sequence[str], sums: Sequence[str]
) -> pa.Table:
    """Aggregate to one row per bundle, sorting its groups by the first key to aid compression."""
    aggregations = [([], "count_all"), *((name, "sum") for name in sums)]
    groups = chunk.group_by([BUNDLE_COLUMN, *keys], use_threads=False).aggregate(
        aggregations
    )
    groups = groups.combine_chunks().sort_by(
        [(BUNDLE_COLUMN, "ascending"), (keys[0], "ascending")]
    )
    bundle_ids, starts = np.unique(groups[BUNDLE_COLUMN].to_numpy(), return_index=True)
    offsets = pa.array([*starts, len(groups)], pa.int32())
    columns = {name: groups[name] for name in keys} | {
        name: groups[f"{name}_sum"] for name in sums
    }
    columns["count"] = groups["count_all"].cast(pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values.combine_chunks())
        for name, values in columns.items()
    }
    return pa.table(
        {
            BUNDLE_COLUMN: bundle_ids,
            "grouping": np.full_like(bundle_ids, grouping_index),
            **arrays,
        }
    )
