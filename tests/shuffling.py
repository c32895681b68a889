"""Helpers for measuring shuffle volume in a DataFrame's final physical plan."""

import io
import re
from contextlib import redirect_stdout
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from habitlens.sources import schemas

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SHUFFLE_STAGE_PATTERN = (
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([^,)]+)"
)
_BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


class ShuffleMetrics(NamedTuple):
    rows: float
    size: float


def measure_shuffles(df: DataFrame) -> ShuffleMetrics:
    """Execute the DataFrame and return the total rows and uncompressed bytes shuffled."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stages = re.findall(_SHUFFLE_STAGE_PATTERN, plan.getvalue())
    return ShuffleMetrics(
        sum(float(row_count) for _, _, row_count in stages),
        sum(float(size) * _BYTES_PER_UNIT[unit] for size, unit, _ in stages),
    )


def make_large_order_history(spark: SparkSession) -> DataFrame:
    """Build 300,000 single-line orders, sorted by order ID."""
    column_exprs = {"order_id": "id", "user_id": "id div 100", "product_id": "id % 50"}
    columns = (
        expr(column_exprs.get(field.name, "1")).cast(field.dataType).alias(field.name)
        for field in schemas.PURCHASES
    )
    return spark.range(300_000, numPartitions=1).select(*columns)
