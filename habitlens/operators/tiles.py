"""Salted cogrouping of two tables into tiles whose size is bounded regardless of data skew."""

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from habitlens.plans.parallel import compute_task_count
from habitlens.plans.staging import materialize_lookup

BLOCK_ROWS = 4096
TILE_KEYS = ("cell", "left_block", "right_block")

_TILES_PER_TASK = 64


def cogroup_tiles(
    left_df: DataFrame, right_df: DataFrame, block_rows: int = BLOCK_ROWS
) -> PandasCogroupedOps:
    """Cogroup by ``TILE_KEYS`` so that each left-right row pair of a ``cell`` is in exactly one tile.

    Each side of a cell is salted by ``id`` into blocks of about ``block_rows`` rows, so a skewed
    cell becomes many tiles instead of one large task. Either side of a tile may be empty.
    """
    is_left = col("on_left")
    block_counts_df = (
        left_df.select("cell", lit(True).alias("on_left"))
        .union(right_df.select("cell", lit(False)))
        .groupBy("cell")
        .agg(
            (floor(count_if(is_left) / block_rows) + 1).alias("left_blocks"),
            (floor(count_if(~is_left) / block_rows) + 1).alias("right_blocks"),
        )
    )
    tiles_per_cell = col("left_blocks") * col("right_blocks")
    num_cells, num_tiles = block_counts_df.agg(
        count("*"), zeroifnull(F.sum(tiles_per_cell))
    ).first()
    skewed_cells_df = (
        materialize_lookup(block_counts_df.where(tiles_per_cell > 1))
        if num_tiles > num_cells
        else block_counts_df.limit(0)
    )
    num_tasks = compute_task_count(left_df.sparkSession, num_tiles, 1, _TILES_PER_TASK)

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{name}s", lit(1)) for name in (salt_column, replica_column)
        )
        return (
            df.join(skewed_cells_df, "cell", "left")
            .withColumn(salt_column, pmod(xxhash64("id"), num_salts))
            .withColumn(replica_column, explode(sequence(lit(0), num_replicas - 1)))
            # Re-alias the columns to avoid ambiguous references if both sides come from one table.
            .select(
                *(col(name).alias(name) for name in df.columns),
                salt_column,
                replica_column,
            )
            .repartition(num_tasks, *TILE_KEYS)
        )

    left_tiles = assign_tiles(left_df, "left_block", "right_block").groupBy(*TILE_KEYS)
    return left_tiles.cogroup(
        assign_tiles(right_df, "right_block", "left_block").groupBy(*TILE_KEYS)
    )
