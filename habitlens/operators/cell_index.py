"""A multi-level spatial index that bounds cell size for any number of points.

The root tree is fitted on a bounded sample, so its cells grow with the table. Each oversized cell
is therefore split recursively by its own subtree, fitted on an executor. The subtrees are kept in
materialized DataFrames, one per level, and are joined to the points.
"""

import pickle
from collections.abc import Callable
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, pmod, xxhash64

from habitlens.operators.cells import CellBoxes, CellTree
from habitlens.operators.points import Block
from habitlens.operators.tiles import cogroup_tiles
from habitlens.plans.staging import materialize_lookup, materialize

SAMPLE_ROWS = 100_000

# A cell is split again if it exceeds the target row count by this factor.
OVERSIZE_FACTOR = 4

_SAMPLING_RESOLUTION = 2**53

# Takes a batch of a cell's rows and the cell's subtree record; returns rows with a ``leaf`` column.
LeafAssigner = Callable[[pa.Table, dict], pa.Table]


@dataclass(frozen=True)
class CellIndex:
    """The ``items`` with their final ``cell``, the root tree, and the subtrees of each level."""

    items: DataFrame
    tree: CellTree
    boxes: CellBoxes
    levels: list[DataFrame]

    @classmethod
    def build(
        cls,
        items: DataFrame,
        item_count: int,
        cell_rows: int,
        fewest: int,
        sample_rows: int,
    ) -> "CellIndex":
        """Index the materialized items into cells of about ``cell_rows`` rows, at least ``fewest``.

        Each tree is fitted on at most about ``sample_rows`` points.
        """
        max_cell_rows = OVERSIZE_FACTOR * max(cell_rows, fewest)

        def is_sampled(row_count: Column, level: int) -> Column:
            sample_size = least(
                row_count * (1.5 * fewest / cell_rows), lit(sample_rows)
            )
            uniform_hash = (
                pmod(xxhash64(lit(level), "id"), lit(_SAMPLING_RESOLUTION))
                / _SAMPLING_RESOLUTION
            )
            return uniform_hash * row_count < greatest(
                sample_size, lit(OVERSIZE_FACTOR * fewest)
            )

        sample = items.filter(is_sampled(lit(item_count), 0)).select(
            "coordinates", "categories"
        )
        tree = CellTree.fit(Block.of(sample.toArrow()), fewest)
        items, levels = tree.route(items), []
        leaf_stats = CellBoxes.measure(
            items, tree.dimensions, col("cell").alias("leaf")
        )
        boxes = CellBoxes.of(tree, leaf_stats.toArrow())
        if boxes.sizes.max() <= max_cell_rows:
            return cls(items, tree, boxes, levels)
        while True:
            oversized_cells = materialize_lookup(
                items.groupBy("cell").count().filter(col("count") > max_cell_rows)
            )
            samples = items.join(oversized_cells, "cell").filter(
                is_sampled(col("count"), len(levels) + 1)
            )
            subtrees = _build_split_trees(samples, fewest)
            if subtrees.isEmpty():
                return cls(items, tree, boxes, levels)
            assigned_df = materialize(
                _assign_leaves(items, subtrees, _assign_containing_leaf)
            )
            levels.append(_add_bounding_boxes(subtrees, assigned_df, tree.dimensions))
            items = materialize(_reassign_cell_ids(items, subtrees, assigned_df))

    def route(self, points: DataFrame) -> DataFrame:
        """Assign each point to the final ``cell`` that contains it."""
        return self._descend(self.tree.route(points), _assign_containing_leaf)

    def narrow(self, visitors: DataFrame) -> DataFrame:
        """Expand probes of root-tree cells into probes of the final cells within ``radius``.

        ``gap`` is updated to the distance to the final cell's bounding box.
        """
        return self._descend(visitors, _expand_to_candidate_leaves)

    def _descend(self, df: DataFrame, assigner: LeafAssigner) -> DataFrame:
        for subtrees in self.levels:
            df = materialize(
                _reassign_cell_ids(df, subtrees, _assign_leaves(df, subtrees, assigner))
            )
        return df


def _build_split_trees(samples: DataFrame, fewest: int) -> DataFrame:
    """Fit and materialize a ``tree`` for every cell whose sample can be split."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        tree = CellTree.fit(Block.of(sample), fewest)
        row = pa.table(
            {"cell": sample["cell"][:1], "tree": [pickle.dumps(asdict(tree))]}
        )
        return row if tree.depth > 1 else row[:0]

    return materialize(
        samples.groupBy("cell").applyInArrow(fit_subtree, "cell bigint, tree binary")
    )


def _add_bounding_boxes(
    subtrees: DataFrame, assigned_df: DataFrame, dimensions: int
) -> DataFrame:
    def append_boxes(row: pa.Table, leaf_stats: pa.Table) -> pa.Table:
        boxes = CellBoxes.of(
            CellTree(**pickle.loads(row["tree"][0].as_py())), leaf_stats
        )
        return row.append_column("boxes", pa.array([pickle.dumps(asdict(boxes))]))

    leaf_stats_df = CellBoxes.measure(assigned_df, dimensions, "cell", "leaf")
    cogrouped = subtrees.groupBy("cell").cogroup(leaf_stats_df.groupBy("cell"))
    return materialize(
        cogrouped.applyInArrow(append_boxes, "cell bigint, tree binary, boxes binary")
    )


def _assign_leaves(
    df: DataFrame, subtrees: DataFrame, assigner: LeafAssigner
) -> DataFrame:
    """Apply ``assigner`` to the rows whose cell has a subtree, dropping all other rows."""
    columns = [*df.columns, "leaf"]

    def assign_tile(block: pa.Table, subtree: pa.Table) -> pa.Table:
        if not len(block):
            return block.append_column("leaf", pa.array([], pa.int64())).select(columns)
        return assigner(block, subtree.to_pylist()[0]).select(columns)

    matched_df = df.join(subtrees.select("cell"), "cell", "left_semi")
    tiles = cogroup_tiles(matched_df, subtrees.withColumn("id", col("cell")))
    return tiles.applyInArrow(
        assign_tile, f"{df.schema.toNullable().toDDL()}, leaf bigint"
    )


def _reassign_cell_ids(
    df: DataFrame, subtrees: DataFrame, assigned_df: DataFrame
) -> DataFrame:
    """Set ``cell`` to a hash of parent cell and leaf for assigned rows; keep the rest unchanged."""
    reassigned_df = assigned_df.withColumn("cell", xxhash64("cell", "leaf")).drop(
        "leaf"
    )
    return reassigned_df.unionByName(
        df.join(subtrees.select("cell"), "cell", "left_anti")
    )


def _assign_containing_leaf(points: pa.Table, cell: dict) -> pa.Table:
    leaves = CellTree(**pickle.loads(cell["tree"])).leaves(Block.of(points))
    return points.append_column("leaf", pa.array(leaves))


def _expand_to_candidate_leaves(visitors: pa.Table, cell: dict) -> pa.Table:
    boxes = CellBoxes(**pickle.loads(cell["boxes"]))
    rows, leaves, box_distances = boxes.within(
        Block.of(visitors), visitors["radius"].to_numpy()
    )
    expanded = visitors.drop_columns("gap").take(rows)
    return expanded.append_column("gap", pa.array(box_distances)).append_column(
        "leaf", pa.array(leaves)
    )
