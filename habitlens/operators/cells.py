"""Spatial partitioning of points, a multi-dimensional analogue of ``repartitionByRange``.

A k-d tree is fitted on a bounded sample, and its leaves are the cells used as the shuffle key. The
sample only affects load balancing, never the results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    when,
)

from habitlens.functions.arrays import typed_lit
from habitlens.operators.points import (
    CATEGORY_MISMATCH_PENALTY,
    Block,
    list_column_to_matrix,
)


@dataclass(frozen=True)
class CellTree:
    """A k-d tree over the ``numeric`` coordinates of the points, followed by their categories.

    Node ``i`` routes points above ``cuts[i]`` on ``axes[i]`` to ``children[i] + 1``, and the rest
    to ``children[i]``. A leaf has child index 0, and its node index is its cell id.
    """

    axes: list[int]
    cuts: list[float]
    children: list[int]
    depth: int
    numeric: int
    dimensions: int

    @classmethod
    def fit(cls, sample: Block, min_leaf_size: int) -> "CellTree":
        """Split the sample recursively while both sides have at least ``min_leaf_size`` points."""
        values = _axis_values(sample)
        num_numeric = sample.coordinates.shape[1]
        axes, cuts, children, depth = [], [], [], 0
        level = [values]
        while level:
            first_child = len(axes) + len(level)
            next_level = []
            for node_values in level:
                split = _find_best_split(node_values, num_numeric, min_leaf_size)
                axis, cut = split or (0, 0.0)
                axes.append(axis)
                cuts.append(cut)
                children.append(first_child + len(next_level) if split else 0)
                if split:
                    is_right = node_values[:, axis] > cut
                    next_level += [node_values[~is_right], node_values[is_right]]
            level, depth = next_level, depth + 1
        return cls(axes, cuts, children, depth, num_numeric, values.shape[1])

    def route(self, points: DataFrame) -> DataFrame:
        """Assign each point to the ``cell`` that contains it."""
        axes = typed_lit(self.axes, "array<int>")
        children = typed_lit(self.children, "array<int>")
        cuts = typed_lit(self.cuts, "array<double>")

        def descend(node: Column, _: Column) -> Column:
            axis = get(axes, node)
            child = get(children, node)
            category = get("categories", axis - self.numeric).cast("double")
            is_right = coalesce(get("coordinates", axis), category) > get(cuts, node)
            return when(child > 0, child + is_right.cast("int")).otherwise(node)

        cell = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
        return points.withColumn("cell", cell.cast("bigint"))

    def leaves(self, points: Block) -> np.ndarray:
        """Return the leaf index of each point; the in-memory equivalent of ``route``."""
        axes, cuts, children = map(np.array, (self.axes, self.cuts, self.children))
        values = _axis_values(points)
        nodes = np.zeros(len(points), int)
        while len(rows := np.flatnonzero(children[nodes])):
            current = nodes[rows]
            nodes[rows] = children[current] + (
                values[rows, axes[current]] > cuts[current]
            )
        return nodes


@dataclass(frozen=True)
class CellBoxes:
    """The bounding box of every node in a tree, and the point count of every leaf."""

    children: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @staticmethod
    def measure(
        routed_df: DataFrame, dimensions: int, *keys: Column | str
    ) -> DataFrame:
        """Compute each group's ``size`` and the ``low`` and ``high`` corners of its bounding box."""
        min_corner, max_corner = (
            expr(f"array({', '.join(f'{agg}(axes[{i}])' for i in range(dimensions))})")
            for agg in ("min", "max")
        )
        axes = concat("coordinates", col("categories").cast("array<double>"))
        grouped = routed_df.withColumn("axes", axes).groupBy(*keys)
        return grouped.agg(
            count("*").alias("size"), min_corner.alias("low"), max_corner.alias("high")
        )

    @classmethod
    def of(cls, tree: CellTree, leaf_stats: pa.Table) -> "CellBoxes":
        """Build the bounding boxes of all nodes from the ``measure`` output for each ``leaf``."""
        leaves = leaf_stats["leaf"].to_numpy()
        size = leaf_stats["size"].to_numpy()
        return cls._enclosing(
            tree,
            leaves,
            size,
            list_column_to_matrix(leaf_stats["low"]),
            list_column_to_matrix(leaf_stats["high"]),
        )

    @classmethod
    def around(
        cls, tree: CellTree, points: Block, rows_by_leaf: dict[int, np.ndarray]
    ) -> "CellBoxes":
        """Build the bounding boxes of all nodes from in-memory points and each leaf's row indices."""
        groups = [_axis_values(points[rows]) for rows in rows_by_leaf.values()]
        corners = ([agg(group, axis=0) for group in groups] for agg in (np.min, np.max))
        return cls._enclosing(
            tree, list(rows_by_leaf), list(map(len, groups)), *corners
        )

    @classmethod
    def _enclosing(
        cls,
        tree: CellTree,
        leaves: ArrayLike,
        size: ArrayLike,
        low: ArrayLike,
        high: ArrayLike,
    ) -> "CellBoxes":
        children = np.array(tree.children)
        sizes = np.zeros(len(children), int)
        lows = np.full((len(children), tree.dimensions), np.inf)
        highs = -lows
        sizes[leaves], lows[leaves], highs[leaves] = size, low, high
        for node in np.flatnonzero(children)[::-1]:
            child_slice = slice(children[node], children[node] + 2)
            lows[node], highs[node] = lows[child_slice].min(axis=0), highs[
                child_slice
            ].max(axis=0)
        return cls(children, sizes, lows, highs)

    def within(self, points: Block, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the point index, cell and distance for each leaf box within a point's radius."""
        values = _axis_values(points)
        num_numeric = points.coordinates.shape[1]
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        results = [(rows[:0], nodes[:0], np.empty(0))]
        while len(rows):
            row_values = values[rows]
            gaps = np.maximum(
                self.lows[nodes] - row_values, row_values - self.highs[nodes]
            ).clip(0)
            sq_distances = (gaps[:, :num_numeric] ** 2).sum(
                1
            ) + CATEGORY_MISMATCH_PENALTY * (gaps[:, num_numeric:] > 0).sum(1)
            in_radius = sq_distances <= radii[rows] ** 2
            is_leaf = self.children[nodes] == 0
            is_match = in_radius & is_leaf
            should_descend = in_radius & ~is_leaf
            results.append(
                (rows[is_match], nodes[is_match], np.sqrt(sq_distances[is_match]))
            )
            rows = np.repeat(rows[should_descend], 2)
            nodes = (self.children[nodes[should_descend], None] + (0, 1)).ravel()
        return tuple(map(np.concatenate, zip(*results)))


def _axis_values(points: Block) -> np.ndarray:
    return np.hstack([points.coordinates, points.categories.astype(float)])


def _find_best_split(
    values: np.ndarray, num_numeric: int, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the axis and threshold that best combine balance and separation, if any is valid."""
    if len(values) < 2 * min_leaf_size:
        return None
    sorted_values = np.sort(values, axis=0)
    left_counts = np.arange(1, len(values))[:, None]
    right_counts = len(values) - left_counts
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(left_counts, right_counts) >= min_leaf_size
    )
    balance = np.where(is_valid, left_counts * right_counts, 0)
    split_indices = balance.argmax(axis=0)
    axes = np.arange(values.shape[1])
    left_max = sorted_values[split_indices, axes]
    right_min = sorted_values[split_indices + 1, axes]
    separation = (
        np.maximum(right_min - sorted_values, sorted_values - left_max) ** 2
    ).mean(axis=0)
    separation[num_numeric:] = CATEGORY_MISMATCH_PENALTY
    gains = separation * balance[split_indices, axes]
    axis = int(gains.argmax())
    return (axis, float(left_max[axis])) if gains[axis] > 0 else None
