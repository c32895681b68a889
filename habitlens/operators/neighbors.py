"""An exact k-nearest-neighbour join that avoids comparing all pairs.

1. Duplicate points are limited to the k with the smallest ids; the others can never be selected.
2. Items and queries are shuffled into spatial cells, and each query is matched in its home cell.
   Its k-th distance there is a search radius that contains all its true neighbours.
3. The query probes only the other cells whose bounding box is within that radius.
4. The top k of all its matches are kept.

Neither table is collected or broadcast, and distances are computed in tiles of bounded size. Cells
are large, so each query is shuffled to only a few of them. A task splits its tile into small leaves
and repeats steps 2 to 4 on those, so each query is still compared with only a few items.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from habitlens.functions.numbers import TIE_ROUNDING_SCALE, TOLERANCE, rounded_sort_key
from habitlens.operators.cell_index import SAMPLE_ROWS, CellIndex
from habitlens.operators.cells import CellBoxes, CellTree
from habitlens.operators.points import Block
from habitlens.operators.ranking import top_k_within
from habitlens.operators.tiles import cogroup_tiles
from habitlens.plans.staging import materialize

PILOT_QUERIES = 1000

# An item within this margin of the k-th distance may still tie with it.
_TIE_MARGIN = 2 * TOLERANCE

_MIN_CELL_SAMPLES = 32

# Number of queries matched per batch within a tile.
_QUERY_ROWS = 4096

# Query row indices, item row indices and distances of the pairs in a tile.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_EMPTY_PAIRS = (np.empty(0, int), np.empty(0, int), np.empty(0))


@dataclass(frozen=True)
class _Side:
    """The queries or items of a tile, with the ``groups`` used to exclude same-group matches."""

    points: Block
    groups: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, apart: str | None) -> "_Side":
        return cls(
            Block.of(table),
            table[apart].to_numpy() if apart else np.zeros(len(table), int),
        )

    def __getitem__(self, rows: np.ndarray) -> "_Side":
        return _Side(self.points[rows], self.groups[rows])


@dataclass(frozen=True)
class NeighborSearch:
    """Finds the ``k`` nearest items of each query by Euclidean distance; both are points tables.

    Results have ``id``, ``neighbor_id``, ``distance``, the item columns listed in ``carry`` and
    ``rank``. Distances equal to nine decimal places are tied, and ties are broken by ``neighbor_id``.

    ``apart`` names an integer column in both tables; a query is never matched with items that have
    the same value in that column.

    With a ``recall`` below 1, the search is approximate: each query probes a limited number of its
    nearest cells, and about that fraction of the true neighbours is found. The probe limit is the
    same for all queries and is estimated from an exact search on a pilot sample of them.
    """

    k: int
    carry: tuple[str, ...] = ()
    apart: str | None = None
    recall: float = 1.0
    cell_rows: int = 8192
    block_rows: int = 32_768
    sample_rows: int = SAMPLE_ROWS
    leaf_rows: int = 256

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    def join(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return the ``k`` nearest items for each query."""
        return self._best(self._matches(queries, items)).drop("turn")

    def graph(self, points: DataFrame) -> DataFrame:
        """Build the k-NN graph. Each point is its own first neighbour, even among duplicates."""
        is_not_self = col("id") != col("neighbor_id")
        self_matches = points.select(
            "id", col("id").alias("neighbor_id"), lit(0.0), *self.carry
        )
        matches = self._matches(points, points).drop("turn")
        return self._best(matches.filter(is_not_self).union(self_matches), is_not_self)

    def _best(self, matches: DataFrame, *leading_sort_keys: Column) -> DataFrame:
        order_by = [
            *leading_sort_keys,
            rounded_sort_key(col("distance")),
            "neighbor_id",
        ]
        return top_k_within(matches, ["id"], order_by, self.k)

    def _matches(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Run steps 1 to 3. ``turn`` is the zero-based cell probe order of an approximate search."""
        point_cols = [
            "coordinates",
            "categories",
            *([self.apart] if self.apart else []),
        ]
        initial_state = {"radius": lit(np.inf), "turn": lit(0)}
        queries = queries.select("id", *point_cols).withColumns(initial_state)
        items = items.select("id", *point_cols, *self.carry)
        items = materialize(_limit_duplicate_points(items, point_cols, self.k))
        item_count = items.count()
        min_cell_size = max(_MIN_CELL_SAMPLES, 2 * self.k)
        if item_count <= self.cell_rows:
            return self._visit(
                *(side.withColumn("cell", lit(0)) for side in (queries, items))
            )

        index = CellIndex.build(
            items, item_count, self.cell_rows, min_cell_size, self.sample_rows
        )
        queries = index.route(queries).withColumns(
            {"home": col("cell"), "gap": lit(0.0)}
        )
        home_results = materialize(self._visit(queries, index.items, index.boxes))
        root_probes = home_results.filter(col("cell").isNotNull()).select(
            *queries.columns
        )
        probes = index.narrow(root_probes).filter(col("cell") != col("home"))

        def run_probes(probes_df: DataFrame, condition: Column) -> DataFrame:
            probe_matches = self._visit(
                probes_df.filter(condition).drop("home", "gap"), index.items
            )
            return (
                home_results.filter(isnull("cell") & condition)
                .select(*probe_matches.columns)
                .union(probe_matches)
            )

        if self.recall >= 1:
            return run_probes(probes, lit(True))
        probe_rank = row_number().over(Window.partitionBy("id").orderBy("gap", "cell"))
        ranked_probes = materialize(probes.withColumn("turn", probe_rank))
        in_pilot = pmod(F.hash("id"), lit(1 + queries.count() // PILOT_QUERIES)) == 0
        pilot_neighbors = self._best(run_probes(ranked_probes, in_pilot))
        (max_probes,) = pilot_neighbors.agg(
            percentile_approx("turn", self.recall)
        ).first()
        return run_probes(ranked_probes, col("turn") <= max_probes)

    def _visit(
        self, queries: DataFrame, items: DataFrame, boxes: CellBoxes | None = None
    ) -> DataFrame:
        """Match each query against the items in its ``cell``.

        If ``boxes`` is given, also emit a copy of the query for each candidate cell in its radius.
        """
        fields = {
            "id": queries.schema["id"].dataType,
            "neighbor_id": items.schema["id"].dataType,
            "distance": DoubleType(),
            **{name: items.schema[name].dataType for name in self.carry},
            "turn": queries.schema["turn"].dataType,
            **{field.name: field.dataType for field in queries.schema if boxes},
        }

        def match_tile(
            tile_key: tuple, query_rows: pa.Table, item_rows: pa.Table
        ) -> pa.Table:
            *_, item_block = (part.as_py() for part in tile_key)
            matches, radii = self._match(query_rows, item_rows.sort_by("id"))
            if boxes is None:
                return matches
            # Any item block gives a valid radius; only the first emits probes, to avoid duplicates.
            queries_to_replicate = query_rows if item_block == 0 else query_rows[:0]
            probes = _replicate_to_candidate_cells(queries_to_replicate, radii, boxes)
            return pa.concat_tables(
                [matches, probes], promote_options="default"
            ).select([*fields])

        tiles = cogroup_tiles(queries, items, self.block_rows)
        schema = StructType([StructField(*field) for field in fields.items()])
        return tiles.applyInArrow(match_tile, schema)

    def _match(
        self, query_rows: pa.Table, item_rows: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        """Return one tile's matches and each query's updated radius. Items must be sorted by id."""
        radii = query_rows["radius"].to_numpy().copy()
        pairs = [_EMPTY_PAIRS]
        if len(query_rows) and len(item_rows):
            queries, items = (
                _Side.of(table, self.apart) for table in (query_rows, item_rows)
            )
            pairs += self._search_leaves(queries, items, radii)
        query_idx, item_idx, distances = map(np.concatenate, zip(*pairs))
        matches = {
            "id": query_rows["id"].take(query_idx),
            "neighbor_id": item_rows["id"].take(item_idx),
            "distance": distances,
            **{name: item_rows[name].take(item_idx) for name in self.carry},
            "turn": query_rows["turn"].take(query_idx),
        }
        return pa.table(matches), radii

    def _search_leaves(
        self, queries: _Side, items: _Side, radii: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield a tile's nearest pairs per batch of queries, shrinking ``radii`` in place."""
        min_leaf_size = max(2 * self.leaf_rows // 3, 2 * self.k)
        stride = max(1, min_leaf_size // _MIN_CELL_SAMPLES)
        tree = CellTree.fit(items.points[::stride], min_leaf_size // stride)
        items_by_leaf = _group_by_leaf(
            np.arange(len(items.points)), tree.leaves(items.points)
        )
        boxes = CellBoxes.around(tree, items.points, items_by_leaf)
        home_leaves = tree.leaves(queries.points)

        def probe_leaves(rows: np.ndarray, leaves: np.ndarray) -> Iterator[Pairs]:
            for leaf, leaf_queries in _group_by_leaf(rows, leaves).items():
                leaf_items = items_by_leaf[leaf]
                for query_idx, item_idx in self._shortlists(
                    queries[leaf_queries], items[leaf_items], radii[leaf_queries]
                ):
                    query_idx = leaf_queries[query_idx]
                    item_idx = leaf_items[item_idx]
                    sq_distances = queries.points[query_idx].paired_squares(
                        items.points[item_idx]
                    )
                    yield self._nearest(
                        query_idx, item_idx, np.sqrt(sq_distances), radii
                    )

        is_unbounded = np.isinf(radii)
        for batch_rows in np.array_split(
            np.argsort(home_leaves), 1 + len(home_leaves) // _QUERY_ROWS
        ):
            unbounded_rows = batch_rows[is_unbounded[batch_rows]]
            pairs = [
                _EMPTY_PAIRS,
                *probe_leaves(unbounded_rows, home_leaves[unbounded_rows]),
            ]
            batch_idx, leaves, _ = boxes.within(
                queries.points[batch_rows], radii[batch_rows]
            )
            probe_rows = batch_rows[batch_idx]
            is_unvisited = ~is_unbounded[probe_rows] | (
                leaves != home_leaves[probe_rows]
            )
            pairs += probe_leaves(probe_rows[is_unvisited], leaves[is_unvisited])
            yield self._nearest(*map(np.concatenate, zip(*pairs)), radii)

    def _nearest(
        self,
        query_idx: np.ndarray,
        item_idx: np.ndarray,
        distances: np.ndarray,
        radii: np.ndarray,
    ) -> Pairs:
        """Keep the top ``k`` pairs per query, shrinking ``radii`` in place to the k-th distance."""
        order = np.lexsort(
            (item_idx, np.rint(distances * TIE_ROUNDING_SCALE), query_idx)
        )
        ranks = np.arange(len(query_idx)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        radii[query_idx[kth]] = np.minimum(
            radii[query_idx[kth]], distances[kth] + _TIE_MARGIN
        )
        return query_idx[top_k], item_idx[top_k], distances[top_k]

    def _shortlists(
        self, queries: _Side, items: _Side, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per query batch, the ascending indices of the pairs that need an exact distance.

        Pruning uses fast approximate distances, with a margin for their error and for ties.
        """
        for batch, sq_distances, error_bound in queries.points.all_squares(
            items.points
        ):
            if self.apart:
                np.copyto(
                    sq_distances,
                    np.inf,
                    where=queries.groups[batch, None] == items.groups,
                )
            is_candidate = sq_distances < (radii[batch] ** 2 + error_bound)[:, None]
            if np.count_nonzero(is_candidate) > self.k * len(sq_distances):
                kth = np.partition(sq_distances, self.k - 1, axis=1)[:, self.k - 1]
                max_distances = np.sqrt(kth.clip(0) + error_bound) + _TIE_MARGIN
                is_candidate &= sq_distances < (max_distances**2 + error_bound)[:, None]
            query_idx, item_idx = np.divmod(
                np.flatnonzero(is_candidate), len(items.points)
            )
            yield batch.start + query_idx, item_idx


def _limit_duplicate_points(
    items: DataFrame, point_cols: list[str], k: int
) -> DataFrame:
    """Keep the ``k`` items with the smallest ids at each distinct point.

    A hash is the leading sort key, because comparing two double arrays makes Spark rebuild both.
    """
    hashed_df = items.withColumn("_digest", xxhash64(*point_cols))
    return top_k_within(hashed_df, ["_digest", *point_cols], ["id"], k).select(
        *items.columns
    )


def _group_by_leaf(rows: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(leaf_ids.tolist(), np.split(rows[order], starts[1:])))


def _replicate_to_candidate_cells(
    queries: pa.Table, radii: np.ndarray, boxes: CellBoxes
) -> pa.Table:
    """Replicate each query to every non-home cell that may contain a nearer item."""
    rows, cells, box_distances = boxes.within(Block.of(queries), radii)
    probes = {name: queries[name].take(rows) for name in queries.column_names}
    probes |= {"radius": radii[rows], "gap": box_distances, "cell": cells}
    return pa.table(probes).filter(cells != probes["home"].to_numpy())
