import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from habitlens.basket import queries, sql
from habitlens.operators import neighbors
from habitlens.operators.cell_index import OVERSIZE_FACTOR, CellIndex
from habitlens.operators.neighbors import NeighborSearch
from habitlens.operators.points import Block
from habitlens.operators.ranking import top_k_within
from tests import brute_force
from tests.comparing import collect_sorted_rows, run_sql

POINTS_SCHEMA = (
    "id bigint, coordinates array<double>, categories array<bigint>, fold int"
)


class PointCloud:
    """Heavy-tailed random points on a coarse grid; about a third are duplicates of one point."""

    def __init__(self, seed, count, offset=0.0):
        rng = np.random.default_rng(seed)
        self.coordinates = offset + (rng.pareto(1.0, (count, 3)) * 2).round() / 10
        self.categories = rng.integers(0, 3, (count, 2))
        is_duplicate = rng.random(count) < 1 / 3
        self.coordinates[is_duplicate], self.categories[is_duplicate] = offset, 0
        self.folds = rng.integers(0, 3, count)
        self.dense = np.hstack([self.coordinates, *np.eye(3)[self.categories.T]])

    def table(self, spark):
        columns = (self.coordinates, 2**60 + self.categories, self.folds)
        rows = zip(range(len(self.folds)), *(column.tolist() for column in columns))
        return spark.createDataFrame(list(rows), POINTS_SCHEMA)


def collect_neighbor_ids(neighbors_df):
    sorted_pdf = neighbors_df.orderBy("id", "rank").toPandas()
    return sorted_pdf.groupby("id").neighbor_id.agg(list).tolist()


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    k=st.integers(1, 12),
    cell_rows=st.sampled_from([20, 150, 1024]),
    block_rows=st.sampled_from([25, 4096]),
    offset=st.sampled_from([0.0, 1e4]),
)
def test_join_matches_brute_force_for_any_cell_and_block_size(
    spark, seed, k, cell_rows, block_rows, offset
):
    query_cloud = PointCloud(seed, 300, offset)
    item_cloud = PointCloud(seed + 1, 900, offset)
    search = NeighborSearch(k, cell_rows=cell_rows, block_rows=block_rows)
    neighbors_df = search.join(query_cloud.table(spark), item_cloud.table(spark))
    assert (
        collect_neighbor_ids(neighbors_df)
        == brute_force.find_nearest_neighbors(
            query_cloud.dense, item_cloud.dense, k
        ).tolist()
    )


def test_duplicate_points_are_pruned_with_numeric_leading_sort_key(spark, monkeypatch):
    captured_keys = []

    def spy_top_k_within(df, keys, order_by, k):
        top_k_df = top_k_within(df, keys, order_by, k)
        if "coordinates" in keys:
            captured_keys.append(top_k_df.toPandas()[keys[0]])
        return top_k_df

    monkeypatch.setattr(neighbors, "top_k_within", spy_top_k_within)
    cloud = PointCloud(1, 600)
    NeighborSearch(4).graph(cloud.table(spark))
    _, duplicate_counts = np.unique(cloud.dense, axis=0, return_counts=True)
    (leading_key,) = captured_keys
    assert leading_key.dtype == np.int64
    assert sorted(leading_key.value_counts()) == sorted(duplicate_counts.clip(max=4))


def test_point_is_its_own_first_neighbor_even_with_duplicates(spark):
    cloud = PointCloud(1, 600)
    graph_df = (
        NeighborSearch(4, cell_rows=50).graph(cloud.table(spark)).orderBy("id", "rank")
    )
    distances = brute_force.distances(cloud.dense, cloud.dense)
    expected = np.argsort(distances.round(9) - np.eye(600), axis=1, kind="stable")[
        :, :4
    ]
    graph_pdf = graph_df.toPandas()
    assert list(graph_pdf.neighbor_id) == expected.ravel().tolist()
    assert list(graph_pdf.distance) == pytest.approx(
        distances[graph_pdf.id, graph_pdf.neighbor_id]
    )


def test_join_excludes_neighbors_from_same_fold(spark):
    cloud = PointCloud(2, 600)
    points_df = cloud.table(spark)
    neighbors_df = NeighborSearch(6, apart="fold", cell_rows=50, block_rows=30).join(
        points_df, points_df
    )
    distances = brute_force.distances(cloud.dense, cloud.dense).round(9)
    distances[cloud.folds[:, None] == cloud.folds] = np.inf
    assert (
        collect_neighbor_ids(neighbors_df)
        == np.argsort(distances, axis=1, kind="stable")[:, :6].tolist()
    )


def test_small_sample_keeps_cell_sizes_bounded_and_search_exact(spark):
    cloud = PointCloud(4, 2400)
    points_df = cloud.table(spark)
    distinct_df = points_df.dropDuplicates(["coordinates", "categories"])
    index = CellIndex.build(
        distinct_df, distinct_df.count(), cell_rows=32, fewest=32, sample_rows=150
    )
    assert index.boxes.sizes.max() > OVERSIZE_FACTOR * 32
    assert (
        max(size for _, size in index.items.groupBy("cell").count().collect())
        <= OVERSIZE_FACTOR * 32
    )

    neighbors_df = NeighborSearch(5, cell_rows=32, sample_rows=150).join(
        points_df.where("id < 400"), points_df
    )
    assert (
        collect_neighbor_ids(neighbors_df)
        == brute_force.find_nearest_neighbors(
            cloud.dense[:400], cloud.dense, 5
        ).tolist()
    )


def test_join_returns_all_items_when_fewer_than_k(spark):
    points_df = PointCloud(3, 3).table(spark)
    assert NeighborSearch(10).join(points_df, points_df).count() == 9
    assert (
        collect_sorted_rows(NeighborSearch(10).join(points_df, points_df.limit(0)))
        == []
    )
    assert (
        collect_sorted_rows(NeighborSearch(10).join(points_df.limit(0), points_df))
        == []
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_approximate_product_neighbors_have_high_recall(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact_pdf, approx_pdf = (
        query(spark, tables_dir).orderBy("product_id", "rank").toArrow().to_pandas()
        for query in (queries.product_neighbors, queries.product_neighbors_approx)
    )
    assert approx_pdf[["product_id", "rank"]].equals(exact_pdf[["product_id", "rank"]])
    assert not approx_pdf.duplicated(["product_id", "neighbor_id"]).any()
    is_true_neighbor = (
        approx_pdf.distance
        <= exact_pdf.groupby("product_id").distance.transform("max") + 1e-6
    )
    assert is_true_neighbor[approx_pdf["rank"] > 1].mean() >= 0.9
    vectors = (
        run_sql(sql.PRODUCT_VECTORS, tables_dir)
        .to_pandas()
        .set_index("product_id")
        .vector
    )
    vector_diffs = np.stack(vectors[approx_pdf.product_id]) - np.stack(
        vectors[approx_pdf.neighbor_id]
    )
    assert np.allclose(approx_pdf.distance, np.linalg.norm(vector_diffs, axis=1))


@pytest.mark.parametrize("apart", [None, "fold"])
def test_search_is_exact_when_tiles_are_split_into_leaves(spark, apart):
    cloud = PointCloud(5, 1500)
    points_df = cloud.table(spark)
    neighbors_df = NeighborSearch(6, apart=apart, cell_rows=300, leaf_rows=8).join(
        points_df, points_df
    )
    distances = brute_force.distances(cloud.dense, cloud.dense).round(9)
    if apart:
        distances[cloud.folds[:, None] == cloud.folds] = np.inf
    assert (
        collect_neighbor_ids(neighbors_df)
        == np.argsort(distances, axis=1, kind="stable")[:, :6].tolist()
    )


def test_large_tile_search_prunes_most_distance_computations(monkeypatch):
    count = 8000
    pair_counts = []
    original_all_squares = Block.all_squares

    def spy_all_squares(query_block, item_block):
        pair_counts.append(len(query_block) * len(item_block))
        return original_all_squares(query_block, item_block)

    monkeypatch.setattr(Block, "all_squares", spy_all_squares)
    coordinates = np.random.default_rng(6).random((count, 2))
    columns = [
        np.arange(count),
        coordinates.tolist(),
        [[0]] * count,
        [np.inf] * count,
        [0] * count,
    ]
    tile = pa.table(columns, ["id", "coordinates", "categories", "radius", "turn"])
    matches, _ = NeighborSearch(5)._match(tile, tile)
    neighbor_ids = matches.sort_by("id")["neighbor_id"].to_numpy().reshape(count, 5)
    assert (
        neighbor_ids[::20].tolist()
        == brute_force.find_nearest_neighbors(
            coordinates[::20], coordinates, 5
        ).tolist()
    )
    assert sum(pair_counts) < count**2 / 10
