from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from habitlens.basket import evaluation, jobs, lists, queries, sql
from habitlens.basket.features import MEDIAN_COLUMNS
from habitlens.basket.model import TrainingMode, Recommender, TrainingConfig
from habitlens.errors import InvalidInput, ModelStateError
from habitlens.sources import schemas
from habitlens.sources.csv import csv_path, write_csv
from habitlens.sources.parquet import read_table, read_tables
from habitlens.store.tables import Store
from tests import brute_force
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.exporting import export_csv_tables

EXPECTED_SQL_BY_QUERY = {
    queries.basket_refresh_job: sql.REFRESHED_LISTS,
    queries.basket_backtest_job: sql.BACKTEST_SCORES,
    queries.basket_prepare_data: sql.PREPARED_LINES,
    queries.basket_retrain_resume: sql.SHORT_AND_LONG_NEIGHBORS,
    queries.basket_recommend: sql.RECOMMENDATIONS,
    queries.basket_recommend_for_users: sql.REQUESTED_LISTS,
    queries.basket_holdout_precision: sql.HOLDOUT_PRECISION,
    queries.basket_baseline_scores: sql.BASELINE_SCORES,
    queries.user_top_products: sql.USER_TOP_PRODUCTS,
    queries.product_features: sql.PRODUCT_FEATURES,
    queries.product_cold_start: sql.PRODUCT_COLD_START,
    queries.product_vectors: sql.PRODUCT_VECTORS,
    queries.product_neighbors: sql.PRODUCT_NEIGHBORS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), EXPECTED_SQL_BY_QUERY[query], tables_dir
    )


@pytest.fixture(scope="module")
def orders(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "purchases", "products")


@pytest.fixture(scope="module")
def model(spark, orders, tmp_path_factory):
    return Recommender(spark, str(tmp_path_factory.mktemp("model"))).train(*orders)


def count_stage_versions(model_dir):
    stages = ("weights", "vectors", "neighbors")
    return [
        len(list(Path(model_dir, stage, "manifests").glob("*.json")))
        for stage in stages
    ]


def recommendations_by_brute_force(model, k=10):
    """Compute each user's top-k recommendations from the model's stored vectors and weights."""
    points = model.vectors().collect()
    neighbors = {}
    for point in points:
        distances = [
            (
                np.sqrt(
                    (np.subtract(point.coordinates, other.coordinates) ** 2).sum()
                    + 2 * np.not_equal(point.categories[:4], other.categories[:4]).sum()
                    + 2 * (point.cluster != other.cluster)
                ),
                other.id,
            )
            for other in points
            if other.id != point.id
        ]
        distances.sort(key=lambda pair: (round(pair[0], 9), pair[1]))
        neighbors[point.id] = [(0.0, point.id), *distances][:k]
    purchases_by_user = defaultdict(list)
    for user, product, weight in model.weights().collect():
        purchases_by_user[user].append((-weight, product))
    result = {}
    for user, purchases in purchases_by_user.items():
        scored_candidates = sorted(
            (round((distance + 1) / -weight, 9), candidate)
            for weight, seed in sorted(purchases)[:k]
            for distance, candidate in neighbors.get(seed, [])
        )
        if scored_candidates:
            result[user] = list(
                dict.fromkeys(candidate for _, candidate in scored_candidates)
            )[:k]
    return result


def test_submission_matches_brute_force_for_stored_clusters(
    spark, tables_dir, tmp_path
):
    workspace = jobs.Workspace(spark, str(tmp_path))
    export_csv_tables(spark, tables_dir, workspace.input_dir, "products", "purchases")
    submission = dict(jobs.submit(spark, workspace.folder).collect())
    expected = recommendations_by_brute_force(workspace.model(TrainingMode.ALL_ORDERS))
    assert submission == {
        user: " ".join(map(str, ids)) for user, ids in expected.items()
    }
    assert {path.stem for path in tmp_path.glob("data/*.csv")} == {
        "main",
        "train",
        "test",
    }


def test_evaluation_fits_on_train_split_only(spark, small_dir, tmp_path):
    workspace = jobs.Workspace(spark, str(tmp_path))
    orders = read_tables(spark, small_dir, "purchases", "products")
    scores = jobs.evaluate(workspace, *orders).collect()
    model = workspace.model(TrainingMode.HOLDOUT)
    lines = run_sql(sql.PREPARED_LINES, small_dir).to_pandas()
    counts = lines[lines.split == "train"].groupby(["user_id", "product_id"]).size()
    assert collect_sorted_rows(model.weights()) == [
        (*pair, weight) for pair, weight in counts.items()
    ]
    assert {
        row.user_id: row.products for row in scores
    } == recommendations_by_brute_force(model)
    baskets = lines[lines.split == "test"].groupby("user_id").product_id.agg(set)
    hits = [len(baskets[row.user_id] & set(row.products)) for row in scores]
    assert [row.hits for row in scores] == hits
    assert scores[0].mean_precision == pytest.approx(np.mean(hits) / 10)
    with pytest.raises(ModelStateError, match="a submission needs"):
        jobs.write_submission(model, str(tmp_path / "submission"))


def test_evaluation_rejects_model_trained_on_all_orders(model, orders):
    with pytest.raises(ModelStateError, match="an evaluation needs"):
        evaluation.compute_precision_at_k(model, orders[0])


@pytest.mark.parametrize("fault", ["has no rows", "lacks the columns reordered"])
def test_submission_rejects_invalid_input_before_writing(
    spark, orders, tmp_path, fault
):
    purchases, products = orders
    invalid_df = (
        purchases.limit(0) if fault == "has no rows" else purchases.drop("reordered")
    )
    write_csv(invalid_df, csv_path(str(tmp_path / "input"), "purchases"))
    write_csv(products, csv_path(str(tmp_path / "input"), "products"))
    with pytest.raises(InvalidInput, match=fault):
        jobs.submit(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["input"]


def test_resumed_training_rebuilds_only_missing_stages(spark, orders, tmp_path):
    model_dir = str(tmp_path)
    with pytest.raises(ModelStateError, match="not finished"):
        Recommender(spark, model_dir).recommend()
    Recommender(spark, model_dir).train_vectors(*orders)
    # Simulate partial output from a run that crashed while writing the neighbors stage.
    partial_output_dir = tmp_path / "neighbors" / "rows-0"
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-0.parquet").write_bytes(b"PAR1")

    resumed_model = Recommender(spark, model_dir).train(*orders, full=False)
    assert count_stage_versions(model_dir) == [1, 1, 1]
    top_5_neighbors = collect_sorted_rows(resumed_model.neighbors(5))
    assert count_stage_versions(model_dir) == [1, 1, 1]
    assert (
        collect_sorted_rows(resumed_model.neighbors(15).where("rank <= 5"))
        == top_5_neighbors
    )
    assert count_stage_versions(model_dir) == [1, 1, 2]
    resumed_model.train(*orders)
    assert count_stage_versions(model_dir) == [2, 2, 3]


def test_enabling_keep_cold_rebuilds_vectors_with_cold_start_products(
    spark, orders, tmp_path
):
    model = Recommender(spark, str(tmp_path))
    model.train_vectors(*orders)
    assert model.vectors().where("id = 35").isEmpty()
    model.train_vectors(*orders, TrainingConfig(keep_cold=True), full=False)
    assert model.vectors().where("id = 35").count() == 1
    assert count_stage_versions(tmp_path) == [1, 2, 0]


def test_cold_start_products_get_own_cluster_without_reassigning_others(
    spark, awkward_dir, orders, tmp_path
):
    workspace = jobs.Workspace(spark, str(tmp_path))
    result = (
        jobs.train_with_cold_start(workspace, *orders).orderBy("product_id").toPandas()
    )
    expected = (
        run_sql(sql.PRODUCT_COLD_START, awkward_dir).to_pandas().set_index("product_id")
    )
    for column in expected:
        assert list(result[column]) == pytest.approx(
            list(expected[column][result.product_id])
        )
    assert set(result.cluster[result.is_cold]) == {-1}
    warm_clusters = list(
        result[~result.is_cold].set_index("product_id").cluster.items()
    )
    assert warm_clusters == collect_sorted_rows(
        queries.product_embeddings(spark, awkward_dir), "product_id", "cluster"
    )

    stored_embeddings = pd.read_parquet(
        tmp_path / "output" / "embeddings_with_cold.parquet"
    )
    vectors = np.stack(stored_embeddings.sort_values("product_id").embedding)
    distances = brute_force.distances(vectors, vectors)
    nearest = np.argsort(
        distances.round(9) - np.eye(len(vectors)), axis=1, kind="stable"
    )[:, :10]
    assert np.array_equal(
        np.stack(result.neighbors), result.product_id.to_numpy()[nearest]
    )
    assert np.allclose(
        np.stack(result.distances), np.take_along_axis(distances, nearest, axis=1)
    )
    recommendations = recommendations_by_brute_force(
        workspace.model("with_cold")
    ).values()
    user_counts = [
        sum(product in ids for ids in recommendations) for product in result.product_id
    ]
    assert list(result.listed_users) == user_counts


def test_baseline_scores_match_hand_computed_values(spark, tmp_path):
    def make_purchases(pairs):
        rows = [{"user_id": user, "product_id": product} for user, product in pairs]
        return spark.createDataFrame(rows, schemas.PURCHASES)

    products = spark.createDataFrame(
        [{"product_id": n} for n in (7, 8, 9)], schemas.PRODUCTS
    )
    train_df = make_purchases([(1, 7), (1, 7), (1, 8), (2, 9)])
    model = Recommender(spark, str(tmp_path)).train(
        train_df, products, TrainingConfig(TrainingMode.HOLDOUT)
    )
    scores = collect_sorted_rows(
        evaluation.compare_with_baselines(
            model, make_purchases([(1, 8), (1, 9), (2, 9)])
        )
    )
    # The popularity ranking is 7, 8, 9. No product has an aisle or department, so none has neighbors.
    assert [row[:2] for row in scores] == [
        ("history", 2),
        ("neighbors", 2),
        ("popular", 2),
    ]
    expected = [
        (0.1, (1 / 4 + 1) / 2),
        (0, 0),
        (0.15, ((1 / 2 + 2 / 3) / 2 + 1 / 3) / 2),
    ]
    assert np.allclose([row[2:] for row in scores], expected)


def test_recommend_accepts_single_multiple_or_empty_user_ids(model):
    all_rows = collect_sorted_rows(model.recommend())
    assert collect_sorted_rows(model.recommend(2)) == [
        row for row in all_rows if row[0] == 2
    ]
    subset_df = model.recommend(np.array([1, 2, 2, 999]))
    assert collect_sorted_rows(subset_df) == [
        row for row in all_rows if row[0] in (1, 2)
    ]
    assert collect_sorted_rows(model.recommend([])) == []


@pytest.mark.parametrize(
    ("distinct", "expected"), [(True, [10, 30, 20]), (False, [10, 30, 30])]
)
def test_rank_candidates_deduplicates_products_when_distinct(spark, distinct, expected):
    coordinates = {10: 0.0, 20: -3.0, 30: 1.0}
    neighbors = spark.createDataFrame(
        [
            (a, b, abs(coordinates[a] - coordinates[b]))
            for a in coordinates
            for b in coordinates
        ],
        ["product_id", "neighbor_id", "distance"],
    )
    seeds = spark.createDataFrame(
        [(1, 10, 4), (1, 30, 3)], ["user_id", "product_id", "weight"]
    )
    ranked_df = lists.rank_candidates(seeds, neighbors, 3, distinct)
    assert collect_sorted_rows(lists.collect_recommendation_lists(ranked_df)) == [
        (1, expected)
    ]


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    workspace = jobs.Workspace(spark, str(tmp_path / "work"))
    store = Store(spark, str(tmp_path / "store"), awkward_dir)
    updates = read_table(spark, awkward_dir, "store_updates")
    jobs.refresh(workspace, store, updates)
    assert_matches_sql(
        jobs.refresh(workspace, store, updates), sql.REFRESHED_LISTS, awkward_dir
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approximate_features_are_close_to_exact_features(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    approx = (
        queries.product_features_approx(spark, tables_dir)
        .toPandas()
        .set_index("product_id")
    )
    exact = (
        run_sql(sql.PRODUCT_FEATURES, tables_dir).to_pandas().set_index("product_id")
    )
    assert sorted(approx.index) == sorted(exact.index)
    exact = exact.loc[approx.index]
    assert (
        (approx.n_users - exact.n_users).abs() <= np.maximum(2, 0.05 * exact.n_users)
    ).all()
    lines = (
        run_sql("FROM purchases", tables_dir)
        .to_pandas()
        .join(approx, "product_id", "inner")
    )
    assert lines.groupby("product_id").size().to_dict() == approx.line_count.to_dict()
    for column, median_column in MEDIAN_COLUMNS.items():
        assert approx[median_column].isna().equals(exact[median_column].isna())
        non_null = lines.dropna(subset=column)
        for mask in (
            non_null[column] < non_null[median_column],
            non_null[column] > non_null[median_column],
        ):
            assert mask.groupby(non_null.product_id).mean().max() <= 0.51


def test_evaluation_exports_prepared_lines_as_gzip(spark, orders, tmp_path):
    jobs.evaluate(jobs.Workspace(spark, str(tmp_path)), *orders)
    part_files = {
        (path.parent.stem, path.suffix) for path in tmp_path.glob("data/*.csv/part-*")
    }
    assert part_files == {("main", ".gz"), ("train", ".gz"), ("test", ".gz")}


def test_prepared_exports_are_complete_and_include_headers(spark, tmp_path):
    lines = [
        (n // 5, n // 20, n // 5 % 4, 1, 9, 7.0, n % 5, n % 5, 0) for n in range(200)
    ]
    # This later order contains only an unknown product, so it does not count as the user's last order.
    lines.append((999, 0, 9, 1, 9, 7.0, 77, 1, 0))
    product_rows = [
        {"product_id": n, "aisle_id": n, "department_id": 1} for n in range(5)
    ]
    workspace = jobs.Workspace(spark, str(tmp_path))
    workspace.prepare(
        spark.createDataFrame(lines, schemas.PURCHASES),
        spark.createDataFrame(product_rows, schemas.PRODUCTS),
    )
    workspace.export_prepared()
    for name, count in {"main": 200, "train": 150, "test": 50}.items():
        rows = pd.concat(
            map(pd.read_csv, tmp_path.glob(f"data/{name}.csv/part-*.csv.gz"))
        )
        assert list(rows.columns) == workspace.lines.read().columns
        assert list(rows.last_order) == [3] * count
