"""End-to-end recommender jobs, which share one working directory::

input/products.csv, input/purchases.csv    raw input exports
data/                                      prepared order lines
models/all_orders, models/holdout          one separate model per training mode
models/backtest_N, models/with_cold        backtest fold models and the cold-start model
output/                                    submission, scores and recommendation lists
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from habitlens.basket import DEFAULT_TOP_K, evaluation
from habitlens.basket.embeddings import (
    COLD_START_CLUSTER,
    MAX_CLUSTERS,
    NUMERIC_FEATURES,
    build_cold_start_embeddings,
)
from habitlens.basket.features import ORDER_GAP_COLUMN
from habitlens.basket.history import (
    filter_known_products,
    prepare_order_lines,
    with_recency,
)
from habitlens.basket.lists import collect_recommendation_lists
from habitlens.basket.model import TrainingMode, Recommender, TrainingConfig
from habitlens.errors import InvalidInput
from habitlens.functions.text import join_ids
from habitlens.ml.splits import get_holdout_rows, get_train_rows
from habitlens.operators.reshaping import union_all
from habitlens.plans.parallel import map_jobs, run_jobs
from habitlens.plans.staging import materialize
from habitlens.sources import schemas
from habitlens.sources.csv import csv_path, read_csv, write_csv
from habitlens.sources.files import join_path
from habitlens.sources.parquet import write_table
from habitlens.sources.stored import StoredTable
from habitlens.sources.validation import require_valid_input
from habitlens.store.exports import import_catalogue, import_purchases
from habitlens.store.tables import Store


@dataclass(frozen=True)
class Workspace:
    """A working directory for the recommender's inputs, models and outputs."""

    spark: SparkSession
    folder: str

    @property
    def input_dir(self) -> str:
        """Directory containing the two input CSV exports."""
        return join_path(self.folder, "input")

    @property
    def output_dir(self) -> str:
        """Directory that results are written to."""
        return join_path(self.folder, "output")

    @property
    def lines(self) -> StoredTable:
        """Parquet table of prepared order lines, used as the training input."""
        return StoredTable(self.spark, join_path(self.folder, "data", "lines"))

    def model(self, name: TrainingMode | str) -> Recommender:
        """Return the stored model for the given training mode or name."""
        return Recommender(self.spark, join_path(self.folder, "models", name))

    def read_inputs(self) -> list[DataFrame]:
        """Read the order-line and catalogue exports. Only ``prepare`` materializes the lines."""
        return run_jobs(
            self.spark,
            lambda: import_purchases(self.spark, self.input_dir),
            lambda: materialize(import_catalogue(self.spark, self.input_dir)),
        )

    def prepare(self, purchases: DataFrame, products: DataFrame) -> DataFrame:
        """Validate both inputs, then store and return the prepared order lines with their split."""
        run_jobs(
            self.spark,
            lambda: require_valid_input(
                purchases, "purchases", schemas.PURCHASES.names
            ),
            lambda: require_valid_input(products, "products", schemas.PRODUCTS.names),
        )
        self.lines.replace(prepare_order_lines(purchases, products))
        return self.lines.read()

    def export_prepared(self) -> None:
        """Write the prepared lines as the gzipped CSV exports ``main``, ``train`` and ``test``."""
        lines = self.lines.read()
        datasets = {
            "main": lines,
            "train": get_train_rows(lines),
            "test": get_holdout_rows(lines),
        }
        map_jobs(
            self.spark,
            lambda name: write_csv(datasets[name], self._export(name), gzip=True),
            datasets,
        )

    def read_exported(self) -> DataFrame:
        """Read and union the ``train`` and ``test`` exports."""
        schema = self.lines.read().schema
        return union_all(
            read_csv(self.spark, self._export(name), schema, line_breaks=False)
            for name in ("train", "test")
        )

    def _export(self, name: str) -> str:
        return csv_path(join_path(self.folder, "data"), name)


def submit(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_TOP_K,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Train on all orders in the input exports, then write and return ``submission.csv``."""
    workspace = Workspace(spark, folder)
    purchases, products = workspace.read_inputs()
    lines = workspace.prepare(purchases, products)
    model = workspace.model(TrainingMode.ALL_ORDERS)
    run_jobs(
        spark,
        lambda: model.train(
            lines, products, TrainingConfig(TrainingMode.ALL_ORDERS, max_clusters), k
        ),
        workspace.export_prepared,
    )
    path = csv_path(workspace.output_dir, "submission")
    write_submission(model, path, k)
    return read_csv(spark, path, schemas.SUBMISSION, line_breaks=False)


def write_submission(model: Recommender, path: str, k: int = DEFAULT_TOP_K) -> None:
    """Write each user's recommendations as space-separated ids. Raises for a holdout model."""
    model.require_mode(TrainingMode.ALL_ORDERS, "a submission")
    recommendations = collect_recommendation_lists(model.recommend(k=k))
    write_csv(
        recommendations.select(
            "user_id", join_ids(col("products")).alias("product_id")
        ),
        path,
    )


def evaluate(
    workspace: Workspace,
    purchases: DataFrame,
    products: DataFrame,
    k: int = DEFAULT_TOP_K,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Train with the last orders held out, and return per-user and mean precision on them.

    Reuses the workspace's prepared order lines if they already exist.
    """
    export_jobs = []
    if workspace.lines.version() is None:
        workspace.prepare(purchases, products)
        export_jobs.append(workspace.export_prepared)
    lines = workspace.lines.read()
    model = workspace.model(TrainingMode.HOLDOUT)
    config = TrainingConfig(TrainingMode.HOLDOUT, max_clusters)
    run_jobs(
        workspace.spark,
        lambda: model.train(get_train_rows(lines), products, config, k),
        *export_jobs,
    )
    scores = evaluation.compute_precision_at_k(model, get_holdout_rows(lines), k).drop(
        "basket_size"
    )
    scores = write_table(scores, workspace.output_dir, "evaluation")
    return scores.withColumn("mean_precision", scores.agg(avg("hits") / k).scalar())


def backtest(
    workspace: Workspace,
    purchases: DataFrame,
    products: DataFrame,
    num_folds: int = 3,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Evaluate on each user's last ``num_folds`` orders, reporting metrics by fold and weekday.

    Each fold trains its own model on earlier orders only. A user's weekday is the minimum
    ``order_dow`` in their test order.
    """
    if num_folds < 1:
        raise InvalidInput(f"a backtest needs at least one fold, not {num_folds}")
    known_lines = filter_known_products(
        purchases.select(*schemas.PURCHASES.names), products
    )
    lines = materialize(
        with_recency(known_lines, num_folds).drop("order_id", "order_number")
    )

    def evaluate_fold(fold: int) -> DataFrame:
        model = workspace.model(f"backtest_{fold}")
        test_lines = lines.filter(col("recency") == fold)
        model.train(
            lines.filter(col("recency") > fold),
            products,
            TrainingConfig(TrainingMode.HOLDOUT),
            k,
        )
        weekdays = test_lines.groupBy("user_id").agg(
            F.min("order_dow").alias("order_dow")
        )
        scores = evaluation.compute_user_metrics(model, test_lines, k).join(
            weekdays, "user_id"
        )
        return scores.withColumn("fold", lit(fold))

    def weighted_fold_mean(mean_column: str) -> Column:
        fold_window = Window.partitionBy("fold")
        return F.sum(col(mean_column) * col("users")).over(fold_window) / F.sum(
            "users"
        ).over(fold_window)

    user_metrics = union_all(
        map_jobs(workspace.spark, evaluate_fold, range(1, num_folds + 1))
    )
    metric_names = ("precision", "average_precision")
    summary = (
        write_table(user_metrics, workspace.output_dir, "backtest_users")
        .groupBy("fold", "order_dow")
        .agg(
            count("*").alias("users"),
            *(avg(name).alias(f"mean_{name}") for name in metric_names),
        )
        .withColumns(
            {
                f"fold_{name}": weighted_fold_mean(f"mean_{name}")
                for name in metric_names
            }
        )
    )
    return write_table(summary, workspace.output_dir, "backtest")


def train_with_cold_start(
    workspace: Workspace,
    purchases: DataFrame,
    products: DataFrame,
    k: int = DEFAULT_TOP_K,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Train with cold-start products included, and write the embeddings and recommendations.

    Cold-start products are those seen only in first orders. Returns each product's cluster, its
    neighbours, and the number of users it is recommended to.
    """
    config = TrainingConfig(TrainingMode.ALL_ORDERS, max_clusters, keep_cold=True)
    model = workspace.model("with_cold")
    output_dir = workspace.output_dir
    points = model.train(purchases, products, config, k).vectors()
    recommendations, _ = run_jobs(
        workspace.spark,
        lambda: write_table(
            collect_recommendation_lists(model.recommend(k=k)),
            output_dir,
            "lists_with_cold",
        ),
        lambda: write_table(
            build_cold_start_embeddings(points), output_dir, "embeddings_with_cold"
        ),
    )
    user_counts = (
        recommendations.select(explode("products").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    sorted_neighbors = sort_array(
        collect_list(struct("rank", "neighbor_id", "distance"))
    )
    return (
        points.withColumnRenamed("id", "product_id")
        .join(
            model.neighbors(k)
            .groupBy("product_id")
            .agg(sorted_neighbors.alias("near")),
            "product_id",
        )
        .join(user_counts, "product_id", "left")
        .select(
            "product_id",
            (col("cluster") == COLD_START_CLUSTER).alias("is_cold"),
            col("coordinates")[NUMERIC_FEATURES.index(ORDER_GAP_COLUMN)].alias(
                ORDER_GAP_COLUMN
            ),
            "cluster",
            col("near.neighbor_id").alias("neighbors"),
            col("near.distance").alias("distances"),
            zeroifnull("count").alias("listed_users"),
        )
    )


def refresh(
    workspace: Workspace, store: Store, updates: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Merge update files into the store, retrain on all orders, and publish new recommendations.

    ``is_new_user`` flags users absent from the first version of the purchase history, so
    rerunning with the same files is idempotent.
    """
    store.merge_all(updates)
    history = store.table("purchases")
    model = workspace.model(TrainingMode.ALL_ORDERS)
    model.train(history.read(), store.table("products").read(), k=k)
    initial_users = (
        history.read(1)
        .select("user_id")
        .distinct()
        .withColumn("is_new_user", lit(False))
    )
    recommendations = collect_recommendation_lists(model.recommend(k=k)).join(
        initial_users, "user_id", "left"
    )
    output_table = StoredTable(
        workspace.spark, join_path(workspace.output_dir, "lists")
    )
    output_table.replace(recommendations.fillna({"is_new_user": True}))
    return output_table.read()
