"""Evaluation of recommendation lists against holdout orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_divide,
    zeroifnull,
)

from habitlens.basket import DEFAULT_TOP_K
from habitlens.basket.history import top_products
from habitlens.basket.lists import collect_products_by_rank, rank_candidates
from habitlens.basket.model import TrainingMode, Recommender
from habitlens.functions.arrays import array_sum
from habitlens.operators.ranking import top_k
from habitlens.operators.reshaping import fill_gaps, union_all
from habitlens.plans.staging import materialize


def compute_precision_at_k(
    model: Recommender, holdout: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the list, holdout basket size, hits and precision for each user with recommendations.

    Precision is ``hits / k`` even for a shorter list. Raises for a model trained on all orders.
    """
    model.require_mode(TrainingMode.HOLDOUT, "an evaluation")
    baskets = _materialize_baskets(holdout)
    return (
        _join_hits(model.recommend(k=k), baskets, "left")
        .groupBy("user_id")
        .agg(
            collect_products_by_rank().alias("products"),
            count("hit").cast("int").alias("hits"),
        )
        .join(_compute_basket_sizes(baskets), "user_id", "left")
        .select(
            "user_id",
            "products",
            zeroifnull("basket_size").alias("basket_size"),
            "hits",
            (col("hits") / k).alias(f"precision_at_{k}"),
        )
    )


def compare_with_baselines(
    model: Recommender, holdout: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute mean precision and mean average precision for the model and two baselines.

    ``popular`` recommends the best sellers to everyone, and ``history`` each user's top products.
    Every user with training orders is scored; users without recommendations score 0.
    """
    model.require_mode(TrainingMode.HOLDOUT, "an evaluation")
    user_top_products = materialize(top_products(model.weights(), k))
    users = user_top_products.filter(col("rank") == 1).select("user_id")
    ranked_by_method = {
        "popular": _recommend_best_sellers(users, model.weights(), k),
        "history": user_top_products,
        "neighbors": rank_candidates(user_top_products, model.neighbors(k), k),
    }
    recommendations = union_all(
        ranked.select(lit(method).alias("method"), "user_id", "rank", "product_id")
        for method, ranked in ranked_by_method.items()
    )
    baskets = _materialize_baskets(holdout)
    totals = (
        _join_hits(recommendations, baskets, "inner")
        .groupBy("user_id", "method")
        .agg(sort_array(collect_list("rank")).alias("hit_ranks"))
        .join(_compute_basket_sizes(baskets), "user_id")
        .groupBy("method")
        .agg(
            (F.sum(size("hit_ranks")) / k).alias("precision"),
            F.sum(_average_precision(k)).alias("average_precision"),
        )
    )
    metric_defaults = {"precision": 0.0, "average_precision": 0.0}
    return (
        fill_gaps(totals, [], "method", list(ranked_by_method), metric_defaults)
        .withColumn("users", users.agg(count("*")).scalar())
        .select(
            "method",
            "users",
            *(
                try_divide(name, "users").alias(f"mean_{name}")
                for name in metric_defaults
            ),
        )
    )


def compute_user_metrics(
    model: Recommender, holdout: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute ``precision`` and ``average_precision`` for every user with training orders."""
    model.require_mode(TrainingMode.HOLDOUT, "an evaluation")
    baskets = _materialize_baskets(holdout)
    users_with_hits = (
        _join_hits(model.recommend(k=k), baskets, "inner")
        .groupBy("user_id")
        .agg(sort_array(collect_list("rank")).alias("hit_ranks"))
        .join(_compute_basket_sizes(baskets), "user_id")
        .select(
            "user_id",
            (size("hit_ranks") / k).alias("precision"),
            _average_precision(k).alias("average_precision"),
        )
    )
    return (
        model.weights()
        .select("user_id")
        .distinct()
        .join(users_with_hits, "user_id", "left")
        .fillna(0.0)
    )


def _materialize_baskets(holdout: DataFrame) -> DataFrame:
    return materialize(holdout.select("user_id", "product_id").distinct())


def _compute_basket_sizes(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("user_id").agg(count("*").cast("int").alias("basket_size"))


def _join_hits(recommendations: DataFrame, baskets: DataFrame, how: str) -> DataFrame:
    """Flag hits with a row-level join, so even a huge basket is never collected into an array."""
    return recommendations.join(
        baskets.withColumn("hit", lit(True)), ["user_id", "product_id"], how
    )


def _recommend_best_sellers(users: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    sales = weights.groupBy("product_id").agg(F.sum("weight").alias("sold"))
    best_sellers = (
        top_k(sales, [desc("sold"), "product_id"], k)
        .agg(collect_products_by_rank())
        .scalar()
    )
    recommendations = users.withColumn("best", best_sellers).select(
        "user_id", posexplode("best")
    )
    return recommendations.select("user_id", col("pos") + 1, "col").toDF(
        "user_id", "rank", "product_id"
    )


def _average_precision(k: int) -> Column:
    """Return AP@k: the sum of the precision at each hit, divided by ``min(basket_size, k)``."""
    precision_at_hits = transform("hit_ranks", lambda rank, index: (index + 1) / rank)
    return array_sum(precision_at_hits) / least("basket_size", lit(k))
