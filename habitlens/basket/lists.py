"""Candidate generation and ranking from each user's seed products and their neighbours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    flatten,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from habitlens.functions.arrays import evaluate_once
from habitlens.functions.numbers import TOLERANCE, rounded_sort_key
from habitlens.operators.key_filter import filter_known_keys
from habitlens.plans.staging import materialize


def rank_candidates(
    seeds: DataFrame, neighbors: DataFrame, k: int, distinct: bool = True
) -> DataFrame:
    """Return each user's top ``k`` seed neighbours by ``(distance + 1) / weight``, ascending.

    A neighbour of several seeds keeps its best score, or may appear more than once if ``distinct``
    is false. A user has at most ``k * k`` candidates regardless of history size, so they are ranked
    in an array within one row, which takes one join and one aggregation of the seeds.
    """
    return rank_from_neighbor_lists(seeds, build_neighbor_lists(neighbors), k, distinct)


def build_neighbor_lists(neighbors: DataFrame) -> DataFrame:
    """Materialize one row per product with its neighbours' ids and distances, nearest first."""
    return materialize(
        neighbors.groupBy("product_id")
        .agg(sort_array(collect_list(struct("distance", "neighbor_id"))).alias("near"))
        .select("product_id", "near.neighbor_id", "near.distance")
    )


def rank_from_neighbor_lists(
    seeds: DataFrame, neighbor_lists: DataFrame, k: int, distinct: bool = True
) -> DataFrame:
    """Like ``rank_candidates``, but reuse ``build_neighbor_lists`` output across repeated calls."""
    return (
        _join_pruned_neighbors(seeds, neighbor_lists, k)
        .groupBy("user_id")
        .agg(collect_list(struct("weight", "neighbor_id", "distance")).alias("seeds"))
        .select("user_id", posexplode(_top_k_candidates(col("seeds"), k, distinct)))
        .select(
            "user_id", (col("pos") + 1).alias("rank"), "col.product_id", "col.score"
        )
    )


def flag_previous_purchases(ranked: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``bought_before`` to distinguish repeat purchases from products new to the user."""
    joined = ranked.join(weights, ["user_id", "product_id"], "left")
    return joined.select(
        *ranked.columns, col("weight").isNotNull().alias("bought_before")
    )


def collect_recommendation_lists(ranked: DataFrame) -> DataFrame:
    """Return one row per user with their recommended ``products`` in rank order."""
    return ranked.groupBy("user_id").agg(collect_products_by_rank().alias("products"))


def collect_products_by_rank() -> Column:
    """Return an aggregate that collects the product ids of a small group in rank order."""
    return sort_array(collect_list(struct("rank", "product_id")))["product_id"]


def _join_pruned_neighbors(
    seeds: DataFrame, neighbor_lists: DataFrame, k: int
) -> DataFrame:
    """Join seeds to their neighbours, pruning those that cannot reach the user's top ``k``.

    Each seed is its own neighbour, so ``k`` seeds already fill the list with scores of at most
    ``1 / min(weight)``. This cutoff prunes most candidates before the shuffle.
    """
    materialized_seeds = materialize(seeds.select("user_id", "product_id", "weight"))
    user_window = Window.partitionBy("user_id")
    weight = col("weight")
    cutoff = col("cutoff")
    max_score = when(
        count("*").over(user_window) >= k,
        1 / F.min(weight).over(user_window) + TOLERANCE,
    )
    pruned_distances = F.filter(
        "distance",
        lambda distance: cutoff.isNull()
        | (_candidate_score(distance, weight) <= cutoff),
    )
    return (
        filter_known_keys(materialized_seeds, neighbor_lists.select("product_id"))
        .withColumn("cutoff", max_score)
        .join(neighbor_lists, "product_id")
        .withColumn("distance", pruned_distances)
        .withColumn("neighbor_id", F.slice("neighbor_id", 1, size("distance")))
    )


def _candidate_score(distance: Column, weight: Column) -> Column:
    return (distance + 1) / weight


def _top_k_candidates(seeds: Column, k: int, distinct: bool) -> Column:
    """Return a user's top ``k`` candidates as structs of ``product_id`` and ``score``."""

    def score_neighbors(seed: Column) -> Column:
        def build_candidate(product_id: Column, distance: Column) -> Column:
            score = _candidate_score(distance, seed["weight"])
            return struct(
                rounded_sort_key(score),
                product_id.alias("product_id"),
                score.alias("score"),
            )

        return zip_with(seed["neighbor_id"], seed["distance"], build_candidate)

    def take_distinct_top_k(sorted_candidates: Column) -> Column:
        product_ids = sorted_candidates["product_id"]
        return transform(
            F.slice(array_distinct(product_ids), 1, k),
            lambda product_id: get(
                sorted_candidates,
                array_position(product_ids, product_id).cast("int") - 1,
            ),
        )

    candidates = sort_array(flatten(transform(seeds, score_neighbors)))
    return (
        evaluate_once(candidates, take_distinct_top_k)
        if distinct
        else F.slice(candidates, 1, k)
    )
