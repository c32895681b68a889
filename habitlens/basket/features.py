"""Product features derived from purchase behaviour.

Order lines are aggregated before the catalogue join to avoid skew: neither a join nor a median
shuffles all of a best seller's lines into one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from habitlens.basket.history import CATEGORY_COLUMNS
from habitlens.functions.numbers import nan_to_null
from habitlens.operators import quantiles
from habitlens.operators.bundles import BUNDLE_COLUMN, count_in_bundles
from habitlens.operators.cleaning import impute_median
from habitlens.plans.staging import materialize

ORDER_GAP_COLUMN = "mean_days_between_orders"

# Maps each order-line column to the name of its median feature.
MEDIAN_COLUMNS = {
    "order_dow": "median_dow",
    "order_hour_of_day": "median_hour_of_day",
    "add_to_cart_order": "median_cart_position",
}

# 2 ** 13 HyperLogLog registers give a standard error of 1.2%.
_HLL_PRECISION_BITS = 13

# The approximate median has a relative rank error of at most 1 / 200.
_MEDIAN_ACCURACY = 200


def compute_product_features(
    lines: DataFrame, products: DataFrame, user_products: DataFrame | None = None
) -> DataFrame:
    """Compute exact features for every purchased product that has an aisle and a department.

    Pass ``user_products`` (one row per user and product) if available to skip the largest shuffle.
    """
    if user_products is None:
        user_products = lines.select("user_id", "product_id").distinct()
    user_counts = user_products.groupBy("product_id").agg(count("*").alias("n_users"))
    features = _aggregate_medians_and_sums(lines).join(user_counts, "product_id")
    return features.join(_select_categorized_products(products), "product_id").select(
        "product_id",
        *CATEGORY_COLUMNS,
        "n_users",
        "median_dow",
        "median_hour_of_day",
        ORDER_GAP_COLUMN,
        "median_cart_position",
        "total_reordered",
    )


def compute_reorder_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the sum-based subset of ``compute_product_features``: mean order gap and reorders."""
    reorder_stats = lines.groupBy("product_id").agg(
        avg(nan_to_null(col("days_since_prior_order"))).alias(ORDER_GAP_COLUMN),
        zeroifnull(F.sum("reordered")).alias("total_reordered"),
    )
    return reorder_stats.join(_select_categorized_products(products), "product_id")


def compute_approx_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct users and medians with mergeable sketches.

    Needs a single scan and shuffles one row per product and task.
    """
    approx_user_count = hll_sketch_estimate(
        hll_sketch_agg("user_id", _HLL_PRECISION_BITS)
    )
    estimates = lines.groupBy("product_id").agg(
        count("*").alias("line_count"),
        approx_user_count.alias("n_users"),
        *(
            percentile_approx(column, 0.5, _MEDIAN_ACCURACY).cast("double").alias(name)
            for column, name in MEDIAN_COLUMNS.items()
        ),
    )
    return estimates.join(
        _select_categorized_products(products).select("product_id"), "product_id"
    )


def impute_cold_start_features(features: DataFrame) -> DataFrame:
    """Flag products seen only in first orders as ``is_cold`` and impute the median order gap."""
    return impute_median(
        materialize(features.withColumn("is_cold", isnull(ORDER_GAP_COLUMN))),
        ORDER_GAP_COLUMN,
    )


def _aggregate_medians_and_sums(lines: DataFrame) -> DataFrame:
    """Compute the three medians and the sum-based features of every product in a single scan.

    Lines are summed per product, and counted per product and value of each median column.
    """
    order_gap = nan_to_null(col("days_since_prior_order"))
    bundled_counts = count_in_bundles(
        lines.withColumns(
            {"days": order_gap, "gaps": order_gap.isNotNull().cast("int")}
        ),
        lines.count(),
        together=["product_id"],
        groupings=[
            ["product_id"],
            *(["product_id", column] for column in MEDIAN_COLUMNS),
        ],
        sums=["days", "gaps", "reordered"],
    )
    value = coalesce(*MEDIAN_COLUMNS)
    frequency = when(value.isNotNull(), col("count")).otherwise(0)
    value_counts = bundled_counts.withColumns({"value": value, "frequency": frequency})
    per_grouping = (
        quantiles.accumulate_frequencies(
            value_counts, ["product_id", "grouping", BUNDLE_COLUMN]
        )
        .groupBy("product_id", "grouping", BUNDLE_COLUMN)
        .agg(
            quantiles.median().alias("median"),
            try_divide(F.sum("days"), F.sum("gaps")).alias(ORDER_GAP_COLUMN),
            zeroifnull(F.sum("reordered")).alias("total_reordered"),
        )
    )

    def pivot_metric(grouping: int, metric: str) -> Column:
        return F.max(when(col("grouping") == grouping, col(metric)))

    per_product = per_grouping.groupBy("product_id", BUNDLE_COLUMN).agg(
        *(
            pivot_metric(index, "median").alias(name)
            for index, name in enumerate(MEDIAN_COLUMNS.values(), start=1)
        ),
        *(
            pivot_metric(0, name).alias(name)
            for name in (ORDER_GAP_COLUMN, "total_reordered")
        ),
    )
    return per_product.drop(BUNDLE_COLUMN)


def _select_categorized_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", *CATEGORY_COLUMNS).dropna()
