from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from habitlens.basket import features, history
from habitlens.operators import bundles
from tests.shuffling import NO_BROADCAST, measure_shuffles


@pytest.fixture
def lines(spark):
    """Return skewed order lines, with a third of the rows belonging to user 0."""
    return spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id div 30) AS user_id",
        "pmod(xxhash64(id), 1000) AS product_id",
        "int(nullif(id % 8, 7)) AS order_dow",
        "int(id % 23) AS order_hour_of_day",
        "int(id % 31) AS add_to_cart_order",
        "double(nullif(id % 5, 0)) AS days_since_prior_order",
        "int(nullif(id % 3, 2)) AS reordered",
    )


@pytest.fixture
def products(spark):
    return spark.range(990).selectExpr(
        "id product_id", "id % 9 aisle_id", "id % 4 department_id"
    )


def test_bundled_counts_match_group_by(lines, monkeypatch):
    monkeypatch.setattr(bundles, "CHUNK_ROWS", 15_000)
    monkeypatch.setattr(bundles, "TASK_ROWS", (1, 5_000))
    group_keys = ["product_id", "order_dow"]
    counts_df = bundles.count_in_bundles(
        lines, 60_000, group_keys[:1], [group_keys[:1], group_keys], ["reordered"]
    )
    product_totals = (
        lines.groupBy("product_id").agg(F.count("*"), F.sum("reordered")).collect()
    )
    expected = [
        (0, product, None, count, total) for product, count, total in product_totals
    ]
    expected += [
        (1, *row, None) for row in lines.groupBy(*group_keys).count().collect()
    ]
    assert Counter(
        map(tuple, counts_df.drop(bundles.BUNDLE_COLUMN).collect())
    ) == Counter(expected)
    assert counts_df.rdd.getNumPartitions() == 12
    assert bundles.count_in_bundles(
        lines.limit(0), 0, group_keys[:1], [group_keys]
    ).isEmpty()


def test_training_shuffles_small_fraction_of_input_row_count(
    lines, products, configure
):
    configure(NO_BROADCAST)
    weights = history.compute_purchase_weights(lines, products)
    assert 0 < measure_shuffles(weights).rows < 100
    assert (
        0
        < measure_shuffles(
            features.compute_product_features(lines, products, weights)
        ).rows
        < 5_000
    )


def test_only_skewed_user_is_split_across_partitions(lines, products, monkeypatch):
    monkeypatch.setattr(bundles, "TASK_ROWS", (1, 5_000))
    monkeypatch.setattr(history, "SHARED_ACCOUNT_LINES", 1_000)
    rows = (
        history.compute_purchase_weights(lines, products)
        .select("*", spark_partition_id())
        .collect()
    )
    matched_rows = (
        lines.filter("product_id < 990").select("user_id", "product_id").collect()
    )
    assert sorted((row[:2], row.weight) for row in rows) == sorted(
        Counter(matched_rows).items()
    )
    partitions_per_user = Counter(
        user for user, _ in {(row.user_id, row[-1]) for row in rows}
    )
    assert partitions_per_user.pop(0) > 6 and set(partitions_per_user.values()) == {1}
