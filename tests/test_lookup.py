from collections import Counter

import pytest

from habitlens.basket import history, jobs
from habitlens.operators import lookup
from tests.shuffling import make_large_order_history, measure_shuffles

TINY_BROADCAST_THRESHOLD_CONF = {lookup.BROADCAST_THRESHOLD_KEY: "1"}


def make_products_df(spark):
    return spark.range(50).selectExpr(
        "id AS product_id", "id % 7 aisle_id", "id % 3 department_id"
    )


@pytest.mark.parametrize("most_values", [0, lookup.MAX_PACKED_VALUES])
def test_join_lookup_matches_null_safe_join_with_duplicate_and_unmatched_keys(
    spark, monkeypatch, most_values
):
    monkeypatch.setattr(lookup, "MAX_PACKED_VALUES", most_values)
    df = spark.range(900).selectExpr("id", "int(nullif(id % 300, 7)) - 50 AS key")
    lookup_df = spark.range(250).selectExpr(
        "nullif(id % 200, 3) - 20 AS key", "nullif(id % 9, 0) n"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key)).select(
        "id", df.key, "n"
    )
    joined_df = lookup.join_lookup(df, lookup_df, "key")
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
    assert lookup.join_lookup(df, lookup_df.limit(0), "key").isEmpty()


def test_prepare_order_lines_does_not_shuffle_order_lines(spark, configure):
    configure(TINY_BROADCAST_THRESHOLD_CONF)
    lines_df = history.prepare_order_lines(
        make_large_order_history(spark), make_products_df(spark)
    )
    assert measure_shuffles(lines_df).rows < 5_000
    assert (
        lines_df.filter("aisle_id = product_id % 7 AND split = 'test'").count()
        == 300_000
    )


def test_with_recency_does_not_shuffle_order_lines(spark, configure):
    configure(TINY_BROADCAST_THRESHOLD_CONF)
    lines_df = spark.range(60_000).selectExpr(
        "nullif(id div 60, 0) user_id", "id % 6 order_number"
    )
    recency_df = history.with_recency(lines_df, 3)
    assert measure_shuffles(recency_df).rows < 2_000
    counts = dict(recency_df.groupBy("recency").count().collect())
    assert counts == {1: 9_990, 2: 9_990, 3: 9_990, 4: 30_030}


@pytest.mark.usefixtures("many_slices")
def test_export_prepared_preserves_input_row_order(spark, configure, tmp_path):
    configure(TINY_BROADCAST_THRESHOLD_CONF)
    workspace = jobs.Workspace(spark, str(tmp_path))
    products_df = make_products_df(spark).selectExpr(
        "*", "'' product_name", "'' aisle", "'' department"
    )
    workspace.prepare(
        make_large_order_history(spark).filter("order_id < 5000"), products_df
    )
    workspace.export_prepared()
    assert [row.order_id for row in workspace.read_exported().collect()] == list(
        range(5000)
    )
