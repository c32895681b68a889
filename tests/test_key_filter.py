import pytest

from habitlens.operators import key_filter
from tests.shuffling import NO_BROADCAST, measure_shuffles


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("broadcast_keys", "max_words"), [(10_000, 2**22), (0, 2**22), (0, 3)]
)
def test_key_filters_match_semi_and_anti_joins(
    spark, monkeypatch, broadcast_keys, max_words
):
    monkeypatch.setattr(key_filter, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr("id", "int(nullif(id % 15000, 7)) - 50 AS key")
    keys_df = spark.range(-30, 18_000, 3).selectExpr("nullif(id, 0) AS key")
    matching_ids = ids(df.join(keys_df, "key", "left_semi"))
    assert ids(key_filter.exclude_keys(df, keys_df)) == ids(
        df.join(keys_df, "key", "left_anti")
    )
    assert ids(key_filter.filter_known_keys(df, keys_df)) == matching_ids
    assert set(ids(key_filter.apply_bloom_filter(df, keys_df))) >= set(matching_ids)


def test_exclude_keys_shuffles_only_candidate_matches(spark, configure):
    configure(NO_BROADCAST)
    unmatched_df = key_filter.exclude_keys(
        spark.range(300_000), spark.range(0, 300_000, 20)
    )
    assert 30_000 <= measure_shuffles(unmatched_df).rows < 35_000
