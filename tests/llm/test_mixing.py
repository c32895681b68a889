import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from habitlens.errors import InvalidInput
from habitlens.llm import queries, sql
from habitlens.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    sizes = {"B": 10, "a": 100, "é": 60, None: 130}
    docs = documents(spark, [(size, "w " * size, name) for name, size in sizes.items()])
    targets_df = compute_source_targets(
        docs, MixConfig((3, 1, 2), volume=1.5, max_rate=2)
    )
    # Of the 450-word budget, B is capped at 20, then é at 120. The remainder is split 1:3.
    assert collect_sorted_rows(targets_df, "source", "weight", "target") == [
        (None, 3, 232.5),
        ("B", 3, 20),
        ("a", 1, 77.5),
        ("é", 2, 120),
    ]
    capped_df = compute_source_targets(
        docs, MixConfig({"a": 1, None: 1}, volume=9, max_rate=2)
    )
    assert collect_sorted_rows(capped_df, "source", "rate") == [
        (None, 2),
        ("B", 0),
        ("a", 2),
        ("é", 0),
    ]


def test_copy_counts_use_reproducible_stochastic_rounding(spark):
    source = when(col("id") % 4 == 0, "rare").otherwise("common").alias("source")
    docs = spark.range(12_000).select(
        col("id").alias("doc_id"), lit("w").alias("text"), source
    )
    config = MixConfig({"rare": 3, "common": 2})
    mixed_df = mix_sources(docs, config)
    rows = collect_sorted_rows(mixed_df, "doc_id", "source")
    source_counts = Counter(name for _, name in rows)
    assert (source_counts["rare"], source_counts["common"]) == pytest.approx(
        (7200, 4800), rel=0.03
    )
    copy_counts = {(name, count) for (_, name), count in Counter(rows).items()}
    assert copy_counts == {("rare", 2), ("rare", 3), ("common", 1)}
    assert (
        collect_sorted_rows(
            mix_sources(docs.repartition(3), config), "doc_id", "source"
        )
        == rows
    )
    assert not re.search("Python|Arrow|Exchange hash", get_physical_plan(mixed_df))


def test_source_mix_matches_sql_sizes_and_target_volume(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    assert_matches_sql(
        mix_df.select("doc_id", "size", "source_size"), sql.SOURCE_SIZES, medium_dir
    )
    rows = mix_df.collect()
    expected_total = 1.5 * sum(row.size for row in rows)
    assert sum(
        target for _, target in {(row.source_size, row.target) for row in rows}
    ) == (pytest.approx(expected_total))
    assert sum(row.taken for row in rows) == pytest.approx(expected_total, rel=0.05)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_handles_edge_case_rows(spark):
    docs = corpora.add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "copies", "target"
    )
    doubling_config = MixConfig((1,), volume=2, max_rate=2)
    plan_df = plan_mix(docs, doubling_config)
    assert set(collect_sorted_rows(plan_df, "source", "source_size", "copies")) == {
        (None, 1, 2),
        ("blank", 0, 0),
        ("books", 60_121, 2),
        ("web", 367, 2),
    }
    corpora.assert_conflicting_columns_preserved(plan_df)
    non_blank_df = docs.filter(~col("source").eqNullSafe("blank"))
    assert collect_sorted_rows(
        mix_sources(docs, doubling_config)
    ) == collect_sorted_rows(non_blank_df.union(non_blank_df))
    assert mix_sources(documents(spark, []), doubling_config).collect() == []


@pytest.mark.parametrize("weights", [(), {}, (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(InvalidInput):
        MixConfig(weights)
