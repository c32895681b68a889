import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from habitlens.errors import InvalidInput
from habitlens.llm import near_duplicates, queries, sql
from habitlens.llm.components import connected_components
from habitlens.llm.minhash import compute_weighted_minhash
from habitlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from habitlens.plans.staging import materialize
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_random_words, prose


def components_by_brute_force(texts: list[str]) -> list[int]:
    """Label each text with the lowest index in its connected component by comparing all pairs."""
    bags = {}
    for text in texts:
        words = text.lower().split()
        bags[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)
    for bag in bags.values():
        for shingle in bag:
            bag[shingle] *= 1 + math.log(
                (len(bags) + 1) / (doc_freq[shingle] + 1), len(bags) + 1
            )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        left, right = bags[texts[a]], bags[texts[b]]
        if (
            labels[a] != labels[b]
            and (left & right).total() >= 0.8 * (left | right).total()
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Generate texts that exercise the similarity threshold.

    Includes a cluster near the threshold, a second cluster just too dissimilar to merge with it,
    a chain of successive edits, and texts that share boilerplate.
    """
    base, footer = prose(1, 300), prose(2, 60)
    second_base = replace_random_words(base, 999, 6)
    chain = [prose(3, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    return [
        *(replace_random_words(base, seed, 1 + seed % 7) for seed in range(50)),
        *(replace_random_words(second_base, seed, 1) for seed in range(100, 112)),
        *chain,
        *(f"{prose(seed, 30)} {footer}" for seed in range(200, 215)),
        *[
            base.upper(),
            base.upper(),
            "a b",
            "A  b",
            "a b c",
            "la " * 50,
            "la " * 45,
            "la " * 20,
        ],
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_bytes=5000, tile_shingles=1500)],
    ids=str,
)
def test_clusters_match_brute_force_connected_components(spark, similarity):
    texts = make_near_duplicate_texts()
    expected = components_by_brute_force(texts)
    assert 20 < len(set(expected)) < len(texts) - 30
    clusters_df = find_near_duplicate_clusters(
        documents(spark, enumerate(texts)).repartition(3), similarity
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, label, expected.count(label)) for n, label in enumerate(expected)
    ]


def test_near_duplicates_dominating_the_corpus_form_one_cluster(spark):
    variants = [replace_random_words(prose(1, 200), seed, 1) for seed in range(1500)]
    docs = documents(spark, enumerate([*variants, *map(prose, range(2, 502))]))
    cluster_sizes = Counter(
        row.class_id for row in find_near_duplicate_clusters(docs).collect()
    )
    assert sorted(cluster_sizes.values()) == [1] * 500 + [1500]


def test_clusters_match_sql(spark, medium_dir):
    result = queries.near_duplicates(spark, medium_dir)
    assert_matches_sql(result, sql.NEAR_DUPLICATE_CLASSES, medium_dir)


def test_assigns_clusters_to_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[9][1]
    extra_rows = [
        (9, replace_random_words(long_text, 1, 20)),
        (10, long_text[: len(long_text) // 2]),
        (11, prose(3)),
    ]
    docs = corpora.add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows]), "class_id"
    )
    assert collect_sorted_rows(find_near_duplicate_clusters(docs)) == [
        *[
            (None, 2, 3),
            (None, 11, 2),
            (1, 1, 1),
            (1, 1, 2),
            (1, 1, 2),
            (2, 2, 3),
            (3, 2, 3),
        ],
        *[
            (4, 4, 1),
            (5, 5, 1),
            (6, 6, 2),
            (7, 7, 1),
            (8, 8, 1),
            (9, 6, 2),
            (10, 10, 1),
        ],
        (11, 11, 2),
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    extra_rows = [
        (0, replace_random_words(prose(2), 1, 1), "first"),
        (11, prose(3), "named"),
        (1, prose(1) + " so"),
    ]
    docs = corpora.add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows]), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        1,
        2,
        4,
        5,
        6,
        7,
        8,
        11,
    ]
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_uses_single_join_when_clusters_are_too_large_to_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SIDE_TABLE_BYTES", 1)
    texts = [prose(1), prose(1), replace_random_words(prose(1), 1, 1), prose(2)]
    deduplicated_df = drop_near_duplicates(
        materialize(documents(spark, enumerate(texts)))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_physical_plan(deduplicated_df).count(
        "Join"
    ) == 1 and "Broadcast" not in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (3,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_tables_and_blank_texts(spark, rows):
    assert drop_near_duplicates(documents(spark, rows)).count() == len(rows)


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    left = rng.uniform(1, 12, 300)
    for right in (left, left * 0.7, rng.uniform(1, 12, 300)):
        expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        signatures = [
            compute_weighted_minhash(elements, weights, 8000)
            for weights in (left, right)
        ]
        assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
            expected, abs=0.02
        )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(5000, n) for n in range(100, 400)]
        + [(50, 50)]
    )
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        corpora.table(spark, edges, node=pa.int64(), other=pa.int64())
    )
    assert sorted(Counter(dict(components_df.collect()).values()).values()) == [
        1,
        41,
        301,
    ]


def test_rejects_invalid_threshold():
    with pytest.raises(InvalidInput):
        SimilarityConfig(threshold=0)
