import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from habitlens.llm import queries
from habitlens.llm.decontamination import (
    TilingConfig,
    decontaminate,
    find_overlaps,
    flag_contamination,
)
from habitlens.llm.ragged import mix64
from habitlens.llm.tiling import find_greedy_tiles
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, make_benchmark_df, documents, prose

BENCHMARK_ITEM_WORDS = [f"item{number}" for number in range(40)]


def tiles_by_brute_force(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, j: int) -> int:
        is_equal = [a is not None and a == b for a, b in zip(item[i:], doc[j:])]
        return [*is_equal, False].index(False)

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        item[i : i - neg_length] = doc[j : j - neg_length] = [None] * -neg_length
        tiles.append((i, j, -neg_length))


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert find_greedy_tiles(*hashed, min_match) == tiles_by_brute_force(
        item, doc, min_match
    )


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_bytes=200)], ids=str
)
def test_detects_reordered_and_reformatted_passages(spark, tiling):
    chunks = [
        " ".join(BENCHMARK_ITEM_WORDS[start : start + 5]) for start in range(0, 40, 5)
    ]
    texts = [
        f"{prose(1, 30_000)} {' '.join(BENCHMARK_ITEM_WORDS)}",
        f" {prose(2, 9)} ".join(reversed(chunks)),
        "Q:" + ",".join(BENCHMARK_ITEM_WORDS).upper(),
        " ".join(BENCHMARK_ITEM_WORDS[:20]),
        " ".join(BENCHMARK_ITEM_WORDS[:19] * 5),
        " ".join(reversed(BENCHMARK_ITEM_WORDS)),
        "la la la la",
        prose(7, 30),
    ]
    items = make_benchmark_df(
        spark, [(1, " ".join(BENCHMARK_ITEM_WORDS)), (2, "la " * 12), (3, prose(7, 30))]
    )
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), items, tiling)
    actual = [(*row[:3], len(row.tiles)) for row in sorted(overlaps_df.collect())]
    assert actual == [
        (0, 1, 1, 1),
        (1, 1, 1, 8),
        (2, 1, 1, 1),
        (3, 1, 0.5, 1),
        (7, 3, 1, 1),
    ]
    assert tuple(overlaps_df.filter("doc_id = 0").first().tiles[0]) == (0, 30_000, 40)


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium_dir):
    def read_normalized_texts(table_name: str, id_col: str) -> dict[int, str]:
        rows = pq.read_table(f"{medium_dir}/{table_name}.parquet").to_pylist()
        return {
            row[id_col]: " ".join(re.findall(r"\w+", row["text"].casefold()))
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    docs = read_normalized_texts("documents", "doc_id")
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs.items()
    )
    flagged_df = queries.benchmark_contamination(spark, medium_dir)
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)


@pytest.mark.parametrize("operator", [decontaminate, flag_contamination])
def test_single_block_benchmark_needs_no_shuffle(spark, operator):
    plan = get_physical_plan(
        operator(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [(1, prose(1))])
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_bytes=200)], ids=str
)
def test_handles_edge_case_rows(spark, tiling):
    docs = corpora.add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "coverage", "item_id", "contaminated"
    )
    item_rows = [
        (9, prose(2)),
        (9, prose(2)),
        (8, prose(2)),
        (None, prose(3)),
        (5, None),
        (6, "one"),
    ]
    flagged_df = flag_contamination(docs, make_benchmark_df(spark, item_rows), tiling)
    actual = collect_sorted_rows(
        flagged_df, "contaminated", "doc_id", "n_items", "item_id", "coverage"
    )
    assert actual[-2:] == [(True, None, 1, None, 1), (True, 1, 2, 8, 1)]
    assert [(row[0], *row[2:]) for row in actual[:-2]] == [(False, 0, None, 0)] * 10
    corpora.assert_conflicting_columns_preserved(flagged_df)

    clean_df = decontaminate(docs, make_benchmark_df(spark, item_rows), tiling)
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs) if row[1] not in (prose(2), prose(3))
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, prose(1))])
    items = make_benchmark_df(spark, [(1, prose(1))])
    assert collect_sorted_rows(
        flag_contamination(docs, make_benchmark_df(spark, [])), "contaminated"
    ) == [(False,)]
    assert decontaminate(documents(spark, []), items).collect() == []
