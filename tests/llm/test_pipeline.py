import pytest

import corpus_pipeline
from habitlens.plans.staging import materialize
from habitlens.sources.parquet import write_table
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_quality_labeled_rows,
    prose,
)

QUALITY_LABELED_ROWS = make_quality_labeled_rows(400, first_seed=100)
DUPLICATE_ROWS = [
    (1001, QUALITY_LABELED_ROWS[49][1], "web"),
    (1002, replace_random_words(QUALITY_LABELED_ROWS[49][1], 1, 1), "books"),
]
CONTAMINATED_ROW = (1003, f"{prose(2000)} {prose(2001, 30)}", "web")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (n, text, "web" if n % 3 else "books") for n, text, _ in QUALITY_LABELED_ROWS
    ]
    labels = [(n, label) for n, _, label in QUALITY_LABELED_ROWS]
    write_table(
        documents(spark, [*rows, *DUPLICATE_ROWS, CONTAMINATED_ROW]),
        corpus_dir,
        "documents",
    )
    write_table(corpora.make_labels_df(spark, labels, "quality"), corpus_dir, "labels")
    write_table(
        corpora.make_benchmark_df(spark, [(1, prose(2001, 30))]),
        corpus_dir,
        "benchmark",
    )
    return corpus_dir


def test_shards_contain_only_clean_documents(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    rows = result.collect()
    clean_texts = {
        n: text for n, text, is_high_quality in QUALITY_LABELED_ROWS if is_high_quality
    }
    assert {row.doc_id: row.text for row in rows} == clean_texts
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    word_count = sum(len(row.text.split()) for row in rows)
    assert word_count == pytest.approx(
        1.5 * sum(len(text.split()) for text in clean_texts.values()), rel=0.05
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, tables, name, stage):
    docs = materialize(
        corpora.add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "score", "coverage", "copies"
        )
    )
    added_cols = ["shard", "slot"] if name == "sharding" else []
    result = materialize(stage(spark, docs, tables))
    assert result.columns == [*docs.columns, *added_cols]
    assert (
        set()
        < set(collect_sorted_rows(result.drop(*added_cols)))
        <= set(collect_sorted_rows(docs))
    )
    empty_result = stage(spark, materialize(docs.limit(0)), tables)
    assert empty_result.columns == result.columns and empty_result.collect() == []
