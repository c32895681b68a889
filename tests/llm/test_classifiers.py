import random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from habitlens.llm import queries
from habitlens.llm.compression_classifier import (
    fit_compression_model,
    filter_by_quality,
    score_quality,
)
from habitlens.llm.samples import sample_texts
from habitlens.llm.toxicity import fit_toxicity_model, score_toxicity
from habitlens.sources.parquet import read_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_quality_labeled_rows,
    make_labels_df,
    prose,
)

# Placeholder toxic terms, and misspellings of them that never appear in the training data.
INSULTS = ("blockhead", "nincompoop", "scoundrel")
MISSPELLED_INSULTS = ("blockheadd", "NINCOMPOP", "sscoundrels!")

CLASSIFIERS = {
    "toxic": (fit_toxicity_model, score_toxicity),
    "quality": (fit_compression_model, score_quality),
}


def make_toxic_text(seed: int, insults: tuple[str, ...]) -> str:
    rng = random.Random(seed)
    words = corpora.words(seed, 100)
    for index in rng.sample(range(100), 4):
        words[index] = rng.choice(insults)
    return " ".join(words)


def fit_classifier(spark, name: str, rows: list[tuple[int, str, int]]):
    labels = make_labels_df(spark, [(doc_id, label) for doc_id, _, label in rows], name)
    return CLASSIFIERS[name][0](documents(spark, [row[:2] for row in rows]), labels)


def collect_predictions(scored_df: DataFrame) -> list[int]:
    return [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ]


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, prose(n), 0) if n % 5 else (n, make_toxic_text(n, INSULTS), 1)
        for n in range(300)
    ]
    return {
        "toxic": fit_classifier(spark, "toxic", rows),
        "quality": fit_classifier(spark, "quality", make_quality_labeled_rows(600)),
    }


def test_classifies_unseen_misspellings_as_toxic(spark, models):
    seeds = range(1000, 1060)
    texts = [
        *(make_toxic_text(seed, MISSPELLED_INSULTS) for seed in seeds),
        *map(prose, seeds),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), models["toxic"])
    assert collect_predictions(scored_df) == [1] * 60 + [0] * 60


def test_filters_out_unseen_low_quality_text(spark, models):
    rows = make_quality_labeled_rows(200, first_seed=5000)
    docs = documents(spark, [row[:2] for row in rows])
    predictions = collect_predictions(score_quality(docs, models["quality"]))
    assert np.mean(np.equal(predictions, [row[2] for row in rows])) >= 0.98
    assert filter_by_quality(docs, models["quality"]).count() == sum(predictions)


def test_long_texts_are_not_truncated(spark, models):
    prefix = prose(1, 20_000)
    suffixes = {
        "toxic": " ".join(INSULTS * 400),
        "quality": " | ".join(corpora.words(2, 80_000)),
    }
    for name, suffix in suffixes.items():
        docs = documents(spark, [(1, prefix), (2, f"{prefix} {suffix}")])
        without_suffix, with_suffix = collect_predictions(
            CLASSIFIERS[name][1](docs, models[name])
        )
        assert (without_suffix, with_suffix) == ((0, 1) if name == "toxic" else (1, 0))


@pytest.mark.parametrize(
    ("name", "query"),
    [("toxic", queries.toxicity_scores), ("quality", queries.quality_scores)],
)
def test_held_out_recall_is_high_for_both_classes(spark, large_dir, name, query):
    scored_df = query(spark, large_dir)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    labels, scores = np.array(collect_sorted_rows(held_out_df, name, "score")).T
    assert (
        np.mean(scores[labels == 1] >= 0.5) > 0.9
        and np.mean(scores[labels == 0] < 0.5) > 0.95
    )
    assert np.mean((scores - labels) ** 2) < 0.02


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows(spark, models, name):
    fit, score = CLASSIFIERS[name]
    docs = corpora.add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "predicted", name
    )
    labels = [
        (1, 1),
        (1, 0),
        (None, 1),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 1),
        (7, 0),
        (99, 1),
        (8, 7),
    ]
    for model in (models[name], fit(docs, make_labels_df(spark, labels, name))):
        scored_df = score(docs, model)
        rows = scored_df.collect()
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )
        assert len({row.score for row in rows if not row.text}) == 1
    corpora.assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(("labels", "expected"), [([], 1 / 2), ([(5, 0)], 1 / 3)])
def test_scores_are_constant_when_a_class_is_missing(spark, name, labels, expected):
    fit, score = CLASSIFIERS[name]
    docs = documents(spark, EDGE_CASE_ROWS[:9])
    model = fit(
        docs if labels else documents(spark, []), make_labels_df(spark, labels, name)
    )
    assert [row.score for row in score(docs, model).collect()] == pytest.approx(
        [expected] * 9
    )
    assert score(documents(spark, []), model).collect() == []


def test_samples_are_bounded_deterministic_and_weighted(spark):
    docs = documents(
        spark, [(n, f"{n:010}" if n % 10 else f"{n:040}") for n in range(1000)]
    )
    labels = make_labels_df(
        spark, [(n, int(n % 10 > 0)) for n in range(1200)], "quality"
    )
    first, second = (
        sample_texts(df, labels, "quality", 50, 1000, "doc_id", "text")
        for df in (docs, docs.union(docs).repartition(7))
    )
    assert first.texts == second.texts
    assert np.bincount(first.labels).tolist() == [25, 50]
    assert np.bincount(first.labels, first.weights) == pytest.approx([100, 900])
