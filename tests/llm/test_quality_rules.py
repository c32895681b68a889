import random
import re
from collections import Counter
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, expr

from habitlens.llm import queries, sql
from habitlens.llm.decision_list import DecisionList, learn_decision_list
from habitlens.llm.quality_rules import apply_quality_rules, fit_quality_rules
from habitlens.sources.parquet import read_table
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_quality_labeled_rows,
    make_labels_df,
)

NO_RULES = DecisionList((), 1)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_brute_force(text: str | None) -> tuple[int, ...]:
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b\t",
        "b ",
        "😀# ",
        "a\n",
        "\n",
        "a\r\n",
        " \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS, (0, "ha " * 30_000)])
    result = apply_quality_rules(
        corpora.add_conflicting_columns(docs, "kept", "n_words"), NO_RULES
    )
    rows = result.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts_by_brute_force(
            row.text
        )
        assert row.kept == (
            row.n_words >= 20 and 10 * row.n_repeat_words <= 3 * row.n_words
        )
    corpora.assert_conflicting_columns_preserved(result)


def test_ngrams_differing_by_one_word_are_not_counted_as_repeats(spark):
    ngram = list("abcdefgh")
    variants = [
        [*ngram[:position], "x", *ngram[position + 1 :]] for position in range(8)
    ]
    texts = [
        " ".join([*ngram, "between", *second_ngram])
        for second_ngram in [*variants, ngram]
    ]
    result = apply_quality_rules(documents(spark, list(enumerate(texts))), NO_RULES)
    assert collect_sorted_rows(result, "doc_id", "n_repeat_words") == list(
        enumerate([0] * 8 + [16])
    )


def test_character_and_adjacent_duplicate_counts_handle_unicode_and_whitespace(spark):
    rng = random.Random(2)
    characters = "aaAяЯǅ語7#😀\u00a0\u0301    \t\n\v\f\r"
    texts = ["".join(rng.choices(characters, k=rng.randrange(120))) for _ in range(200)]
    for row in apply_quality_rules(
        documents(spark, list(enumerate(texts))), NO_RULES
    ).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        char_categories = [category(character) for character in "".join(words)]
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts_by_brute_force(
            row.text
        )
        assert row.n_capitals == char_categories.count("Lu")
        assert row.n_non_letters == sum(
            not char_category.startswith("L") for char_category in char_categories
        )
        assert row.n_echo_words == sum(
            word == previous for previous, word in pairwise(words)
        )


def test_quality_verdicts_match_sql_and_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts))
    assert_matches_sql(verdicts.drop("kept", "rule"), sql.TEXT_COUNTS, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    labeled_df = verdicts.filter("NOT base_failed").join(labels, "doc_id")
    kept, quality = np.array(collect_sorted_rows(labeled_df, "kept", "quality")).T
    assert kept[quality == 1].mean() > 0.99 and kept[quality == 0].mean() < 0.1


def test_learned_rules_reject_held_out_low_quality_documents(spark):
    train_rows = make_quality_labeled_rows(400)
    test_rows = make_quality_labeled_rows(200, first_seed=5000)
    labels = make_labels_df(
        spark, [(doc_id, label) for doc_id, _, label in train_rows], "quality"
    )
    rules = fit_quality_rules(documents(spark, [row[:2] for row in train_rows]), labels)
    assert 1 <= len(rules.rules) <= 4
    result = apply_quality_rules(
        documents(spark, [row[:2] for row in test_rows]), rules
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (doc_id, bool(label)) for doc_id, _, label in test_rows
    ]


def test_decision_list_learns_conjunctions_from_noisy_labels_and_renders_as_sql(spark):
    rng = np.random.default_rng(1)
    features = dict(zip("abc", rng.random((3, 6000))))
    true_labels = ~(
        (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.9)
    )
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.03)).astype(int)
    train_features = {name: values[:3000] for name, values in features.items()}
    rules = learn_decision_list(train_features, noisy_labels[:3000], np.ones(3000))
    assert rules.default == 1 and sum(map(len, rules.rules)) <= 12

    test_df = spark.createDataFrame(pa.table(features)[3000:])
    is_unmatched = rules.first_match({name: col(name) for name in features}).isNull()
    column_predictions, sql_predictions = np.array(
        test_df.select(is_unmatched, expr(str(rules))).collect()
    ).T
    assert (column_predictions == sql_predictions).all() and np.mean(
        sql_predictions == true_labels[3000:]
    ) > 0.98


def test_fit_returns_no_rules_without_usable_labels(spark):
    empty_df = documents(spark, [])
    labels = make_labels_df(spark, [(1, 1), (2, 0), (None, 0)], "quality")
    assert fit_quality_rules(empty_df, labels) == NO_RULES
    assert (
        fit_quality_rules(
            corpora.add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), labels
        )
        == NO_RULES
    )
    assert apply_quality_rules(empty_df, NO_RULES).select("kept").collect() == []
