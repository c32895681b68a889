import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from habitlens.llm import queries, sql
from habitlens.llm.language_model import fit_language_model, score_likelihood
from habitlens.llm.lattice import (
    Lattice,
    PieceTrie,
    add_byte_fallback,
    read_piece_scores,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

PIECE_SCORES = {
    b" a": -1.0,
    b"a": -2.0,
    b"b": -1.5,
    b"ab": -2.5,
    b" aba": -3.0,
    "é".encode(): -4.0,
}
PIECES, LOG_PROBABILITIES = add_byte_fallback(PIECE_SCORES)


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def probability(text: str) -> float:
    return sum(
        math.exp(LOG_PROBABILITIES[path].sum())
        for path in enumerate_segmentations(text.encode())
    )


def test_forward_backward_matches_brute_force():
    strings = [" abab", "", " abéab", "z", " ababaab"]
    frequencies = np.array([2, 1, 1, 5, 3])
    lattice = Lattice(pa.array(strings), PieceTrie(PIECES))
    likelihoods = [probability(string) for string in strings]
    assert lattice.log_likelihoods(LOG_PROBABILITIES) == pytest.approx(
        np.log(likelihoods)
    )

    piece_counts = np.zeros(len(PIECES))
    for string, frequency, likelihood in zip(strings, frequencies, likelihoods):
        for path in enumerate_segmentations(string.encode()):
            np.add.at(
                piece_counts,
                path,
                frequency * math.exp(LOG_PROBABILITIES[path].sum()) / likelihood,
            )
    assert lattice.expected_counts(LOG_PROBABILITIES, frequencies) == pytest.approx(
        piece_counts
    )


def test_lattice_depth_depends_on_longest_segment_not_string_length():
    short, long = (
        Lattice(pa.array(["abéz" * n]), PieceTrie(PIECES)) for n in (1, 50_000)
    )
    assert len(long.levels) == len(short.levels)
    expected = 50_000 * math.log(probability("abéz"))
    assert long.log_likelihoods(LOG_PROBABILITIES) == pytest.approx([expected])
    piece_counts = short.expected_counts(LOG_PROBABILITIES, np.array([50_000]))
    assert long.expected_counts(LOG_PROBABILITIES, np.array([1])) == pytest.approx(
        piece_counts
    )


def test_scores_match_hand_computed_values(spark):
    model = fit_language_model(
        documents(spark, [(1, "ab AB b"), (2, None)]), PIECE_SCORES, adaptations=0
    )
    assert (model.documents, model.tokens, model.distinct_tokens) == (2, 5, 3)
    (scored_row,) = collect_sorted_rows(
        score_likelihood(documents(spark, [(3, "Ab\tÉ")]), model)
    )
    word_model_score = math.log10(2.1 * 0.1 * 2.1 / 5.4**3)
    assert scored_row == pytest.approx(
        (3, 3, 2, word_model_score, math.log10(probability(" ab É\n")))
    )


def test_word_model_matches_sql(spark, medium_dir, tmp_path):
    docs = pq.read_table(f"{medium_dir}/documents.parquet")
    ids = docs["doc_id"].to_pylist()
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "held_out": held_out}), tmp_path / "folds.parquet"
    )
    result = queries.likelihood_scores(spark, medium_dir).drop("score")
    assert_matches_sql(result, sql.WORD_MODEL_SCORES, str(tmp_path))


def test_adaptation_improves_unseen_text_scores_regardless_of_common_words_limit(spark):
    piece_scores = read_piece_scores(queries.get_vocabulary_path("piece_bpe_32k.model"))
    train_df = documents(spark, [(seed, prose(seed)) for seed in range(100)])
    text = prose(1000)
    test_df = documents(
        spark, [(1, text), (2, "".join(random.Random(1).sample(text, len(text))))]
    )

    def fit_and_score(**fit_kwargs: int) -> np.ndarray:
        model = fit_language_model(train_df, piece_scores, **fit_kwargs)
        return np.array(collect_sorted_rows(score_likelihood(test_df, model)))

    baseline = fit_and_score(adaptations=0)
    adapted = fit_and_score()
    assert adapted[0, -1] > baseline[0, -1] and adapted[0, -1] > 0.6 * adapted[1, -1]
    assert fit_and_score(common_words=0) == pytest.approx(adapted)


def test_handles_edge_case_rows(spark):
    docs = corpora.add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "n_tokens", "rare"
    )
    scored_rows = collect_sorted_rows(
        score_likelihood(docs, fit_language_model(docs, PIECE_SCORES, common_words=50))
    )
    token_counts = [1, 121, 121, 121, 121, 1, 1, 1, 2, 60_001, 2, 8]
    assert (
        [row[1] for row in scored_rows]
        == [row[2] for row in scored_rows]
        == token_counts
    )
    assert all(-math.inf < value < 0 for row in scored_rows for value in row[3:])


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, PIECE_SCORES)
    assert score_likelihood(empty_df, model).collect() == []
    (scored_row,) = collect_sorted_rows(
        score_likelihood(documents(spark, [(1, "ab")]), model)
    )
    assert scored_row == pytest.approx((1, 2, 0, 0.0, math.log10(probability(" ab\n"))))
