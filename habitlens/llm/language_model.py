"""Score documents by their likelihood under a subword lattice model.

Each text is ASCII-lowercased, split into words and terminated with an end token. Pieces from an
existing vocabulary are treated as independent, and a text's probability is the sum over all of its
segmentations. Pieces never cross word boundaries, so that sum factorizes over words.

The vocabulary is fixed. Its scores weight the segmentations of the training words, and the expected
piece counts are then used to adapt the scores to the corpus. A word-level unigram model is scored
alongside as a baseline.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from habitlens.llm.blocks import Words, iter_block_slices, map_texts
from habitlens.llm.columns import sanitize_text
from habitlens.llm.lattice import Lattice, PieceTrie, add_byte_fallback
from habitlens.llm.ragged import lengths_to_offsets
from habitlens.plans.staging import materialize

END_TOKEN = "\n"
SMOOTHING = 0.1

_LATTICE_BLOCK_BYTES = 2**17
_MAX_COMMON_WORD_LENGTH = 64
_EXACT_SUM_TYPE = "decimal(28,14)"
_PARTIAL_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "score": pa.float64(),
        "known": pa.int64(),
        "gain": pa.float64(),
        "rare": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities and the materialized ``counts`` of all training tokens.

    ``common`` caches the counts of the most frequent tokens in memory. ``documents``, ``tokens``
    and ``distinct_tokens`` are totals over the training corpus.
    """

    trie: PieceTrie
    log_probabilities: np.ndarray
    counts: DataFrame
    common: pa.Table
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    train_df: DataFrame,
    piece_scores: Mapping[bytes, float],
    text: str = "text",
    adaptations: int = 2,
    common_words: int = 2**18,
) -> LanguageModel:
    """Count all training tokens and adapt the piece scores to those counts.

    ``adaptations`` is the number of expectation-maximization (EM) iterations over all distinct
    words. With zero iterations or no training rows, the given scores are not adapted. At most
    ``common_words`` counts are cached in memory, which affects performance but not results.
    """
    counts_df = materialize(
        train_df.select(sanitize_text(text))
        .mapInArrow(_count_tokens, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    pieces, initial_log_probs = add_byte_fallback(piece_scores)
    trie = PieceTrie(pieces)
    log_probs = initial_log_probs
    for _ in range(adaptations):
        prior = SMOOTHING * len(pieces) * np.exp(initial_log_probs)
        piece_counts = (
            _compute_expected_piece_counts(counts_df, trie, log_probs) + prior
        )
        log_probs = np.log(piece_counts / piece_counts.sum())

    banded_df = counts_df.withColumn("band", floor(4 * log2("count")))
    end_token_count = F.sum(
        when(col("word") == END_TOKEN, col("count")).otherwise(0)
    ).alias("ends")
    agg_exprs = (
        count("*").alias("words"),
        F.sum("count").alias("tokens"),
        end_token_count,
    )
    band_stats = sorted(
        banded_df.groupBy("band").agg(*agg_exprs).collect(), reverse=True
    )
    cumulative_words = np.cumsum([row.words for row in band_stats])
    cached_bands = [
        row.band
        for row, n_words in zip(band_stats, cumulative_words)
        if n_words <= common_words
    ]
    common_df = banded_df.filter(
        (col("band") >= min(cached_bands, default=math.inf))
        & (octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    )
    return LanguageModel(
        trie,
        log_probs,
        counts_df,
        common_df.select("word", "count").toArrow().combine_chunks(),
        documents=sum(row.ends for row in band_stats),
        tokens=sum(row.tokens for row in band_stats),
        distinct_tokens=sum(row.words for row in band_stats),
    )


def score_likelihood(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the key, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each input row.

    ``score`` is the log10 probability of the full text under the lattice model, and ``base_score``
    is the same under the smoothed word counts. ``n_known`` counts the tokens seen in training.
    Null or empty texts are scored as just the end token. Rows with null or duplicate keys are
    scored independently, other columns are ignored, and empty input returns no rows.

    Common words are looked up map-side to avoid hot keys. Only the remaining words are joined with
    the materialized counts, and the texts are never shuffled.
    """
    scorer = _BlockScorer(
        model.trie, model.log_probabilities, model.common, model.documents
    )
    partial_scores_df = materialize(
        docs.select(
            col(key).alias("id"),
            map_texts(scorer.score, _PARTIAL_SCORES_TYPE, text).alias("scores"),
        ).select("id", "scores.*", monotonically_increasing_id().alias("row"))
    )
    rare_scores_df = (
        partial_scores_df.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING).cast(_EXACT_SUM_TYPE)).alias(
                "rare_gain"
            ),
        )
    )
    oov_log_prob = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    total_gain = col("gain") + zeroifnull("rare_gain").cast("double")
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        col("id").alias(key),
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        (col("n_tokens") * oov_log_prob + total_gain).alias("base_score"),
        "score",
    )


@dataclass(frozen=True)
class _BlockScorer:
    trie: PieceTrie
    log_probabilities: np.ndarray
    common: pa.Table
    documents: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute partial scores for a block of texts.

        ``gain`` is the log10 probability that the end token and common words add relative to
        out-of-vocabulary tokens.
        """
        words = Words.of(pc.ascii_lower(texts))
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        log_likelihoods = np.concatenate(
            [
                Lattice(
                    _add_word_boundary_prefix(tokens[block]), self.trie
                ).log_likelihoods(self.log_probabilities)
                for block in iter_block_slices(tokens, _LATTICE_BLOCK_BYTES)
            ]
        )
        common_indices = pc.index_in(words.distinct, self.common["word"])
        counts = self.common["count"].take(common_indices).fill_null(0).to_numpy()
        is_rare = counts[words.ids] == 0
        rare_counts = np.bincount(words.owners[is_rare], minlength=len(texts))
        rare_words = words.distinct.take(words.ids[is_rare]).cast(pa.string())
        end_token_gain = math.log10(1 + self.documents / SMOOTHING)
        field_arrays = [
            words.counts() + 1,
            (words.total(log_likelihoods) + log_likelihoods[-1]) / math.log(10),
            words.counts() - rare_counts + (self.documents > 0),
            words.total(np.log10(1 + counts / SMOOTHING)) + end_token_gain,
            pa.ListArray.from_arrays(lengths_to_offsets(rare_counts), rare_words),
        ]
        return pa.StructArray.from_arrays(
            field_arrays, fields=list(_PARTIAL_SCORES_TYPE)
        )


def _add_word_boundary_prefix(tokens: pa.Array) -> pa.Array:
    """Prefix every token except the end token with a space, the vocabulary's word boundary."""
    prefixed = pc.binary_join_element_wise("", tokens.cast(pa.string()), " ")
    return pc.if_else(pc.equal(tokens, END_TOKEN), END_TOKEN, prefixed)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch[0]):
            words = Words.of(pc.ascii_lower(batch[0][block]))
            tokens = pa.concat_arrays(
                [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
            )
            counts = np.append(np.bincount(words.ids), words.text_count)
            yield pa.record_batch({"word": tokens, "count": counts})


def _compute_expected_piece_counts(
    counts_df: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(len(log_probs))
        for batch in batches:
            for block in iter_block_slices(batch["word"], _LATTICE_BLOCK_BYTES):
                lattice = Lattice(_add_word_boundary_prefix(batch["word"][block]), trie)
                partial_counts += lattice.expected_counts(
                    log_probs, batch["count"][block].to_numpy()
                )
        nonzero_ids = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"piece": nonzero_ids, "uses": partial_counts[nonzero_ids]}
        )

    partial_counts_df = counts_df.mapInArrow(
        aggregate_partition, "piece long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_ids = totals["piece"].to_numpy()
    piece_counts = totals["uses"].to_numpy()
    return np.bincount(piece_ids, piece_counts, len(log_probs))
