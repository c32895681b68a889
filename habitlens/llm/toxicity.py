"""Toxicity scoring with a bag-of-subwords classifier.

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that mean to a probability. The embeddings and the layer are trained jointly. An unseen
misspelling or inflection of a known insult shares most of its n-grams, so it scores similarly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from habitlens.llm.blocks import Words, iter_block_slices, map_texts
from habitlens.llm.columns import with_prediction
from habitlens.llm.ragged import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    mix64,
    compute_rolling_hashes,
)
from habitlens.llm.samples import Sample, sample_texts

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 19
EMBEDDING_DIM = 8

_EPOCHS, _FEWEST_STEPS = 4, 8000
_VECTOR_RATE, _SOFTMAX_RATE = 0.5, 0.05
_MIN_LEARNING_RATE = 1e-3
# The log-likelihood ratio that a few buckets reach by chance, and the maximum number of
# occurrences of an n-gram per text that count towards that ratio.
_CHANCE_EVIDENCE, _TELLING_REPEATS = 15.0, 4
# The toxic-to-clean log frequency ratio above which a bucket's learning rate stops increasing.
_TOXIC_ASSOCIATION_THRESHOLD = 4.0
_SMALL_BLOCK_BYTES = 2**17


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding per n-gram hash bucket, and a softmax layer over clean (0) and toxic (1)."""

    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 3000,
    bytes_per_class: int = 4 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of full texts, capped at ``rows_per_class`` and ``bytes_per_class``.

    Both classes are weighted equally, however rare toxic texts are. If a class is missing, all
    texts get the same score, biased towards the other class, or 0.5 if both are missing. See
    ``sample_rows`` for how null and duplicate labels are handled.
    """
    sample = sample_texts(
        docs, labels, label, rows_per_class, bytes_per_class, key, text
    )
    return train(sample, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``.

    Null or empty text maps to the zero vector, so its score depends only on the bias. Rows are
    processed independently, so ids and duplicates have no effect and empty input gives empty
    output. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    # Mean pooling and the logits are both linear, so tasks only need one scalar per bucket.
    bucket_log_odds = model.vectors @ (model.softmax[:, 1] - model.softmax[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        sums, counts = np.zeros((2, len(words.distinct)))
        for block in iter_block_slices(words.distinct, _SMALL_BLOCK_BYTES):
            buckets, word_indices = _hash_ngrams(words.distinct[block])
            sums[block], counts[block] = np.bincount(
                word_indices, bucket_log_odds[buckets]
            ), np.bincount(word_indices)
        log_odds = words.total(sums) / np.maximum(words.total(counts), 1) + bias
        return np.exp(-np.logaddexp(0, -log_odds))

    return with_prediction(docs, map_texts(score_batch, pa.float64(), text))


def train(sample: Sample, seed: int = 0) -> ToxicityModel:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    softmax_weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)).astype(
        np.float32
    )
    class_sizes = np.bincount(sample.labels, minlength=2)
    if not class_sizes.all():
        return ToxicityModel(embeddings, softmax_weights, np.log(class_sizes + 1))

    learning_rates = _compute_learning_rates(sample)
    is_trainable = learning_rates >= _MIN_LEARNING_RATE
    bags = [
        (
            buckets[is_trainable[buckets]],
            counts[is_trainable[buckets]] / max(counts.sum(), 1),
        )
        for buckets, counts in _iter_ngram_bags(sample.texts)
    ]
    # Normalize each text's update so that very short texts do not make their embeddings overshoot.
    update_norms = np.array(
        [learning_rates[buckets] @ frequencies**2 for buckets, frequencies in bags]
    )
    update_norms = np.maximum(
        update_norms, np.median(update_norms[sample.labels == 1]) or 1
    )
    bias = np.zeros(2)
    class_weights = len(bags) / (2 * class_sizes)
    epochs = max(_EPOCHS, _FEWEST_STEPS // len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for decay, row in zip(np.linspace(1, 0, len(order)), order):
        (buckets, frequencies), label = bags[row], sample.labels[row]
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean = frequencies @ bag_embeddings
        logits = mean @ softmax_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= decay * class_weights[label]
        step_sizes = (
            _VECTOR_RATE * frequencies * learning_rates[buckets] / update_norms[row]
        )
        embeddings[buckets] = bag_embeddings - np.outer(
            step_sizes, softmax_weights @ error
        )
        softmax_weights -= _SOFTMAX_RATE * np.outer(mean, error) / max(1, mean @ mean)
        bias -= _SOFTMAX_RATE * error
    return ToxicityModel(embeddings, softmax_weights, bias)


def _compute_learning_rates(sample: Sample) -> np.ndarray:
    """Return per-bucket learning rates, up to 1, that grow with association with the toxic class.

    Insults make up only a few percent of words. With a uniform rate, thousands of harmless n-grams
    would overfit the sample before the insults were learned, and would learn to cancel them out.
    """
    observed = np.zeros((2, 2**BUCKET_BITS))
    for (buckets, counts), label in zip(_iter_ngram_bags(sample.texts), sample.labels):
        observed[label, buckets] += np.minimum(counts, _TELLING_REPEATS)
    class_priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    observed += class_priors
    log_lift = np.log(observed / (observed.sum(axis=0) * class_priors))
    g_statistic = np.maximum(2 * (observed * log_lift).sum(axis=0), 0)
    association = np.clip(log_lift[1] - log_lift[0], 0, _TOXIC_ASSOCIATION_THRESHOLD)
    raw_rates = (association * g_statistic / (g_statistic + _CHANCE_EVIDENCE)) ** 2
    return (raw_rates / max(raw_rates.max(), 1e-9)).astype(np.float32)


def _iter_ngram_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and the n-gram count of each bucket."""
    for block in iter_block_slices(texts, _SMALL_BLOCK_BYTES):
        words = Words.of(texts[block])
        buckets, word_indices = _hash_ngrams(words.distinct)
        buckets = buckets[np.argsort(word_indices, kind="stable")]
        lengths = np.bincount(word_indices)
        offsets = lengths_to_offsets(lengths)
        for start, end in pairwise(lengths_to_offsets(words.counts())):
            word_ids = words.ids[start:end]
            distinct_buckets, counts = np.unique_counts(
                buckets[concat_ranges(offsets[word_ids], lengths[word_ids])]
            )
            yield distinct_buckets, counts.astype(np.float32)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and word index of every n-gram in the lowercased, space-padded words."""
    lowercased = pc.utf8_lower(words)
    padded = (
        f" {'  '.join(lowercased.to_numpy(zero_copy_only=False))} "
        if len(words)
        else ""
    )
    char_hashes = mix64(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    )
    word_indices = lengths_to_sequence_ids(pc.utf8_length(lowercased).to_numpy() + 2)
    windows = [
        compute_rolling_hashes(char_hashes, word_indices, length)
        for length in NGRAM_LENGTHS
    ]
    hashes, starts = (np.concatenate(arrays) for arrays in zip(*windows))
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32), word_indices[starts]
