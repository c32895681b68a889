"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and another on bad texts. A text that compresses
better with the good dictionary resembles the good class. The per-byte size difference is
calibrated to a probability by logistic regression on held-out texts.

Repetitive text compresses well with either dictionary, which makes the difference uninformative,
so the calibration also uses the text's compression ratio as a feature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from habitlens.llm.blocks import map_texts
from habitlens.llm.columns import with_prediction
from habitlens.llm.samples import Sample, sample_texts

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 2**16
# The compressor soon favours back-references over the dictionary, so it is reset for each window.
WINDOW_BYTES = 512

_NUM_FOLDS = 3
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 8
_MIN_DICTIONARY_BYTES = 512
# Additive smoothing: assume each text has this many extra bytes that both dictionaries halve.
_SMOOTHING_BYTES = 64
_NEWTON_STEPS, _RIDGE = 30, 1e-5


class Dictionaries(NamedTuple):
    """Serialized Zstandard dictionaries for the two classes."""

    bad: bytes
    good: bytes

    @classmethod
    def build(cls, texts: Sequence[bytes], labels: np.ndarray) -> "Dictionaries":
        """Train one dictionary per class, sizing both by the smaller class to avoid bias."""
        windows_by_class = [], []
        for text, label in zip(texts, labels):
            windows_by_class[label].extend(_split_into_windows(text))
        target_size = (
            min(sum(map(len, windows)) for windows in windows_by_class)
            // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
        )
        dict_size = min(max(target_size, _MIN_DICTIONARY_BYTES), DICTIONARY_BYTES)
        return cls(
            *(_train_dictionary(windows, dict_size) for windows in windows_by_class)
        )

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute two smoothed features per text.

        These are the per-byte saving of the good dictionary over the bad one, and the compressed
        size per byte with the good dictionary.
        """
        bad_sizes, good_sizes = (
            _compute_compressed_sizes(dictionary, texts) for dictionary in self
        )
        lengths = np.array([len(text) for text in texts]) + _SMOOTHING_BYTES
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / lengths,
                (good_sizes + _SMOOTHING_BYTES / 2) / lengths,
            ]
        )


@dataclass(frozen=True)
class CompressionModel:
    """Class dictionaries and a logistic regression over their compression features."""

    dictionaries: Dictionaries
    slopes: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        features = self.dictionaries.measure(_to_bytes_array(texts))
        return _sigmoid(features @ self.slopes + self.intercept)

    def score(self, text: Column | str) -> Column:
        """Apply ``probabilities`` to a text column."""
        return map_texts(self.probabilities, pa.float64(), text)


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 3000,
    bytes_per_class: int = 4 * 2**20,
) -> CompressionModel:
    """Fit the classifier on a sample of untruncated texts labelled good (1) or bad (0).

    Each class is capped at ``rows_per_class`` rows and ``bytes_per_class`` bytes. If either class
    has fewer than two texts, the model always predicts the smoothed prior of the good class, which
    is 0.5 for an empty sample. See ``sample_rows`` for how null and duplicate labels are handled.
    """
    return train(
        sample_texts(docs, labels, label, rows_per_class, bytes_per_class, key, text)
    )


def score_quality(
    docs: DataFrame, model: CompressionModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and the ``predicted`` label.

    Null or empty text is scored as if both dictionaries compressed it equally well. Rows are
    scored independently, so IDs and duplicates have no effect and empty input gives empty output.
    Existing ``score`` and ``predicted`` columns are overwritten.
    """
    return with_prediction(docs, model.score(text))


def filter_by_quality(
    docs: DataFrame, model: CompressionModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``, without adding columns."""
    return docs.filter(model.score(text) >= threshold)


def train(sample: Sample) -> CompressionModel:
    """Train the dictionaries and calibrate the model on out-of-fold features."""
    texts = _to_bytes_array(sample.texts)
    labels = sample.labels
    if np.bincount(labels, minlength=2).min() < 2:
        bad_weight, good_weight = np.bincount(labels, sample.weights, 2) + 1
        return CompressionModel(
            Dictionaries(b"", b""), np.zeros(2), math.log(good_weight / bad_weight)
        )
    folds = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels)) % _NUM_FOLDS
    features = np.zeros((len(texts), 2))
    for fold in range(_NUM_FOLDS):
        fold_dictionaries = Dictionaries.build(
            texts[folds != fold], labels[folds != fold]
        )
        features[folds == fold] = fold_dictionaries.measure(texts[folds == fold])
    *slopes, intercept = _calibrate(
        features, labels, sample.weights / sample.weights.mean()
    )
    return CompressionModel(
        Dictionaries.build(texts, labels), np.array(slopes), intercept
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling. Smoothed targets keep the coefficients finite on separable classes."""
    bad_count, good_count = np.bincount(labels)
    targets = np.where(
        labels == 1, (good_count + 1) / (good_count + 2), 1 / (bad_count + 2)
    )
    design_matrix = np.column_stack([features, np.ones(len(labels))])

    def log_loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    best_coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ best_coefs)
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        neg_gradient = design_matrix.T @ (weights * (targets - probs))
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(best_coefs)), neg_gradient)
        best_coefs = min(
            (best_coefs + step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)),
            key=log_loss,
        )
    return best_coefs


def _train_dictionary(windows: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, windows, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to using the raw text as the dictionary.
        return b"".join(windows)


def _compute_compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(window)) for window in _split_into_windows(text))
            for text in texts
        ]
    )


def _split_into_windows(text: bytes) -> list[bytes]:
    """Split the text into evenly sized windows of at most ``WINDOW_BYTES``."""
    num_windows = math.ceil(len(text) / WINDOW_BYTES)
    return [
        text[len(text) * i // num_windows : len(text) * (i + 1) // num_windows]
        for i in range(num_windows)
    ]


def _to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
