"""Two-dimensional projection of vectors using principal component analysis (PCA)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, transform

from habitlens.functions.arrays import array_sum, typed_lit, weighted_sum
from habitlens.functions.numbers import TOLERANCE
from habitlens.ml.centers import to_dense_centers
from habitlens.ml.sums import sum_over_batches
from habitlens.ml.vectors import Vectors
from habitlens.operators.points import Block


@dataclass(frozen=True)
class Projection:
    """The mean vector and the top two principal components, stored as rows."""

    mean: np.ndarray
    directions: np.ndarray
    numeric: int

    @classmethod
    def fit(cls, vectors: Vectors) -> "Projection":
        """Fit PCA by summing second moments in one pass; MLlib takes five over dense vectors.

        To resolve sign ambiguity, each component's largest-magnitude entry is made positive.
        """
        num_features = len(vectors.names)
        num_numeric = len(vectors.numeric_names)

        def compute_batch_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
            dense = to_dense_centers(Block.of(batch), num_features)
            return [dense.sum(axis=0), dense.T @ dense]

        sums = sum_over_batches(
            vectors.points,
            compute_batch_moments,
            [(num_features,), (num_features, num_features)],
        )
        mean, second_moments = (total / max(vectors.count, 1) for total in sums)
        eigenvectors_desc = np.linalg.eigh(
            second_moments - np.outer(mean, mean)
        ).eigenvectors.T[::-1]
        components = np.vstack([eigenvectors_desc, np.zeros(num_features)])[:2]
        magnitudes = np.abs(components)
        max_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - TOLERANCE
        ).argmax(axis=1)
        return cls(
            mean,
            components * np.sign(components[(0, 1), max_indices])[:, None],
            num_numeric,
        )

    def of_points(self) -> list[Column]:
        """Return the projected ``x`` and ``y`` columns for the ``Vectors.points`` DataFrame."""
        x, y = map(self._along, self.directions)
        return [x.alias("x"), y.alias("y")]

    def of_centers(self, centers: np.ndarray) -> np.ndarray:
        """Project cluster centers into the same space, returning one (x, y) row per center."""
        return (centers - self.mean) @ self.directions.T

    def _along(self, component: np.ndarray) -> Column:
        numeric_term = weighted_sum(
            col("coordinates"), component[: self.numeric].tolist()
        )
        category_loadings = typed_lit(
            component[self.numeric :].tolist(), "array<double>"
        )
        categorical_term = array_sum(
            transform("categories", lambda index: category_loadings[index])
        )
        return numeric_term + categorical_term - float(self.mean @ component)
