"""The point representation shared by nearest-neighbour search and clustering.

A *points table* has a unique ``id``, ``coordinates`` (array<double>) and ``categories``
(array<bigint>, possibly empty). Each category code replaces a whole one-hot vector, so a product
with 170 dimensions is shuffled as eight numbers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Two different one-hot vectors differ in two positions, so their squared distance is 2.
CATEGORY_MISMATCH_PENALTY = 2

_BUFFER_VALUES = 100_000


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a two-dimensional array."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


@dataclass(frozen=True)
class Block:
    """A bounded batch of points processed by a single task."""

    coordinates: np.ndarray
    categories: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Block":
        """Build a block from an Arrow batch of a points table."""
        return cls(
            list_column_to_matrix(batch["coordinates"]),
            list_column_to_matrix(batch["categories"]),
        )

    def __len__(self) -> int:
        return len(self.coordinates)

    def __getitem__(self, index: slice | np.ndarray) -> "Block":
        return Block(self.coordinates[index], self.categories[index])

    def paired_squares(self, other: "Block") -> np.ndarray:
        """Return exact row-wise squared distances to ``other``, which may be a single point."""
        mismatches = (self.categories != other.categories).sum(axis=1)
        return ((self.coordinates - other.coordinates) ** 2).sum(
            axis=1
        ) + CATEGORY_MISMATCH_PENALTY * mismatches

    def all_squares(self, other: "Block") -> Iterator[tuple[slice, np.ndarray, float]]:
        """Compute pairwise squared distances to ``other`` by matrix multiplication.

        Yields a row slice of this block, its distances and a bound on their rounding error. The
        distances reuse a buffer that fits the CPU cache, so the next iteration overwrites them.
        """
        if not len(self) or not len(other):
            return
        origin = np.median(other.coordinates, axis=0)
        x = self.coordinates - origin
        y = other.coordinates - origin
        x_sq_norms = (x**2).sum(axis=1)
        y_sq_norms = (y**2).sum(axis=1)
        left = np.column_stack([-2 * x, x_sq_norms, np.ones(len(x))])
        right = np.column_stack([y, np.ones(len(y)), y_sq_norms]).T.copy()
        error_bound = (
            4 * len(right) * np.finfo(float).eps * (x_sq_norms.max() + y_sq_norms.max())
        )
        category_codes = [
            np.unique(values, return_inverse=True)[1].astype(
                np.min_scalar_type(len(values))
            )
            for values in np.vstack([self.categories, other.categories]).T
        ]
        buffer = np.empty((1 + _BUFFER_VALUES // len(other), len(other)))
        for start in range(0, len(self), len(buffer)):
            row_slice = slice(start, min(start + len(buffer), len(self)))
            sq_distances = np.matmul(
                left[row_slice], right, out=buffer[: row_slice.stop - start]
            )
            if category_codes:
                mismatches = np.zeros(
                    sq_distances.shape,
                    np.min_scalar_type(CATEGORY_MISMATCH_PENALTY * len(category_codes)),
                )
                for values in category_codes:
                    mismatches += (values[row_slice, None] != values[len(self) :]).view(
                        np.uint8
                    )
                sq_distances += CATEGORY_MISMATCH_PENALTY * mismatches
            yield row_slice, sq_distances, error_bound
