"""Feature vectors of numeric and one-hot encoded columns, stored compactly as a points table."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, get

from habitlens.functions.arrays import level_index, one_hot
from habitlens.operators.reshaping import MAX_LEVELS, collect_distinct_levels
from habitlens.plans.parallel import run_jobs


@dataclass(frozen=True)
class Vectors:
    """A points table whose ``categories`` hold the active indices of the one-hot features."""

    points: DataFrame
    count: int
    numeric_names: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def encode(
        cls,
        df: DataFrame,
        key: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        max_levels: int = MAX_LEVELS,
    ) -> "Vectors":
        """Encode a materialized, null-free DataFrame. Levels are indexed in string order."""
        levels, count = run_jobs(
            df.sparkSession,
            lambda: collect_distinct_levels(df, categorical_cols, max_levels),
            df.count,
        )
        active_indices = (
            offset + level_index(col(column), levels[column])
            for column, offset in zip(levels, _block_offsets(levels))
        )
        points = df.select(
            col(key).alias("id"),
            array(*numeric_cols).cast("array<double>").alias("coordinates"),
            array(*active_indices).cast("array<bigint>").alias("categories"),
        )
        return cls(points, count, list(numeric_cols), levels)

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        one_hot_names = (
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        )
        return [*self.numeric_names, *one_hot_names]

    def dense(self) -> Column:
        """Return an expression that expands a row of ``points`` into a dense vector."""
        layout = enumerate(
            zip(_block_offsets(self.levels), map(len, self.levels.values()))
        )
        blocks = (
            one_hot(get("categories", i) - offset, width)
            for i, (offset, width) in layout
        )
        return concat("coordinates", *blocks)


def _block_offsets(levels: dict[str, list[str]]) -> list[int]:
    return list(accumulate(map(len, levels.values()), initial=0))
