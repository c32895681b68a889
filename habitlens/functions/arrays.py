"""Collection literals and array arithmetic."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    from_json,
    lit,
    nullifzero,
    transform,
)


def typed_lit(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single typed literal.

    Unlike ``lit``, which builds a list element by element, this takes one call regardless of
    length and also types empty lists. The optimiser constant-folds the expression.
    """
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once even if a nested lambda uses it."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def weighted_sum(values: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and constant weights.

    The sum is unrolled because Spark interprets lambdas but generates code for arithmetic. Terms
    are added pairwise to keep the expression tree shallow.
    """
    terms = [values[i] * weight for i, weight in enumerate(weights)] or [lit(0.0)]
    while len(terms) > 1:
        terms = [*terms[2:], terms[0] + terms[1]]
    return terms[0]


def level_index(value: Column, levels: list[str]) -> Column:
    """Return the zero-based index of the value, cast to string, in ``levels``; null if absent."""
    position = array_position(typed_lit(levels, "array<string>"), value.cast("string"))
    return nullifzero(position) - 1


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a zero-based index as an array of ``size`` doubles; null for a null index."""
    zeros = [0.0] * (size - 1)
    return F.slice(
        typed_lit([*zeros, 1.0, *zeros], "array<double>"), size - index, size
    )
