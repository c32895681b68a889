"""Null-handling predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnull


def any_null(columns: Iterable[Column | str]) -> Column:
    """Return true if any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)
