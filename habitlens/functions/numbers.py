"""Numeric helpers that handle nulls, NaN and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    regexp_extract,
    rint,
    try_divide,
    var_samp,
    when,
)

# Computed values that agree to nine decimal places are treated as equal.
TOLERANCE = 1e-9
TIE_ROUNDING_SCALE = 1e9

# ASCII digits with an optional sign, decimal point, exponent and surrounding whitespace.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*\z"
)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def nan_to_null(value: Column) -> Column:
    """Cast to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    Stricter than a cast, which also accepts ``NaN``, ``inf``, ``1f`` and hexadecimal floats.
    """
    return finite_or_null(regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or zero if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_sort_key(value: Column) -> Column:
    """Return a rounded sort key so that floating-point noise does not affect ordering."""
    return rint(value * TIE_ROUNDING_SCALE)


def sample_variance(value: Column) -> Column:
    """Aggregate to the sample variance: exactly zero if constant, null for fewer than two values.

    Merging partial variances can leave a constant column with a variance near 1e-30, which
    would blow up any statistic that divides by it.
    """
    return var_samp(value) * (F.min(value) < F.max(value)).cast("double")
