"""Input validation checks that run before any output is written."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from habitlens.errors import InvalidInput
from habitlens.functions.arrays import typed_lit
from habitlens.functions.nulls import any_null


def find_missing_columns(df: DataFrame, required_columns: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, sorted. Extra columns are ignored."""
    return sorted(set(required_columns) - set(df.columns))


def require_columns(
    df: DataFrame, input_name: str, required_columns: Iterable[str]
) -> None:
    """Raise ``InvalidInput`` if a required column is missing."""
    if missing := find_missing_columns(df, required_columns):
        raise InvalidInput(f"{input_name} lacks the columns {', '.join(missing)}")


def require_valid_input(
    df: DataFrame, input_name: str, required_columns: Iterable[str]
) -> None:
    """Raise ``InvalidInput`` if ``df`` is empty or missing columns, listing all failures."""
    errors = ["has no rows"] if df.isEmpty() else []
    if missing := find_missing_columns(df, required_columns):
        errors.append(f"lacks the columns {', '.join(missing)}")
    if errors:
        raise InvalidInput(f"{input_name} {' and '.join(errors)}")


def build_validation_report(
    df: DataFrame, input_name: str, required_columns: Iterable[str], key: Sequence[str]
) -> DataFrame:
    """Return a one-row report of whether ``require_valid_input`` would pass.

    The report also counts rows with a null key and duplicate keys. A missing key column is
    treated as null in every row.
    """
    missing = find_missing_columns(df, required_columns)
    keyed_df = df.withColumns(
        {column: lit(None) for column in find_missing_columns(df, key)}
    )
    rows_per_key = col("count")
    has_null_key = any_null(key)
    row_count = zeroifnull(F.sum(rows_per_key))
    return (
        keyed_df.groupBy(*key)
        .count()
        .agg(
            lit(input_name).alias("input_name"),
            row_count.alias("row_count"),
            typed_lit(missing, "array<string>").alias("missing_columns"),
            ((row_count > 0) & lit(not missing)).alias("passed"),
            zeroifnull(F.sum(when(has_null_key, rows_per_key))).alias("null_key_rows"),
            count_if(~has_null_key & (rows_per_key > 1)).alias("repeated_keys"),
        )
    )
