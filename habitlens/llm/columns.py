"""Native column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Materialized lookup tables up to this size are broadcast to avoid shuffling the texts.
SIDE_TABLE_BYTES = 16 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Coerce the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text for use as a join key."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_prediction(df: DataFrame, score: Column) -> DataFrame:
    """Add a ``score`` probability and a ``predicted`` label: 1 if ``score >= 0.5``, else 0."""
    return df.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
