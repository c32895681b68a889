"""String helpers for hashtags and delimited lists of codes or IDs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    trim,
)

from habitlens.functions.arrays import typed_lit

# Java's \w is ASCII-only and would miss Cyrillic tags.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"


def hashtags(text: Column) -> Column:
    """Extract all hashtags, preserving order, case and duplicates; empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(HASHTAG_PATTERN), 0)


def parse_code_list(text: Column, valid_codes: Iterable[int]) -> Column:
    """Parse a comma-separated string into a sorted array of distinct codes from ``valid_codes``."""
    tokens = split(trim(coalesce(text, lit(""))), " *, *")
    valid_tokens = typed_lit(
        [str(code) for code in sorted(valid_codes)], "array<string>"
    )
    return array_intersect(valid_tokens, tokens).cast("array<int>")


def join_ids(ids: Column, separator: str = " ") -> Column:
    """Join an array of numeric IDs into a delimited string."""
    return array_join(ids.cast("array<string>"), separator)
