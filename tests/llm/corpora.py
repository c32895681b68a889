"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba co di fu ge ha ki lo mu ne pa qué ri so tü va wo xi yo ñe".split()

# Column names that the operators use internally and that input columns may collide with.
INTERNAL_COLUMN_NAMES = """
    id digest row record place start plan held label draw bytes count node component group word
    hands weight rate salt leads scores
""".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words; different seeds share practically no shingles."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, prose(1), "web"),
    (1, prose(1), "web"),
    (1, prose(2), "books"),
    (None, prose(3), "web"),
    (None, None, None),
    (2, None, "web"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c", "blank"),
    (5, "one", "books"),
    (6, prose(4, 60_000), "books"),
    (7, "x" * 20_000, None),
    (8, "\x00 a\x1cb c d 😀 é İ ΟΔΟΣ 漢字", "web"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_col: str
) -> DataFrame:
    """Create a labels DataFrame from (doc_id, label) tuples."""
    return table(spark, rows, doc_id=pa.int64(), **{label_col: pa.int32()})


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a benchmark DataFrame from (item_id, text) tuples."""
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def add_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add a constant string column for each internal column name and each of ``output_cols``."""
    return docs.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each internal name added by ``add_conflicting_columns`` appears once, unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    assert {
        value for row in df.select(*INTERNAL_COLUMN_NAMES).collect() for value in row
    } == {"mine"}


def make_low_quality_text(seed: int) -> str:
    """Generate a navigation bar, all-caps text, symbol spam or repeated words."""
    tokens = words(seed, 80)
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(word for word in tokens[:16] for _ in range(6)),
    )
    return variants[seed // 4 % 4]


def make_quality_labeled_rows(
    count: int, first_seed: int = 0
) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) rows in which every fourth text is low quality."""
    seeds = range(first_seed, first_seed + count)
    return [
        (n, prose(n, 40 + n % 150), 1) if n % 4 else (n, make_low_quality_text(n), 0)
        for n in seeds
    ]
