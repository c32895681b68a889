"""Read and write UTF-8 CSV files with a header row and RFC 4180 quote escaping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from habitlens.functions.dates import to_utc_ntz
from habitlens.sources.files import join_path, require_replaceable
from habitlens.sources.validation import require_columns

_CSV_OPTIONS = {"header": True, "escape": '"'}

# A nullValue that never occurs in the data makes Spark distinguish an empty field (null) from "".
_UNUSED_NULL_MARKER = chr(0xFFFF)

# Gzip is not splittable (one task per file), so limit the size of each part file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "TWO",
    "maxRecordsPerFile": 1_000_000,
}


def csv_path(base_dir: str, name: str) -> str:
    """Return the path of the CSV export ``name``: a single file or a directory of part files."""
    return join_path(base_dir, f"{name}.csv")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool | None = None
) -> DataFrame:
    """Read the columns of ``schema`` from CSV, matching them to the header by name.

    Extra columns, such as a saved row index, are dropped. A missing column raises immediately,
    and a malformed value fails the job instead of becoming null. Timestamps are parsed as UTC
    unless they include an offset, and are returned in UTC.

    ``line_breaks`` enables multiline values, which makes the files non-splittable. If it is
    omitted and there are string columns, it is detected with a quick parallel scan.
    """
    header_df = spark.read.csv(path, **_CSV_OPTIONS)
    require_columns(header_df, path, schema.names)
    timestamp_columns = [
        field.name for field in schema if field.dataType == TimestampNTZType()
    ]
    column_types = {
        field.name: field.dataType for field in (*header_df.schema, *schema)
    }
    column_types |= dict.fromkeys(timestamp_columns, TimestampType())
    if line_breaks is None:
        line_breaks = StringType() in column_types.values() and _has_multiline_values(
            spark, path
        )
    # Spark can validate each part file's header against the schema only if all columns are
    # named; it labels unnamed columns ``_c<index>``.
    has_unnamed_columns = any(
        name == f"_c{index}" for index, name in enumerate(column_types)
    )
    df = spark.read.option("timeZone", "UTC").csv(
        path,
        schema=StructType([StructField(*column) for column in column_types.items()]),
        enforceSchema=has_unnamed_columns,
        multiLine=line_breaks,
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    utc_columns = {name: to_utc_ntz(col(name)) for name in timestamp_columns}
    return df.select(*schema.names).withColumns(utc_columns)


def write_csv(
    df: DataFrame, path: str, keep_empty_text: bool = True, gzip: bool = False
) -> None:
    """Write ``df`` as a directory of CSV part files, overwriting any previous export.

    Nulls are written as empty fields. Empty strings are written as ``""``, or as empty fields if
    ``keep_empty_text`` is false. ``gzip`` produces ``.csv.gz`` files, which ``read_csv`` supports.
    """
    require_replaceable(df.sparkSession, path)
    df.write.options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue='""' if keep_empty_text else "",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **_CSV_OPTIONS,
        **(_GZIP_OPTIONS if gzip else {}),
    ).csv(path, mode="overwrite")


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Detect multiline quoted values by checking for lines with an odd number of quotes."""
    quote_count = regexp_count("value", lit('"'))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
