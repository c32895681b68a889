import csv
from datetime import datetime
from math import inf

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from habitlens.errors import InvalidInput
from habitlens.sources import schemas
from habitlens.sources.csv import read_csv, write_csv
from habitlens.sources.stored import StoredTable
from habitlens.sources.validation import build_validation_report
from tests.comparing import collect_sorted_rows

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "NULL",
        " é, ",
    ]
    timestamp = datetime(2017, 3, 12, 2, 30, 0, 123456)
    df = spark.createDataFrame(
        [(text, timestamp, -inf, text) for text in texts],
        "a string, at timestamp_ntz, amount double, z string",
    )
    write_csv(df.limit(1), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_rows(df)


def test_read_csv_resolves_columns_by_name_and_drops_index_column(spark, tmp_path):
    path = tmp_path / "courses.csv"
    path.write_bytes(b',field,title,id\r\n0,Design,"A, ""B""",c1\r\n1,,,c2\r\n')
    assert collect_sorted_rows(read_csv(spark, str(path), schemas.COURSES)) == [
        ("c1", 'A, "B"', "Design"),
        ("c2", None, None),
    ]
    with pytest.raises(InvalidInput, match="birthday, city"):
        read_csv(spark, str(path), schemas.STUDENTS)


@pytest.mark.parametrize(("title", "split"), [('A, "B"', True), ("A\nB", False)])
def test_csv_is_split_into_partitions_unless_multiline(
    spark, configure, tmp_path, title, split
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    rows = [(f"c{i:03}", title, "Design") for i in range(200)]
    with open(tmp_path / "courses.csv", "w", newline="") as file:
        csv.writer(file).writerows([schemas.COURSES.names, *rows])
    courses_df = read_csv(spark, file.name, schemas.COURSES)
    assert (courses_df.rdd.getNumPartitions() > 1) == split
    assert collect_sorted_rows(courses_df) == rows


def test_timestamps_with_offset_are_converted_to_utc(spark, tmp_path):
    timestamps = [
        "2017-11-05 09:30:00.5",
        "2017-11-05 09:30:00.5+00:00",
        "2017-11-05T12:30:00.5+03:00",
    ]
    lines = [
        "page_id,body,fetched_at",
        *(f"1,,{timestamp}" for timestamp in timestamps),
    ]
    (tmp_path / "pages.csv").write_text("\n".join(lines))
    pages_df = read_csv(spark, str(tmp_path / "pages.csv"), schemas.POST_PAGES)
    assert pages_df.schema == schemas.POST_PAGES
    assert (
        collect_sorted_rows(pages_df, "fetched_at")
        == [(datetime(2017, 11, 5, 9, 30, 0, 500000),)] * 3
    )


def test_read_csv_fails_on_malformed_number(spark, tmp_path):
    (tmp_path / "lists.csv").write_text("user_id,product_id\nseven,1 2\n")
    with pytest.raises(JOB_EXCEPTIONS, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "lists.csv"), schemas.SUBMISSION).collect()


def test_read_csv_fails_on_inconsistent_column_order_across_part_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,title,field\nc1,A,Design\n")
    (tmp_path / "b.csv").write_text("id,field,title\nc2,Design,B\n")
    with pytest.raises(JOB_EXCEPTIONS, match="header does not conform"):
        read_csv(spark, str(tmp_path), schemas.COURSES).collect()


@pytest.mark.parametrize("target", ["mine", "mine/notes.csv"])
def test_write_csv_overwrites_only_previous_outputs(spark, tmp_path, target):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.csv").write_text("keep")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "mine" / "notes.csv").read_text() == "keep"


def test_validation_report_flags_empty_table_and_missing_columns(spark):
    report_df = build_validation_report(
        spark.range(0), "lines", ["user_id", "id", "aisle"], ["user_id"]
    )
    assert collect_sorted_rows(report_df) == [
        ("lines", 0, ["aisle", "user_id"], False, 0, 0)
    ]


def test_stored_table_can_be_overwritten_from_its_current_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.version() is None
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("id", col("id") + 10), note="shifted")
    assert table.version().properties == {"note": "shifted"}
    table.append(spark.range(1).withColumn("extra", lit("x")))
    assert collect_sorted_rows(table.read()) == [(0, "x"), (10, None), (11, None)]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(1))
        == [(0,), (1,)]
    )


def test_failed_write_leaves_current_version_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(JOB_EXCEPTIONS, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
