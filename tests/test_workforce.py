import os
import uuid
from dataclasses import replace

import pytest
from habitlens.sources.parquet import read_table
from habitlens.workforce import composition, queries, report, sql
from habitlens.workforce.hypotheses import run_hypothesis_tests
from tests.comparing import collect_sorted_rows
from tests.exporting import list_written_tables


@pytest.fixture(scope="module")
def employees(spark, awkward_dir):
    return read_table(spark, awkward_dir, "employees")


def test_report_writes_score_matrix_with_arbitrary_rating_labels(
    spark, employees, tmp_path
):
    report.write_report(employees, str(tmp_path))
    assert list_written_tables(tmp_path) == {
        *("breakdowns", "top_sources_and_reasons", "score_mix", "score_matrix"),
        *("leaver_profiles", "leavers_by_manager", "pay_gaps"),
    }
    matrix_df = read_table(spark, str(tmp_path), "score_matrix")
    assert matrix_df.columns[1:] == [
        " (2)",
        "Good",
        "a.b `c`",
        "good (2)",
        "manager_name (2)",
    ]
    assert [sum(row[1:]) for row in matrix_df.collect()] == pytest.approx([100] * 6)


def test_age_bands_are_configurable(employees):
    bands_df = composition.compute_breakdowns(
        employees, ["age_band"], band_starts=[30, 60]
    )
    assert collect_sorted_rows(bands_df, "band_no", "level") == [
        (None, None),
        (1, "less than 30"),
        (2, "30 - 60"),
        (3, "more than 60"),
    ]


def test_hypothesis_statistics_match_hand_computed_values(spark):
    rows = [
        ("A", "good", "wed", 1),
        ("A", "good", "wed", 3),
        ("B", "poor", "single", 5),
    ]
    schema = "manager_name string, performance_score string, maritaldesc string, days_employed int"
    employees_df = spark.createDataFrame(rows, schema).selectExpr("*", "30 AS age")
    by_manager, by_age, by_marital_status = collect_sorted_rows(
        run_hypothesis_tests(employees_df)
    )
    assert by_manager[1:] == pytest.approx((3, 2, 3, 1, 1))
    assert by_age[1:] == (3, 1, None, 0, None)
    # The ANOVA sum of squares is 6 between groups and 2 within groups.
    assert by_marital_status[1:] == pytest.approx((3, 2, 3, 1, 0.75))
    assert {
        row[1:]
        for row in collect_sorted_rows(run_hypothesis_tests(employees_df.limit(0)))
    } == {(0, 0, None, 0, None)}
