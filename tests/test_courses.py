from datetime import date, datetime

import pytest

from habitlens.courses import audience, modules, queries, report, risk, sql, workload
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.exporting import export_csv_tables, list_written_tables

EXPECTED_SQL_BY_QUERY = {
    queries.course_facts: sql.COURSE_FACTS,
    queries.course_null_profile: sql.COURSE_NULL_PROFILE,
    queries.course_structure: sql.COURSE_STRUCTURE,
    queries.student_age_summary: sql.STUDENT_AGE_SUMMARY,
    queries.student_age_histogram: sql.STUDENT_AGE_HISTOGRAM,
    queries.course_demographics: sql.COURSE_DEMOGRAPHICS,
    queries.course_popularity: sql.COURSE_POPULARITY,
    queries.course_monthly_new_students: sql.COURSE_MONTHLY_NEW_STUDENTS,
    queries.course_monthly_homework_load: sql.COURSE_MONTHLY_HOMEWORK_LOAD,
    queries.module_boundaries: sql.MODULE_BOUNDARIES,
    queries.student_module_days: sql.STUDENT_MODULE_DAYS,
    queries.module_span_audit: sql.MODULE_SPAN_AUDIT,
    queries.module_duration: sql.MODULE_DURATION,
    queries.homework_seasonality: sql.HOMEWORK_SEASONALITY,
    queries.module_conversion: sql.MODULE_CONVERSION,
    queries.student_status_counts: sql.STUDENT_STATUS_COUNTS,
    queries.student_breaks: sql.STUDENT_BREAKS,
    queries.at_risk_students: sql.AT_RISK_STUDENTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), EXPECTED_SQL_BY_QUERY[query], tables_dir
    )


def test_report_writes_tables_and_returns_summary(spark, awkward_dir, tmp_path):
    export_csv_tables(spark, awkward_dir, tmp_path / "exports", *report.EXPORT_SCHEMAS)
    summary = report.write_report(
        spark, str(tmp_path / "exports"), str(tmp_path / "report")
    )
    assert_matches_sql(summary, sql.COURSE_SUMMARY, awkward_dir)
    assert list_written_tables(tmp_path / "report") >= {
        *(
            "facts",
            "null_profile",
            "structure",
            "demographics",
            "new_students",
            "homework_load",
        ),
        *("module_duration", "seasonality", "conversion", "at_risk"),
    }


def make_homework_facts(spark, rows):
    schema = (
        "student_id string, module_number int, status string, "
        "start_date timestamp_ntz, finish_date timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'Drawing' AS course_title", "1 AS lesson_number", "true AS is_homework"
    )


@pytest.mark.parametrize(
    ("month_ends_only", "months"), [(False, [1, 2, 3]), (True, [1, 2])]
)
def test_homework_explodes_to_one_row_per_open_month(spark, month_ends_only, months):
    facts = make_homework_facts(
        spark, [("s", 1, "done", datetime(2019, 1, 15), datetime(2019, 3, 10))]
    )
    open_months_df = workload.explode_open_months(
        facts, month_ends_only=month_ends_only
    )
    assert collect_sorted_rows(open_months_df, "month") == [
        (date(2019, month, 1),) for month in months
    ]


def test_unfinished_homework_stays_open_until_report_period_end(spark):
    facts = make_homework_facts(spark, [("s", 1, "wait", datetime(2024, 2, 29), None)])
    period = workload.ReportPeriod(date(2024, 1, 20), date(2024, 3, 5))
    monthly_load = workload.compute_monthly_homework_load(facts, period).orderBy(
        "month"
    )
    assert [
        (row.month_label, row.homework_count) for row in monthly_load.collect()
    ] == [
        ("2024-Jan", 0),
        ("2024-Feb", 1),
        ("2024-Mar", 1),
    ]


def test_report_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        workload.ReportPeriod(date(2020, 1, 1), date(2019, 1, 1))


def test_conversion_divides_students_of_any_status_by_previous_module_passes(spark):
    module_1_rows = [(student, 1, "done", None, None) for student in "abcd"]
    module_2_rows = [
        (student, 2, status, None, None)
        for student, status in zip("ab", ["done", "fail"])
    ]
    funnel = modules.compute_conversion_funnel(
        make_homework_facts(spark, module_1_rows + module_2_rows + module_2_rows)
    )
    assert collect_sorted_rows(
        funnel, "module_number", "conversion_pct", "median_conversion"
    ) == [
        (1, 100.0, 75.0),
        (2, 50.0, 75.0),
    ]


@pytest.mark.parametrize(("per_student", "mean_age"), [(False, 25.0), (True, 30.0)])
def test_mean_age_is_weighted_by_attempts_or_by_students(spark, per_student, mean_age):
    timestamp = datetime(2019, 1, 1)
    facts = make_homework_facts(
        spark, [(student, 1, "done", timestamp, timestamp) for student in "aaab"]
    )
    students = spark.createDataFrame(
        [("a", None, "2001-12-31"), ("b", None, "1981-01-01")],
        "id string, city string, birthday string",
    )
    ages = audience.compute_student_ages(students, require_city=False)
    demographics = audience.compute_demographics(facts, ages, per_student)
    assert collect_sorted_rows(demographics, "student_count", "mean_age") == [
        (2, mean_age)
    ]


def test_breaks_span_courses_only_when_enabled(spark):
    spans = spark.createDataFrame(
        [
            ("A", 1, "s", datetime(2019, 1, 1), datetime(2019, 1, 2)),
            ("B", 1, "s", datetime(2019, 1, 9), datetime(2019, 1, 10)),
        ],
        "course_title string, module_number int, student_id string, "
        "started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    assert collect_sorted_rows(risk.compute_median_breaks(spans)) == []
    assert collect_sorted_rows(
        risk.compute_median_breaks(spans, across_courses=True)
    ) == [("B", "s", 1, 7.0)]
