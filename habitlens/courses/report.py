"""Build the report tables for course producers from the school's five CSV exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from habitlens.courses import audience, modules, risk, workload
from habitlens.courses.facts import (
    CourseDimensions,
    build_lesson_facts,
    profile_missing_values,
    summarize_course_structure,
)
from habitlens.plans.parallel import map_jobs
from habitlens.sources import schemas
from habitlens.sources.csv import csv_path, read_csv
from habitlens.sources.parquet import write_tables

EXPORT_SCHEMAS = {
    "progress_phases": schemas.PROGRESS_PHASES,
    "progresses": schemas.PROGRESSES,
    "course_contents": schemas.COURSE_CONTENTS,
    "courses": schemas.COURSES,
    "students": schemas.STUDENTS,
}


def write_report(
    spark: SparkSession,
    exports_dir: str,
    report_dir: str,
    period: workload.ReportPeriod = workload.REPORT_PERIOD,
    age_year: int = audience.AGE_REFERENCE_YEAR,
) -> DataFrame:
    """Write all report tables and return a summary with one row per course.

    The exports are parsed and joined once; downstream tables read the ones already written.
    """
    phases, progresses, contents, courses, students = map_jobs(
        spark,
        lambda name: read_csv(spark, csv_path(exports_dir, name), EXPORT_SCHEMAS[name]),
        EXPORT_SCHEMAS,
    )
    tables = write_tables(
        spark,
        report_dir,
        {
            "facts": lambda: build_lesson_facts(
                phases, CourseDimensions(progresses, contents, courses)
            ),
            "student_ages": lambda: audience.compute_student_ages(students, age_year),
        },
    )
    facts = tables["facts"]
    ages = tables["student_ages"]
    tables |= write_tables(
        spark,
        report_dir,
        {
            "student_spans": lambda: modules.compute_student_spans(facts),
            "structure": lambda: summarize_course_structure(facts),
            "demographics": lambda: audience.compute_demographics(facts, ages),
            "null_profile": lambda: profile_missing_values(facts, students),
            "new_students": lambda: workload.count_monthly_new_students(facts, period),
            "homework_load": lambda: workload.compute_monthly_homework_load(
                facts, period
            ),
            "seasonality": lambda: modules.compute_seasonality(facts),
            "conversion": lambda: modules.compute_conversion_funnel(facts),
        },
    )
    spans = tables["student_spans"]
    tables |= write_tables(
        spark,
        report_dir,
        {
            "at_risk": lambda: risk.at_risk(
                risk.compute_median_breaks(spans), risk.count_attempts_by_status(facts)
            ),
            "module_duration": lambda: modules.summarize_durations(spans),
            "popularity": lambda: audience.rank_courses_by_popularity(
                facts, tables["demographics"]
            ),
        },
    )
    return _build_course_summary(tables)


def _build_course_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    aggregates_by_table = {
        "structure": [
            F.max(name).alias(name) for name in ("module_count", "median_lessons")
        ],
        "demographics": [F.max("median_age").alias("median_age")],
        "new_students": [F.sum("new_students").alias("new_students")],
        "homework_load": [F.max("homework_count").alias("peak_homework_load")],
        "conversion": [F.max("median_conversion").alias("median_conversion")],
        "at_risk": [count("*").alias("at_risk_count")],
    }
    summary = tables["popularity"]
    for name, aggregates in aggregates_by_table.items():
        course_metrics = tables[name].groupBy("course_title").agg(*aggregates)
        summary = summary.join(course_metrics, "course_title", "left")
    return summary.fillna({"module_count": 0, "at_risk_count": 0}).select(
        "course_title",
        "course_field",
        "module_count",
        "median_lessons",
        "student_count",
        "median_age",
        "median_student_count",
        "popularity_rank",
        "new_students",
        "peak_homework_load",
        "median_conversion",
        "at_risk_count",
    )
