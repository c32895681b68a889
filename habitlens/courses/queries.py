"""Queries that run the course analyses with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.courses import audience, facts, modules, risk, workload
from habitlens.plans.staging import materialize
from habitlens.sources.parquet import read_table, read_tables


def course_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lesson attempts joined to their student, lesson and course."""
    phases, *dimensions = read_tables(
        spark, tables_dir, "progress_phases", *facts.DIMENSION_TABLES
    )
    return facts.build_lesson_facts(phases, facts.CourseDimensions(*dimensions))


def course_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return null counts for each column of the fact table and the students table."""
    students = read_table(spark, tables_dir, "students")
    return facts.profile_missing_values(course_facts(spark, tables_dir), students)


def course_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts of the modules and lessons in use in each course."""
    return facts.summarize_course_structure(course_facts(spark, tables_dir))


def student_age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return age statistics with and without outliers."""
    return audience.summarize_ages(_load_student_ages(spark, tables_dir))


def student_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 20-bin age histograms with and without outliers."""
    return audience.compute_age_histogram(_load_student_ages(spark, tables_dir))


def course_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the student count and age statistics for each course."""
    return audience.compute_demographics(
        course_facts(spark, tables_dir), _load_student_ages(spark, tables_dir)
    )


def course_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return courses ranked by student count, with their field and the median student count."""
    demographics = materialize(course_demographics(spark, tables_dir))
    return audience.rank_courses_by_popularity(
        course_facts(spark, tables_dir), demographics
    )


def course_monthly_new_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the new student count per course for every month of the report period."""
    return workload.count_monthly_new_students(course_facts(spark, tables_dir))


def course_monthly_homework_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the open homework count per course for every month of the report period."""
    return workload.compute_monthly_homework_load(course_facts(spark, tables_dir))


def module_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first and last homework lesson of each module."""
    return modules.find_module_boundaries(course_facts(spark, tables_dir))


def student_module_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of days each student spent on each module."""
    return modules.compute_student_spans(course_facts(spark, tables_dir))


def module_span_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a data quality summary of the time spent on modules."""
    return modules.audit_spans(student_module_days(spark, tables_dir))


def module_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duration statistics in days for each module."""
    return modules.summarize_durations(student_module_days(spark, tables_dir))


def homework_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the median homework duration in days by course and month of year."""
    return modules.compute_seasonality(course_facts(spark, tables_dir))


def module_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the module-to-module conversion funnel for each course."""
    return modules.compute_conversion_funnel(course_facts(spark, tables_dir))


def student_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return attempt counts by status per course and student."""
    tables = read_tables(spark, tables_dir, "progress_phases", "progresses", "courses")
    return risk.count_attempts_by_status(facts.join_enrollments(*tables))


def student_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the median break between modules per course and student."""
    return risk.compute_median_breaks(student_module_days(spark, tables_dir))


def at_risk_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return students whose median break is a high outlier within their course."""
    return risk.at_risk(
        student_breaks(spark, tables_dir), student_status_counts(spark, tables_dir)
    )


def _load_student_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.compute_student_ages(read_table(spark, tables_dir, "students"))
