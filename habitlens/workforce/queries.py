"""Entry points that run the workforce analyses with default settings on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.plans.staging import new_scratch_path
from habitlens.sources.parquet import read_table
from habitlens.workforce import composition, hypotheses, report


def staff_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full workforce report and return its breakdowns."""
    return report.write_report(
        _read_employees(spark, tables_dir), new_scratch_path(spark, "staff-report")
    )


def staff_top_sources_and_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five hiring sources and the top five termination reasons."""
    return composition.top_sources_and_reasons(_read_employees(spark, tables_dir))


def manager_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the headcount per manager and performance score, including nulls."""
    return composition.count_scores(_read_employees(spark, tables_dir))


def manager_score_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the score shares per manager in long and wide format, and return the long table."""
    return report.write_score_shares(
        _read_employees(spark, tables_dir), new_scratch_path(spark, "score-mix")
    )


def staff_hypothesis_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether performance scores depend on the manager, and tenure on marital status or age."""
    return hypotheses.run_hypothesis_tests(_read_employees(spark, tables_dir))


def _read_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")
