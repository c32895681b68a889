"""Identify students at risk of dropping out, based on failed attempts and breaks between modules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, lag, median

from habitlens.courses.facts import STATUSES
from habitlens.functions.dates import elapsed_days
from habitlens.operators.cleaning import find_high_outliers
from habitlens.operators.ranking import rank_rows
from habitlens.plans.staging import materialize

STUDENT_KEY = ["course_title", "student_id"]


def count_attempts_by_status(attempts: DataFrame) -> DataFrame:
    """Count attempts across all lessons per course and student, in total and by status."""
    status_counts = (
        count_if(col("status") == status).alias(f"{status}_count")
        for status in STATUSES
    )
    grouped_attempts = attempts.dropna(subset=STUDENT_KEY).groupBy(*STUDENT_KEY)
    return grouped_attempts.agg(count("*").alias("attempt_count"), *status_counts)


def compute_median_breaks(spans: DataFrame, across_courses: bool = False) -> DataFrame:
    """Compute the median gap in days between consecutive modules, per course and student.

    Negative gaps from overlapping modules are excluded. With ``across_courses``, a course's first
    module follows the last module of the student's previous course in title order. A student has
    one span per module, so window partitions and median groups are bounded by the module count.
    """
    student_window = Window.partitionBy(
        ["student_id"] if across_courses else STUDENT_KEY
    )
    previous_finish = lag("finished_at").over(
        student_window.orderBy("course_title", "module_number")
    )
    return (
        spans.withColumn("pause", elapsed_days(previous_finish, col("started_at")))
        .filter(col("pause") >= 0)
        .groupBy(*STUDENT_KEY)
        .agg(
            count("*").alias("break_count"), median("pause").alias("median_break_days")
        )
    )


def at_risk(
    breaks: DataFrame, status_counts: DataFrame, num_stddevs: float = 1.0
) -> DataFrame:
    """Return students with unusually long breaks for their course, ranked by break, then failures."""
    median_breaks = materialize(breaks.select(*STUDENT_KEY, "median_break_days"))
    outliers = find_high_outliers(
        median_breaks,
        ["course_title"],
        "median_break_days",
        num_stddevs,
        "threshold_days",
    ).join(status_counts.select(*STUDENT_KEY, "fail_count"), STUDENT_KEY)
    risk_order = [desc("median_break_days"), desc("fail_count"), "student_id"]
    return rank_rows(outliers, ["course_title"], risk_order).select(
        *STUDENT_KEY,
        "median_break_days",
        "fail_count",
        "threshold_days",
        col("rank").cast("int"),
    )
