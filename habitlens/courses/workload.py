"""Monthly course metrics: new students and open homework attempts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    when,
)

from habitlens.functions.dates import month_label, month_range, month_start
from habitlens.operators.reshaping import fill_gaps


@dataclass(frozen=True)
class ReportPeriod:
    """Reporting period from the month of ``first`` to the month of ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before its start on {self.first}"
            )

    def bounds(self) -> tuple[Column, Column]:
        """Return the start dates of the first and last months as literal columns."""
        return lit(self.first.replace(day=1)), lit(self.last.replace(day=1))


REPORT_PERIOD = ReportPeriod(date(2016, 3, 1), date(2019, 7, 31))


def count_monthly_new_students(
    facts: DataFrame, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Count distinct students who started each course's first homework, by month.

    Aggregates every homework lesson, then filters the curriculum-sized result to the first
    lesson, so the fact table is scanned only once.
    """
    lesson = when(col("is_homework"), struct("module_number", "lesson_number"))
    month = month_start(col("start_date"))
    in_scope = col("is_homework") & month.between(*period.bounds())
    new_student_counts = (
        facts.dropna(subset="course_title")
        .groupBy(
            "course_title", lesson.alias("lesson"), when(in_scope, month).alias("month")
        )
        .agg(count_distinct(when(in_scope, col("student_id"))).alias("new_students"))
        .withColumn(
            "first_lesson", F.min("lesson").over(Window.partitionBy("course_title"))
        )
        .filter(col("lesson").eqNullSafe(col("first_lesson")))
    )
    return _fill_missing_months(new_student_counts, "new_students", period)


def explode_open_months(
    facts: DataFrame,
    period: ReportPeriod = REPORT_PERIOD,
    month_ends_only: bool = False,
) -> DataFrame:
    """Explode each attempt into one row per ``month`` of the period in which it was open.

    Rows with a null course title are dropped. Unfinished homework stays open until the end of the
    period. With ``month_ends_only``, homework spanning several months is excluded from the month
    it was finished in. An attempt that covers no month, or is not homework, produces one row with
    a null month.
    """
    first_month, last_month = period.bounds()
    start_month = month_start(col("start_date"))
    end_month = coalesce(month_start(col("finish_date")), last_month)
    if month_ends_only:
        end_month = when(end_month > start_month, add_months(end_month, -1)).otherwise(
            end_month
        )
    open_months = month_range(
        greatest(start_month, first_month), least(end_month, last_month)
    )
    months = when(col("is_homework") & start_month.isNotNull(), open_months)
    valid_facts = facts.dropna(subset="course_title")
    return valid_facts.select("course_title", explode_outer(months).alias("month"))


def compute_monthly_homework_load(
    facts: DataFrame,
    period: ReportPeriod = REPORT_PERIOD,
    month_ends_only: bool = False,
) -> DataFrame:
    """Count open homework attempts per course and month."""
    counts = (
        explode_open_months(facts, period, month_ends_only)
        .groupBy("course_title", "month")
        .agg(count("*").alias("homework_count"))
    )
    return _fill_missing_months(counts, "homework_count", period)


def _fill_missing_months(
    counts: DataFrame, count_col: str, period: ReportPeriod
) -> DataFrame:
    all_months = month_range(*period.bounds())
    monthly_counts = counts.select("course_title", "month", count_col)
    return fill_gaps(
        monthly_counts, ["course_title"], "month", all_months, {count_col: 0}
    ).select(
        "course_title",
        "month",
        month_label(col("month")).alias("month_label"),
        count_col,
    )
