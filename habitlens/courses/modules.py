"""Module and homework durations, and module-to-module conversion rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lag,
    max_by,
    median,
    min_by,
    month,
    rint,
    struct,
    try_divide,
    when,
)

from habitlens.courses.facts import STATUSES, filter_homework
from habitlens.functions.dates import elapsed_days
from habitlens.functions.numbers import percent
from habitlens.operators import quantiles
from habitlens.plans.staging import materialize_lookup, materialize

MODULE_KEY = ["course_title", "module_number"]


def find_module_boundaries(facts: DataFrame) -> DataFrame:
    """Return two rows per module: its ``first`` and ``last`` homework lesson with any activity."""
    lesson = struct("lesson_number", "lesson_title")
    return (
        filter_homework(facts)
        .groupBy(*MODULE_KEY, "lesson_number")
        .agg(F.min("lesson_title").alias("lesson_title"))
        .groupBy(*MODULE_KEY)
        .agg(F.min(lesson).alias("first"), F.max(lesson).alias("last"))
        .unpivot(MODULE_KEY, ["first", "last"], "pos", "lesson")
        .select(*MODULE_KEY, "pos", "lesson.*")
    )


def compute_student_spans(facts: DataFrame) -> DataFrame:
    """Compute each student's ``days`` from starting a module's first homework to finishing its last.

    If a student finished only one of the two lessons, the span covers that lesson alone.
    """
    lesson_number = col("lesson_number")
    boundaries = (
        filter_homework(facts)
        .groupBy(*MODULE_KEY)
        .agg(F.min(lesson_number), F.max(lesson_number))
    )
    is_first = lesson_number == col("first_lesson")
    is_last = lesson_number == col("last_lesson")
    start = col("start_date")
    finish = col("finish_date")
    return (
        _filter_finished_homework(facts)
        .join(
            materialize_lookup(
                boundaries.toDF(*MODULE_KEY, "first_lesson", "last_lesson")
            ),
            MODULE_KEY,
        )
        .filter(is_first | is_last)
        .groupBy(*MODULE_KEY, "student_id")
        .agg(
            coalesce(F.min(when(is_first, start)), F.min(start)).alias("started_at"),
            coalesce(F.max(when(is_last, finish)), F.max(finish)).alias("finished_at"),
        )
        .withColumn("days", elapsed_days(col("started_at"), col("finished_at")))
    )


def audit_spans(spans: DataFrame) -> DataFrame:
    """Return one row with span statistics, the percentage of negative spans and the first one's key."""
    spans = materialize(spans.select(*MODULE_KEY, "student_id", "days"))
    negative_count = F.sum(when(col("value") < 0, col("frequency")).otherwise(0))
    span_key = struct(
        *(col(name).alias(f"first_{name}") for name in (*MODULE_KEY, "student_id"))
    )
    summary = quantiles.compute_discrete_distribution(spans, [], "days").agg(
        quantiles.value_count().alias("span_count"),
        *quantiles.summary_aggregates("days"),
        percent(negative_count, quantiles.value_count()).alias("negative_pct"),
    )
    first_negative = spans.filter(col("days") < 0).agg(F.min(span_key)).scalar()
    return summary.withColumn("culprit", first_negative).select(
        *summary.columns, "culprit.*"
    )


def summarize_durations(spans: DataFrame) -> DataFrame:
    """Compute duration statistics per module, using only spans of at least one day."""
    return (
        quantiles.compute_discrete_distribution(
            spans.filter(col("days") > 0), MODULE_KEY, "days"
        )
        .groupBy(*MODULE_KEY)
        .agg(
            quantiles.value_count().alias("student_count"),
            *quantiles.summary_aggregates("days"),
        )
    )


def compute_seasonality(facts: DataFrame) -> DataFrame:
    """Compute the median homework duration in days per course and month of year of completion."""
    keys = ["course_title", "month_of_year"]
    durations = _filter_finished_homework(facts).select(
        "course_title",
        month("finish_date").alias("month_of_year"),
        elapsed_days(col("start_date"), col("finish_date")).alias("days"),
    )
    return (
        quantiles.compute_discrete_distribution(durations, keys, "days")
        .groupBy(*keys)
        .agg(
            quantiles.value_count().alias("homework_count"),
            quantiles.median().alias("median_days"),
        )
    )


def compute_conversion_funnel(facts: DataFrame) -> DataFrame:
    """Compute each module's conversion rate: students who started it / completed the previous one.

    A student counts once for each status they had on the module's first homework, so a rate can
    exceed 100%. The window functions run after aggregation, on one row per module.
    """
    status = col("status")
    lesson_stats = (
        filter_homework(facts)
        .groupBy(*MODULE_KEY, "lesson_number", "status")
        .agg(count_distinct("student_id").alias("students"))
        .groupBy(*MODULE_KEY, "lesson_number")
        .agg(
            F.sum(when(status.isin(*STATUSES), col("students")).otherwise(0)).alias(
                "started"
            ),
            F.sum(when(status == "done", col("students")).otherwise(0)).alias("done"),
        )
    )
    course_window = Window.partitionBy("course_title")
    conversion_pct = rint(try_divide("started", "previous_done") * 100)
    return (
        lesson_stats.groupBy(*MODULE_KEY)
        .agg(
            min_by("started", "lesson_number").alias("started"),
            max_by("done", "lesson_number").alias("done"),
        )
        .withColumn(
            "previous_done", lag("done").over(course_window.orderBy("module_number"))
        )
        .withColumn(
            "conversion_pct",
            when(isnull("previous_done"), 100.0).otherwise(conversion_pct),
        )
        .withColumn("median_conversion", median("conversion_pct").over(course_window))
        .drop("done")
    )


def _filter_finished_homework(facts: DataFrame) -> DataFrame:
    return filter_homework(facts).dropna(
        subset=["student_id", "start_date", "finish_date"]
    )
