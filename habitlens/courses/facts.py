"""The course dimension tables and the fact table of lesson attempts joined to them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from habitlens.operators import quantiles
from habitlens.operators.profiling import null_profile
from habitlens.operators.reshaping import union_all
from habitlens.plans.staging import materialize
from habitlens.sources import schemas

DIMENSION_TABLES = ("progresses", "course_contents", "courses")
STATUSES = ("done", "fail", "start", "wait")

FACT_COLUMNS = (
    *schemas.PROGRESS_PHASES.names,
    "student_id",
    "course_id",
    "module_title",
    "lesson_title",
    "lesson_token",
    "is_video",
    "is_homework",
    "course_title",
    "course_field",
)


@dataclass(frozen=True)
class CourseDimensions:
    """Dimension tables referenced by lesson attempts: enrollments, lessons and courses."""

    progresses: DataFrame
    contents: DataFrame
    courses: DataFrame


def rename_course_columns(courses: DataFrame) -> DataFrame:
    """Select the course columns and rename them to match the fact table."""
    return courses.select("id", "title", "field").toDF(
        "course_id", "course_title", "course_field"
    )


def join_enrollments(
    phases: DataFrame, progresses: DataFrame, courses: DataFrame
) -> DataFrame:
    """Inner-join attempts to their enrollments, then left-join the course details."""
    enrollments = progresses.select(
        col("id").alias("progress_id"), "student_id", "course_id"
    )
    return phases.join(enrollments, "progress_id").join(
        rename_course_columns(courses), "course_id", "left"
    )


def build_lesson_facts(phases: DataFrame, dimensions: CourseDimensions) -> DataFrame:
    """Left-join lesson details to the ``join_enrollments`` result; unmatched lessons get nulls."""
    attempts = join_enrollments(phases, dimensions.progresses, dimensions.courses)
    join_keys = ["course_id", "module_number", "lesson_number"]
    return attempts.join(dimensions.contents, join_keys, "left").select(*FACT_COLUMNS)


def filter_homework(facts: DataFrame) -> DataFrame:
    """Return the homework attempts that have a non-null course title."""
    return facts.filter(col("is_homework") & col("course_title").isNotNull())


def profile_missing_values(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Profile the nulls in each column of the fact table and the students table."""
    tables = {
        "course_facts": facts,
        "students": students.select(*schemas.STUDENTS.names),
    }
    return union_all(
        null_profile(table).drop("data_type").select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def summarize_course_structure(facts: DataFrame) -> DataFrame:
    """Count attempted lessons per module, adding course-level statistics and the course count.

    Modules that share a title count as one in ``module_count`` and ``median_lessons``.
    """
    lessons = materialize(
        facts.select("course_title", "module_number", "module_title", "lesson_title")
        .dropna(subset=["course_title", "module_title"])
        .distinct()
    )
    lesson_counts = lessons.groupBy("course_title", "module_title").agg(
        count_distinct("lesson_title").alias("lessons")
    )
    course_stats = (
        quantiles.compute_discrete_distribution(
            lesson_counts, ["course_title"], "lessons"
        )
        .groupBy("course_title")
        .agg(
            quantiles.value_count().alias("module_count"),
            quantiles.median().alias("median_lessons"),
        )
    )
    return (
        lessons.groupBy("course_title", "module_number", "module_title")
        .agg(count("lesson_title").alias("lesson_count"))
        .join(course_stats, "course_title")
        .withColumn(
            "course_count", lessons.agg(count_distinct("course_title")).scalar()
        )
    )
