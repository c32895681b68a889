"""Student demographics: age distributions, and student counts and age statistics per course."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    rank,
    when,
)

from habitlens.functions.dates import age_in_year
from habitlens.operators import quantiles
from habitlens.operators.cleaning import is_within_stddevs
from habitlens.operators.profiling import histogram
from habitlens.operators.reshaping import fill_gaps
from habitlens.plans.staging import materialize

AGE_REFERENCE_YEAR = 2021
MAX_AGE_Z_SCORE = 3


def compute_student_ages(
    students: DataFrame, year: int = AGE_REFERENCE_YEAR, require_city: bool = True
) -> DataFrame:
    """Compute each student's ``age`` in ``year`` and flag non-outliers as ``plausible``.

    Students without a parseable birthday are dropped. By default, profiles without a city are
    also dropped, because only complete profiles are considered reliable.
    """
    profiles = students.dropna(subset="city") if require_city else students
    ages = profiles.select(
        col("id").alias("student_id"), age_in_year(col("birthday"), year).alias("age")
    ).dropna(subset="age")
    return ages.withColumn("plausible", is_within_stddevs(ages, "age", MAX_AGE_Z_SCORE))


def summarize_ages(ages: DataFrame) -> DataFrame:
    """Compute age statistics before (``all``) and after (``trimmed``) outlier removal."""
    stage_stats = (
        quantiles.compute_discrete_distribution(
            _explode_age_stages(ages), ["stage"], "value"
        )
        .groupBy("stage")
        .agg(
            quantiles.value_count().alias("student_count"),
            *quantiles.summary_aggregates("age")
        )
    )
    return fill_gaps(stage_stats, [], "stage", ["all", "trimmed"], {"student_count": 0})


def compute_age_histogram(ages: DataFrame, bins: int = 20) -> DataFrame:
    """Compute age histograms before and after outlier removal."""
    return histogram(
        _explode_age_stages(ages), "stage", {"student_count": lit(True)}, bins
    )


def compute_demographics(
    facts: DataFrame, ages: DataFrame, per_student: bool = False
) -> DataFrame:
    """Compute the student count and age statistics per course, using only attempts with no nulls.

    Missing and outlier ages are imputed with the median plausible age. Ages are weighted by
    attempt count, so active students carry more weight, unless ``per_student`` is set.
    """
    valid_ages = materialize(ages.filter("plausible").select("student_id", "age"))
    median_age = (
        quantiles.compute_discrete_distribution(valid_ages, [], "age")
        .agg(quantiles.median())
        .scalar()
    )
    age_frequencies = (
        facts.dropna()
        .groupBy("course_title", "student_id")
        .agg(count("*").alias("attempts"))
        .join(valid_ages, "student_id", "left")
        .groupBy("course_title", coalesce("age", median_age).alias("value"))
        .agg(count("*").alias("students"), F.sum("attempts").alias("attempts"))
        .withColumn("frequency", col("students" if per_student else "attempts"))
    )
    return (
        quantiles.accumulate_frequencies(age_frequencies, ["course_title"])
        .groupBy("course_title")
        .agg(
            F.sum("students").alias("student_count"),
            *quantiles.summary_aggregates("age")
        )
    )


def rank_courses_by_popularity(facts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return every course with its field, ranked by the ``student_count`` in ``demographics``."""
    student_counts = demographics.select("course_title", "student_count")
    median_count = quantiles.compute_discrete_distribution(
        student_counts, [], "student_count"
    ).agg(quantiles.median())
    return (
        facts.dropna(subset="course_title")
        .groupBy("course_title")
        .agg(F.min("course_field").alias("course_field"))
        .join(student_counts, "course_title", "left")
        .fillna({"student_count": 0})
        .withColumn("median_student_count", median_count.scalar())
        .withColumn(
            "popularity_rank", rank().over(Window.orderBy(desc("student_count")))
        )
    )


def _explode_age_stages(ages: DataFrame) -> DataFrame:
    stages = array(lit("all"), when(col("plausible"), "trimmed"))
    return ages.select(
        explode(stages).alias("stage"), col("age").alias("value")
    ).dropna()
