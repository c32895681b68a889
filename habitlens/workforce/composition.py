"""Workforce composition, covering current and former employees."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    element_at,
    when,
)

from habitlens.functions.arrays import typed_lit
from habitlens.functions.bins import band_number
from habitlens.functions.numbers import percent, nan_to_null
from habitlens.operators.ranking import top_k_within
from habitlens.operators.reshaping import crosstab, unpivot_categorical, pivot_to_matrix
from habitlens.operators.shares import add_group_total

DIMENSIONS = ("sex", "racedesc", "maritaldesc", "age_band")
AGE_BAND_STARTS = tuple(range(25, 70, 5))


def compute_breakdowns(
    employees: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    band_starts: Sequence[int] = AGE_BAND_STARTS,
) -> DataFrame:
    """Compute headcount and mean age, tenure and pay per level of each dimension, in one pass.

    A dimension is a column name or ``age_band``. Null is its own level but is excluded from shares.
    """
    labels = typed_lit(_band_labels(band_starts), "array<string>")
    measures = ["age", "days_employed", "pay_rate"]
    age_band = element_at(labels, band_number(col("age"), band_starts))
    level_stats = (
        unpivot_categorical(
            employees.withColumn("age_band", age_band),
            dimensions,
            "dimension",
            measures,
        )
        .groupBy("dimension", "level")
        .agg(
            count("*").alias("headcount"),
            avg("age").alias("mean_age"),
            avg("days_employed").alias("mean_days_employed"),
            avg(nan_to_null(col("pay_rate"))).alias("mean_pay"),
        )
    )
    non_null_headcount = when(col("level").isNotNull(), col("headcount"))
    band_no = when(col("dimension") == "age_band", array_position(labels, col("level")))
    return add_group_total(level_stats, ["dimension"], non_null_headcount).select(
        "dimension",
        "level",
        band_no.cast("int").alias("band_no"),
        "headcount",
        percent(non_null_headcount, col("total")).alias("share_pct"),
        "mean_age",
        "mean_days_employed",
        "mean_pay",
    )


def top_sources_and_reasons(employees: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` hiring sources and termination reasons; null counts as a value."""
    counts = (
        unpivot_categorical(
            employees, ["employee_source", "reason_for_term"], "dimension"
        )
        .groupBy("dimension", "level")
        .agg(count("*").alias("headcount"))
    )
    ranked = top_k_within(
        counts, ["dimension"], [desc("headcount"), asc_nulls_last("level")], k
    )
    return ranked.select("dimension", "rank", "level", "headcount")


def count_scores(employees: DataFrame) -> DataFrame:
    """Count employees by manager and performance score, including nulls."""
    grouped = employees.groupBy("manager_name", "performance_score")
    return grouped.agg(count("*").alias("headcount"))


def score_mix(employees: DataFrame) -> DataFrame:
    """Compute each score's share of each manager's rated employees, zero-filling missing pairs."""
    counts = crosstab(employees, "manager_name", "performance_score", "headcount")
    return add_group_total(counts, ["manager_name"], col("headcount")).select(
        *counts.columns, percent(col("headcount"), col("total")).alias("share_pct")
    )


def score_matrix(score_shares: DataFrame) -> DataFrame:
    """Pivot the output of ``score_mix`` to one row per manager and one column per score."""
    return pivot_to_matrix(
        score_shares, "manager_name", "performance_score", "share_pct"
    )


def _band_labels(band_starts: Sequence[int]) -> list[str]:
    range_labels = [f"{start} - {end}" for start, end in pairwise(band_starts)]
    return [
        f"less than {band_starts[0]}",
        *range_labels,
        f"more than {band_starts[-1]}",
    ]
