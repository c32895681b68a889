"""Hypothesis tests for performance score by manager, and tenure by marital status and by age."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from habitlens.functions.bins import band_number
from habitlens.functions.numbers import sample_variance
from habitlens.operators.reshaping import union_all
from habitlens.plans.parallel import run_jobs
from habitlens.plans.staging import materialize_lookup, materialize
from habitlens.workforce.composition import AGE_BAND_STARTS

# Decimals keep products of two counts exact, so independent counts give a statistic of exactly 0.
_COUNT_TYPE = "decimal(14,0)"


def run_hypothesis_tests(employees: DataFrame) -> DataFrame:
    """Return one row per hypothesis; each test excludes employees with a null in either variable."""
    age_band = band_number(col("age"), AGE_BAND_STARTS)
    marital_status = col("maritaldesc")
    tenure = col("days_employed")
    tests = {
        "score_by_manager": lambda: chi_square_test(
            employees, "manager_name", "performance_score"
        ),
        "tenure_by_marital_status": lambda: one_way_anova(
            employees, marital_status, tenure
        ),
        "tenure_by_age": lambda: one_way_anova(employees, age_band, tenure),
    }
    results = zip(tests, run_jobs(employees.sparkSession, *tests.values()))
    return union_all(
        df.select(lit(name).alias("hypothesis"), "*") for name, df in results
    )


def chi_square_test(
    employees: DataFrame, group_col: str, outcome_col: str
) -> DataFrame:
    """Compute Pearson's chi-square statistic and Cramer's V.

    Each empty cell contributes its expected count. These sum to the total minus the expected
    counts of the non-empty cells, so the full contingency table is never built.
    """
    pairs = employees.select(
        col(group_col).alias("group"), col(outcome_col).alias("outcome")
    ).dropna()
    cells = materialize(pairs.groupBy("group", "outcome").agg(count("*").alias("seen")))
    total, group_count, outcome_count = cells.agg(
        zeroifnull(F.sum("seen")), count_distinct("group"), count_distinct("outcome")
    ).first()
    joined = cells
    for axis in ("group", "outcome"):
        marginals = cells.groupBy(axis).agg(
            F.sum("seen").cast(_COUNT_TYPE).alias(f"{axis}_size")
        )
        joined = joined.join(materialize_lookup(marginals), axis)
    marginal_product = col("group_size") * col("outcome_size")
    grand_total = lit(total).cast(_COUNT_TYPE)
    expected = marginal_product.cast("double") / max(total, 1)
    empty_cells_expected = (grand_total * grand_total - F.sum(marginal_product)).cast(
        "double"
    ) / max(total, 1)
    statistic = F.sum((col("seen") - expected) ** 2 / expected) + empty_cells_expected
    cramers_v = sqrt(
        try_divide(statistic, lit(total * (min(group_count, outcome_count) - 1)))
    )
    dof = (group_count - 1) * (outcome_count - 1) if total else 0
    return _build_test_result(joined, total, group_count, dof, statistic, cramers_v)


def one_way_anova(employees: DataFrame, group: Column, value: Column) -> DataFrame:
    """Compute the one-way ANOVA F-statistic and its effect size, eta squared."""
    group_stats = materialize(
        employees.select(group.alias("group"), value.alias("value"))
        .dropna()
        .groupBy("group")
        .agg(
            count("*").alias("size"),
            F.sum("value").alias("sum"),
            zeroifnull(sample_variance(col("value"))).alias("variance"),
        )
    )
    size = col("size")
    total, group_count, grand_mean = group_stats.agg(
        zeroifnull(F.sum(size)), count("*"), F.sum("sum") / F.sum(size)
    ).first()
    ss_between = F.sum(size * (col("sum") / size - lit(grand_mean)) ** 2)
    ss_within = F.sum((size - 1) * col("variance"))
    dof = max(group_count - 1, 0)
    statistic = try_divide(ss_between * (total - group_count), ss_within * dof)
    eta_squared = try_divide(ss_between, ss_between + ss_within)
    return _build_test_result(
        group_stats, total, group_count, dof, statistic, eta_squared
    )


def _build_test_result(
    df: DataFrame,
    employee_count: int,
    group_count: int,
    dof: int,
    statistic: Column,
    effect_size: Column,
) -> DataFrame:
    is_testable = lit(dof > 0)
    return df.agg(
        lit(employee_count).cast("bigint").alias("employee_count"),
        lit(group_count).cast("bigint").alias("group_count"),
        when(is_testable, statistic).alias("statistic"),
        lit(dof).cast("bigint").alias("degrees_of_freedom"),
        when(is_testable, effect_size).alias("effect_size"),
    )
