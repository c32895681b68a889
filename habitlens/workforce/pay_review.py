"""Compare pay with pay grid midpoints, for employees who left for more money and for all others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from habitlens.functions.numbers import finite_or_null, percent
from habitlens.operators import quantiles
from habitlens.sources import schemas
from habitlens.sources.csv import read_csv
from habitlens.sources.parquet import write_tables
from habitlens.sources.validation import require_columns
from habitlens.workforce.attrition import MORE_MONEY, PayGrid, pay_gaps, with_midpoint

_GROUP_KEYS = ["job_position", "segment"]


def write_pay_review(employees: DataFrame, grid_csv: str, report_dir: str) -> DataFrame:
    """Read the pay grid, write the leavers' pay gaps and the pay review, and return the review."""
    require_columns(employees, "employees", schemas.EMPLOYEES.names)
    spark = employees.sparkSession
    pay_grid = read_csv(spark, grid_csv, schemas.PAY_GRID)
    builders = {
        "pay_gaps": lambda: pay_gaps(employees, pay_grid),
        "pay_review": lambda: build_pay_review(employees, pay_grid),
    }
    return write_tables(spark, report_dir, builders)["pay_review"]


def build_pay_review(employees: DataFrame, pay_grid: PayGrid) -> DataFrame:
    """Compute the below-midpoint headcount and percentage pay gaps per position and segment.

    Only employees with a midpoint and a finite pay rate are included in the comparison.
    """
    pay = finite_or_null(col("pay_rate"))
    midpoint = col("hourly_mid")
    segment = when(col("reason_for_term") == MORE_MONEY, MORE_MONEY).otherwise("other")
    employee_gaps = with_midpoint(employees, pay_grid).withColumns(
        {"segment": segment, "gap": percent(pay - midpoint, midpoint)}
    )
    summary = employee_gaps.groupBy(*_GROUP_KEYS, "hourly_mid").agg(
        count("*").alias("headcount"),
        count("gap").alias("compared_count"),
        count_if(col("gap").isNotNull() & (pay < midpoint)).alias("below_count"),
        avg("gap").alias("mean_gap_pct"),
    )
    grouped_gaps = quantiles.compute_distribution(
        employee_gaps, _GROUP_KEYS, "gap"
    ).groupBy(*_GROUP_KEYS)
    return summary.join(
        grouped_gaps.agg(quantiles.median().alias("median_gap_pct")),
        _GROUP_KEYS,
        "left",
    )
