"""Build and write the workforce report tables from the employees table."""

from pyspark.sql import DataFrame

from habitlens.plans.parallel import run_jobs
from habitlens.sources import schemas
from habitlens.sources.parquet import write_table, write_tables
from habitlens.sources.validation import require_columns
from habitlens.workforce import attrition, composition


def write_report(
    employees: DataFrame,
    report_dir: str,
    pay_grid: attrition.PayGrid = attrition.PAY_GRID,
) -> DataFrame:
    """Write every report table and return the breakdowns by sex, race, marital status and age."""
    require_columns(employees, "employees", schemas.EMPLOYEES.names)
    spark = employees.sparkSession
    builders = {
        "breakdowns": lambda: composition.compute_breakdowns(employees),
        "top_sources_and_reasons": lambda: composition.top_sources_and_reasons(
            employees
        ),
        "leaver_profiles": lambda: attrition.leaver_profiles(employees),
        "leavers_by_manager": lambda: attrition.leavers_by_manager(employees),
        "pay_gaps": lambda: attrition.pay_gaps(employees, pay_grid),
    }
    tables, _ = run_jobs(
        spark,
        lambda: write_tables(spark, report_dir, builders),
        lambda: write_score_shares(employees, report_dir),
    )
    return tables["breakdowns"]


def write_score_shares(employees: DataFrame, report_dir: str) -> DataFrame:
    """Write the score shares per manager in long and wide format, and return the long table."""
    score_shares = write_table(
        composition.score_mix(employees), report_dir, "score_mix"
    )
    write_table(composition.score_matrix(score_shares), report_dir, "score_matrix")
    return score_shares
