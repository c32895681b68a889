"""Satisfaction study pipeline: read survey answers from CSV and write the report tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitlens.plans.staging import materialize
from habitlens.satisfaction import network
from habitlens.satisfaction.answers import answer_distribution, reason_combinations
from habitlens.sources import schemas
from habitlens.sources.csv import read_csv
from habitlens.sources.parquet import write_tables

TABLE_BUILDERS = {
    "outliers": network.outliers,
    "normal_quantiles": network.normality,
    "median_intervals": network.median_intervals,
    "mean_intervals": network.mean_intervals,
    "correlations": network.correlations,
    "answer_distribution": answer_distribution,
    "reason_combinations": reason_combinations,
    "ranking": network.separating_measures,
}


def write_study(spark: SparkSession, answers_csv: str, report_dir: str) -> DataFrame:
    """Write all report tables and return the ranking of the measures."""
    answers = materialize(read_csv(spark, answers_csv, schemas.SURVEY_ANSWERS))
    builders = {
        name: partial(builder, answers) for name, builder in TABLE_BUILDERS.items()
    }
    return write_tables(spark, report_dir, builders)["ranking"]
