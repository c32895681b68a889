"""Entry points that run the satisfaction analyses with default settings on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from habitlens.satisfaction import network
from habitlens.satisfaction.answers import answer_distribution, reason_combinations
from habitlens.sources.parquet import read_table


def survey_answer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the frequency of each score and reason, by segment."""
    return answer_distribution(_read_answers(spark, tables_dir))


def survey_reason_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the frequency of each combination of reasons."""
    return reason_combinations(_read_answers(spark, tables_dir))


def survey_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of values outside the IQR fences, per measure."""
    return network.outliers(_read_answers(spark, tables_dir))


def survey_qq_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sample and standard normal percentiles, per measure."""
    return network.normality(_read_answers(spark, tables_dir))


def survey_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 20-bin histogram per measure, with counts for both segments."""
    return network.histograms(_read_answers(spark, tables_dir))


def survey_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate percentiles per score and measure."""
    return network.percentiles_by_score(_read_answers(spark, tables_dir))


def survey_mean_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return means with confidence intervals per segment and measure."""
    return network.mean_intervals(_read_answers(spark, tables_dir))


def survey_median_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return medians with confidence intervals per segment and measure."""
    return network.median_intervals(_read_answers(spark, tables_dir))


def survey_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairwise correlations of the score and the measures."""
    return network.correlations(_read_answers(spark, tables_dir))


def _read_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_answers")
