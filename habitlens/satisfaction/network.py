"""Statistics on the network measurements of survey respondents. Non-finite values are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from habitlens.operators import statistics
from habitlens.operators.profiling import histogram
from habitlens.operators.ranking import top_k
from habitlens.operators.reshaping import fill_gaps, unpivot_numeric
from habitlens.satisfaction.answers import SEGMENTS, scored

MEASURES = (
    "traffic_mb",
    "downlink_kbps",
    "uplink_kbps",
    "retransmit_pct",
    "video_delay_ms",
    "web_delay_ms",
)


def outliers(answers: DataFrame) -> DataFrame:
    """Compute the IQR fences and outlier counts for each measure."""
    outlier_counts_df = statistics.count_iqr_outliers(
        _unpivot_measures(answers), ["measure"]
    )
    defaults = dict.fromkeys(["value_count", "low_outliers", "high_outliers"], 0)
    return fill_gaps(outlier_counts_df, [], "measure", MEASURES, defaults)


def normality(answers: DataFrame) -> DataFrame:
    """Compute the data for a normal Q-Q plot of each measure."""
    return statistics.normal_quantile_table(_unpivot_measures(answers), ["measure"])


def histograms(answers: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute each measure's histograms for both segments, using shared bin edges."""
    series = {segment: col("segment") == segment for segment in SEGMENTS}
    return histogram(_unpivot_measures_by_segment(answers), "measure", series, num_bins)


def percentiles_by_score(
    answers: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles per score and measure in one pass."""
    values_df = _unpivot_measures(scored(answers), ["q1"])
    return statistics.approx_percentiles(values_df, ["q1", "measure"], percentiles)


def mean_intervals(answers: DataFrame) -> DataFrame:
    """Compute the mean and its 95% confidence interval per segment and measure."""
    return statistics.mean_confidence_intervals(
        _unpivot_measures_by_segment(answers), ["segment", "measure"]
    )


def median_intervals(answers: DataFrame) -> DataFrame:
    """Compute the median and its 95% confidence interval per segment and measure."""
    return statistics.median_confidence_intervals(
        _unpivot_measures_by_segment(answers), ["segment", "measure"]
    )


def correlations(answers: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the score and the measures, with one row per pair."""
    return statistics.correlations(scored(answers), ["q1", *MEASURES])


def separating_measures(answers: DataFrame) -> DataFrame:
    """Rank the measures by the absolute Welch t-statistic between the two segments."""
    t_test_df = statistics.welch_test(
        _unpivot_measures_by_segment(answers), ["measure"], "segment", SEGMENTS
    )
    defaults = {f"n_{segment}": 0 for segment in SEGMENTS}
    order_by = [F.abs("t_statistic").desc_nulls_last(), "measure"]
    return top_k(
        fill_gaps(t_test_df, [], "measure", MEASURES, defaults), order_by, len(MEASURES)
    )


def _unpivot_measures(answers: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    return unpivot_numeric(answers, MEASURES, "measure", id_columns)


def _unpivot_measures_by_segment(answers: DataFrame) -> DataFrame:
    return _unpivot_measures(scored(answers), ["segment"])
