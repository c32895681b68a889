import numpy as np
import pandas as pd
import pytest

from habitlens.satisfaction import network, queries, sql, study
from habitlens.sources.csv import csv_path
from habitlens.sources.parquet import table_path
from tests.comparing import assert_matches_sql
from tests.exporting import export_csv_tables, list_written_tables

EXPECTED_SQL_BY_QUERY = {
    queries.survey_answer_distribution: sql.ANSWER_DISTRIBUTION,
    queries.survey_reason_combinations: sql.REASON_COMBINATIONS,
    queries.survey_outliers: sql.OUTLIER_COUNTS,
    queries.survey_qq_table: sql.NORMAL_QUANTILES,
    queries.survey_histograms: sql.MEASURE_HISTOGRAMS,
    queries.survey_mean_intervals: sql.MEAN_INTERVALS,
    queries.survey_median_intervals: sql.MEDIAN_INTERVALS,
    queries.survey_correlations: sql.SCORE_CORRELATIONS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), EXPECTED_SQL_BY_QUERY[query], tables_dir
    )


def test_study_writes_all_tables_and_ranks_measures(spark, tables_dir, tmp_path):
    export_csv_tables(spark, tables_dir, tmp_path, "survey_answers")
    ranking_df = study.write_study(
        spark, csv_path(str(tmp_path), "survey_answers"), str(tmp_path)
    )
    assert_matches_sql(ranking_df, sql.SEPARATING_MEASURES, tables_dir)
    assert list_written_tables(tmp_path) == set(study.TABLE_BUILDERS)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    answers_pdf = pd.read_parquet(table_path(tables_dir, "survey_answers")).query(
        "1 <= q1 <= 10"
    )
    unpivoted_pdf = answers_pdf.melt("q1", list(network.MEASURES), "measure")
    groups = (
        unpivoted_pdf[np.isfinite(unpivoted_pdf.value)].groupby(["q1", "measure"]).value
    )
    estimates = queries.survey_quantiles_approx(spark, tables_dir).collect()
    assert len(estimates) == 5 * groups.ngroups
    for row in estimates:
        group = groups.get_group((row.q1, row.measure))
        fraction = row.percentile / 100
        assert row.value_count == len(group)
        assert (group == row.estimate).any()
        assert (group < row.estimate).sum() <= (fraction + 0.005) * len(group) + 1
        assert (group <= row.estimate).sum() >= (fraction - 0.005) * len(group) - 1
