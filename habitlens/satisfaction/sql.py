"""DuckDB reference SQL for the satisfaction results, used by tests to verify the Spark queries."""

from statistics import NormalDist

from habitlens.operators.sql import correlations, histogram, unpivot_numeric
from habitlens.satisfaction.network import MEASURES

_SCORED_ANSWERS = """
SELECT *, if(q1 >= 9, 'satisfied', 'unsatisfied') AS segment,
       list_sort(list_distinct([trim(piece, ' ')::INT FOR piece IN string_split(q2, ',')
                                IF regexp_full_match(piece, ' *[1-7] *')])) AS codes
FROM survey_answers WHERE q1 BETWEEN 1 AND 10
"""

_ALL_VALUES = unpivot_numeric("FROM survey_answers", MEASURES, "measure")

_SCORED_VALUES = unpivot_numeric(_SCORED_ANSWERS, MEASURES, "measure")

ANSWER_DISTRIBUTION = f"""
WITH given AS (
    SELECT segment, 'q1' AS question, q1 AS answer FROM ({_SCORED_ANSWERS})
    UNION ALL SELECT segment, 'q2', unnest(codes) FROM ({_SCORED_ANSWERS})
)
SELECT segment, question, answer, count(*) AS answer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, question) AS share
FROM (FROM given UNION ALL SELECT 'all', question, answer FROM given)
GROUP BY segment, question, answer
"""

REASON_COMBINATIONS = f"""
SELECT array_to_string(codes, ',') AS reasons, count(*) AS answer_count,
       count(*) / sum(count(*)) OVER () AS share
FROM ({_SCORED_ANSWERS}) WHERE len(codes) > 0 GROUP BY codes
"""

OUTLIER_COUNTS = f"""
WITH measured AS ({_ALL_VALUES}), fences AS (
    SELECT measure, count(value) AS value_count, quantile_cont(value, 0.25) AS p25,
           quantile_cont(value, 0.75) AS p75, p25 - 1.5 * (p75 - p25) AS lower_fence,
           p75 + 1.5 * (p75 - p25) AS upper_fence
    FROM measured GROUP BY measure
)
SELECT fences.*, count(*) FILTER (value < lower_fence - 1e-9) AS low_outliers,
       count(*) FILTER (value > upper_fence + 1e-9) AS high_outliers
FROM fences JOIN measured USING (measure) GROUP BY ALL
"""

NORMAL_QUANTILES = f"""
SELECT measure, unnest(range(1, 100))::INT AS percentile, unnest(quantiles) AS sample_quantile,
       unnest({[f"{NormalDist().inv_cdf(p / 100)}" for p in range(1, 100)]}::DOUBLE[])
           AS normal_quantile
FROM (SELECT measure, quantile_cont(value, {[p / 100 for p in range(1, 100)]}) AS quantiles
      FROM ({_ALL_VALUES}) WHERE value IS NOT NULL GROUP BY measure)
"""

MEASURE_HISTOGRAMS = histogram(
    _SCORED_VALUES, "measure", {"satisfied": "q1 >= 9", "unsatisfied": "q1 < 9"}
)

MEAN_INTERVALS = f"""
SELECT segment, measure, count(*) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       mean - 1.96 * stddev / sqrt(count(*)) AS ci_low,
       mean + 1.96 * stddev / sqrt(count(*)) AS ci_high
FROM ({_SCORED_VALUES}) WHERE value IS NOT NULL GROUP BY segment, measure
"""

MEDIAN_INTERVALS = f"""
SELECT segment, measure, n AS value_count, middle AS median,
       sorted[greatest(1, floor(n / 2 - 0.98 * sqrt(n)))::BIGINT] AS ci_low,
       sorted[least(n, ceil(n / 2 + 0.98 * sqrt(n)))::BIGINT] AS ci_high
FROM (SELECT segment, measure, count(*) AS n, median(value) AS middle,
             list(value ORDER BY value) AS sorted
      FROM ({_SCORED_VALUES}) WHERE value IS NOT NULL GROUP BY ALL)
"""

SCORE_CORRELATIONS = correlations(_SCORED_ANSWERS, ["q1", *MEASURES])

SEPARATING_MEASURES = f"""
WITH moments AS (
    SELECT measure, count(value) FILTER (q1 >= 9) AS n_satisfied,
           count(value) FILTER (q1 < 9) AS n_unsatisfied,
           avg(value) FILTER (q1 >= 9) AS mean_satisfied,
           avg(value) FILTER (q1 < 9) AS mean_unsatisfied,
           var_samp(value) FILTER (q1 >= 9) / n_satisfied AS a,
           var_samp(value) FILTER (q1 < 9) / n_unsatisfied AS b
    FROM ({_SCORED_VALUES}) GROUP BY measure
)
SELECT * EXCLUDE (a, b),
       (mean_satisfied - mean_unsatisfied) / sqrt(nullif(a + b, 0)) AS t_statistic,
       nullif(a + b, 0) ** 2 / (a ** 2 / (n_satisfied - 1) + b ** 2 / (n_unsatisfied - 1))
           AS degrees_of_freedom,
       row_number() OVER (ORDER BY abs(t_statistic) DESC NULLS LAST, measure)::INT AS rank
FROM moments
"""
