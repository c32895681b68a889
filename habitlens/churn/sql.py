"""DuckDB SQL reference for the churn profiling queries, used by tests to validate the Spark results."""

from habitlens.churn.customers import (
    NUMERIC_COLUMNS,
    BINARY_FEATURES,
    CATEGORICAL_COLUMNS,
    INTERNET_SERVICES,
    ONE_HOT_FEATURES,
)
from habitlens.operators.sql import (
    correlations,
    finite_or_null,
    histogram,
    unpivot_categorical,
    unpivot_numeric,
)

_CLEANED = rf"""
SELECT * EXCLUDE (total_charges, number), total_charges AS raw_total,
       raw_total IS NOT NULL AND number IS NULL AS repaired,
       if(repaired, nullif(tenure * monthly_charges, 'NaN'), number) AS total,
       coalesce(total = 0, false) AS is_new
FROM (SELECT *, {finite_or_null("parsed")} AS number
      FROM (SELECT *, try_cast(regexp_extract(
                total_charges, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
                AS parsed
            FROM subscribers))
"""

_CUSTOMERS = f"SELECT * RENAME (total AS total_charges) FROM ({_CLEANED})"

_LABELLED = f"SELECT * FROM ({_CUSTOMERS}) WHERE churn IN ('Yes', 'No')"

CLEANED_TOTALS = f"""
SELECT customer_id, raw_total, total_charges, repaired, is_new FROM ({_CUSTOMERS})
"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({unpivot_numeric(_CUSTOMERS, ["senior_citizen", *NUMERIC_COLUMNS], "column_name")})
GROUP BY column_name
"""

CATEGORICAL_SUMMARY = f"""
SELECT column_name, sum(n)::BIGINT AS value_count, count(level) AS distinct_count,
       first(level ORDER BY n DESC, level) AS top_value, max(n) AS top_count,
       CASE WHEN column_name = 'customer_id' THEN 'id' WHEN column_name = 'churn' THEN 'target'
            WHEN distinct_count = 2 THEN 'binary' ELSE 'categorical' END AS role
FROM (SELECT column_name, level, count(level) AS n
      FROM ({unpivot_categorical("FROM subscribers", ["customer_id", *CATEGORICAL_COLUMNS, "churn"], "column_name")})
      GROUP BY ALL)
GROUP BY column_name
"""

AMOUNT_CORRELATIONS = correlations(_CUSTOMERS, NUMERIC_COLUMNS)

AMOUNT_HISTOGRAMS = histogram(
    unpivot_numeric(_LABELLED, NUMERIC_COLUMNS, "column_name"),
    "column_name",
    {"churned": "churn = 'Yes'", "retained": "churn = 'No'"},
)

CHURN_BY_LEVEL = f"""
SELECT feature, level, count(*) AS customer_count,
       100 * count(*) FILTER (churn = 'Yes') / count(*) AS churned_pct,
       100 * count(*) FILTER (churn = 'No') / count(*) AS retained_pct
FROM ({unpivot_categorical(_LABELLED, CATEGORICAL_COLUMNS, "feature")}) WHERE level IS NOT NULL GROUP BY ALL
"""

FEATURE_SPREAD = f"""
SELECT *, row_number() OVER (ORDER BY round(spread_pct, 9) DESC, feature)::INT AS rank,
       median(spread_pct) OVER () AS median_spread
FROM (SELECT feature, max(churned_pct) - min(churned_pct) AS spread_pct
      FROM ({CHURN_BY_LEVEL}) GROUP BY feature)
"""

PHONE_CROSSTAB = """
WITH known AS (
    SELECT * FROM subscribers WHERE phone_service IS NOT NULL AND multiple_lines IS NOT NULL
)
SELECT phone_service, l.multiple_lines,
       count(*) FILTER (known.multiple_lines = l.multiple_lines) AS customer_count
FROM known, (SELECT DISTINCT multiple_lines FROM known) l GROUP BY ALL
"""

CONSISTENCY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) FILTER (a) AS left_count,
           count(*) FILTER (b) AS right_count, count(*) FILTER (a <> b) AS mismatch_count,
           mismatch_count = 0 AS holds
    FROM (SELECT ({left_condition}) IS TRUE AS a, ({right_condition}) IS TRUE AS b FROM subscribers)
    """
    for check_name, left_condition, right_condition in (
        ("no_phone", "phone_service = 'No'", "multiple_lines = 'No phone service'"),
        ("has_phone", "phone_service = 'Yes'", "multiple_lines IN ('Yes', 'No')"),
        *(
            (service, "internet_service = 'No'", f"{service} = 'No internet service'")
            for service in INTERNET_SERVICES
        ),
    )
)

_BINARY_ENCODINGS = ", ".join(
    f"dense_rank() OVER (ORDER BY first_{name}) - 1" for name in BINARY_FEATURES
)

_FIRST_OCCURRENCES = ", ".join(
    f"min((saved_index, customer_id)) OVER (PARTITION BY {name}) AS first_{name}"
    for name in BINARY_FEATURES
)

_ONE_HOT_LEVELS = ", ".join(
    f"list(DISTINCT {name} ORDER BY {name}) AS all_{name}" for name in ONE_HOT_FEATURES
)

_ONE_HOT_ENCODINGS = " || ".join(
    f"[(level = {name})::DOUBLE FOR level IN all_{name} IF level <> 'No internet service']"
    for name in ONE_HOT_FEATURES
)

FEATURE_ARRAYS = f"""
WITH usable AS (
    SELECT * FROM ({_LABELLED})
    WHERE NOT is_new AND isfinite(monthly_charges)
      AND COLUMNS({["tenure", *BINARY_FEATURES, *ONE_HOT_FEATURES]}) IS NOT NULL
)
SELECT customer_id, (churn = 'Yes')::INT AS label,
       [tenure, monthly_charges, {_BINARY_ENCODINGS}] || {_ONE_HOT_ENCODINGS} AS features
FROM (SELECT *, {_FIRST_OCCURRENCES} FROM usable), (SELECT {_ONE_HOT_LEVELS} FROM usable)
"""

RULE_SCORES = " UNION ALL ".join(
    f"""
    SELECT '{scorer_name}' AS scorer, count(*) FILTER (gone AND flagged) AS tp,
           count(*) FILTER (NOT gone AND flagged) AS fp,
           count(*) FILTER (gone AND NOT flagged) AS fn,
           count(*) FILTER (NOT gone AND NOT flagged) AS tn,
           coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           (sum(mid_rank) FILTER (gone) - (tp + fn) * (tp + fn + 1) / 2)
               / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM (SELECT churn = 'Yes' AS gone, {predicate} AS flagged,
                 rank() OVER (ORDER BY {score_expr}) + (count(*) OVER (PARTITION BY {score_expr}) - 1) / 2
                     AS mid_rank
          FROM ({_LABELLED}) WHERE isfinite({score_expr}::DOUBLE))
    """
    for scorer_name, score_expr, predicate in (
        ("short_tenure", "(-tenure)", "tenure <= 15"),
        ("high_charges", "monthly_charges", "monthly_charges >= 70"),
    )
)
