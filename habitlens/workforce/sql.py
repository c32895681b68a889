"""DuckDB reference queries that the tests use to verify the Spark workforce results."""

STAFF_BREAKDOWNS = """
WITH levels AS (
    SELECT 'sex' AS dimension, sex AS level, NULL AS band_no, * FROM employees
    UNION ALL SELECT 'racedesc', racedesc, NULL, * FROM employees
    UNION ALL SELECT 'maritaldesc', maritaldesc, NULL, * FROM employees
    UNION ALL
    SELECT 'age_band',
           CASE WHEN age < 25 THEN 'less than 25' WHEN age >= 65 THEN 'more than 65'
                ELSE (age // 5 * 5) || ' - ' || (age // 5 * 5 + 5) END,
           CASE WHEN age < 25 THEN 1 WHEN age >= 65 THEN 10 ELSE age // 5 - 3 END, *
    FROM employees
)
SELECT dimension, level, band_no::INT AS band_no, count(*) AS headcount,
       100 * nullif(count(level), 0) / sum(count(level)) OVER (PARTITION BY dimension) AS share_pct,
       avg(age) AS mean_age, avg(days_employed) AS mean_days_employed,
       avg(pay_rate) FILTER (NOT isnan(pay_rate)) AS mean_pay
FROM levels GROUP BY dimension, level, band_no
"""

STAFF_TOP_SOURCES_AND_REASONS = """
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, level NULLS LAST)::INT
           AS rank,
       level, count(*) AS headcount
FROM (SELECT 'employee_source' AS dimension, employee_source AS level FROM employees
      UNION ALL SELECT 'reason_for_term', reason_for_term FROM employees)
GROUP BY dimension, level QUALIFY rank <= 5
"""

MANAGER_SCORE_COUNTS = """
SELECT manager_name, performance_score, count(*) AS headcount FROM employees GROUP BY ALL
"""

MANAGER_SCORE_MIX = """
WITH rated AS (
    SELECT * FROM employees WHERE manager_name IS NOT NULL AND performance_score IS NOT NULL
)
SELECT manager_name, s.performance_score,
       count(*) FILTER (rated.performance_score = s.performance_score) AS headcount,
       100 * headcount / count(*) AS share_pct
FROM rated, (SELECT DISTINCT performance_score FROM rated) s
GROUP BY manager_name, s.performance_score
"""

STAFF_LEAVER_PROFILES = """
SELECT employee_id, reason_for_term, department, job_position, manager_name, performance_score,
       age, sex, maritaldesc, daily_error_rate, complaints_90d
FROM employees WHERE reason_for_term IN ('unhappy', 'more money')
"""

STAFF_LEAVER_TERMS = """
SELECT employee_id, manager_name, days_employed,
       if(isfinite(pay_rate), pay_rate, NULL) AS pay_rate, reason_for_term
FROM employees WHERE reason_for_term IN ('unhappy', 'more money')
"""

STAFF_LEAVERS_BY_MANAGER = """
SELECT manager_name, count(*) AS leaver_count,
       row_number() OVER (ORDER BY count(*) DESC, manager_name NULLS LAST)::INT AS rank
FROM employees WHERE reason_for_term = 'unhappy' GROUP BY manager_name
"""

_PAY_GRID_CTE = """
grid(job_position, hourly_mid) AS (
    VALUES ('Line Operator I', 18), ('Line Operator II', 24), ('Shift Lead', 42),
           ('Stock Keeper', 20), ('Route Planner', 30), ('Payroll Clerk', 25),
           ('Systems Builder', 50), ('Helpdesk Agent', 28)
)
"""

STAFF_PAY_GAP = f"""
WITH {_PAY_GRID_CTE}, paid AS (
    SELECT employee_id, job_position, if(isnan(pay_rate), NULL, pay_rate) AS pay_rate,
           hourly_mid::DOUBLE AS hourly_mid
    FROM employees JOIN grid USING (job_position) WHERE reason_for_term = 'more money'
)
SELECT *, 100 * (pay_rate - hourly_mid) / hourly_mid AS gap_pct,
       row_number() OVER (ORDER BY round(gap_pct, 9) NULLS LAST, employee_id)::INT AS rank
FROM paid
"""

PAY_REVIEW = f"""
WITH {_PAY_GRID_CTE}, gaps AS (
    SELECT job_position, if(reason_for_term = 'more money', 'more money', 'other') AS segment,
           hourly_mid::DOUBLE AS hourly_mid,
           if(isfinite(pay_rate), 100 * (pay_rate - hourly_mid) / hourly_mid, NULL) AS gap
    FROM employees LEFT JOIN grid USING (job_position)
)
SELECT job_position, segment, hourly_mid, count(*) AS headcount, count(gap) AS compared_count,
       count(*) FILTER (gap < 0) AS below_count, avg(gap) AS mean_gap_pct,
       median(gap) AS median_gap_pct
FROM gaps GROUP BY ALL
"""


def _anova_sql(hypothesis: str, group_expr: str) -> str:
    return f"""
    SELECT '{hypothesis}', n, k,
           if(k > 1, explained / (k - 1) / nullif(residual / nullif(n - k, 0), 0), NULL),
           greatest(k - 1, 0), if(k > 1, explained / nullif(explained + residual, 0), NULL)
    FROM (SELECT count(*) AS n, count(DISTINCT level) AS k, sum((own - overall) ** 2) AS explained,
                 sum((days - own) ** 2) AS residual
          FROM (SELECT *, avg(days) OVER (PARTITION BY level) AS own, avg(days) OVER () AS overall
                FROM (SELECT {group_expr} AS level, days_employed AS days FROM employees)
                WHERE level IS NOT NULL AND days IS NOT NULL))
    """


_AGE_BAND = "CASE WHEN age < 25 THEN 4 WHEN age >= 65 THEN 13 ELSE age // 5 END"

HYPOTHESIS_TESTS_SQL = f"""
WITH cells AS (
    SELECT *, sum(headcount) OVER (PARTITION BY manager_name)
              * sum(headcount) OVER (PARTITION BY performance_score)
              / sum(headcount) OVER () AS expected
    FROM ({MANAGER_SCORE_MIX})
), totals AS (
    SELECT coalesce(sum(headcount), 0)::BIGINT AS n, count(DISTINCT manager_name) AS managers,
           count(DISTINCT performance_score) AS scores,
           sum((headcount - expected) ** 2 / expected) AS chi_square,
           if(n > 0, (managers - 1) * (scores - 1), 0) AS freedom
    FROM cells
)
SELECT 'score_by_manager' AS hypothesis, n AS employee_count, managers AS group_count,
       if(freedom > 0, chi_square, NULL) AS statistic, freedom AS degrees_of_freedom,
       sqrt(statistic / (n * (least(managers, scores) - 1))) AS effect_size
FROM totals
UNION ALL {_anova_sql("tenure_by_marital_status", "maritaldesc")}
UNION ALL {_anova_sql("tenure_by_age", _AGE_BAND)}
"""
