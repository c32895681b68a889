"""DuckDB reference SQL that the tests use to validate the Spark course queries."""

from habitlens.operators.sql import histogram

COURSE_FACTS = """
SELECT a.progress_id, a.module_number, a.lesson_number, a.status, a.start_date, a.finish_date,
       e.student_id, e.course_id,
       l.module_title, l.lesson_title, l.lesson_token, l.is_video, l.is_homework,
       c.title AS course_title, c.field AS course_field
FROM progress_phases a
JOIN progresses e ON e.id = a.progress_id
LEFT JOIN course_contents l ON l.course_id = e.course_id
     AND l.module_number = a.module_number AND l.lesson_number = a.lesson_number
LEFT JOIN courses c ON c.id = e.course_id
"""

_HOMEWORK = (
    f"SELECT * FROM ({COURSE_FACTS}) WHERE is_homework AND course_title IS NOT NULL"
)

_FINISHED_HOMEWORK = f"""
SELECT * FROM ({_HOMEWORK})
WHERE student_id IS NOT NULL AND start_date IS NOT NULL AND finish_date IS NOT NULL
"""

_CALENDAR = f"""
SELECT course_title, m::DATE AS month, strftime(m, '%Y-%b') AS month_label
FROM (SELECT DISTINCT course_title FROM ({COURSE_FACTS}) WHERE course_title IS NOT NULL),
     generate_series(DATE '2016-03-01', DATE '2019-07-01', INTERVAL 1 MONTH) months(m)
"""

_AGES = """
SELECT id, (2021 - year(try_cast(birthday AS DATE)))::INT AS age
FROM students
WHERE city IS NOT NULL AND regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND year(try_cast(birthday AS DATE)) BETWEEN 1678 AND 2020
"""

_PLAUSIBLE_AGES = f"""
SELECT * FROM ({_AGES})
QUALIFY abs(age - avg(age) OVER ()) <= 3 * coalesce(stddev_samp(age) OVER (), 0) + 1e-9
"""


def _elapsed_days_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


COURSE_NULL_PROFILE = f"""
WITH cells AS (
    SELECT 'course_facts' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM ({COURSE_FACTS})) ON COLUMNS(*))
    UNION ALL
    SELECT 'students', *
    FROM (UNPIVOT (SELECT COLUMNS(['id', 'city', 'birthday']) IS NULL FROM students) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, count(*) AS row_count,
       count(*) FILTER (value) AS null_count,
       round_even(100 * null_count / row_count, 0)::INT AS null_pct
FROM cells GROUP BY table_name, name
"""

COURSE_STRUCTURE = f"""
WITH used AS (
    SELECT * FROM ({COURSE_FACTS}) WHERE course_title IS NOT NULL AND module_title IS NOT NULL
), per_course AS (
    SELECT course_title, count(*) AS module_count, median(lessons)::DOUBLE AS median_lessons
    FROM (SELECT course_title, module_title, count(DISTINCT lesson_title) AS lessons
          FROM used GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM per_course) AS course_count
FROM (SELECT course_title, module_number, module_title,
             count(DISTINCT lesson_title) AS lesson_count
      FROM used GROUP BY ALL)
JOIN per_course USING (course_title)
"""

STUDENT_AGE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS student_count, min(age) AS min_age, max(age) AS max_age,
           avg(age) AS mean_age, median(age)::DOUBLE AS median_age
    FROM ({ages_sql})
    """ for stage, ages_sql in (("all", _AGES), ("trimmed", _PLAUSIBLE_AGES)))

STUDENT_AGE_HISTOGRAM = histogram(
    f"""
    SELECT 'all' AS stage, age AS value FROM ({_AGES})
    UNION ALL SELECT 'trimmed', age FROM ({_PLAUSIBLE_AGES})
    """,
    "stage",
    {"student_count": "true"},
)

COURSE_DEMOGRAPHICS = f"""
WITH ages AS ({_PLAUSIBLE_AGES}), aged AS (
    SELECT course_title, student_id, coalesce(age, (SELECT median(age) FROM ages))::DOUBLE AS age
    FROM (SELECT * FROM ({COURSE_FACTS}) WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN ages ON ages.id = student_id
)
SELECT course_title, count(DISTINCT student_id) AS student_count, min(age) AS min_age,
       max(age) AS max_age, avg(age) AS mean_age, median(age) AS median_age
FROM aged GROUP BY course_title
"""

COURSE_POPULARITY = f"""
WITH audiences AS ({COURSE_DEMOGRAPHICS})
SELECT course_title, course_field, coalesce(a.student_count, 0) AS student_count,
       (SELECT median(student_count)::DOUBLE FROM audiences) AS median_student_count,
       rank() OVER (ORDER BY coalesce(a.student_count, 0) DESC)::INT AS popularity_rank
FROM (SELECT course_title, min(course_field) AS course_field
      FROM ({COURSE_FACTS}) WHERE course_title IS NOT NULL GROUP BY course_title)
LEFT JOIN audiences a USING (course_title)
"""

COURSE_MONTHLY_NEW_STUDENTS = f"""
WITH beginners AS (
    SELECT course_title, date_trunc('month', start_date)::DATE AS month, student_id
    FROM ({_HOMEWORK})
    QUALIFY rank() OVER (PARTITION BY course_title ORDER BY module_number, lesson_number) = 1
)
SELECT course_title, month, month_label, count(DISTINCT student_id) AS new_students
FROM ({_CALENDAR}) LEFT JOIN beginners USING (course_title, month)
GROUP BY ALL
"""

PLANNED_FIRST_HOMEWORK_STARTERS = f"""
WITH planned AS (
    SELECT title AS course_title, module_number, lesson_number
    FROM course_contents JOIN courses ON courses.id = course_id
    WHERE is_homework
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY module_number, lesson_number) = 1
)
SELECT course_title, date_trunc('month', start_date)::DATE AS month,
       count(DISTINCT student_id) AS new_students
FROM ({_HOMEWORK}) JOIN planned USING (course_title, module_number, lesson_number)
WHERE student_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
"""

COURSE_MONTHLY_HOMEWORK_LOAD = f"""
SELECT c.course_title, c.month, c.month_label, count(h.course_title) AS homework_count
FROM ({_CALENDAR}) c
LEFT JOIN ({_HOMEWORK}) h ON h.course_title = c.course_title
     AND c.month BETWEEN date_trunc('month', h.start_date)
                     AND coalesce(h.finish_date, TIMESTAMP '2019-07-31')
GROUP BY ALL
"""

BUSY_MONTH_HOMEWORK_LOAD = f"""
SELECT course_title, month, homework_count
FROM ({COURSE_MONTHLY_HOMEWORK_LOAD}) WHERE homework_count > 0
"""

MODULE_BOUNDARIES = " UNION ALL ".join(f"""
    SELECT course_title, module_number, '{pos}' AS pos, lesson_number, lesson_title
    FROM ({_HOMEWORK})
    QUALIFY row_number() OVER (PARTITION BY course_title, module_number
                               ORDER BY lesson_number {direction}, lesson_title NULLS LAST) = 1
    """ for pos, direction in (("first", "ASC"), ("last", "DESC")))

STUDENT_MODULE_DAYS = f"""
SELECT course_title, module_number, student_id,
       first(start_date ORDER BY lesson_number, start_date) AS started_at,
       last(finish_date ORDER BY lesson_number, finish_date) AS finished_at,
       {_elapsed_days_sql("started_at", "finished_at")} AS days
FROM ({_FINISHED_HOMEWORK})
SEMI JOIN ({MODULE_BOUNDARIES}) USING (course_title, module_number, lesson_number)
GROUP BY course_title, module_number, student_id
"""

MODULE_SPAN_AUDIT = f"""
WITH spans AS ({STUDENT_MODULE_DAYS})
SELECT * FROM (
    SELECT count(*) AS span_count, min(days) AS min_days, max(days) AS max_days,
           avg(days) AS mean_days, median(days)::DOUBLE AS median_days,
           100 * count(*) FILTER (days < 0) / nullif(count(*), 0) AS negative_pct
    FROM spans
) LEFT JOIN (
    SELECT course_title AS first_course_title, module_number AS first_module_number,
           student_id AS first_student_id
    FROM spans WHERE days < 0 ORDER BY ALL LIMIT 1
) ON true
"""

MODULE_DURATION = f"""
SELECT course_title, module_number, count(*) AS student_count, min(days) AS min_days,
       max(days) AS max_days, avg(days) AS mean_days, median(days)::DOUBLE AS median_days
FROM ({STUDENT_MODULE_DAYS}) WHERE days > 0 GROUP BY ALL
"""

HOMEWORK_SEASONALITY = f"""
SELECT course_title, month(finish_date)::INT AS month_of_year, count(*) AS homework_count,
       median({_elapsed_days_sql("start_date", "finish_date")})::DOUBLE AS median_days
FROM ({_FINISHED_HOMEWORK}) GROUP BY ALL
"""

MODULE_CONVERSION = f"""
WITH lessons AS (
    SELECT course_title, module_number, lesson_number,
           count(DISTINCT (status, student_id))
               FILTER (student_id IS NOT NULL AND status IN ('done', 'fail', 'start', 'wait'))
               AS started,
           count(DISTINCT student_id) FILTER (status = 'done') AS done
    FROM ({_HOMEWORK}) GROUP BY ALL
), steps AS (
    SELECT course_title, module_number, arg_min(started, lesson_number) AS started,
           lag(arg_max(done, lesson_number))
               OVER (PARTITION BY course_title ORDER BY module_number) AS previous_done
    FROM lessons GROUP BY course_title, module_number
), rates AS (
    SELECT *, if(previous_done IS NULL, 100,
                 round_even(started / nullif(previous_done, 0) * 100, 0))::DOUBLE AS conversion_pct
    FROM steps
)
SELECT *, median(conversion_pct) OVER (PARTITION BY course_title) AS median_conversion FROM rates
"""

STUDENT_STATUS_COUNTS = f"""
SELECT course_title, student_id, count(*) AS attempt_count,
       count(*) FILTER (status = 'done') AS done_count,
       count(*) FILTER (status = 'fail') AS fail_count,
       count(*) FILTER (status = 'start') AS start_count,
       count(*) FILTER (status = 'wait') AS wait_count
FROM ({COURSE_FACTS}) WHERE course_title IS NOT NULL AND student_id IS NOT NULL GROUP BY ALL
"""

STUDENT_BREAKS = f"""
WITH ordered AS (
    SELECT *, lag(finished_at) OVER (PARTITION BY course_title, student_id ORDER BY module_number)
              AS previous
    FROM ({STUDENT_MODULE_DAYS})
)
SELECT course_title, student_id, count(*) AS break_count,
       median({_elapsed_days_sql("previous", "started_at")})::DOUBLE AS median_break_days
FROM ordered WHERE started_at >= previous GROUP BY ALL
"""

AT_RISK_STUDENTS = f"""
WITH judged AS (
    SELECT course_title, student_id, median_break_days, fail_count,
           avg(median_break_days) OVER course + stddev_samp(median_break_days) OVER course
               AS threshold_days
    FROM ({STUDENT_BREAKS}) JOIN ({STUDENT_STATUS_COUNTS}) USING (course_title, student_id)
    WINDOW course AS (PARTITION BY course_title)
)
SELECT *, row_number() OVER (PARTITION BY course_title
                             ORDER BY median_break_days DESC, fail_count DESC, student_id)::INT
          AS rank
FROM judged WHERE median_break_days - threshold_days > 1e-9
"""

COURSE_SUMMARY = f"""
SELECT course_title, course_field, coalesce(module_count, 0) AS module_count, median_lessons,
       student_count, median_age, median_student_count, popularity_rank, new_students,
       peak_homework_load, median_conversion, coalesce(at_risk_count, 0) AS at_risk_count
FROM ({COURSE_POPULARITY})
LEFT JOIN (SELECT DISTINCT course_title, module_count, median_lessons FROM ({COURSE_STRUCTURE}))
     USING (course_title)
LEFT JOIN (SELECT course_title, median_age FROM ({COURSE_DEMOGRAPHICS})) USING (course_title)
LEFT JOIN (SELECT course_title, sum(new_students)::BIGINT AS new_students
           FROM ({COURSE_MONTHLY_NEW_STUDENTS}) GROUP BY ALL) USING (course_title)
LEFT JOIN (SELECT course_title, max(homework_count) AS peak_homework_load
           FROM ({COURSE_MONTHLY_HOMEWORK_LOAD}) GROUP BY ALL) USING (course_title)
LEFT JOIN (SELECT DISTINCT course_title, median_conversion FROM ({MODULE_CONVERSION}))
     USING (course_title)
LEFT JOIN (SELECT course_title, count(*) AS at_risk_count FROM ({AT_RISK_STUDENTS}) GROUP BY ALL)
     USING (course_title)
"""
