from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from habitlens.functions import dates, numbers, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert [
            row[0] for row in input_df.select(column_fn(col("value"))).collect()
        ] == list(cases.values())

    return assert_cases


def test_elapsed_days_counts_full_24_hour_periods_across_dst(check):
    start = datetime(2017, 3, 11, 2, 45)
    days_by_hours = {-24.0: -1, -1 / 3600: -1, 0.0: 0, 23.75: 0, 24.0: 1, 24.5: 1}
    cases = {
        (start, start + timedelta(hours=hours)): days
        for hours, days in days_by_hours.items()
    }
    check(
        lambda interval: dates.elapsed_days(interval["start"], interval["finish"]),
        "struct<start: timestamp_ntz, finish: timestamp_ntz>",
        cases | {(start, None): None},
    )


def test_age_is_null_for_invalid_birthdays(check):
    invalid_values = [
        None,
        "junk",
        "0199-01-01",
        "1990-02-30",
        "1990-1-1",
        "2021-01-01",
    ]
    cases = {"1990-12-31": 31, "2000-02-29": 21, **dict.fromkeys(invalid_values)}
    check(lambda birthday: dates.age_in_year(birthday, 2021), "string", cases)


def test_epoch_seconds_are_read_as_utc(check):
    cases = {
        0: datetime(1970, 1, 1),
        1583020799: datetime(2020, 2, 29, 23, 59, 59),
        2**62: None,
    }
    check(dates.from_epoch, "bigint", cases)


def test_month_labels_are_english(check):
    check(
        dates.month_label,
        "date",
        {date(2019, 3, 1): "2019-Mar", date(2016, 9, 1): "2016-Sep"},
    )


def test_parse_decimal_accepts_only_finite_decimal_literals(check):
    invalid_values = [None, "", "1,5", "NaN", "inf", "1d", "1e999", "١", "1 2", "."]
    cases = {" 39.5\n": 39.5, "-.5e1": -5.0, "7.": 7.0, **dict.fromkeys(invalid_values)}
    check(numbers.parse_decimal, "string", cases)


def test_hashtag_extraction_supports_unicode(check):
    cases = {
        "#Дизайн #ux#ux, ##a_1-b #": ["#Дизайн", "#ux", "#ux", "#a_1"],
        "": [],
        None: [],
    }
    check(text.hashtags, "string", cases)


def test_parse_code_list_returns_sorted_distinct_exact_matches(check):
    cases = {" 4 , 3 , 4,": [3, 4], "1, 19": [1], "01,+2,3 4": [], None: []}
    check(lambda answer: text.parse_code_list(answer, range(1, 8)), "string", cases)
