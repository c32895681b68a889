"""Date and duration helpers for TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    datediff,
    expr,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    unix_micros,
    when,
)

# Earlier birth years, such as 0199, are typos.
EARLIEST_BIRTH_YEAR = 1678

# Inclusive range of epoch seconds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def month_label(month: Column) -> Column:
    """Format a month as an English label such as ``2019-Mar``."""
    return date_format(month, "yyyy-MMM")


def month_range(start: Column, end: Column) -> Column:
    """Return the month starts from ``start`` to ``end`` inclusive; null if ``end`` is earlier."""
    return when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour periods, rounded down: 23 hours is 0 and -1 second is -1."""
    days = datediff(end.cast("date"), start.cast("date"))
    return days.cast("long") - (start + make_dt_interval(days) > end).cast("long")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC; null outside the years 1 to 9999."""
    timestamp = expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 SECOND") * seconds
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def utc_to_local(utc_timestamp: Column, time_zone: str) -> Column:
    """Convert a TIMESTAMP_NTZ from UTC to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def age_in_year(birthday: Column, year: int) -> Column:
    """Return ``year`` minus the birth year.

    The result is null unless ``birthday`` is a valid yyyy-MM-dd date whose year is at least
    ``EARLIEST_BIRTH_YEAR`` and before ``year``.
    """
    is_well_formed = birthday.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    birth_year = F.year(birthday.try_cast("date"))
    return when(
        is_well_formed & birth_year.between(EARLIEST_BIRTH_YEAR, year - 1),
        year - birth_year,
    )
