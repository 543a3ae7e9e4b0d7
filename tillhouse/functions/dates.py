"""Helpers for dates and TIMESTAMP_NTZ values.

Spark's `date_format`, `date_trunc` and `timestampdiff` convert TIMESTAMP_NTZ values through the session time zone,
which shifts times that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = Literal["day", "month"]

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
DATE_REGEX = rf"\A{_DATE_PATTERN}\z"
TIMESTAMP_REGEX = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, converting timezone-aware values to UTC first."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, or return null. A plain cast would also accept padded and partial dates."""
    return F.when(text.rlike(DATE_REGEX), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with a `T` or space separator and no time zone, returning null if invalid."""
    return F.when(text.rlike(TIMESTAMP_REGEX), text.try_cast("timestamp_ntz"))


def timestamp_text(at: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(at.cast("string"), ".", 1)


def seconds_since_year_zero(at: Column) -> Column:
    """Return whole seconds since year zero. The value is never negative, so truncation always rounds down."""
    return (at - F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")).cast("bigint")


def time_bucket(at: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.floor(seconds_since_year_zero(at) / bucket_seconds)


def hour_start(at: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(at))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_key(day: Column) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def period_key(day: Column, period: Period) -> Column:
    """Return the date key or month key, depending on `period`."""
    return date_key(day) if period == "day" else month_key(day)


def key_date(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5
