"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    get,
    last_day,
    lit,
    make_date,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

# English names, in calendar order. `date_format` would convert via the session time zone, which may skip a date.
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTH_NAMES = "January February March April May June July August September October November December".split()


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def date_from_key(key: Column, first_year: int = 1000) -> Column:
    """Convert a yyyyMMdd key to a date, or null if invalid. By default the key must have eight digits."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    month_start = make_date(year, month, lit(1))
    is_valid_day = day.between(1, 28) | day.between(
        29, dayofmonth(last_day(month_start))
    )
    return when(
        year.between(first_year, 9999) & month.between(1, 12),
        when(is_valid_day, date_add(month_start, day - 1)),
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def arrival_lag_days(arrival_time: Column, activity_date: Column) -> Column:
    """Return the days from the activity date to the UTC arrival date; negative for future-dated reports."""
    return datediff(utc_date(arrival_time), activity_date)


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def day_of_week(date: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def day_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(_DAY_NAMES), weekday(date))


def month_name(date: Column) -> Column:
    """Return the full English name of the month."""
    return get(lit(_MONTH_NAMES), F.month(date) - 1)


def is_weekend(date: Column) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return day_of_week(date) >= 6
