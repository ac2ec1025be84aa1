"""Strict parsing of raw strings into typed values. Invalid input becomes null and never raises.

Spark's casts accept more than the feeds allow ("1d", "0x1p3", "inf", control characters), so each cast is
guarded by a regex. The guard also avoids the cast's slow failure path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, replace, substring_index, when

# Characters allowed in numbers; the casts validate their order. An enumerated character class is one table lookup.
_INTEGER = r"[-+0123456789 \t\n\x0b\f\r]+"
_DECIMAL = r"[-+0123456789.eE \t\n\x0b\f\r]+"

_YEAR = r"(?!0000)\d{4}"
_SLASHED_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME_12H = r"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
_TIME_24H = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing line break, matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def non_empty(text: Column) -> Column:
    """Replace empty strings with null. Values are not trimmed because ids must match exactly."""
    return when(text != "", text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, ignoring surrounding whitespace."""
    return when(is_full_match(text, _INTEGER), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent, ignoring surrounding whitespace."""
    return when(is_full_match(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def _parse_slashed_date(text: Column) -> Column:
    """Reorder month/day/year and cast it, which is faster than format parsing and ignores the session parser policy."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return concat(substring_index(text, "/", -1), lit("-"), month_and_day).try_cast(
        "date"
    )


def parse_activity_date(text: Column) -> Column:
    """Parse a valid calendar date in `M/d/yyyy` format."""
    return when(is_full_match(text, _SLASHED_DATE), _parse_slashed_date(text))


def parse_sleep_date(text: Column) -> Column:
    """Parse the date from a sleep day in `M/d/yyyy[ h:mm:ss AM]` or `yyyy-MM-dd[ HH:mm:ss]` format."""
    date_part = substring_index(text, " ", 1)
    is_slashed = is_full_match(text, f"{_SLASHED_DATE}(?: {_TIME_12H})?")
    is_iso = is_full_match(text, f"{_ISO_DATE}(?: {_TIME_24H})?")
    return when(is_slashed, _parse_slashed_date(date_part)).when(
        is_iso, date_part.try_cast("date")
    )


def parse_sender_clock(text: Column) -> Column:
    """Parse a UTC timestamp in `yyyy-MM-ddTHH:mm:ss` format, with up to six optional fractional-second digits."""
    matches_format = is_full_match(text, rf"{_ISO_DATE}T{_TIME_24H}(?:\.\d{{1,6}})?")
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp"))


def is_midnight(sleep_day: Column) -> Column:
    """Check whether a valid sleep day string has no time component or is exactly midnight."""
    return (
        ~sleep_day.contains(" ")
        | sleep_day.endswith(" 12:00:00 AM")
        | sleep_day.endswith(" 00:00:00")
    )


_PARSERS = {
    "string": non_empty,
    "date": parse_activity_date,
    "int": parse_integer,
    "double": parse_decimal,
}


def parse_as(sql_type: str, text: Column) -> Column:
    """Parse a raw feed field with the parser for `sql_type`."""
    return _PARSERS[sql_type](text)
