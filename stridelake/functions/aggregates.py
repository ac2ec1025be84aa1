"""Aggregate expressions with well-defined results for empty, single-row and constant groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    isnan,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from stridelake.functions.parsing import finite_or_null

# After dividing by this factor, even the largest doubles can be squared and summed without overflow.
OVERFLOW_SCALE = 2.0**600


def with_overflow_fallback(unscaled: Column, scaled: Column) -> Column:
    """Return `unscaled` if finite, otherwise rescale `scaled`, computed from values divided by `OVERFLOW_SCALE`."""
    return coalesce(finite_or_null(unscaled), scaled * OVERFLOW_SCALE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for an empty or all-null group."""
    return coalesce_zero(F.sum(value))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if there are none."""
    return total(when(condition, value))


def varies(value: Column | str) -> Column:
    """Check whether the group has multiple distinct values. Unlike variance, this has no floating-point error."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r over rows with both values. Return null if either is constant, where `corr` would raise."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        varies(x) & varies(y) & ~isnan(r), when(F.abs(r) > 1, signum(r)).otherwise(r)
    )
