"""Type casting, validation and deduplication of activity reports, shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stridelake.functions.dates import date_from_key
from stridelake.functions.parsing import finite_or_null, parse_as
from stridelake.schemas import (
    ACTIVITY_FIELDS,
    ARCHIVE_POSITION,
    MEASURES,
    MESSAGE_COLUMNS,
    USER_DAY,
)

_SQL_TYPES = {field.column: field.sql_type for field in ACTIVITY_FIELDS}


def cast_activity_column(column: str) -> Column:
    """Cast a raw activity column to its schema type. Unparseable values and empty user IDs become null."""
    return parse_as(_SQL_TYPES[column], col(column))


def cast_activity(raw_df: DataFrame) -> DataFrame:
    """Cast any activity columns present to their schema types. No rows are dropped, and other columns pass through."""
    return raw_df.withColumns(
        {
            column: cast_activity_column(column)
            for column in raw_df.columns
            if column in _SQL_TYPES
        }
    )


def has_user_day() -> Column:
    """Check whether a typed row has a non-null user ID and activity date."""
    return col("user_id").isNotNull() & col("activity_date").isNotNull()


def get_rejection_reason(require_keys: bool = True) -> Column:
    """Return the first check that a raw report fails ('key', 'steps' or 'calories'), or null if it is valid."""

    def is_null_or_negative(column: str) -> Column:
        return coalesce(cast_activity_column(column) < 0, lit(True))

    is_missing_key = (
        cast_activity_column("user_id").isNull()
        | cast_activity_column("activity_date").isNull()
    )
    return (
        when(lit(require_keys) & is_missing_key, "key")
        .when(is_null_or_negative("total_steps"), "steps")
        .when(is_null_or_negative("calories"), "calories")
    )


def filter_valid_reports(raw_df: DataFrame, require_keys: bool = True) -> DataFrame:
    """Return typed reports that have a user ID, a valid date, and non-negative steps and calories.

    `require_keys=False` also keeps reports without a user ID or a date.
    """
    return cast_activity(raw_df.filter(get_rejection_reason(require_keys).isNull()))


def rejected_reports(bronze: DataFrame) -> DataFrame:
    """Return the invalid Bronze rows with their original values and an added `reason` column."""
    is_malformed = coalesce(*MESSAGE_COLUMNS).isNull()
    reason = get_rejection_reason()
    return bronze.filter(reason.isNotNull()).withColumn(
        "reason", when(is_malformed, "malformed").otherwise(reason)
    )


def build_arrival_order_struct(reports: DataFrame) -> Column:
    """Build a struct of a typed report's non-key columns that sorts by arrival, so `min` selects the first report.

    Ties are broken by archive position, if present, and then by the measures. The result is therefore deterministic
    regardless of partitioning.
    """
    sort_columns = (
        "kafka_timestamp",
        *ARCHIVE_POSITION,
        *MEASURES,
        "ingestion_timestamp",
    )
    return struct(*[column for column in sort_columns if column in reports.columns])


def deduplicate_reports(bronze: DataFrame, require_keys: bool = True) -> DataFrame:
    """Build Silver in a single batch by keeping the first valid report for each user-day.

    Using an aggregate instead of a window reduces a skewed key to one row per task before the shuffle.
    """
    valid_df = filter_valid_reports(bronze.drop("ingestion_timestamp"), require_keys)
    return (
        valid_df.groupBy(*USER_DAY)
        .agg(F.min(build_arrival_order_struct(valid_df)).alias("first"))
        .select(*USER_DAY, "first.*")
    )


def filter_valid_fact_rows(fact: DataFrame) -> DataFrame:
    """Return the fact rows that have a user ID and a valid date key, adding the parsed date as `activity_date`."""
    return fact.withColumn("activity_date", date_from_key(col("date_key"))).filter(
        has_user_day()
    )


def deduplicate_fact(
    fact: DataFrame, measures: Sequence[str], key: Sequence[str] = USER_DAY
) -> DataFrame:
    """Deduplicate a stored fact table, which has no enforced key constraints, to one row per user-day.

    Rows without a user ID or a valid date key are dropped. Duplicates are merged using each measure's maximum finite
    value. Each user then has at most one row per calendar date, which bounds the size of per-user windows.
    """
    dtypes = dict(fact.dtypes)
    values = {
        name: finite_or_null(col(name)) if dtypes[name] == "double" else col(name)
        for name in measures
    }
    return (
        filter_valid_fact_rows(fact)
        .groupBy(*key)
        .agg(*[F.max(value).alias(name) for name, value in values.items()])
    )


def get_stored_step_days(activity_fact: DataFrame) -> DataFrame:
    """Return the deduplicated user-days with non-null steps from the stored activity fact table."""
    return deduplicate_fact(
        activity_fact.filter(col("total_steps").isNotNull()), ["total_steps"]
    )
