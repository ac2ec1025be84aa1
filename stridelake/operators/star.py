"""Star schema table definitions and the transformations that build them from cleaned activity and daily sleep."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    length,
    lit,
    month,
    sequence,
    unix_date,
    when,
    year,
)

from stridelake.functions.aggregates import coalesce_zero
from stridelake.functions.dates import (
    date_from_key,
    date_key,
    day_name,
    day_of_week,
    is_weekend,
    month_name,
)
from stridelake.functions.labels import activity_level
from stridelake.functions.scores import steps_sleep_score
from stridelake.schemas import (
    MEASURES,
    SLEEP_MEASURES,
    STORED_ACTIVITY_SCHEMA,
    STORED_SLEEP_SCHEMA,
    STORED_USERS_SCHEMA,
    USER_DAY,
)

MAX_ID_LENGTH = 50
FACT_KEY = ("user_id", "date_key")

# Declared maximum lengths of the star schema's string columns.
TEXT_WIDTHS = {
    "user_id": MAX_ID_LENGTH,
    "day_name": 10,
    "month_name": 10,
    "activity_id": 100,
    "sleep_id": 100,
    "activity_level": 20,
}


class StarTable(NamedTuple):
    """A star schema table definition. Every fact references `dim_user` by `user_id` and `dim_date` by `date_key`."""

    name: str
    schema: str
    primary_key: str | None
    is_fact: bool


DIM_USER = StarTable("dim_user", STORED_USERS_SCHEMA, "user_id", is_fact=False)
DIM_DATE = StarTable(
    "dim_date",
    "date_key int, full_date date, day_name string, day_of_week int, month_name string, month int, year int, "
    "is_weekend boolean",
    "date_key",
    is_fact=False,
)
FACT_ACTIVITY = StarTable(
    "fact_daily_activity", STORED_ACTIVITY_SCHEMA, "activity_id", is_fact=True
)
FACT_SLEEP = StarTable("fact_sleep", STORED_SLEEP_SCHEMA, "sleep_id", is_fact=True)
FACT_WELLNESS = StarTable(
    "fact_wellness_kpi",
    "user_id string, date_key int, wellness_score double, activity_level string",
    None,
    is_fact=True,
)
STAR_TABLES = (DIM_USER, DIM_DATE, FACT_ACTIVITY, FACT_SLEEP, FACT_WELLNESS)


def is_valid_id_length() -> Column:
    """Check that `user_id` fits the key column. Longer IDs are dropped, since truncating them could merge users."""
    return length("user_id") <= MAX_ID_LENGTH


def with_activity_date(fact_df: DataFrame) -> DataFrame:
    """Derive `activity_date` from a `date_key` generated by this module."""
    return fact_df.withColumn(
        "activity_date", date_from_key(col("date_key"), first_year=1)
    )


def with_date_key(user_days_df: DataFrame) -> DataFrame:
    """Filter to rows with a valid user ID length and derive `date_key` from `activity_date`."""
    return user_days_df.filter(is_valid_id_length()).withColumn(
        "date_key", date_key(col("activity_date"))
    )


def _row_id(name: str) -> Column:
    return concat_ws("_", "user_id", col("date_key").cast("string")).alias(name)


def build_activity_fact(user_days_df: DataFrame) -> DataFrame:
    """Build `fact_daily_activity` from typed activity with one row per user-day."""
    return with_date_key(user_days_df).select(
        _row_id("activity_id"), *FACT_KEY, *MEASURES
    )


def build_sleep_fact(daily_sleep_df: DataFrame) -> DataFrame:
    """Build `fact_sleep` from daily totals. Totals that overflow a 32-bit integer become null."""
    totals = [col(measure).try_cast("int").alias(measure) for measure in SLEEP_MEASURES]
    return with_date_key(daily_sleep_df).select(_row_id("sleep_id"), *FACT_KEY, *totals)


def build_wellness_fact(
    user_days_df: DataFrame, daily_sleep_df: DataFrame
) -> DataFrame:
    """Build `fact_wellness_kpi` with one row per activity user-day, scoring missing sleep as zero minutes."""
    joined_df = user_days_df.join(
        daily_sleep_df.select(*USER_DAY, "total_minutes_asleep"), list(USER_DAY), "left"
    )
    steps = col("total_steps")
    return with_date_key(joined_df).select(
        *FACT_KEY,
        steps_sleep_score(steps, coalesce_zero("total_minutes_asleep")).alias(
            "wellness_score"
        ),
        activity_level(steps).alias("activity_level"),
    )


def union_user_dates(*dfs: DataFrame) -> DataFrame:
    """Union the user IDs and dates used to build the dimensions, keeping only IDs of valid length."""
    return reduce(DataFrame.unionByName, [df.select(*USER_DAY) for df in dfs]).filter(
        is_valid_id_length()
    )


def build_user_dimension(user_dates_df: DataFrame) -> DataFrame:
    """Build `dim_user` with each user's earliest activity date as `first_seen_date`."""
    return user_dates_df.groupBy("user_id").agg(
        F.min("activity_date").alias("first_seen_date")
    )


def deduplicate_users(users_df: DataFrame) -> DataFrame:
    """Return one row per non-null `user_id`, keeping the earliest `first_seen_date`."""
    return (
        users_df.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.min("first_seen_date").alias("first_seen_date"))
    )


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Build `dim_date` with every date from the earliest to the latest `activity_date`."""
    epoch_day = unix_date("activity_date")
    bounds_df = dates_df.agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    )
    days_df = bounds_df.select(explode(sequence("first", "last")).alias("day"))
    return build_calendar_rows(
        days_df.select(date_from_unix_date("day").alias("activity_date"))
    )


def build_calendar_rows(dates_df: DataFrame) -> DataFrame:
    """Build a `dim_date` row for each `activity_date`."""
    date = col("activity_date")
    return dates_df.select(
        date_key(date).alias("date_key"),
        date.alias("full_date"),
        day_name(date).alias("day_name"),
        day_of_week(date).alias("day_of_week"),
        month_name(date).alias("month_name"),
        month(date).alias("month"),
        year(date).alias("year"),
        is_weekend(date).alias("is_weekend"),
    )


def merge_user_dimension(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge existing and new users into one row each, with the earliest `first_seen_date` and a `merge_action`."""
    combined_df = existing_df.dropna(subset="user_id").withColumn("stored", lit(True))
    combined_df = combined_df.unionByName(new_df.withColumn("stored", lit(False)))
    earliest_date = F.min("first_seen_date")
    earliest_existing_date = F.min(when(col("stored"), col("first_seen_date")))
    action = (
        when(~bool_or("stored"), "inserted")
        .when(earliest_date.eqNullSafe(earliest_existing_date), "unchanged")
        .otherwise("updated")
    )
    return combined_df.groupBy("user_id").agg(
        earliest_date.alias("first_seen_date"), action.alias("merge_action")
    )
