"""Daily sleep totals and sleep efficiency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    try_divide,
    when,
)

from stridelake.functions.aggregates import pearson, total
from stridelake.functions.labels import ALL, coalesce_unknown
from stridelake.functions.parsing import is_midnight, non_empty, parse_sleep_date
from stridelake.schemas import SLEEP_MEASURES, USER_DAY

NIGHT_MEASURES = ("total_minutes_asleep", "total_time_in_bed")
ACCEPTED = "accepted"


def with_status(raw_sleep: DataFrame) -> DataFrame:
    """Add the parsed `sleep_date` and a validation `status` ('no_user', 'no_day' or 'accepted') to raw sleep rows."""
    date = parse_sleep_date(col("sleep_day"))
    status = (
        when(non_empty(col("user_id")).isNull(), "no_user")
        .when(date.isNull(), "no_day")
        .otherwise(ACCEPTED)
    )
    return raw_sleep.select(
        "user_id",
        "sleep_day",
        date.alias("sleep_date"),
        *SLEEP_MEASURES,
        status.alias("status"),
    )


def filter_dated_sleep(raw_sleep: DataFrame) -> DataFrame:
    """Keep the raw sleep rows with a user ID and a parseable `sleep_day`, adding its date as `activity_date`."""
    parsed = raw_sleep.withColumn("activity_date", parse_sleep_date(col("sleep_day")))
    return parsed.filter((col("user_id") != "") & col("activity_date").isNotNull())


def aggregate_daily_sleep(
    raw_sleep: DataFrame, *, distinct: bool = False, midnight_only: bool = False
) -> DataFrame:
    """Sum the three sleep measures per user-day, treating nulls as 0.

    Naps and exact duplicates are included by default. `distinct` deduplicates the rows first, and `midnight_only`
    excludes rows with a time other than midnight.
    """
    dated_sleep = filter_dated_sleep(raw_sleep.distinct() if distinct else raw_sleep)
    if midnight_only:
        dated_sleep = dated_sleep.filter(is_midnight(col("sleep_day")))
    return dated_sleep.groupBy(*USER_DAY).agg(
        *[total(measure).alias(measure) for measure in SLEEP_MEASURES]
    )


def _efficiency_aggregates() -> list[Column]:
    asleep_col, in_bed_col = NIGHT_MEASURES
    return [
        try_divide(F.sum(asleep_col), F.sum(in_bed_col)).alias("efficiency"),
        pearson(in_bed_col, asleep_col).alias("correlation"),
    ]


def compute_efficiency_by_user(raw_sleep: DataFrame) -> DataFrame:
    """Compute each user's sleep efficiency (time asleep / time in bed) and the correlation of the two across nights."""
    nights = aggregate_daily_sleep(raw_sleep.dropna(subset=NIGHT_MEASURES))
    return nights.groupBy("user_id").agg(
        count("*").alias("nights"),
        F.sum("total_minutes_asleep").alias("minutes_asleep"),
        F.sum("total_time_in_bed").alias("minutes_in_bed"),
        *_efficiency_aggregates(),
    )


def compute_efficiency_by_segment(
    sleep_days: DataFrame, user_segments: DataFrame
) -> DataFrame:
    """Compute sleep efficiency per step segment and overall ('All').

    Expects one row per user-day in `sleep_days` and one row per user in `user_segments`.
    """
    nights = sleep_days.dropna(subset=NIGHT_MEASURES).join(
        user_segments, "user_id", "left"
    )
    return (
        nights.withColumn(
            "user_segment",
            explode(array(coalesce_unknown(col("user_segment")), lit(ALL))),
        )
        .groupBy("user_segment")
        .agg(
            count("*").alias("nights"),
            count_distinct("user_id").alias("user_count"),
            *_efficiency_aggregates(),
        )
    )
