"""Tables maintained by streaming aggregations.

Each is one aggregation in update mode. Spark partially aggregates rows before the shuffle, so a hot key costs one row
per task, and only the keys that a micro-batch changes are written. None has a watermark, because reports arrive up to
a year late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.aggregates import coalesce_zero, total
from stridelake.functions.dates import arrival_lag_days, utc_date, utc_midnight
from stridelake.functions.labels import user_segment
from stridelake.functions.scores import STEP_GOAL, activity_score, composite_score
from stridelake.operators.cleaning import (
    build_arrival_order_struct,
    cast_activity_column,
    filter_valid_reports,
    get_rejection_reason,
)
from stridelake.operators.messages import decode_messages
from stridelake.operators.sleep import filter_dated_sleep
from stridelake.operators.wellness import KPI_MEASURES, daily_kpi, compute_row_kpis
from stridelake.schemas import GOLD_SCHEMA, MEASURES, USER_BUCKET, USER_DAY
from stridelake.sources.batch_folder import UpsertFolder
from stridelake.streaming.runtime import Layer


@dataclass(frozen=True)
class LiveTable:
    """An aggregation that supports batch and streaming input, with its target table's schema, keys and partitioning."""

    aggregate: Callable[..., DataFrame]
    schema: str
    keys: tuple[str, ...]
    part_by: str = "unix_date(activity_date)"

    def start(self, layer: Layer, *streams: DataFrame, **parameters) -> StreamingQuery:
        """Start a query that aggregates the streams and upserts each micro-batch into the layer."""
        return layer.for_each_batch(
            self.aggregate(*streams, **parameters), self._folder(layer).upsert
        )

    def read(self, spark: SparkSession, layer: Layer) -> DataFrame:
        """Read the full table as of the last completed micro-batch."""
        return self._folder(layer).read(spark)

    def _folder(self, layer: Layer) -> UpsertFolder:
        return UpsertFolder(layer.path, self.schema, self.keys, self.part_by)


def newest_kpi(messages: DataFrame) -> DataFrame:
    """Compute daily KPIs from the latest valid message per user-day, regardless of read order."""
    latest_report = F.max(
        struct("kafka_timestamp", "topic_partition", "topic_offset", *KPI_MEASURES)
    )
    latest_df = (
        filter_valid_reports(decode_messages(messages))
        .groupBy(*USER_DAY)
        .agg(latest_report.alias("newest"), count("*").alias("report_count"))
        .select(*USER_DAY, "newest.*", "report_count")
        .withColumnRenamed("kafka_timestamp", "updated_at")
    )
    return compute_row_kpis(latest_df, "updated_at", "report_count")


def wellness_with_sleep(bronze: DataFrame, sleep_rows: DataFrame) -> DataFrame:
    """Compute each user-day's composite score from its first valid report and any sleep records received so far.

    A stream-stream outer join would delay a score until no more sleep records could match. Aggregating the
    union emits the score immediately and updates it whenever more sleep records arrive.
    """
    # Measures after this one could only break ties between reports that give the same result.
    ordering_measures = MEASURES[: MEASURES.index("very_active_minutes") + 1]
    valid_df = filter_valid_reports(bronze).select(
        *USER_DAY, "kafka_timestamp", *ordering_measures
    )
    reports_df = valid_df.select(
        *USER_DAY, build_arrival_order_struct(valid_df).alias("report")
    )
    sleep_df = filter_dated_sleep(sleep_rows).select(
        *USER_DAY, coalesce_zero("total_minutes_asleep").alias("asleep")
    )
    daily_df = (
        reports_df.unionByName(sleep_df, allowMissingColumns=True)
        .groupBy(*USER_DAY)
        .agg(F.min("report").alias("first"), F.sum("asleep").alias("asleep"))
    )
    steps = col("first.total_steps")
    very_active = col("first.very_active_minutes")
    return daily_df.filter(col("first").isNotNull()).select(
        *USER_DAY,
        steps,
        very_active,
        coalesce_zero("asleep").alias("total_minutes_asleep"),
        col("asleep").isNotNull().alias("has_sleep"),
        composite_score(steps, very_active, coalesce_zero("asleep")).alias(
            "wellness_score"
        ),
    )


def running_segments(silver: DataFrame) -> DataFrame:
    """Compute each user's mean steps over all accepted days and assign the corresponding segment."""
    mean_steps = F.sum("total_steps") / count("*")
    return silver.groupBy("user_id").agg(
        count("*").alias("day_count"),
        F.sum("total_steps").alias("total_steps"),
        F.max("activity_date").alias("last_date"),
        mean_steps.alias("mean_steps"),
        user_segment(mean_steps).alias("user_segment"),
    )


def sliding_kpi(silver: DataFrame, days: int = 7, goal: int = STEP_GOAL) -> DataFrame:
    """Aggregate all users' steps, goal days and activity scores over activity-date windows that slide by one day."""
    steps = col("total_steps")
    windowed_df = silver.groupBy(
        window(utc_midnight(col("activity_date")), f"{days} days", "1 day")
    ).agg(
        count("*").alias("user_days"),
        F.sum(steps).alias("total_steps"),
        count_if(steps >= goal).alias("goal_days"),
        avg(activity_score(steps, col("sedentary_minutes"))).alias(
            "mean_wellness_score"
        ),
    )
    return windowed_df.select(
        utc_date(col("window.start")).alias("window_start"), *windowed_df.columns[1:]
    )


def hourly_throughput(messages: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute topic volume per UTC hour, split into malformed, rejected and valid (including late) messages."""
    validated_df = decode_messages(messages).withColumn(
        "valid", get_rejection_reason().isNull()
    )
    is_valid = col("valid")
    is_well_formed = col("well_formed")
    is_late = (
        arrival_lag_days(col("kafka_timestamp"), cast_activity_column("activity_date"))
        > late_after_days
    )
    hourly_df = validated_df.groupBy(window("kafka_timestamp", "1 hour")).agg(
        count("*").alias("message_count"),
        total(F.length("payload")).alias("payload_bytes"),
        count_if(~is_well_formed).alias("malformed_count"),
        count_if(is_well_formed & ~is_valid).alias("rejected_count"),
        count_if(is_valid).alias("valid_count"),
        count_if(is_valid & is_late).alias("late_count"),
    )
    return hourly_df.select(
        col("window.start").alias("hour_start"), *hourly_df.columns[1:]
    )


def _extend_streak(run: Column, date: Column) -> Column:
    length = when(datediff(date, run["end"]) == 1, run["length"] + 1).otherwise(1)
    return struct(
        date.alias("end"),
        length.alias("length"),
        greatest(run["longest"], length).alias("longest"),
    )


def current_streaks(bronze: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Compute each user's current and longest streak of days meeting the step goal.

    A late report can merge two streaks, so the state is the user's set of goal dates, at most one per calendar day.
    """
    goal_date = when(col("total_steps") >= goal, col("activity_date"))
    users_df = (
        filter_valid_reports(bronze)
        .groupBy("user_id")
        .agg(
            F.max("activity_date").alias("last_date"),
            collect_set(goal_date).alias("goal_dates"),
        )
    )
    empty_streak = struct(
        lit(None).cast("date").alias("end"),
        lit(0).alias("length"),
        lit(0).alias("longest"),
    )
    return users_df.withColumn(
        "run", F.aggregate(sort_array("goal_dates"), empty_streak, _extend_streak)
    ).select(
        "user_id",
        "last_date",
        array_size("goal_dates").alias("goal_days"),
        when(col("run.end") == col("last_date"), col("run.length"))
        .otherwise(0)
        .alias("current_streak"),
        col("run.longest").alias("longest_streak"),
    )


DAILY_KPI = LiveTable(daily_kpi, GOLD_SCHEMA, USER_DAY)
LATEST_KPI = LiveTable(
    newest_kpi, f"{GOLD_SCHEMA}, updated_at timestamp, report_count bigint", USER_DAY
)
WELLNESS_WITH_SLEEP = LiveTable(
    wellness_with_sleep,
    "user_id string, activity_date date, total_steps int, very_active_minutes int, total_minutes_asleep bigint, "
    "has_sleep boolean, wellness_score double",
    USER_DAY,
)
RUNNING_SEGMENTS = LiveTable(
    running_segments,
    "user_id string, day_count bigint, total_steps bigint, last_date date, mean_steps double, user_segment string",
    ("user_id",),
    USER_BUCKET,
)
SLIDING_KPI = LiveTable(
    sliding_kpi,
    "window_start date, user_days bigint, total_steps bigint, goal_days bigint, mean_wellness_score double",
    ("window_start",),
    "year(window_start)",
)
HOURLY_THROUGHPUT = LiveTable(
    hourly_throughput,
    "hour_start timestamp, message_count bigint, payload_bytes bigint, malformed_count bigint, "
    "rejected_count bigint, valid_count bigint, late_count bigint",
    ("hour_start",),
    "unix_seconds(hour_start) div (365 * 86400)",
)
CURRENT_STREAKS = LiveTable(
    current_streaks,
    "user_id string, last_date date, goal_days int, current_streak int, longest_streak int",
    ("user_id",),
    USER_BUCKET,
)


def start_kpi_console(
    silver: DataFrame, layer: Layer, num_rows: int = 20
) -> StreamingQuery:
    """Print up to `num_rows` of the KPI rows updated by each micro-batch, latest dates first.

    Spark's console sink collects the whole batch on the driver to print a few rows; this fetches only the rows shown.
    """

    def show_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.orderBy(desc("activity_date"), "user_id").limit(num_rows).show(
            num_rows, truncate=False
        )

    return layer.for_each_batch(daily_kpi(silver), show_batch)
