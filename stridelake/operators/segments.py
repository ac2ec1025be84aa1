"""User segmentation by steps and engagement, and transitions between segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lead,
    trunc,
    when,
)

from stridelake.functions.labels import (
    ACTIVE_MINUTE_THRESHOLDS,
    ENGAGEMENT_LEVELS,
    STEP_THRESHOLDS,
    UNKNOWN,
    Thresholds,
    engagement,
    coalesce_unknown,
    user_segment,
)
from stridelake.schemas import USER_DAY
from stridelake.sources.scratch import materialize

ABSENT = "Absent"


def _group_by_user(activity: DataFrame) -> GroupedData:
    return activity.filter(col("user_id").isNotNull()).groupBy("user_id")


def active_minutes() -> Column:
    """Return the sum of very, fairly and lightly active minutes, or null if any of them is null."""
    return (
        col("very_active_minutes").cast("long")
        + col("fairly_active_minutes")
        + col("lightly_active_minutes")
    )


def compute_step_segments(
    activity: DataFrame,
    thresholds: Thresholds = STEP_THRESHOLDS,
    keep_missing_id: bool = False,
) -> DataFrame:
    """Compute each user's mean steps over all their typed rows and assign the corresponding segment.

    If `keep_missing_id` is set, rows with a null user ID form an additional group.
    """
    return (
        activity.groupBy("user_id") if keep_missing_id else _group_by_user(activity)
    ).agg(
        count("*").alias("row_count"),
        count("total_steps").alias("step_rows"),
        avg("total_steps").alias("mean_steps"),
        user_segment(avg("total_steps"), thresholds).alias("user_segment"),
    )


def with_user_segment(
    user_days: DataFrame, thresholds: Thresholds = STEP_THRESHOLDS
) -> DataFrame:
    """Add each user's segment. The input must be unique per user-day, which bounds the window partition size."""
    mean_steps = avg("total_steps").over(Window.partitionBy("user_id"))
    return user_days.withColumn("user_segment", user_segment(mean_steps, thresholds))


def compute_engagement_by_user(
    activity: DataFrame, thresholds: Thresholds = ACTIVE_MINUTE_THRESHOLDS
) -> DataFrame:
    """Compute each user's mean active minutes over all their typed rows and assign an engagement level."""
    return _group_by_user(activity.withColumn("active_minutes", active_minutes())).agg(
        count("active_minutes").alias("counted_rows"),
        avg("active_minutes").alias("mean_active_minutes"),
        engagement(avg("active_minutes"), thresholds).alias("engagement"),
    )


def pivot_engagement_by_segment(activity: DataFrame) -> DataFrame:
    """Count users by step segment (rows) and engagement level (columns)."""
    users = _group_by_user(activity).agg(
        coalesce_unknown(user_segment(avg("total_steps"))).alias("user_segment"),
        coalesce_unknown(engagement(avg(active_minutes()))).alias("engagement"),
    )
    count_exprs = [
        count_if(col("engagement") == level).alias(f"{level.lower()}_users")
        for level in (*ENGAGEMENT_LEVELS, UNKNOWN)
    ]
    return users.groupBy("user_segment").agg(
        *count_exprs, count("*").alias("user_count")
    )


def recompute_segments(old_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Compute each user's mean steps and segment before and after upserting `new_days` into `old_days`."""
    old_steps = old_days.select(*USER_DAY, col("total_steps").alias("old_steps"))
    new_steps = new_days.select(*USER_DAY, col("total_steps").alias("new_steps"))
    old_mean = avg("old_steps")
    new_mean = avg(coalesce("new_steps", "old_steps"))
    return (
        old_steps.join(new_steps, list(USER_DAY), "full")
        .groupBy("user_id")
        .agg(
            old_mean.alias("old_mean_steps"),
            user_segment(old_mean).alias("old_segment"),
            new_mean.alias("new_mean_steps"),
            user_segment(new_mean).alias("new_segment"),
        )
    )


def filter_changed_segments(segments: DataFrame) -> DataFrame:
    """Filter the output of `recompute_segments` to users who are new or whose segment changed."""
    return segments.filter(~col("old_segment").eqNullSafe(col("new_segment")))


def count_monthly_transitions(step_days: DataFrame) -> DataFrame:
    """Count users by month-to-month segment transition. Users with no data in the next month move to 'Absent'."""
    monthly_segments = step_days.groupBy(
        "user_id", trunc("activity_date", "month").alias("from_month")
    ).agg(user_segment(avg("total_steps")).alias("from_segment"))
    user_window = Window.partitionBy("user_id").orderBy("from_month")
    has_next_month = lead("from_month").over(user_window) == add_months("from_month", 1)
    transitions = materialize(
        monthly_segments.withColumn(
            "to_segment",
            when(has_next_month, lead("from_segment").over(user_window)).otherwise(
                ABSENT
            ),
        )
        .groupBy("from_month", "from_segment", "to_segment")
        .agg(count("*").alias("user_count"))
    )
    latest_month = transitions.agg(F.max("from_month")).scalar()
    segment_size = F.sum("user_count").over(
        Window.partitionBy("from_month", "from_segment")
    )
    return transitions.filter(col("from_month") < latest_month).withColumn(
        "move_share", col("user_count") / segment_size
    )
