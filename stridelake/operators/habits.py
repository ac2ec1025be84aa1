"""Patterns in each user's history: trends, streaks, gaps, outliers and lagged correlations.

Inputs are always reduced to one row per user-day before a window is applied, so window partitions are bounded by the
number of calendar dates, regardless of how many reports a user sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    percentile,
    row_number,
    unix_date,
    when,
)

from stridelake.functions.aggregates import coalesce_zero
from stridelake.functions.scores import STEP_GOAL, steps_sleep_score
from stridelake.operators.cleaning import has_user_day
from stridelake.operators.statistics import compare_pairs
from stridelake.schemas import USER_DAY


def user_history_window() -> WindowSpec:
    """Return a window partitioned by user and ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("user_id").orderBy(unix_date("activity_date"))


def compute_rolling_trend(
    step_days: DataFrame, sleep_days: DataFrame, periods: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute the daily steps-and-sleep score and rolling means of steps and score over trailing calendar days."""
    user_days = step_days.join(sleep_days, list(USER_DAY), "left").withColumn(
        "wellness_score",
        steps_sleep_score(col("total_steps"), coalesce_zero("total_minutes_asleep")),
    )
    windows = {
        days: user_history_window().rangeBetween(1 - days, 0) for days in periods
    }
    return user_days.select(
        *USER_DAY,
        "wellness_score",
        *[
            count("*").over(window).cast("int").alias(f"days_{days}d")
            for days, window in windows.items()
        ],
        *[
            avg("total_steps").over(window).alias(f"mean_steps_{days}d")
            for days, window in windows.items()
        ],
        *[
            avg("wellness_score").over(window).alias(f"mean_score_{days}d")
            for days, window in windows.items()
        ],
    )


def find_streaks(step_days: DataFrame, step_goal: int = STEP_GOAL) -> DataFrame:
    """Find streaks of consecutive dates on which a user met the step goal, and flag each user's longest streak."""
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = unix_date("activity_date") - row_number().over(user_history_window())
    streaks = (
        step_days.filter(col("total_steps") >= step_goal)
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            F.min("activity_date").alias("start_date"),
            F.max("activity_date").alias("end_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("total_steps").alias("streak_steps"),
        )
    )
    length_window = Window.partitionBy("user_id").orderBy(
        desc("streak_days"), "start_date"
    )
    return streaks.drop("run").withColumn(
        "is_longest", row_number().over(length_window) == 1
    )


def find_wear_gaps(activity: DataFrame) -> DataFrame:
    """Find gaps between days with steps, and count the dates in each gap on which the tracker still reported."""
    user_days = (
        activity.filter(has_user_day())
        .groupBy(*USER_DAY)
        .agg(F.max("total_steps").alias("total_steps"))
        .withColumn("position", row_number().over(user_history_window()))
    )
    previous_date = F.lag("activity_date").over(user_history_window())
    gaps = user_days.filter(col("total_steps") > 0).select(
        "user_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("activity_date", 1).alias("gap_end"),
        (datediff("activity_date", previous_date) - 1).alias("gap_days"),
        (col("position") - F.lag("position").over(user_history_window()) - 1).alias(
            "reported_days"
        ),
    )
    return gaps.filter(col("gap_days") > 0)


def find_step_outliers(
    step_days: DataFrame, min_days: int = 14, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the user-days with step counts outside Tukey's fences, using each user's own quartiles."""
    steps = col("total_steps")
    user_window = Window.partitionBy("user_id")
    eligible_days = step_days.withColumns(
        {
            "days": count("*").over(user_window),
            "quartiles": percentile(steps, [0.25, 0.75]).over(user_window),
        }
    ).filter(col("days") >= min_days)
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    lower = q1 - iqr_multiplier * (q3 - q1)
    upper = q3 + iqr_multiplier * (q3 - q1)
    return eligible_days.filter(~steps.between(lower, upper)).select(
        *USER_DAY,
        steps,
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        when(steps < lower, "low").otherwise("high").alias("direction"),
    )


def compute_sleep_lag_correlations(
    sleep_days: DataFrame,
    activity_days: DataFrame,
    measures: Sequence[str],
    max_lag: int = 3,
) -> DataFrame:
    """Correlate minutes asleep with each measure up to `max_lag` days before or after, pooled across all users.

    Lagged values are computed in one sorted pass per user to avoid a join per lag.
    """
    lag_exprs = {
        (lag, measure): F.max(measure).over(
            user_history_window().rangeBetween(lag, lag)
        )
        for lag in range(-max_lag, max_lag + 1)
        for measure in measures
    }
    nights = (
        sleep_days.join(activity_days, list(USER_DAY), "full")
        .select("total_minutes_asleep", array(*lag_exprs.values()).alias("lagged"))
        .dropna(subset="total_minutes_asleep")
    )
    pairs = [
        (labels, col("total_minutes_asleep"), col("lagged")[index])
        for index, labels in enumerate(lag_exprs)
    ]
    pair_stats = compare_pairs(nights, pairs, "lag_days int, measure string")
    return pair_stats.select("lag_days", "measure", "pair_count", "correlation")
