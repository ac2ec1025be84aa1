"""Named queries that analyze patterns in each user's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.scores import STEP_GOAL
from stridelake.operators import habits
from stridelake.queries import inputs
from stridelake.queries import sql_parts as sql

_LAGGED_MEASURES = ("total_steps", "very_active_minutes", "sedentary_minutes")


def rolling_wellness_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rolling averages per user to smooth out daily fluctuations.

    Returns every stored user-day with a step count: its steps-and-sleep score, and the mean steps and score over 7- and
    28-day calendar windows ending on that date. Missing days are excluded rather than treated as 0.
    """
    return habits.compute_rolling_trend(
        inputs.load_step_days(spark, tables_dir),
        inputs.load_sleep_days(spark, tables_dir),
    )


ROLLING_TREND_SQL = f"""
WITH {sql.STEP_DAYS}, {sql.SLEEP_DAYS},
days AS (
    SELECT user_id, activity_date, total_steps, {sql.steps_sleep_score_sql()} AS wellness_score
    FROM step_days LEFT JOIN sleep_days USING (user_id, activity_date))
SELECT user_id, activity_date, wellness_score,
    (count(*) OVER week)::INTEGER AS days_7d, (count(*) OVER month)::INTEGER AS days_28d,
    avg(total_steps) OVER week AS mean_steps_7d, avg(total_steps) OVER month AS mean_steps_28d,
    avg(wellness_score) OVER week AS mean_score_7d, avg(wellness_score) OVER month AS mean_score_28d
FROM days
WINDOW week AS (PARTITION BY user_id ORDER BY activity_date RANGE INTERVAL 6 DAYS PRECEDING),
    month AS (PARTITION BY user_id ORDER BY activity_date RANGE INTERVAL 27 DAYS PRECEDING)
"""


def goal_streaks(
    spark: SparkSession, tables_dir: str, goal: int = STEP_GOAL
) -> DataFrame:
    """List each user's step goal streaks, for badges and personal records.

    A streak is one or more consecutive days with at least `goal` stored steps. Returns one row per streak with its date
    range, length and total steps; `is_longest` flags each user's longest streak (the earliest if tied).
    """
    return habits.find_streaks(inputs.load_step_days(spark, tables_dir), goal)


GOAL_STREAKS_SQL = f"""
WITH {sql.STEP_DAYS},
goals AS (SELECT * FROM step_days WHERE total_steps >= 10000),
starts AS (
    SELECT g.user_id, g.activity_date AS start_date
    FROM goals g ANTI JOIN goals eve ON eve.user_id = g.user_id AND eve.activity_date = g.activity_date - 1)
SELECT g.user_id, start_date, max(activity_date) AS end_date, count(*)::INTEGER AS streak_days,
    sum(total_steps)::BIGINT AS streak_steps,
    row_number() OVER (PARTITION BY g.user_id ORDER BY count(*) DESC, start_date) = 1 AS is_longest
FROM goals g ASOF JOIN starts s ON g.user_id = s.user_id AND g.activity_date >= s.start_date GROUP BY 1, 2
"""


def tracking_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the periods when users did not wear their tracker, and their durations.

    Returns one row per gap between a user's days with a positive step count in the export. `reported_days` counts the
    dates within the gap that still have an export row.
    """
    return habits.find_wear_gaps(inputs.load_exported_activity(spark, tables_dir))


TRACKING_GAPS_SQL = f"""
WITH {sql.EXPORT},
worn AS (SELECT DISTINCT user_id, activity_date FROM export WHERE user_id IS NOT NULL AND total_steps > 0),
gaps AS (
    SELECT user_id, activity_date + 1 AS gap_start,
        lead(activity_date) OVER (PARTITION BY user_id ORDER BY activity_date) - 1 AS gap_end
    FROM worn QUALIFY gap_start <= gap_end)
SELECT g.user_id, gap_start, gap_end, (gap_end - gap_start + 1)::INTEGER AS gap_days,
    count(DISTINCT activity_date)::INTEGER AS reported_days
FROM gaps g LEFT JOIN export e ON e.user_id = g.user_id AND activity_date BETWEEN gap_start AND gap_end GROUP BY ALL
"""


def unusual_step_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect outliers in each user's daily step counts.

    Returns the stored days with steps more than 1.5 interquartile ranges below the user's Q1 or above their Q3, with
    both fences and the outlier direction. Users with fewer than 14 days of data are excluded.
    """
    return habits.find_step_outliers(inputs.load_step_days(spark, tables_dir))


UNUSUAL_STEP_DAYS_SQL = f"""
WITH {sql.STEP_DAYS},
quartiles AS (
    SELECT user_id, quantile_cont(total_steps::DOUBLE, 0.25) AS q1, quantile_cont(total_steps::DOUBLE, 0.75) AS q3
    FROM step_days GROUP BY 1 HAVING count(*) >= 14)
SELECT user_id, activity_date, total_steps, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    CASE WHEN total_steps < lower_fence THEN 'low' WHEN total_steps > upper_fence THEN 'high' END AS direction
FROM step_days JOIN quartiles USING (user_id) WHERE direction IS NOT NULL
"""


def sleep_activity_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lagged correlations between sleep and earlier or later activity.

    Returns Pearson's r, pooled across all stored users, between minutes asleep and each of steps, very active minutes
    and sedentary minutes `lag_days` later, for lags from -3 to 3. Pairs with a missing day are excluded.
    """
    activity_days = inputs.load_activity_days(spark, tables_dir, _LAGGED_MEASURES)
    return habits.compute_sleep_lag_correlations(
        inputs.load_sleep_days(spark, tables_dir), activity_days, _LAGGED_MEASURES
    )


SLEEP_LAG_CORRELATION_SQL = f"WITH {sql.ACTIVITY_DAYS}, {sql.SLEEP_DAYS} " + " UNION ALL ".join(
    f"""SELECT ({lag})::INTEGER AS lag_days, '{measure}' AS measure, count(*) AS pair_count,
        {sql.pearson_sql("total_minutes_asleep", measure)} AS correlation
    FROM sleep_days s JOIN activity_days a ON a.user_id = s.user_id AND a.activity_date = s.activity_date + ({lag})
    WHERE total_minutes_asleep IS NOT NULL AND {measure} IS NOT NULL"""
    for lag in range(-3, 4)
    for measure in _LAGGED_MEASURES
)
