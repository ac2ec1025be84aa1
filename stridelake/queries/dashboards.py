"""Named queries that feed dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import dashboards, wellness
from stridelake.operators.sleep import filter_dated_sleep
from stridelake.queries import inputs
from stridelake.queries import sql_parts as sql
from stridelake.sources.scratch import materialize
from stridelake.sources.tables import read_table


def _extract_sql(activity: str) -> str:
    return f"""
    SELECT user_id, activity_date, total_steps, calories,
        very_active_minutes, lightly_active_minutes, sedentary_minutes,
        coalesce(s.total_minutes_asleep, 0) AS total_minutes_asleep,
        coalesce(s.total_time_in_bed, 0) AS total_time_in_bed,
        CASE WHEN user_id IS NOT NULL THEN {sql.USER_SEGMENT} END AS user_segment,
        {sql.composite_score_sql("coalesce(s.total_minutes_asleep, 0)")} AS wellness_score
    FROM {activity} LEFT JOIN daily_sleep s USING (user_id, activity_date)
    """


def daily_wellness_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dashboard extract as a table, for consumers that do not need CSV.

    Returns every row of `activity_rows`, typed but unvalidated, with that day's sleep totals (0 if missing), the user
    segment and the composite score.
    """
    activity = inputs.load_exported_activity(spark, tables_dir)
    return wellness.build_wellness_extract(
        activity, inputs.load_exported_sleep_days(spark, tables_dir)
    )


DAILY_WELLNESS_SQL = f"WITH {sql.EXPORT}, {sql.DAILY_SLEEP} {_extract_sql('export')}"


def silver_wellness_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dashboard extract from validated, deduplicated activity data.

    Returns the columns of `daily_wellness_table` for the first valid Bronze report of each user-day.
    """
    activity = materialize(inputs.load_cleaned_bronze(spark, tables_dir))
    return wellness.build_wellness_extract(
        activity, inputs.load_exported_sleep_days(spark, tables_dir)
    )


SILVER_WELLNESS_SQL = f"WITH {sql.SILVER}, {sql.DAILY_SLEEP} {_extract_sql('silver')}"


def gold_kpi_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the Gold layer in one batch to validate or replace the streaming output.

    Returns the same rows as `gold_kpi_stream`.
    """
    return wellness.compute_row_kpis(inputs.load_cleaned_bronze(spark, tables_dir))


GOLD_KPI_SQL = f"WITH {sql.SILVER} SELECT {sql.GOLD_COLUMNS} FROM silver"


def segment_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily trend metrics for each user segment.

    Aggregates extract rows with a non-null date by date and segment ('Unknown' if missing): row count, distinct
    users, mean steps and sleep, and the mean and exact median of the composite score.
    """
    return wellness.compute_daily_trend_by_segment(
        daily_wellness_table(spark, tables_dir)
    )


SEGMENT_DAILY_TREND_SQL = f"""
SELECT activity_date, coalesce(user_segment, 'Unknown') AS user_segment, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count, avg(total_steps) AS mean_steps,
    avg(total_minutes_asleep) AS mean_minutes_asleep, avg(wellness_score) AS mean_score,
    quantile_cont(wellness_score, 0.5) AS median_score
FROM ({DAILY_WELLNESS_SQL}) WHERE activity_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_kpi_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a KPI cube by month and activity level for drill-down reporting.

    Returns counts of stored user-days, exact distinct users and goal days, plus total steps, distance, calories and
    minutes. Subtotals and the grand total are labeled 'All'. Days with a null step count have the level 'Unknown'.
    """
    return dashboards.compute_monthly_subtotals(
        inputs.load_activity_days(spark, tables_dir, dashboards.SUBTOTAL_MEASURES)
    )


MONTHLY_SUBTOTALS_SQL = f"""
WITH {sql.ACTIVITY_DAYS},
days AS (
    SELECT *, strftime(activity_date, '%Y-%m') AS month,
        coalesce({sql.step_class_sql("total_steps", "Highly Active")}, 'Unknown') AS level
    FROM activity_days)
SELECT coalesce(month, 'All') AS year_month, coalesce(level, 'All') AS activity_level, count(*) AS user_days,
    count(DISTINCT user_id) AS user_count, count(*) FILTER (total_steps >= 10000) AS goal_days,
    sum(total_steps)::BIGINT AS total_steps, sum(total_distance) AS total_distance, sum(calories) AS calories,
    sum(very_active_minutes)::BIGINT AS very_active_minutes,
    sum(fairly_active_minutes)::BIGINT AS fairly_active_minutes,
    sum(lightly_active_minutes)::BIGINT AS lightly_active_minutes, sum(sedentary_minutes)::BIGINT AS sedentary_minutes
FROM days GROUP BY CUBE (month, level) HAVING count(*) > 0
"""


def wellness_score_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure pairwise agreement between the three wellness scores.

    Covers stored user-days where all three scores are non-null. Returns one row per pair of scores with both means, the
    mean absolute difference and Pearson's r.
    """
    activity_days = inputs.load_activity_days(
        spark, tables_dir, dashboards.SCORE_INPUTS
    )
    return dashboards.compare_scores(
        activity_days, inputs.load_sleep_days(spark, tables_dir)
    )


SCORE_COMPARISON_SQL = f"""
WITH {sql.ACTIVITY_DAYS}, {sql.SLEEP_DAYS},
scores AS (
    SELECT {sql.ACTIVITY_SCORE} AS activity,
        {sql.composite_score_sql("coalesce(total_minutes_asleep, 0)")} AS composite,
        {sql.steps_sleep_score_sql()} AS steps_sleep
    FROM activity_days LEFT JOIN sleep_days USING (user_id, activity_date) WHERE activity + composite IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS score_a, '{b}' AS score_b, count(*) AS user_days, avg({a}) AS mean_a, avg({b}) AS mean_b,
    avg(abs({a} - {b})) AS mean_abs_gap, {sql.pearson_sql(a, b)} AS correlation FROM scores"""
    for a, b in (
        ("activity", "composite"),
        ("activity", "steps_sleep"),
        ("composite", "steps_sleep"),
    )
)


def activity_sleep_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify users whose scores are lowered by missing sleep data, or whose sleep has no matching activity.

    Returns one row per user in either export, counting the dates with activity only, sleep only or both.
    `sleep_coverage` is the fraction of activity dates that also have sleep data.
    """
    sleep = filter_dated_sleep(read_table(spark, tables_dir, "sleep_rows"))
    return dashboards.compute_sleep_coverage(
        inputs.load_exported_activity(spark, tables_dir), sleep
    )


SLEEP_COVERAGE_SQL = f"""
WITH {sql.EXPORT}, {sql.DAILY_SLEEP},
active AS (SELECT DISTINCT user_id, activity_date FROM export WHERE user_id IS NOT NULL AND activity_date IS NOT NULL)
SELECT user_id, count(*) FILTER (a.user_id = s.user_id) AS both_days,
    count(*) FILTER (s.user_id IS NULL) AS activity_only_days, count(*) FILTER (a.user_id IS NULL) AS sleep_only_days,
    both_days / nullif(both_days + activity_only_days, 0) AS sleep_coverage
FROM active a FULL JOIN daily_sleep s USING (user_id, activity_date) GROUP BY 1
"""


def user_wellness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute profile page metrics for every user in the user dimension.

    Returns one row per user, including users without facts: first-seen and last tracked dates, tracked days, mean and
    median steps, the day with the most steps (the earliest if tied), goal days, tracked nights and mean sleep.
    """
    return dashboards.build_user_profiles(
        read_table(spark, tables_dir, "stored_users"),
        inputs.load_activity_days(spark, tables_dir, ["total_steps"]),
        inputs.load_sleep_days(spark, tables_dir),
    )


USER_PROFILES_SQL = f"""
WITH {sql.STEP_DAYS}, {sql.SLEEP_DAYS}, {sql.USERS},
activity AS (
    SELECT user_id, count(*) AS days, max(activity_date) AS last_tracked_date, avg(total_steps) AS mean_steps,
        quantile_cont(total_steps::DOUBLE, 0.5) AS median_steps, count(*) FILTER (total_steps >= 10000) AS goals
    FROM activity_days GROUP BY 1),
best AS (
    SELECT user_id, total_steps AS best_steps, activity_date AS best_date FROM step_days
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY total_steps DESC, activity_date) = 1),
sleep AS (
    SELECT user_id, count(total_minutes_asleep) AS slept, avg(total_minutes_asleep) AS asleep
    FROM sleep_days GROUP BY 1)
SELECT user_id, first_seen_date, coalesce(days, 0) AS tracked_days, last_tracked_date, mean_steps, median_steps,
    best_steps, best_date, coalesce(goals, 0) AS goal_days, coalesce(slept, 0) AS nights, asleep AS mean_minutes_asleep
FROM users LEFT JOIN activity USING (user_id) LEFT JOIN best USING (user_id) LEFT JOIN sleep USING (user_id)
"""


def weekly_step_leaderboard(
    spark: SparkSession, tables_dir: str, places: int = 10
) -> DataFrame:
    """Rank users by total weekly steps.

    Returns the top `places` users for each Monday-to-Sunday week, with their step total and day count. Ties are
    broken by user ID, so ranks are unique.
    """
    return dashboards.rank_weekly_leaders(
        inputs.load_step_days(spark, tables_dir), places
    )


WEEKLY_LEADERS_SQL = f"""
WITH {sql.STEP_DAYS},
weeks AS (
    SELECT date_trunc('week', activity_date)::DATE AS week_start, user_id, sum(total_steps)::BIGINT AS week_steps,
        count(*)::INTEGER AS day_count
    FROM step_days GROUP BY ALL)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY week_steps DESC, user_id))::INTEGER AS place,
    user_id, week_steps, day_count
FROM weeks QUALIFY place <= 10
"""


def daily_step_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each user's daily steps against all users on the same date.

    Returns every stored user-day with a step count, along with the number of users on that date, the exact descending
    rank (ties share a rank) and the fraction of users with fewer steps.
    """
    return dashboards.compute_daily_ranks(inputs.load_step_days(spark, tables_dir))


DAILY_STANDING_SQL = f"""
WITH {sql.STEP_DAYS}
SELECT user_id, activity_date, total_steps, count(*) OVER (PARTITION BY activity_date) AS peer_count,
    rank() OVER (PARTITION BY activity_date ORDER BY total_steps DESC) AS step_rank,
    (rank() OVER (PARTITION BY activity_date ORDER BY total_steps) - 1) / peer_count AS share_below
FROM step_days
"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly user retention by cohort.

    Users are grouped by their first-seen week. Returns the active user count and retention rate per cohort and week,
    from the cohort week onward. Active users have a positive step count; weeks with no active users are omitted.
    """
    users, activity = (
        read_table(spark, tables_dir, name)
        for name in ("stored_users", "stored_activity")
    )
    return dashboards.compute_weekly_retention(users, activity)


COHORT_RETENTION_SQL = f"""
WITH {sql.STEP_DAYS}, {sql.USERS},
cohorts AS (
    SELECT user_id, date_trunc('week', first_seen_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM users)
SELECT cohort_week, ((activity_date - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM cohorts JOIN step_days USING (user_id) WHERE total_steps > 0 AND activity_date >= cohort_week GROUP BY 1, 2, 3
"""
