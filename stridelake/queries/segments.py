"""Named queries that segment users and compare the segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import segments, sleep
from stridelake.queries import inputs
from stridelake.queries import sql_parts as sql
from stridelake.sources.scratch import new_run_folder, write_and_reopen
from stridelake.sources.tables import read_table


def user_step_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign users to one of three segments by mean step count.

    Returns one row per user in the export, with the mean of all their parseable step counts, including duplicates and
    zeros. The segment is null for users with no step counts.
    """
    return segments.compute_step_segments(
        inputs.load_exported_activity(spark, tables_dir)
    )


STEP_SEGMENTS_SQL = f"""
WITH {sql.EXPORT}
SELECT user_id, count(*) AS row_count, count(total_steps) AS step_rows, avg(total_steps) AS mean_steps,
    {sql.step_class_sql("mean_steps")} AS user_segment
FROM export WHERE user_id IS NOT NULL GROUP BY user_id
"""


def engagement_segments(
    spark: SparkSession,
    tables_dir: str,
    medium_from: float = 180.0,
    high_from: float = 240.0,
) -> DataFrame:
    """Assign users to one of three engagement levels by mean daily active minutes.

    Sums very, fairly and lightly active minutes on the export rows that have all three. Returns one row per user with
    their mean and level: 'Medium' from `medium_from` minutes, 'High' from `high_from`, otherwise 'Low'.
    """
    return segments.compute_engagement_by_user(
        inputs.load_exported_activity(spark, tables_dir), (medium_from, high_from)
    )


ENGAGEMENT_SEGMENTS_SQL = f"""
WITH {sql.EXPORT}
SELECT user_id, count({sql.ACTIVE_MINUTES}) AS counted_rows, avg({sql.ACTIVE_MINUTES}) AS mean_active_minutes,
    {sql.engagement_sql("mean_active_minutes")} AS engagement
FROM export WHERE user_id IS NOT NULL GROUP BY user_id
"""


def segment_engagement_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate the export's users by step segment and engagement level.

    Returns one row per step segment, with a user count for each engagement level. Both dimensions have an unknown
    category for users whose mean is null.
    """
    return segments.pivot_engagement_by_segment(
        inputs.load_exported_activity(spark, tables_dir)
    )


SEGMENT_ENGAGEMENT_MATRIX_SQL = f"""
SELECT coalesce(user_segment, 'Unknown') AS user_segment,
    count(*) FILTER (engagement = 'Low') AS low_users, count(*) FILTER (engagement = 'Medium') AS medium_users,
    count(*) FILTER (engagement = 'High') AS high_users, count(*) FILTER (engagement IS NULL) AS unknown_users,
    count(*) AS user_count
FROM ({STEP_SEGMENTS_SQL}) JOIN ({ENGAGEMENT_SEGMENTS_SQL}) USING (user_id) GROUP BY 1
"""


def segment_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find users whose segment changes once the latest data is applied.

    Merges cleaned Bronze user-days with the stored ones, giving Bronze precedence, and writes every user's old and new
    segment. Returns the users whose segment differs, including new users.
    """
    stored_df = inputs.load_step_days(spark, tables_dir)
    updates_df = inputs.load_cleaned_bronze(spark, tables_dir)
    refreshed_df = segments.recompute_segments(stored_df, updates_df)
    return segments.filter_changed_segments(
        write_and_reopen(refreshed_df, new_run_folder(spark, "user_segments"))
    )


SEGMENT_CHANGES_SQL = f"""
WITH {sql.STEP_DAYS}, {sql.SILVER},
all_days AS (
    SELECT user_id, total_steps FROM step_days ANTI JOIN silver USING (user_id, activity_date)
    UNION ALL SELECT user_id, total_steps FROM silver),
before AS (SELECT user_id, avg(total_steps) AS old_mean_steps FROM step_days GROUP BY ALL),
after AS (SELECT user_id, avg(total_steps) AS new_mean_steps FROM all_days GROUP BY ALL)
SELECT user_id, old_mean_steps, {sql.step_class_sql("old_mean_steps")} AS old_segment,
    new_mean_steps, {sql.step_class_sql("new_mean_steps")} AS new_segment
FROM after LEFT JOIN before USING (user_id) WHERE old_segment IS DISTINCT FROM new_segment
"""


def segment_monthly_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count month-over-month user transitions between segments.

    Segments are computed from each month's stored days. Returns, per month and segment, the count and share of users in
    each segment the next month, or 'Absent'. The latest month is excluded because it has no following month yet.
    """
    return segments.count_monthly_transitions(inputs.load_step_days(spark, tables_dir))


MONTHLY_TRANSITIONS_SQL = f"""
WITH {sql.STEP_DAYS},
months AS (
    SELECT user_id, date_trunc('month', activity_date)::DATE AS month,
        {sql.step_class_sql("avg(total_steps)")} AS segment
    FROM step_days GROUP BY 1, 2)
SELECT a.month AS from_month, a.segment AS from_segment, coalesce(b.segment, 'Absent') AS to_segment,
    count(*) AS user_count, count(*) / sum(count(*)) OVER (PARTITION BY a.month, a.segment) AS move_share
FROM months a LEFT JOIN months b ON b.user_id = a.user_id AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.month < (SELECT max(month) FROM months) GROUP BY 1, 2, 3
"""


def sleep_efficiency_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each user's sleep efficiency: minutes asleep divided by minutes in bed.

    Export rows with both measures are summed per night. Returns one row per user with both totals, their uncapped
    ratio, and Pearson's r between the nightly values, which is null if either measure is constant.
    """
    return sleep.compute_efficiency_by_user(read_table(spark, tables_dir, "sleep_rows"))


SLEEP_EFFICIENCY_BY_USER_SQL = f"""
WITH {sql.DAILY_SLEEP},
nights AS (
    SELECT user_id, activity_date, sum(total_minutes_asleep) AS asleep, sum(total_time_in_bed) AS in_bed
    FROM dated_sleep WHERE total_minutes_asleep IS NOT NULL AND total_time_in_bed IS NOT NULL GROUP BY ALL)
SELECT user_id, count(*) AS nights, sum(asleep)::BIGINT AS minutes_asleep, sum(in_bed)::BIGINT AS minutes_in_bed,
    minutes_asleep / nullif(minutes_in_bed, 0) AS efficiency, {sql.pearson_sql("asleep", "in_bed")} AS correlation
FROM nights GROUP BY user_id
"""


def sleep_efficiency_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute sleep efficiency per step segment from the stored fact tables.

    Returns one row per segment ('Unknown' for users without step data) plus an 'All' row, with the night count, user
    count, ratio of minutes asleep to minutes in bed, and Pearson's r between those two measures.
    """
    user_segments_df = segments.compute_step_segments(
        inputs.load_step_days(spark, tables_dir)
    )
    return sleep.compute_efficiency_by_segment(
        inputs.load_sleep_days(spark, tables_dir, sleep.NIGHT_MEASURES),
        user_segments_df,
    )


SLEEP_EFFICIENCY_BY_SEGMENT_SQL = f"""
WITH {sql.STEP_DAYS}, {sql.SLEEP_DAYS},
segments AS (SELECT user_id, {sql.step_class_sql("avg(total_steps)")} AS segment FROM step_days GROUP BY user_id),
nights AS (
    SELECT user_id, unnest([coalesce(segment, 'Unknown'), 'All']) AS user_segment,
        total_minutes_asleep AS asleep, total_time_in_bed AS in_bed
    FROM sleep_days LEFT JOIN segments USING (user_id) WHERE asleep IS NOT NULL AND in_bed IS NOT NULL)
SELECT user_segment, count(*) AS nights, count(DISTINCT user_id) AS user_count,
    sum(asleep) / nullif(sum(in_bed), 0) AS efficiency, {sql.pearson_sql("asleep", "in_bed")} AS correlation
FROM nights GROUP BY user_segment
"""
