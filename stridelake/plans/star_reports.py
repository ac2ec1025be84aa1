"""Dashboard SQL queries over the star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode

from stridelake.functions.dates import date_from_key
from stridelake.operators import star
from stridelake.operators.cleaning import deduplicate_fact
from stridelake.schemas import MEASURES, SLEEP_MEASURES

_WEEKDAY_REPORT_SQL = """
SELECT d.day_of_week, d.day_name, d.is_weekend,
       count(*) AS user_days,
       count(DISTINCT a.user_id) AS user_count,
       avg(a.total_steps) AS mean_steps,
       avg(a.calories) AS mean_calories,
       count(s.total_minutes_asleep) AS nights,
       avg(s.total_minutes_asleep) AS mean_minutes_asleep,
       avg((a.total_steps / 10000 * 0.5D + coalesce(s.total_minutes_asleep, 0) / 60 / 8 * 0.5D) * 100)
           AS mean_wellness_score
FROM fact_daily_activity a
LEFT JOIN fact_sleep s ON s.user_id = a.user_id AND s.date_key = a.date_key
JOIN dim_user u ON u.user_id = a.user_id
JOIN dim_date d ON d.date_key = a.date_key
GROUP BY d.day_of_week, d.day_name, d.is_weekend
"""


def build_conformed_star(
    users_df: DataFrame, activity_df: DataFrame, sleep_df: DataFrame
) -> dict[str, DataFrame]:
    """Deduplicate users and facts on their unenforced keys, build `dim_date`, and return the tables by name.

    `dim_date` contains only dates present in the facts, so a sentinel key such as 99991231 adds one row, not millions.
    """
    date_keys_df = (
        activity_df.select("date_key").union(sleep_df.select("date_key")).distinct()
    )
    # Unlike a filter, `explode` is not pushed down to the scans, so parsing runs once per distinct key, not per row.
    dates_df = date_keys_df.select(
        explode(array_compact(array(date_from_key(col("date_key"))))).alias(
            "activity_date"
        )
    )
    return {
        star.DIM_USER.name: star.deduplicate_users(users_df),
        star.DIM_DATE.name: star.build_calendar_rows(dates_df),
        star.FACT_ACTIVITY.name: deduplicate_fact(activity_df, MEASURES, star.FACT_KEY),
        star.FACT_SLEEP.name: deduplicate_fact(sleep_df, SLEEP_MEASURES, star.FACT_KEY),
    }


def build_weekday_report(spark: SparkSession) -> DataFrame:
    """Aggregate activity, sleep and wellness of known users by day of week, using the session's star schema tables."""
    return spark.sql(_WEEKDAY_REPORT_SQL)
