"""Named queries that load, merge, validate and report on the star schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import star
from stridelake.operators.cleaning import filter_valid_reports
from stridelake.operators.keys import check_stored_keys
from stridelake.operators.sleep import filter_dated_sleep
from stridelake.plans.merging import merge_users, upsert_fact
from stridelake.plans.star_reports import build_conformed_star, build_weekday_report
from stridelake.plans.warehouse import (
    Warehouse,
    load_star,
    publish_star,
    register_views,
    repair_star,
    update_star,
)
from stridelake.queries import inputs
from stridelake.queries import sql_parts as sql
from stridelake.sources.parquet_table import ParquetTable
from stridelake.sources.scratch import new_run_folder
from stridelake.sources.tables import read_table


def _create_table(table: star.StarTable, df: DataFrame) -> ParquetTable:
    """Write the DataFrame to the given table in a new warehouse."""
    parquet_table = Warehouse(new_run_folder(df.sparkSession, "star")).table(table)
    parquet_table.replace(df)
    return parquet_table


def _load_user_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load user-date pairs for the dimensions. Deduplication is skipped because duplicates do not affect them."""
    bronze_df, sleep_df = (
        read_table(spark, tables_dir, name)
        for name in ("bronze_activity", "sleep_rows")
    )
    return star.union_user_dates(
        filter_valid_reports(bronze_df), filter_dated_sleep(sleep_df)
    )


def _publish_to_new_database(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return publish_star(spark, warehouse, f"star_{uuid.uuid4().hex}")


def _fact_totals_sql(table: str, measure: str) -> str:
    return f"""
    SELECT '{table}', count(*), count(DISTINCT user_id), min(full_date), max(full_date), sum({measure})::DOUBLE, 0
    FROM {table} JOIN dim_date USING (date_key)"""


_STAR = (
    f"{sql.SILVER}, {sql.DAILY_SLEEP}, {sql.star_tables_sql('silver', 'daily_sleep')}"
)
_STORED = f"{sql.USERS}, {sql.ACTIVITY_DAYS}, {sql.SLEEP_DAYS}"
_KNOWN_USERS = "SELECT * FROM users WHERE length(user_id) <= 50"
_CONTROL_TOTALS = f"""
SELECT 'dim_user' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    min(first_seen_date) AS first_date, max(first_seen_date) AS last_date, NULL::DOUBLE AS control_total,
    0::BIGINT AS key_violations
FROM dim_user
UNION ALL SELECT 'dim_date', count(*), NULL, min(full_date), max(full_date), NULL, 0 FROM dim_date
UNION ALL {_fact_totals_sql("fact_daily_activity", "total_steps")}
UNION ALL {_fact_totals_sql("fact_sleep", "total_minutes_asleep")}
UNION ALL {_fact_totals_sql("fact_wellness_kpi", "wellness_score")}
"""


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a full load of the warehouse from Bronze and the sleep export, and publish it for SQL queries.

    Returns one row of control totals per table for source reconciliation: row and user counts, date range, key
    violations and, for facts, the sum of steps, minutes asleep or scores. Rows whose ID exceeds the star schema's
    length limit are rejected.
    """
    bronze_df, sleep_df = (
        read_table(spark, tables_dir, name)
        for name in ("bronze_activity", "sleep_rows")
    )
    warehouse = Warehouse(new_run_folder(spark, "star"))
    load_star(bronze_df, sleep_df, warehouse)
    return _publish_to_new_database(spark, warehouse)


STAR_CONTROL_TOTALS_SQL = f"WITH {_STAR} {_CONTROL_TOTALS}"


def star_schema_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a warehouse that satisfies all key constraints from the stored tables, which never enforced them.

    Removes duplicates, adds missing users, and derives the date dimension and the wellness fact. Rows without a valid
    ID or date key are rejected. Returns control totals as described in `star_schema_load`.
    """
    warehouse = Warehouse(new_run_folder(spark, "star"))
    repair_star(*inputs.load_stored_star(spark, tables_dir), warehouse)
    return _publish_to_new_database(spark, warehouse)


REPAIRED_STAR_TOTALS_SQL = f"""
WITH {_STORED}, {sql.star_tables_sql("activity_days", "sleep_days", _KNOWN_USERS)} {_CONTROL_TOTALS}
"""


def star_schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally merge new activity and sleep data into all five tables, rewriting only the affected dates.

    Starts from a repaired copy of the stored tables. New user-days replace stored ones, and wellness scores are
    recomputed for their dates. Returns control totals as described in `star_schema_load`.
    """
    bronze_df, sleep_df = (
        read_table(spark, tables_dir, name)
        for name in ("bronze_activity", "sleep_rows")
    )
    warehouse = Warehouse(new_run_folder(spark, "star"))
    repair_star(*inputs.load_stored_star(spark, tables_dir), warehouse)
    update_star(bronze_df, sleep_df, warehouse)
    return _publish_to_new_database(spark, warehouse)


MERGED_STAR_TOTALS_SQL = f"""
WITH {_STORED}, {sql.SILVER}, {sql.DAILY_SLEEP},
days AS (
    SELECT * FROM silver UNION ALL BY NAME SELECT * FROM activity_days ANTI JOIN silver USING (user_id, activity_date)),
nights AS (
    SELECT * REPLACE (TRY_CAST(total_minutes_asleep AS INTEGER) AS total_minutes_asleep) FROM daily_sleep
    UNION ALL SELECT * FROM sleep_days ANTI JOIN daily_sleep USING (user_id, activity_date)),
{sql.star_tables_sql("days", "nights", _KNOWN_USERS)} {_CONTROL_TOTALS}
"""


def dim_user_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load `dim_user` with every user that the fact tables can reference.

    Returns one row per ID of up to 50 characters that has a valid Bronze report or a dated sleep row.
    `first_seen_date` is the earliest event date, not the earliest ingestion date.
    """
    return _create_table(
        star.DIM_USER, star.build_user_dimension(_load_user_dates(spark, tables_dir))
    ).read(spark)


DIM_USER_SQL = f"WITH {_STAR} SELECT * FROM dim_user"


def dim_date_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load `dim_date`, so that reports can group by weekday or month and show days without data.

    Returns one row per date in the facts' date range, with its yyyyMMdd key, English names, numeric date parts
    (Monday is 1) and a weekend flag.
    """
    return _create_table(
        star.DIM_DATE, star.build_date_dimension(_load_user_dates(spark, tables_dir))
    ).read(spark)


DIM_DATE_SQL = f"WITH {_STAR} SELECT * FROM dim_date"


def fact_activity_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a full load of `fact_daily_activity` from Bronze.

    Returns one row per user-day with the typed measures of its first valid report, keyed by user and date key. IDs
    longer than 50 characters are excluded.
    """
    return _create_table(
        star.FACT_ACTIVITY,
        star.build_activity_fact(inputs.load_cleaned_bronze(spark, tables_dir)),
    ).read(spark)


FACT_ACTIVITY_SQL = f"WITH {_STAR} SELECT * FROM fact_daily_activity"


def fact_sleep_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a full load of `fact_sleep` from the sleep export.

    Returns one row per user and date with the three sleep measures summed. Sums include naps and exact duplicates,
    treat nulls as 0, and are null if they overflow a 32-bit integer.
    """
    return _create_table(
        star.FACT_SLEEP,
        star.build_sleep_fact(inputs.load_exported_sleep_days(spark, tables_dir)),
    ).read(spark)


FACT_SLEEP_SQL = f"WITH {_STAR} SELECT * FROM fact_sleep"


def fact_wellness_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load `fact_wellness_kpi`, which exposes the wellness score to warehouse users.

    Returns one row per user-day in the activity fact, with the steps-and-sleep score and the activity level. Days
    without sleep records are scored as zero minutes asleep.
    """
    wellness_df = star.build_wellness_fact(
        inputs.load_cleaned_bronze(spark, tables_dir),
        inputs.load_exported_sleep_days(spark, tables_dir),
    )
    return _create_table(star.FACT_WELLNESS, wellness_df).read(spark)


FACT_WELLNESS_SQL = f"WITH {_STAR} SELECT * FROM fact_wellness_kpi"


def dim_user_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge incoming users into a copy of the stored user dimension, retaining all existing users.

    Returns one row per stored or new user, with the earlier of the stored and incoming `first_seen_date`.
    `merge_action` is 'inserted', 'updated' if the date moved earlier or was null, or 'unchanged'.
    """
    dimension = _create_table(
        star.DIM_USER, read_table(spark, tables_dir, "stored_users")
    )
    return merge_users(
        dimension, star.build_user_dimension(_load_user_dates(spark, tables_dir))
    )


MERGED_USERS_SQL = f"""
WITH {_STAR}, {sql.USERS}
SELECT user_id, least(s.first_seen_date, n.first_seen_date) AS first_seen_date,
    CASE WHEN s.user_id IS NULL THEN 'inserted'
        WHEN n.first_seen_date < coalesce(s.first_seen_date, 'infinity') THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM users s FULL JOIN dim_user n USING (user_id)
"""


def _upsert_sql(stored: str, new: str) -> str:
    return f"""
    WITH {_STAR}
    SELECT *, 'kept' AS merge_action FROM {stored} ANTI JOIN {new} USING (user_id, date_key)
    UNION ALL SELECT *, 'replaced' FROM {new} SEMI JOIN {stored} USING (user_id, date_key)
    UNION ALL SELECT *, 'inserted' FROM {new} ANTI JOIN {stored} USING (user_id, date_key)
    """


def fact_activity_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert cleaned Bronze reports into a copy of the stored activity fact, replacing provisional rows.

    Returns the full updated fact. An incoming row either overwrites all stored rows for its user-day ('replaced') or
    is 'inserted'. All other rows are 'kept' unchanged, even if invalid. The upsert is idempotent and resumable.
    """
    updates_df = star.build_activity_fact(inputs.load_cleaned_bronze(spark, tables_dir))
    return upsert_fact(
        _create_table(
            star.FACT_ACTIVITY, read_table(spark, tables_dir, "stored_activity")
        ),
        updates_df,
    )


UPSERTED_ACTIVITY_SQL = _upsert_sql("stored_activity", "fact_daily_activity")


def fact_sleep_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the current sleep export into a copy of the stored sleep fact.

    Returns the full updated fact, labelled as in `fact_activity_upsert`. New daily totals overwrite the stored ones
    and are never added to them.
    """
    updates_df = star.build_sleep_fact(
        inputs.load_exported_sleep_days(spark, tables_dir)
    )
    return upsert_fact(
        _create_table(star.FACT_SLEEP, read_table(spark, tables_dir, "stored_sleep")),
        updates_df,
    )


UPSERTED_SLEEP_SQL = _upsert_sql("stored_sleep", "fact_sleep")


def star_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count primary and foreign key violations in the stored tables.

    Returns one row per table and rule, including rules with no violations. Checks for null or duplicate primary keys
    and, in the facts, for users missing from `stored_users` and invalid date keys. Null foreign keys are allowed.
    """
    return check_stored_keys(*inputs.load_stored_star(spark, tables_dir))


def _key_rules_sql(table: str, key: str) -> list[str]:
    rules = {
        "null_key": f"count(*) - count({key})",
        "repeated_key": f"count({key}) - count(DISTINCT {key})",
    }
    if key != "user_id":
        known_users_sql = "SELECT user_id FROM stored_users WHERE user_id IS NOT NULL"
        rules["unknown_user"] = (
            f"count(user_id) FILTER (user_id NOT IN ({known_users_sql}))"
        )
        rules["unknown_date"] = f"count(date_key) - count({sql.key_date_sql()})"
    return [
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, {count_sql} AS violations, count(*) AS row_count
        FROM {table}"""
        for rule, count_sql in rules.items()
    ]


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    _key_rules_sql("stored_users", "user_id")
    + _key_rules_sql("stored_activity", "activity_id")
    + _key_rules_sql("stored_sleep", "sleep_id")
)


def star_weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize activity and sleep by day of the week, using SQL over the star schema.

    Covers the stored user-days of known users. Returns one row per weekday with counts of user-days, users and nights,
    and the mean steps, calories, minutes asleep and steps-and-sleep score.
    """
    register_views(build_conformed_star(*inputs.load_stored_star(spark, tables_dir)))
    return build_weekday_report(spark)


WEEKDAY_REPORT_SQL = f"""
WITH {sql.ACTIVITY_DAYS}, {sql.SLEEP_DAYS}
SELECT isodow(activity_date)::INTEGER AS day_of_week, dayname(activity_date) AS day_name,
    isodow(activity_date) > 5 AS is_weekend, count(*) AS user_days, count(DISTINCT user_id) AS user_count,
    avg(total_steps) AS mean_steps, avg(calories) AS mean_calories, count(total_minutes_asleep) AS nights,
    avg(total_minutes_asleep) AS mean_minutes_asleep, avg({sql.steps_sleep_score_sql()}) AS mean_wellness_score
FROM activity_days LEFT JOIN sleep_days USING (user_id, activity_date)
WHERE user_id IN (SELECT user_id FROM stored_users) GROUP BY ALL
"""
