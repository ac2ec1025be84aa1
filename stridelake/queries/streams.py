"""Named queries that run historical data through a streaming job in a new lake and return its output.

Order-sensitive jobs replay the data in arrival order. The others stream directly from the source files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.scores import STEP_GOAL
from stridelake.plans.warehouse import Warehouse
from stridelake.queries import sql_parts as sql
from stridelake.schemas import (
    ACTIVITY_COLUMNS,
    BRONZE_SCHEMA,
    MESSAGE_COLUMNS,
    USER_DAY,
)
from stridelake.sources.batch_folder import read_folder
from stridelake.sources.scratch import new_run_folder
from stridelake.sources.tables import stream_table
from stridelake.sources.topic import FolderTopic
from stridelake.streaming import live_tables
from stridelake.streaming.alerts import decode_alerts, start_goal_alerts
from stridelake.streaming.lake import Lake, start_bronze, start_lake
from stridelake.streaming.live_tables import LiveTable
from stridelake.streaming.replay import Replay
from stridelake.streaming.runtime import AVAILABLE_NOW, Layer, StreamGroup
from stridelake.streaming.sessions import read_sessions, start_sessions
from stridelake.streaming.silver import (
    Cutoff,
    lag_days,
    start_bounded_silver,
    start_silver,
)
from stridelake.streaming.star_feed import join_activity_dimensions, start_star_feed


def _prepare_replay(
    spark: SparkSession, tables_dir: str, table: str
) -> tuple[Replay, Lake]:
    return Replay.of_table(spark, tables_dir, table), Lake(
        new_run_folder(spark, "lake")
    )


def _create_layer(spark: SparkSession, name: str) -> Layer:
    return Lake(new_run_folder(spark, "lake"), AVAILABLE_NOW).layer(name)


def _run_to_completion(name: str, query: StreamingQuery) -> None:
    with StreamGroup(one_by_one=True) as streams:
        streams.add(name, query)


def _run_live_table(
    spark: SparkSession, tables_dir: str, table: LiveTable, name: str, *sources: str
) -> DataFrame:
    """Stream the sources directly into a live table, in no guaranteed order, and return its contents."""
    layer = _create_layer(spark, name)
    _run_to_completion(
        name,
        table.start(
            layer, *[stream_table(spark, tables_dir, source) for source in sources]
        ),
    )
    return table.read(spark, layer)


def _run_live_table_from_silver(
    spark: SparkSession, tables_dir: str, table: LiveTable, name: str
) -> DataFrame:
    """Replay Bronze into Silver, stream Silver into a live table, and return the table's contents."""
    replay, lake = _prepare_replay(spark, tables_dir, "bronze_activity")
    with StreamGroup() as streams:
        streams.add("silver", start_silver(replay.stream, lake.layer("silver")))
        streams.add(name, table.start(lake.layer(name), lake.tail_silver(spark)))
        replay.play(streams)
    return table.read(spark, lake.layer(name))


def bronze_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic into a raw, replayable Bronze layer, without validation or type casting.

    Returns one row per message in `topic_messages`, with its JSON fields as strings and its arrival time. Redelivered
    messages are kept. All JSON fields are null if the payload is not a single UTF-8 JSON object.
    """
    layer = _create_layer(spark, "bronze")
    _run_to_completion(
        "bronze", start_bronze(stream_table(spark, tables_dir, "topic_messages"), layer)
    )
    return read_folder(spark, layer.path, BRONZE_SCHEMA)


BRONZE_SQL = f"WITH {sql.DECODED} SELECT {', '.join(MESSAGE_COLUMNS)}, kafka_timestamp FROM decoded"


def silver_clean_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast, validate and deduplicate raw reports into one Silver row per user-day.

    Returns the earliest-arriving valid row in `bronze_activity` for each user-day, with no lateness limit. Ties are
    broken by the smallest measure values. Later corrections are ignored.
    """
    replay, lake = _prepare_replay(spark, tables_dir, "bronze_activity")
    with StreamGroup() as streams:
        streams.add("silver", start_silver(replay.stream, lake.layer("silver")))
        replay.play(streams)
    return lake.read_silver(spark).select(*ACTIVITY_COLUMNS, "kafka_timestamp")


SILVER_SQL = f"WITH {sql.SILVER} SELECT * EXCLUDE (ingestion_timestamp) FROM silver"


def silver_late_cutoff_stream(
    spark: SparkSession, tables_dir: str, days_early: int = 1, days_late: int = 7
) -> DataFrame:
    """Build Silver with bounded state, at the cost of rejecting very late reports.

    A valid report is on time if it arrives at most `days_early` UTC calendar days before its activity date and at most
    `days_late` days after. Other valid reports are written to a separate folder. Returns the first on-time report per
    user-day, with its arrival lag in days.
    """
    replay, lake = _prepare_replay(spark, tables_dir, "bronze_activity")
    bounds = Cutoff(days_early, days_late)
    late_dir = lake.layer("silver_late").path
    with StreamGroup() as streams:
        streams.add(
            "silver",
            start_bounded_silver(replay.stream, lake.layer("silver"), late_dir, bounds),
        )
        replay.play(streams)
    silver_df = lake.read_silver(spark)
    return silver_df.select(
        *USER_DAY,
        "total_steps",
        "calories",
        "kafka_timestamp",
        lag_days().alias("lag_days"),
    )


_LAG = f"({sql.ARRIVAL_DATE} - activity_date)::INTEGER"

ON_TIME_SILVER_SQL = f"""
WITH {sql.cleaned_sql("bronze_activity", f"{_LAG} BETWEEN -1 AND 7")}
SELECT user_id, activity_date, total_steps, calories, kafka_timestamp, {_LAG} AS lag_days FROM silver
"""


def gold_kpi_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the daily KPIs as running sums over the Silver stream.

    Streams `bronze_activity` into Silver, which a second query aggregates per user-day. Returns Gold: steps, calories,
    very active and sedentary minutes, and the activity score, which is null if sedentary minutes are missing. Daily
    aggregates are never finalised.
    """
    return _run_live_table_from_silver(spark, tables_dir, live_tables.DAILY_KPI, "gold")


def lake_end_to_end_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic through chained Bronze, Silver and Gold queries, each with its own folder and checkpoint.

    Returns Gold: one row per user-day, with the KPIs from its first valid message in `topic_messages`. If a layer
    fails, all queries are stopped and `LayerFailedError` is raised with that layer's name.
    """
    replay, lake = _prepare_replay(spark, tables_dir, "topic_messages")
    with StreamGroup() as streams:
        start_lake(replay.stream, lake, streams)
        replay.play(streams)
    return lake.read_gold(spark)


_CLEANED_MESSAGES = f"{sql.DECODED}, {sql.cleaned_sql('decoded')}"

TOPIC_GOLD_SQL = f"WITH {_CLEANED_MESSAGES} SELECT {sql.GOLD_COLUMNS} FROM silver"


def goal_alerts_stream(
    spark: SparkSession, tables_dir: str, goal: int = STEP_GOAL
) -> DataFrame:
    """Emit a single alert per user-day as soon as the step goal is reached.

    The first valid message with at least `goal` steps triggers a JSON alert, even if earlier ones were below the goal.
    Returns the decoded alert topic: the user-day and the triggering message's arrival time and step count.
    """
    replay, lake = _prepare_replay(spark, tables_dir, "topic_messages")
    layer = lake.layer("goal_alerts")
    alert_topic = FolderTopic(layer.path)
    with StreamGroup() as streams:
        streams.add(
            "goal_alerts", start_goal_alerts(replay.stream, alert_topic, layer, goal)
        )
        replay.play(streams)
    return decode_alerts(alert_topic.read(spark))


GOAL_ALERTS_SQL = f"""
WITH {_CLEANED_MESSAGES}
SELECT user_id, activity_date, kafka_timestamp AS reached_at, total_steps FROM valid WHERE total_steps >= 10000
QUALIFY row_number() OVER (PARTITION BY user_id, activity_date ORDER BY kafka_timestamp, total_steps) = 1
"""


def gold_corrections_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert corrections into the daily KPIs, for consumers that need each day's final values.

    Returns one row per user-day, taken entirely from its latest valid message by arrival time, partition and offset,
    with that arrival time and the valid message count. The result is independent of processing order.
    """
    return _run_live_table(
        spark, tables_dir, live_tables.LATEST_KPI, "gold_newest", "topic_messages"
    )


CORRECTED_GOLD_SQL = f"""
WITH {_CLEANED_MESSAGES}
SELECT {sql.GOLD_COLUMNS}, kafka_timestamp AS updated_at, count(*) OVER day AS report_count FROM valid
WINDOW day AS (PARTITION BY user_id, activity_date)
QUALIFY row_number() OVER (day ORDER BY kafka_timestamp DESC, topic_partition DESC, topic_offset DESC) = 1
"""


def wellness_with_sleep_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each day's wellness score when activity data arrives, and update it as sleep data arrives.

    Returns one row per Silver user-day with the composite score. Sleep from `sleep_rows` is summed per user-day; until
    any arrives, it defaults to 0 and `has_sleep` is false.
    """
    return _run_live_table(
        spark,
        tables_dir,
        live_tables.WELLNESS_WITH_SLEEP,
        "wellness",
        "bronze_activity",
        "sleep_rows",
    )


WELLNESS_WITH_SLEEP_SQL = f"""
WITH {sql.SILVER}, {sql.DAILY_SLEEP}
SELECT user_id, activity_date, total_steps, very_active_minutes,
    coalesce(s.total_minutes_asleep, 0) AS total_minutes_asleep, s.user_id IS NOT NULL AS has_sleep,
    {sql.composite_score_sql("coalesce(s.total_minutes_asleep, 0)")} AS wellness_score
FROM silver LEFT JOIN daily_sleep s USING (user_id, activity_date)
"""


def star_incremental_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse incrementally, preserving referential integrity with the user and date dimensions.

    Starts from an empty star schema and inserts the first valid report per user-day. Returns the activity fact table
    joined with each user's first-seen date and each date's weekday.
    """
    replay, lake = _prepare_replay(spark, tables_dir, "bronze_activity")
    layer = lake.layer("star")
    with StreamGroup() as streams:
        streams.add("star", start_star_feed(replay.stream, layer))
        replay.play(streams)
    return join_activity_dimensions(spark, Warehouse(layer.path)).select(
        "activity_id",
        "user_id",
        "date_key",
        "total_steps",
        "calories",
        "first_seen_date",
        "day_name",
        "is_weekend",
    )


ACTIVITY_WITH_DIMENSIONS_SQL = f"""
WITH {sql.SILVER}
SELECT user_id || '_' || {sql.date_key_sql()} AS activity_id, user_id, {sql.date_key_sql()} AS date_key, total_steps,
    calories, min(activity_date) OVER (PARTITION BY user_id) AS first_seen_date, dayname(activity_date) AS day_name,
    isodow(activity_date) > 5 AS is_weekend
FROM silver WHERE length(user_id) <= 50
"""


def running_segments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update each user's step segment incrementally, without rescanning their history.

    Returns one row per user, aggregated from Silver: day count, total and mean steps, latest activity date, and the
    segment for that mean.
    """
    return _run_live_table_from_silver(
        spark, tables_dir, live_tables.RUNNING_SEGMENTS, "segments"
    )


RUNNING_SEGMENTS_SQL = f"""
WITH {sql.SILVER}
SELECT user_id, count(*) AS day_count, sum(s.total_steps)::BIGINT AS total_steps, max(activity_date) AS last_date,
    avg(s.total_steps) AS mean_steps, {sql.step_class_sql("mean_steps")} AS user_segment
FROM silver s GROUP BY user_id
"""


def sliding_week_kpi_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate KPIs across all users in seven-day sliding windows, to smooth out the weekend dip.

    Windows are based on activity date and slide by one day. Returns one row per window with Silver data: user-day
    count, steps, goal days and mean activity score. Late reports still update their windows.
    """
    return _run_live_table_from_silver(
        spark, tables_dir, live_tables.SLIDING_KPI, "sliding_week"
    )


SLIDING_WEEK_SQL = f"""
WITH {sql.SILVER}
SELECT window_start, count(*) AS user_days, sum(w.total_steps)::BIGINT AS total_steps,
    count(*) FILTER (w.total_steps >= 10000) AS goal_days, avg(score) AS mean_wellness_score
FROM (
    SELECT activity_date - unnest(range(7))::INTEGER AS window_start, total_steps, {sql.ACTIVITY_SCORE} AS score
    FROM silver) w
GROUP BY window_start
"""


def hourly_throughput_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute hourly throughput and data quality metrics for the topic.

    Returns one row per UTC hour with messages: message count, payload bytes, and malformed, rejected and valid counts.
    `late_count` counts the valid messages that arrived more than 7 days after their activity date.
    """
    return _run_live_table(
        spark, tables_dir, live_tables.HOURLY_THROUGHPUT, "throughput", "topic_messages"
    )


HOURLY_THROUGHPUT_SQL = f"""
WITH {_CLEANED_MESSAGES}
SELECT to_timestamp(floor(epoch_us(kafka_timestamp) / 3600000000) * 3600) AS hour_start, count(*) AS message_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, count(*) - count(body) AS malformed_count,
    count(body) - count(*) FILTER ({sql.IS_VALID}) AS rejected_count, count(*) FILTER ({sql.IS_VALID}) AS valid_count,
    count(*) FILTER ({sql.IS_VALID} AND {_LAG} > 7) AS late_count
FROM reports GROUP BY 1
"""


def upload_sessions_stream(
    spark: SparkSession, tables_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionise uploads to show when trackers sync and which dates each sync covers.

    Groups each user's Bronze rows, valid or not, starting a new session when arrivals are over `gap_minutes` apart.
    Returns one row per session, including open sessions, with its start and end, row count and activity date range.
    """
    bronze_df = stream_table(spark, tables_dir, "bronze_activity")
    layer = _create_layer(spark, "sessions")
    _run_to_completion(
        "sessions", start_sessions(bronze_df, layer, timedelta(minutes=gap_minutes))
    )
    return read_sessions(spark, layer)


UPLOAD_SESSIONS_SQL = f"""
WITH {sql.SILVER},
paused AS (
    SELECT *, epoch_us(kafka_timestamp)
        - lag(epoch_us(kafka_timestamp)) OVER (PARTITION BY user_id ORDER BY kafka_timestamp) AS pause
    FROM reports WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY kafka_timestamp) AS session
    FROM paused)
SELECT user_id, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end, count(*) AS row_count,
    min(activity_date) AS first_activity_date, max(activity_date) AS last_activity_date
FROM numbered GROUP BY user_id, session
"""


def current_streak_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the user-facing step goal streaks, accounting for late-arriving data.

    A goal day has a valid report with at least 10,000 steps. Returns one row per user with their latest reported date,
    goal day count, current streak (ending on that date) and longest streak.
    """
    return _run_live_table(
        spark, tables_dir, live_tables.CURRENT_STREAKS, "streaks", "bronze_activity"
    )


CURRENT_STREAKS_SQL = f"""
WITH {sql.SILVER},
users AS (SELECT user_id, max(activity_date) AS last_date FROM valid GROUP BY 1),
goals AS (
    SELECT user_id, activity_date,
        activity_date - (row_number() OVER (PARTITION BY user_id ORDER BY activity_date))::INTEGER AS run
    FROM (SELECT DISTINCT user_id, activity_date FROM valid WHERE total_steps >= 10000)),
runs AS (SELECT user_id, max(activity_date) AS end_date, count(*) AS days FROM goals GROUP BY user_id, run)
SELECT user_id, last_date, coalesce(sum(days), 0)::INTEGER AS goal_days,
    coalesce(max(days) FILTER (end_date = last_date), 0)::INTEGER AS current_streak,
    coalesce(max(days), 0)::INTEGER AS longest_streak
FROM users LEFT JOIN runs USING (user_id) GROUP BY 1, 2
"""
