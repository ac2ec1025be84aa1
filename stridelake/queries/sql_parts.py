"""Shared SQL fragments for the DuckDB reference queries that the named queries are tested against."""

from __future__ import annotations

from stridelake.schemas import ACTIVITY_FIELDS, MEASURES, MESSAGE_FIELDS, SLEEP_MEASURES

MEASURE_LIST = ", ".join(MEASURES)


def cast_sql(raw_expr: str, sql_type: str) -> str:
    """Build SQL that casts a raw string to `sql_type`, yielding null if it cannot be parsed."""
    if sql_type == "string":
        return f"nullif({raw_expr}, '')"
    if sql_type == "date":
        return f"""CASE WHEN regexp_full_match({raw_expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            AND NOT ends_with({raw_expr}, '0000') THEN try_strptime({raw_expr}, '%m/%d/%Y')::DATE END"""
    pattern = (
        "[0-9]+"
        if sql_type == "int"
        else "(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
    )
    cast_expr = f"TRY_CAST(regexp_extract({raw_expr}, '^[[:space:]]*([+-]?{pattern})[[:space:]]*$', 1) AS {sql_type})"
    return (
        cast_expr
        if sql_type == "int"
        else f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"
    )


def key_date_sql(key: str = "date_key") -> str:
    """Build SQL that parses an eight-digit yyyyMMdd key as a date, yielding null if it is invalid."""
    return f"CASE WHEN {key} BETWEEN 10000101 AND 99991231 THEN try_strptime({key}::VARCHAR, '%Y%m%d')::DATE END"


def date_key_sql(date: str = "activity_date") -> str:
    """Build SQL that converts a date to an integer yyyyMMdd key."""
    return f"strftime({date}, '%Y%m%d')::INTEGER"


def step_class_sql(steps: str, top_label: str = "Power User") -> str:
    """Build SQL that maps steps to a user segment or, with a different `top_label`, a daily activity level."""
    return f"""CASE WHEN {steps} < 5000 THEN 'Sedentary' WHEN {steps} < 10000 THEN 'Active'
        WHEN {steps} >= 10000 THEN '{top_label}' END"""


def engagement_sql(minutes: str) -> str:
    """Build SQL that maps mean active minutes to an engagement level."""
    return f"""CASE WHEN {minutes} < 180 THEN 'Low' WHEN {minutes} < 240 THEN 'Medium'
        WHEN {minutes} >= 240 THEN 'High' END"""


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for Pearson's r, yielding null where it is undefined."""
    return f"CASE WHEN isfinite(corr({x}, {y})) THEN corr({x}, {y}) END"


def composite_score_sql(minutes_asleep: str) -> str:
    """Build SQL for the export's composite score of steps, very active minutes and sleep."""
    return f"total_steps / 10000 * 40 + very_active_minutes / 60 * 30 + {minutes_asleep} / 60 / 7 * 30"


def steps_sleep_score_sql(
    minutes_asleep: str = "coalesce(total_minutes_asleep, 0)",
) -> str:
    """Build SQL for the warehouse's wellness score, which weights steps and sleep equally."""
    return f"(total_steps / 10000 * 0.5 + {minutes_asleep} / 60 / 8 * 0.5) * 100"


USER_SEGMENT = step_class_sql("avg(total_steps) OVER (PARTITION BY user_id)")
ACTIVITY_SCORE = (
    "total_steps / 10000 * 50 + (1440 - sedentary_minutes::BIGINT) / 480 * 50"
)
ACTIVE_MINUTES = (
    "very_active_minutes::BIGINT + fairly_active_minutes + lightly_active_minutes"
)
ARRIVAL_DATE = "make_timestamp(epoch_us(kafka_timestamp))::DATE"
IS_VALID = "user_id IS NOT NULL AND activity_date IS NOT NULL AND total_steps >= 0 AND calories >= 0"
GOLD_COLUMNS = f"""user_id, activity_date, total_steps::BIGINT AS total_steps, calories AS total_calories,
    very_active_minutes::BIGINT AS very_active_minutes, sedentary_minutes::BIGINT AS sedentary_minutes,
    {ACTIVITY_SCORE} AS wellness_score"""


def cast_rows_sql(cte_name: str, source: str) -> str:
    """Build a CTE that casts the activity columns of `source` to their schema types."""
    columns = ", ".join(
        f"{cast_sql(field.column, field.sql_type)} AS {field.column}"
        for field in ACTIVITY_FIELDS
    )
    return f"{cte_name} AS (SELECT * REPLACE ({columns}) FROM {source})"


def cleaned_sql(
    source: str, condition: str = "true", order_by: str | None = None
) -> str:
    """Build the CTEs `reports` (typed), `valid` (valid rows matching `condition`) and `silver` (first per user-day)."""
    order_by = order_by or ", ".join(
        f"{column} NULLS FIRST" for column in ("kafka_timestamp", *MEASURES)
    )
    return f"""{cast_rows_sql("reports", source)},
    valid AS (SELECT * FROM reports WHERE {IS_VALID} AND {condition}),
    silver AS (
        SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY user_id, activity_date ORDER BY {order_by}) = 1)"""


def star_tables_sql(
    activity_source: str, sleep_source: str, known_users_sql: str = ""
) -> str:
    """Build CTEs for the five star schema tables.

    Both sources must have one row per user-day. `known_users_sql` optionally selects additional users for `dim_user`.
    """
    return f"""
    kept AS (SELECT *, {date_key_sql()} AS date_key FROM {activity_source} WHERE length(user_id) <= 50),
    slept AS (SELECT *, {date_key_sql()} AS date_key FROM {sleep_source} WHERE length(user_id) <= 50),
    seen AS (SELECT user_id, activity_date FROM kept UNION ALL SELECT user_id, activity_date FROM slept),
    dim_user AS (
        SELECT user_id, min(activity_date) AS first_seen_date
        FROM (SELECT * FROM seen {known_users_sql and f"UNION ALL {known_users_sql}"}) GROUP BY ALL),
    dim_date AS (
        SELECT {date_key_sql("day")} AS date_key, day AS full_date, dayname(day) AS day_name,
            isodow(day)::INTEGER AS day_of_week, monthname(day) AS month_name, month(day)::INTEGER AS month,
            year(day)::INTEGER AS year, isodow(day) > 5 AS is_weekend
        FROM (
            SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS day
            FROM seen)),
    fact_daily_activity AS (
        SELECT user_id || '_' || date_key AS activity_id, user_id, date_key, {MEASURE_LIST} FROM kept),
    fact_sleep AS (
        SELECT user_id || '_' || date_key AS sleep_id, user_id, date_key,
            {", ".join(f"TRY_CAST({measure} AS INTEGER) AS {measure}" for measure in SLEEP_MEASURES)}
        FROM slept),
    fact_wellness_kpi AS (
        SELECT user_id, date_key, {steps_sleep_score_sql()} AS wellness_score,
            {step_class_sql("total_steps", "Highly Active")} AS activity_level
        FROM kept LEFT JOIN slept USING (user_id, date_key))"""


def _stored_days_sql(cte_name: str, table: str, measures: tuple[str, ...]) -> str:
    max_exprs = ", ".join(
        f"max({measure}) FILTER (isfinite({measure}::DOUBLE)) AS {measure}"
        for measure in measures
    )
    return f"""{cte_name} AS (
        SELECT user_id, {key_date_sql()} AS activity_date, {max_exprs} FROM {table}
        WHERE user_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL)"""


EXPORT = cast_rows_sql("export", "activity_rows")
SILVER = cleaned_sql("bronze_activity")
USERS = """users AS (
    SELECT user_id, min(first_seen_date) AS first_seen_date FROM stored_users WHERE user_id IS NOT NULL GROUP BY 1)"""
ACTIVITY_DAYS = _stored_days_sql("activity_days", "stored_activity", MEASURES)
STEP_DAYS = f"{ACTIVITY_DAYS}, step_days AS (SELECT * FROM activity_days WHERE total_steps IS NOT NULL)"
SLEEP_DAYS = _stored_days_sql("sleep_days", "stored_sleep", SLEEP_MEASURES)

_SLEEP_TOTALS = ", ".join(
    f"coalesce(sum({measure}), 0)::BIGINT AS {measure}" for measure in SLEEP_MEASURES
)
SLEEP_DATE = f"""CASE
        WHEN regexp_full_match(sleep_day, '[0-9/]+( (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M)?')
        THEN {cast_sql("split_part(sleep_day, ' ', 1)", "date")}
        WHEN regexp_full_match(sleep_day, '[0-9]{{4}}(-[0-9]{{2}}){{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            AND NOT starts_with(sleep_day, '0000')
        THEN TRY_CAST(left(sleep_day, 10) AS DATE) END"""
DAILY_SLEEP = f"""dated_sleep AS (
    SELECT *, {SLEEP_DATE} AS activity_date FROM sleep_rows WHERE user_id <> '' AND activity_date IS NOT NULL),
    daily_sleep AS (SELECT user_id, activity_date, {_SLEEP_TOTALS} FROM dated_sleep GROUP BY ALL)"""

_MESSAGE_FIELDS = ", ".join(
    f"json_extract_string(body, '$.{key}') AS {column}"
    for column, key, _ in MESSAGE_FIELDS
)
DECODED = f"""texts AS (SELECT *, TRY(decode(payload)) AS text FROM topic_messages),
    bodies AS (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[[:space:]]*[{{]') THEN text END AS body
        FROM texts),
    decoded AS (SELECT *, {_MESSAGE_FIELDS} FROM bodies)"""

CSV_LINES = """csv_lines AS (
    SELECT file_path, modified_at, generate_subscripts(lines, 1) - 1 AS record_number,
        list_transform(
            regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda field: CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END) AS fields
    FROM (
        SELECT *, list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n'),
            lambda line: line <> '') AS lines
        FROM activity_files)),
    csv_headers AS (SELECT file_path, fields AS header FROM csv_lines WHERE record_number = 0)"""
