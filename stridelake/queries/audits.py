"""Named queries for data quality audits and data lake maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from stridelake.operators import audits
from stridelake.operators.staleness import audit_wellness_fact
from stridelake.plans import maintenance
from stridelake.queries import sql_parts as sql
from stridelake.schemas import ACTIVITY_FIELDS, MEASURES, MESSAGE_COLUMNS
from stridelake.sources.csv_archive import explode_table_lines
from stridelake.sources.scratch import new_run_folder
from stridelake.sources.tables import read_table


def csv_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift in archived CSV files to catch missing columns before a backfill.

    Returns one row per file in `activity_files`: missing and extra header columns, whether the columns are reordered,
    the total record count, and the counts of records with too few or too many fields.
    """
    return audits.detect_schema_drift(
        explode_table_lines(read_table(spark, tables_dir, "activity_files"))
    )


CSV_SCHEMA_DRIFT_SQL = f"""
WITH {sql.CSV_LINES},
layouts AS (
    SELECT file_path, coalesce(header, []) AS header, {[field.header for field in ACTIVITY_FIELDS]} AS expected
    FROM activity_files LEFT JOIN csv_headers USING (file_path)),
placed AS (
    SELECT *, [list_position(header, name) FOR name IN expected IF list_contains(header, name)] AS places FROM layouts)
SELECT p.file_path,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(header, name)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN header IF NOT list_contains(expected, name)], ','), '') AS extra_columns,
    places <> list_sort(places) AS reordered,
    count(fields) AS record_count,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records
FROM placed p LEFT JOIN csv_lines l ON l.file_path = p.file_path AND record_number > 0
GROUP BY p.file_path, header, expected, places
"""


def malformed_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine undecodable messages for debugging and replay, since Bronze stores only nulls for them.

    Writes them to a quarantine directory and returns each message's topic partition and offset, hex-encoded payload and
    failure reason: 'null', 'empty', 'encoding' (not UTF-8) or 'json' (not exactly one object).
    """
    messages = read_table(spark, tables_dir, "topic_messages")
    return maintenance.quarantine_messages(
        messages, new_run_folder(spark, "quarantine")
    ).select(
        "topic_partition",
        "topic_offset",
        "kafka_timestamp",
        "reason",
        length("payload").alias("payload_bytes"),
        F.hex("payload").alias("payload_hex"),
    )


MALFORMED_MESSAGES_SQL = f"""
WITH {sql.DECODED}
SELECT topic_partition, topic_offset, kafka_timestamp,
    CASE WHEN payload IS NULL THEN 'null' WHEN octet_length(payload) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'encoding' ELSE 'json' END AS reason,
    octet_length(payload)::INTEGER AS payload_bytes, hex(payload) AS payload_hex
FROM bodies WHERE body IS NULL
"""


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the reports that fail Silver validation, with a rejection reason.

    Writes the full invalid Bronze rows to a quarantine directory and returns their raw values with the first matching
    reason: 'malformed', 'key', 'steps' or 'calories'. Valid duplicates do not count as rejects.
    """
    bronze = read_table(spark, tables_dir, "bronze_activity")
    rejects = maintenance.quarantine_reports(
        bronze, new_run_folder(spark, "quarantine")
    )
    return rejects.select(
        "user_id",
        "activity_date",
        "total_steps",
        "calories",
        "kafka_timestamp",
        "reason",
    )


SILVER_REJECTS_SQL = f"""
SELECT user_id, activity_date, total_steps, calories, kafka_timestamp,
    CASE WHEN coalesce({", ".join(MESSAGE_COLUMNS)}) IS NULL THEN 'malformed'
        WHEN coalesce(user_id, '') = '' OR {sql.cast_sql("activity_date", "date")} IS NULL THEN 'key'
        WHEN ({sql.cast_sql("total_steps", "int")} >= 0) IS NOT TRUE THEN 'steps'
        WHEN ({sql.cast_sql("calories", "double")} >= 0) IS NOT TRUE THEN 'calories' END AS reason
FROM bronze_activity WHERE reason IS NOT NULL
"""


def dropped_corrections_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the corrections that Silver drops by keeping only the first report per user-day.

    Returns the user-days whose first and last valid Bronze reports differ in steps or calories, with both versions and
    the difference in steps.
    """
    return audits.find_dropped_corrections(
        read_table(spark, tables_dir, "bronze_activity")
    )


DROPPED_CORRECTIONS_SQL = f"""
WITH {sql.SILVER},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, activity_date) AS valid_rows FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, activity_date
        ORDER BY kafka_timestamp DESC, {", ".join(f"{measure} DESC NULLS LAST" for measure in MEASURES)}) = 1)
SELECT user_id, activity_date, valid_rows,
    k.kafka_timestamp AS kept_at, k.total_steps AS kept_steps, k.calories AS kept_calories,
    l.kafka_timestamp AS latest_at, l.total_steps AS latest_steps, l.calories AS latest_calories,
    l.total_steps - k.total_steps AS missed_steps
FROM silver k JOIN latest l USING (user_id, activity_date)
WHERE l.total_steps <> k.total_steps OR l.calories <> k.calories
"""


def sleep_double_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much duplicate sleep rows inflate the composite score.

    Returns the user-days that have exact duplicate rows, with minutes asleep before and after deduplication and the
    resulting score inflation. A separate sleep record, such as a nap, is not a duplicate.
    """
    return audits.find_double_counted_sleep(read_table(spark, tables_dir, "sleep_rows"))


SLEEP_DOUBLE_COUNT_SQL = f"""
WITH {sql.DAILY_SLEEP},
every AS (
    SELECT user_id, activity_date, count(*) AS row_count, coalesce(sum(total_minutes_asleep), 0)::BIGINT AS minutes
    FROM dated_sleep GROUP BY ALL),
different AS (
    SELECT user_id, activity_date, count(*) AS distinct_rows, coalesce(sum(total_minutes_asleep), 0)::BIGINT AS minutes
    FROM (SELECT DISTINCT * FROM dated_sleep) GROUP BY ALL)
SELECT user_id, activity_date AS sleep_date, row_count, distinct_rows, e.minutes AS minutes_asleep_all,
    d.minutes AS minutes_asleep_distinct, (e.minutes - d.minutes) / 60 / 7 * 30 AS score_inflation
FROM every e JOIN different d USING (user_id, activity_date) WHERE row_count > distinct_rows
"""


def export_to_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the streamed Bronze data against the activity export.

    Returns one row per date, counting the users found only in the export, only in Bronze, or in both with matching or
    mismatched maximum step counts.
    """
    export, bronze = (
        read_table(spark, tables_dir, name)
        for name in ("activity_rows", "bronze_activity")
    )
    return audits.reconcile(export, bronze)


EXPORT_RECONCILIATION_SQL = f"""
WITH {sql.EXPORT}, {sql.SILVER},
e AS (SELECT user_id, activity_date, max(total_steps) AS steps FROM export GROUP BY ALL),
b AS (SELECT user_id, activity_date, max(total_steps) AS steps FROM reports GROUP BY ALL)
SELECT activity_date,
    count(*) FILTER (b.user_id IS NULL) AS export_only,
    count(*) FILTER (e.user_id IS NULL) AS bronze_only,
    count(*) FILTER (e.user_id = b.user_id AND e.steps IS NOT DISTINCT FROM b.steps) AS same_steps,
    count(*) FILTER (e.user_id = b.user_id AND e.steps IS DISTINCT FROM b.steps) AS other_steps
FROM e FULL JOIN b USING (user_id, activity_date)
WHERE user_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL
"""


def raw_column_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the data quality of each column in the activity export.

    Returns one row per column with counts of missing, unparseable, negative and zero values, plus the exact distinct
    count and maximum length of the raw strings.
    """
    return audits.profile_column_quality(read_table(spark, tables_dir, "activity_rows"))


RAW_COLUMN_QUALITY_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (coalesce(text, '') = '') AS missing_count,
        count(*) FILTER (text <> '' AND value IS NULL) AS unreadable_count,
        {"count(*) FILTER (value < 0)" if column in MEASURES else "NULL::BIGINT"} AS negative_count,
        {"count(*) FILTER (value = 0)" if column in MEASURES else "NULL::BIGINT"} AS zero_count,
        count(DISTINCT nullif(text, '')) AS distinct_count, max(length(text))::INTEGER AS max_length
    FROM (SELECT {column} AS text, {sql.cast_sql(column, sql_type)} AS value FROM activity_rows)
    """ for column, _, sql_type in ACTIVITY_FIELDS)


def arrival_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize arrival lag to help choose a cutoff for late-arriving reports.

    Covers Bronze rows with a valid activity date. Returns one row per UTC arrival date: the exact median, 95th
    percentile and maximum lag in days, and the counts of rows more than 1, 7 and 30 days late.
    """
    return audits.compute_arrival_lateness(
        read_table(spark, tables_dir, "bronze_activity")
    )


ARRIVAL_LATENESS_SQL = f"""
WITH {sql.SILVER},
lags AS (
    SELECT {sql.ARRIVAL_DATE} AS arrival_date, arrival_date - activity_date AS lag
    FROM reports WHERE activity_date IS NOT NULL)
SELECT arrival_date, count(*) AS row_count,
    quantile_cont(lag, 0.5) AS median_lag_days, quantile_cont(lag, 0.95) AS p95_lag_days,
    max(lag)::INTEGER AS max_lag_days, count(*) FILTER (lag > 1) AS over_1_day,
    count(*) FILTER (lag > 7) AS over_7_days, count(*) FILTER (lag > 30) AS over_30_days
FROM lags GROUP BY ALL
"""


def delivery_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure producer-to-topic latency and detect clock skew.

    Returns one row per UTC arrival date in Bronze: counts of rows whose producer timestamp is missing or unparseable,
    or later than their arrival, and the exact median, p99 and maximum latency of the remaining rows in milliseconds.
    """
    return audits.compute_delivery_latency(
        read_table(spark, tables_dir, "bronze_activity")
    )


DELIVERY_LATENCY_SQL = f"""
WITH stamped AS (
    SELECT kafka_timestamp, CASE WHEN NOT starts_with(ingestion_timestamp, '0000') AND regexp_full_match(
        ingestion_timestamp, '[0-9]{{4}}(-[0-9]{{2}}){{2}}T([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}([.][0-9]{{1,6}})?')
        THEN TRY_CAST(ingestion_timestamp AS TIMESTAMP) END AS sent
    FROM bronze_activity),
timed AS (SELECT *, floor((epoch_us(kafka_timestamp) - epoch_us(sent)) / 1000) AS millis FROM stamped)
SELECT {sql.ARRIVAL_DATE} AS arrival_date, count(*) AS row_count, count(*) FILTER (sent IS NULL) AS unstamped_rows,
    count(*) FILTER (millis < 0) AS fast_clock_rows, quantile_cont(millis, 0.5) FILTER (millis >= 0) AS median_millis,
    quantile_cont(millis, 0.99) FILTER (millis >= 0) AS p99_millis,
    max(millis::BIGINT) FILTER (millis >= 0) AS max_millis
FROM timed GROUP BY 1
"""


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the small files produced by streaming to speed up Bronze scans.

    Writes a copy of the data partitioned by UTC arrival date and verifies its row count. Returns one row per partition:
    row, distinct row and user counts, first and last arrival times, and file count.
    """
    bronze = read_table(spark, tables_dir, "bronze_activity")
    return maintenance.describe_arrival_dates(
        maintenance.compact_bronze(bronze, new_run_folder(spark, "compaction"))
    )


def stale_wellness_audit(
    spark: SparkSession, tables_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Find stored wellness scores that are inconsistent with the activity and sleep facts.

    Returns one row per affected user-day with the first matching finding: missing wellness row, missing activity row,
    duplicate wellness rows, score difference above `tolerance`, or activity level mismatch. Includes both stored and
    expected values. Duplicate user-days in a fact table are resolved using the maximum finite value.
    """
    facts = (
        read_table(spark, tables_dir, name)
        for name in ("stored_wellness", "stored_activity", "stored_sleep")
    )
    return audit_wellness_fact(*facts, tolerance)


STALE_WELLNESS_SQL = f"""
WITH {sql.ACTIVITY_DAYS}, {sql.SLEEP_DAYS},
expected AS (
    SELECT user_id, activity_date, true AS tracked, {sql.steps_sleep_score_sql()} AS expected_score,
        {sql.step_class_sql("total_steps", "Highly Active")} AS expected_level
    FROM activity_days LEFT JOIN sleep_days USING (user_id, activity_date)),
scored AS (
    SELECT user_id, {sql.key_date_sql()} AS activity_date, count(*) AS copies,
        max(wellness_score) FILTER (isfinite(wellness_score)) AS stored_score, max(activity_level) AS stored_level
    FROM stored_wellness WHERE user_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL)
SELECT user_id, {sql.date_key_sql()} AS date_key,
    CASE WHEN copies IS NULL THEN 'missing' WHEN tracked IS NULL THEN 'orphan' WHEN copies > 1 THEN 'repeated'
        WHEN abs(stored_score - expected_score) > 0.001 OR (stored_score IS NULL) <> (expected_score IS NULL)
        THEN 'score' WHEN stored_level IS DISTINCT FROM expected_level THEN 'level' END AS finding,
    coalesce(copies, 0) AS wellness_rows, stored_score, expected_score, stored_level, expected_level
FROM expected FULL JOIN scored USING (user_id, activity_date) WHERE finding IS NOT NULL
"""
