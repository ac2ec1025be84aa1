"""Column names and schemas for the source feeds, lake layers and stored warehouse tables."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    """A source field: its column name, its name in CSV headers and JSON keys, and its SQL type."""

    column: str
    header: str
    sql_type: str


# The fields of the trackers' daily activity export, in file order.
ACTIVITY_FIELDS = (
    Field("user_id", "Id", "string"),
    Field("activity_date", "ActivityDate", "date"),
    Field("total_steps", "TotalSteps", "int"),
    Field("total_distance", "TotalDistance", "double"),
    Field("tracker_distance", "TrackerDistance", "double"),
    Field("logged_activities_distance", "LoggedActivitiesDistance", "double"),
    Field("very_active_distance", "VeryActiveDistance", "double"),
    Field("moderately_active_distance", "ModeratelyActiveDistance", "double"),
    Field("light_active_distance", "LightActiveDistance", "double"),
    Field("sedentary_active_distance", "SedentaryActiveDistance", "double"),
    Field("very_active_minutes", "VeryActiveMinutes", "int"),
    Field("fairly_active_minutes", "FairlyActiveMinutes", "int"),
    Field("lightly_active_minutes", "LightlyActiveMinutes", "int"),
    Field("sedentary_minutes", "SedentaryMinutes", "int"),
    Field("calories", "Calories", "double"),
)

# The fields of the trackers' sleep export, in file order.
SLEEP_FIELDS = (
    Field("user_id", "Id", "string"),
    Field("sleep_day", "SleepDay", "string"),
    Field("total_sleep_records", "TotalSleepRecords", "int"),
    Field("total_minutes_asleep", "TotalMinutesAsleep", "int"),
    Field("total_time_in_bed", "TotalTimeInBed", "int"),
)

# A message is an activity export row plus the producer's timestamp.
MESSAGE_FIELDS = (
    *ACTIVITY_FIELDS,
    Field("ingestion_timestamp", "ingestion_timestamp", "string"),
)

USER_DAY = ("user_id", "activity_date")
ACTIVITY_COLUMNS = tuple(field.column for field in ACTIVITY_FIELDS)
MESSAGE_COLUMNS = tuple(field.column for field in MESSAGE_FIELDS)
MEASURES = ACTIVITY_COLUMNS[2:]
SLEEP_MEASURES = tuple(field.column for field in SLEEP_FIELDS[2:])

# Measures used in correlation and comparison reports.
HEADLINE_MEASURES = (
    "total_steps",
    "total_distance",
    "very_active_minutes",
    "sedentary_minutes",
    "calories",
)

# SQL expression that hash-partitions by user, for tables without a date column.
USER_BUCKET = "pmod(hash(user_id), 32)"

# Lineage columns that locate a backfilled row in the CSV archive.
ARCHIVE_POSITION = ("file_path", "record_number")


def typed_ddl(fields: tuple[Field, ...]) -> str:
    """Return a DDL schema using each field's declared SQL type."""
    return ", ".join(f"{field.column} {field.sql_type}" for field in fields)


def text_ddl(fields: tuple[Field, ...]) -> str:
    """Return a DDL schema with every field typed as a string."""
    return ", ".join(f"{field.column} string" for field in fields)


MEASURES_DDL = typed_ddl(ACTIVITY_FIELDS[2:])
SLEEP_MEASURES_DDL = typed_ddl(SLEEP_FIELDS[2:])

RAW_ACTIVITY_SCHEMA = text_ddl(ACTIVITY_FIELDS)
RAW_SLEEP_SCHEMA = typed_ddl(SLEEP_FIELDS)
ARCHIVED_FILES_SCHEMA = "file_path string, modified_at timestamp, csv_text string"
MESSAGES_SCHEMA = "topic_offset bigint, topic_partition bigint, kafka_timestamp timestamp, payload binary"

BRONZE_SCHEMA = f"{text_ddl(MESSAGE_FIELDS)}, kafka_timestamp timestamp"
ARCHIVE_BRONZE_SCHEMA = f"{BRONZE_SCHEMA}, file_path string, record_number bigint"
SILVER_SCHEMA = f"{typed_ddl(MESSAGE_FIELDS)}, kafka_timestamp timestamp, processing_timestamp timestamp"
LANDED_SLEEP_SCHEMA = f"user_id string, sleep_day string, sleep_date date, {SLEEP_MEASURES_DDL}, status string"
GOLD_SCHEMA = (
    "user_id string, activity_date date, total_steps bigint, total_calories double, "
    "very_active_minutes bigint, sedentary_minutes bigint, wellness_score double"
)

STORED_USERS_SCHEMA = "user_id string, first_seen_date date"
STORED_ACTIVITY_SCHEMA = (
    f"activity_id string, user_id string, date_key int, {MEASURES_DDL}"
)
STORED_SLEEP_SCHEMA = (
    f"sleep_id string, user_id string, date_key int, {SLEEP_MEASURES_DDL}"
)
STORED_WELLNESS_SCHEMA = (
    "user_id string, date_key bigint, wellness_score double, activity_level string"
)
