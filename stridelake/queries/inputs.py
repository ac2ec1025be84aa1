"""Input loaders shared by the named queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.cleaning import (
    deduplicate_reports,
    deduplicate_fact,
    get_stored_step_days,
    cast_activity,
)
from stridelake.operators.sleep import aggregate_daily_sleep
from stridelake.sources.tables import read_table


def load_exported_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the activity export and cast its columns, without validation or deduplication."""
    return cast_activity(read_table(spark, tables_dir, "activity_rows"))


def load_exported_sleep_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sleep export, summed per user-day."""
    return aggregate_daily_sleep(read_table(spark, tables_dir, "sleep_rows"))


def load_cleaned_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first valid Bronze report for each user-day."""
    return deduplicate_reports(read_table(spark, tables_dir, "bronze_activity"))


def load_activity_days(
    spark: SparkSession, tables_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Load the activity fact table, deduplicated to one row per user-day."""
    return deduplicate_fact(read_table(spark, tables_dir, "stored_activity"), measures)


def load_step_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the user-days that have a step count from the activity fact table."""
    return get_stored_step_days(read_table(spark, tables_dir, "stored_activity"))


def load_sleep_days(
    spark: SparkSession,
    tables_dir: str,
    measures: Sequence[str] = ("total_minutes_asleep",),
) -> DataFrame:
    """Load the sleep fact table, deduplicated to one row per user-day."""
    return deduplicate_fact(read_table(spark, tables_dir, "stored_sleep"), measures)


def load_stored_star(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Load the user dimension, activity fact and sleep fact tables as stored, without cleaning."""
    return [
        read_table(spark, tables_dir, name)
        for name in ("stored_users", "stored_activity", "stored_sleep")
    ]
