"""Data lake maintenance: quarantining invalid input and compacting Bronze."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stridelake.functions.dates import utc_date
from stridelake.functions.parsing import non_empty
from stridelake.operators.cleaning import rejected_reports
from stridelake.operators.messages import filter_malformed_messages
from stridelake.schemas import BRONZE_SCHEMA
from stridelake.sources.parquet_table import ParquetTable
from stridelake.sources.staged_writes import replace_parquet

log = logging.getLogger(__name__)


def quarantine_messages(messages_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine and return malformed messages, keeping their raw bytes, position and failure reason for replay."""
    return replace_parquet(
        filter_malformed_messages(messages_df), f"{quarantine_dir}/malformed_messages"
    )


def quarantine_reports(bronze_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine and return Bronze rows that fail validation, with all their columns and the rejection reason."""
    return replace_parquet(
        rejected_reports(bronze_df), f"{quarantine_dir}/rejected_reports"
    )


def compact_bronze(bronze_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a compacted copy of Bronze partitioned by arrival date, validate its row count, and return it.

    The source is not modified. A rerun replaces the previous copy only after the row count check passes.
    """
    table = ParquetTable(
        f"{output_dir}/bronze_by_arrival",
        f"{BRONZE_SCHEMA}, arrival_date date",
        "arrival_date",
    )
    row_count = bronze_df.count()
    table.replace(
        bronze_df.withColumn("arrival_date", utc_date(col("kafka_timestamp"))),
        expected_rows=row_count,
    )
    log.info("compacted %d rows into %s", row_count, table.path)
    return table.read(bronze_df.sparkSession)


def describe_arrival_dates(compacted_df: DataFrame) -> DataFrame:
    """Summarize compacted Bronze by arrival date: row, distinct row, user and file counts, and arrival time range."""
    arrival_time = col("kafka_timestamp")
    distinct_counts_df = (
        compacted_df.distinct()
        .groupBy("arrival_date", "user_id")
        .agg(count("*").alias("rows"))
        .groupBy("arrival_date")
        .agg(
            F.sum("rows").alias("distinct_rows"),
            count(non_empty(col("user_id"))).alias("user_count"),
        )
    )
    stats_df = (
        compacted_df.select("arrival_date", arrival_time, "_metadata.file_name")
        .groupBy("arrival_date")
        .agg(
            count("*").alias("row_count"),
            F.min(arrival_time).alias("first_arrival"),
            F.max(arrival_time).alias("last_arrival"),
            count_distinct("file_name").alias("file_count"),
        )
    )
    return stats_df.join(distinct_counts_df, "arrival_date").select(
        "arrival_date",
        "row_count",
        "distinct_rows",
        "user_count",
        "first_arrival",
        "last_arrival",
        "file_count",
    )
