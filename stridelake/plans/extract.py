"""Build, write and read the daily wellness CSV extract used by dashboards."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from stridelake.errors import MissingInputError
from stridelake.operators.cleaning import cast_activity
from stridelake.operators.sleep import aggregate_daily_sleep
from stridelake.operators.wellness import (
    EXTRACT_FIELDS,
    COPARTITION_SETTINGS,
    select_extract_inputs,
    build_wellness_extract,
)
from stridelake.session import default_settings, run_concurrently
from stridelake.sources.csv_export import (
    read_activity_csv,
    read_csv,
    read_sleep_csv,
    write_csv,
)
from stridelake.sources.scratch import materialize

log = logging.getLogger(__name__)

EXTRACT_NAME = "daily_wellness_kpi"


class ExportResult(NamedTuple):
    """The output directory, row count and header names of a CSV export."""

    path: str
    row_count: int
    columns: list[str]


def write_extract(extract_df: DataFrame, output_dir: str) -> ExportResult:
    """Overwrite the extract's subdirectory of `output_dir`, leaving other contents unchanged."""
    path = f"{output_dir}/{EXTRACT_NAME}"
    observation = Observation()
    with default_settings(extract_df.sparkSession, COPARTITION_SETTINGS):
        columns = write_csv(
            extract_df.observe(observation, count("*").alias("rows")),
            path,
            EXTRACT_FIELDS,
        )
    result = ExportResult(path, observation.get["rows"], columns)
    log.info(
        "exported %d rows to %s with columns %s",
        result.row_count,
        path,
        ", ".join(columns),
    )
    return result


def _read_optional_sleep(
    spark: SparkSession, sleep_csv: str | None, multiline: bool
) -> DataFrame | None:
    reason = "none given"
    if sleep_csv:
        try:
            return read_sleep_csv(spark, sleep_csv, multiline=multiline)
        except MissingInputError as error:
            reason = str(error)
    log.warning("sleep input is absent (%s); exporting 0 minutes of sleep", reason)
    return None


def export_wellness(
    spark: SparkSession,
    activity_csv: str,
    sleep_csv: str | None,
    output_dir: str,
    *,
    multiline: bool = False,
    score_cap: float | None = None,
    distinct_sleep: bool = False,
    midnight_only: bool = False,
) -> ExportResult:
    """Build the extract from the activity and sleep exports, and write it.

    If the sleep export is missing, the job logs a warning and scores every day with zero minutes of sleep. If the
    activity export is missing, it raises `MissingInputError` and leaves the previous extract in place.
    """

    def parse_activity() -> DataFrame:
        # The extract scans these rows twice, so materialize them as typed Parquet to keep the scans cheap.
        return materialize(
            select_extract_inputs(
                cast_activity(
                    read_activity_csv(spark, activity_csv, multiline=multiline)
                )
            )
        )

    activity_df, sleep_df = run_concurrently(
        spark,
        parse_activity,
        partial(_read_optional_sleep, spark, sleep_csv, multiline),
    )
    daily_sleep_df = None
    if sleep_df is not None:
        daily_sleep_df = aggregate_daily_sleep(
            sleep_df, distinct=distinct_sleep, midnight_only=midnight_only
        )
    return write_extract(
        build_wellness_extract(activity_df, daily_sleep_df, score_cap), output_dir
    )


def read_extract(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV extract and cast its columns to their declared types."""
    raw_df = read_csv(spark, path, EXTRACT_FIELDS, multiline=multiline)
    column_types = {field.column: field.sql_type for field in EXTRACT_FIELDS}
    return raw_df.select(
        *[col(column).cast(column_types[column]) for column in raw_df.columns]
    )
