"""Incrementally ingest sleep exports into a typed table that downstream streams can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.sleep import ACCEPTED, with_status
from stridelake.schemas import SLEEP_FIELDS
from stridelake.sources import files
from stridelake.sources.batch_folder import append_batch, count_rows_by_day
from stridelake.sources.csv_archive import parse_records_by_header, tail_lines
from stridelake.sources.csv_export import cast_sleep_totals
from stridelake.sources.scratch import cached
from stridelake.streaming.lake import Lake


def start_sleep(
    spark: SparkSession, csv_dir: str, lake: Lake, multiline: bool = False
) -> StreamingQuery:
    """Ingest all sleep CSV files under `csv_dir`, which is created if missing, parsing each by its own header.

    Records with a user ID and a parseable date are appended to the lake's `sleep` table, by date. All others go to
    `sleep_quarantine` with their status. Records are not aggregated or deduplicated.
    """
    layer = lake.layer("sleep")
    quarantine = lake.layer("sleep_quarantine")
    is_accepted = col("status") == ACCEPTED

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        with files.temporary_folder(
            lines_df.sparkSession, layer.path, "_work"
        ) as work_dir:
            records_df = with_status(
                cast_sleep_totals(
                    parse_records_by_header(lines_df, csv_dir, work_dir, SLEEP_FIELDS)
                )
            )
            # Cache before splitting; otherwise each branch would parse every line, and parse it again for its filter.
            with cached(records_df):
                append_batch(records_df.filter(~is_accepted), batch_id, quarantine.path)
                accepted_df = records_df.filter(is_accepted)
                append_batch(
                    accepted_df,
                    batch_id,
                    layer.path,
                    by_date="sleep_date",
                    counts=count_rows_by_day(accepted_df, "sleep_date"),
                )

    files.make_folder(spark, csv_dir)
    return layer.for_each_batch(
        tail_lines(spark, csv_dir, multiline=multiline), write_batch
    )
