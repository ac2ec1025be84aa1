"""Medallion pipeline: topic or CSV archive -> Bronze -> Silver -> Gold. Each layer streams from the previous one."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.audits import reconcile_layers
from stridelake.operators.messages import build_bronze_rows
from stridelake.operators.wellness import compute_row_kpis
from stridelake.schemas import (
    ARCHIVE_BRONZE_SCHEMA,
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    LANDED_SLEEP_SCHEMA,
    SILVER_SCHEMA,
)
from stridelake.sources import files
from stridelake.sources.batch_folder import (
    append_batch,
    read_by_date,
    read_folder,
    tail_folder,
)
from stridelake.sources.csv_archive import (
    CSV_NAMES,
    tune_for_small_files,
    parse_records_by_header,
    tail_lines,
)
from stridelake.sources.topic import Topic
from stridelake.streaming.runtime import AVAILABLE_NOW, Layer, StreamGroup
from stridelake.streaming.silver import read_silver, start_silver_on_files


@dataclass(frozen=True)
class Lake:
    """The folder layout of a data lake under `root`, and the trigger for its streaming queries.

    Bronze has separate folders for messages and archived files because each folder supports only one writer. Silver
    reads both and deduplicates user-days across the two sources.
    """

    root: str
    trigger: Mapping[str, object] = field(default_factory=dict)

    def layer(self, name: str) -> Layer:
        """Return the `Layer` with the output and checkpoint paths for the named query."""
        return Layer(
            f"{self.root}/{name}", f"{self.root}/checkpoints/{name}", self.trigger
        )

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Read the committed rows of an append-only layer."""
        return read_folder(spark, self.layer(name).path, schema)

    def read_bronze(self, spark: SparkSession) -> DataFrame:
        """Read all rows ingested from messages and archived files."""
        return self.read(spark, "bronze", BRONZE_SCHEMA).unionByName(
            self.read(spark, "bronze_archive", BRONZE_SCHEMA)
        )

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """Read all accepted user-days. Filtering on `activity_date` prunes files for other dates."""
        return read_silver(spark, self.layer("silver"))

    def read_gold(self, spark: SparkSession) -> DataFrame:
        """Read the daily KPIs for all accepted user-days."""
        return self.read(spark, "gold", GOLD_SCHEMA)

    def read_sleep(self, spark: SparkSession) -> DataFrame:
        """Read all accepted sleep records. Filtering on `sleep_date` prunes files for other dates."""
        return read_by_date(
            spark, self.layer("sleep").path, LANDED_SLEEP_SCHEMA, "sleep_date"
        )

    def open_bronze(
        self, reader: Callable[[str, str], DataFrame], *extra_columns: Column
    ) -> DataFrame:
        """Read both Bronze folders with `reader(path, schema)` and union them, keeping the archive lineage columns."""
        live_df = reader(self.layer("bronze").path, BRONZE_SCHEMA).select(
            "*", *extra_columns
        )
        archive_df = reader(
            self.layer("bronze_archive").path, ARCHIVE_BRONZE_SCHEMA
        ).select("*", *extra_columns)
        return live_df.unionByName(archive_df, allowMissingColumns=True)

    def tail_bronze(self, spark: SparkSession, bounded: bool = True) -> DataFrame:
        """Stream the Bronze layer. Jobs that depend on arrival order must pass `bounded=False`."""
        return self.open_bronze(partial(tail_folder, spark, bounded=bounded))

    def tail_silver(self, spark: SparkSession) -> DataFrame:
        """Stream the Silver layer in size-limited micro-batches."""
        return tail_folder(
            spark, self.layer("silver").path, SILVER_SCHEMA, bounded=True
        )

    def tail_sleep(self, spark: SparkSession) -> DataFrame:
        """Stream accepted sleep records in size-limited micro-batches."""
        return tail_folder(
            spark, self.layer("sleep").path, LANDED_SLEEP_SCHEMA, bounded=True
        )

    def accounts(self, spark: SparkSession) -> DataFrame:
        """Reconcile row counts across the stored Bronze, Silver and Gold layers by arrival date."""
        return reconcile_layers(
            self.read_bronze(spark), self.read_silver(spark), self.read_gold(spark)
        )


def start_bronze(
    messages: DataFrame, layer: Layer, decoded: DataFrame | None = None
) -> StreamingQuery:
    """Ingest every message as raw text. `decoded` is an optional extra stream that already has the Bronze schema."""
    bronze_df = build_bronze_rows(messages)
    return layer.append_rows(
        bronze_df if decoded is None else bronze_df.unionByName(decoded)
    )


def start_archive_bronze(
    spark: SparkSession,
    archive_dir: str,
    layer: Layer,
    pattern: str = CSV_NAMES,
    manifest: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest each CSV file under `archive_dir` once, using its modification time as the arrival time."""

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        with files.temporary_folder(
            lines.sparkSession, layer.path, "_work"
        ) as work_dir:
            records = parse_records_by_header(
                lines, archive_dir, work_dir, manifest=manifest
            )
            bronze_df = records.withColumnRenamed("modified_at", "kafka_timestamp")
            append_batch(
                bronze_df.withColumn("ingestion_timestamp", lit(None).cast("string")),
                batch_id,
                layer.path,
            )

    return layer.for_each_batch(tail_lines(spark, archive_dir, pattern), ingest_batch)


def start_gold(silver_df: DataFrame, layer: Layer) -> StreamingQuery:
    """Append daily KPIs to Gold. Silver has one row per user-day, so no aggregation is needed."""
    return layer.append_rows(compute_row_kpis(silver_df))


def start_lake_silver(spark: SparkSession, lake: Lake) -> StreamingQuery:
    """Clean both Bronze sources into Silver in size-limited micro-batches. Batch size does not affect the result."""
    written_at = col("_metadata.file_modification_time").alias("written_at")
    bronze_stream = lake.open_bronze(
        partial(tail_folder, spark, bounded=True), written_at
    )

    def read_bronze_snapshot(session: SparkSession) -> DataFrame:
        return lake.open_bronze(partial(read_folder, session), written_at)

    return start_silver_on_files(
        bronze_stream, read_bronze_snapshot, lake.layer("silver")
    )


def _start_silver_and_gold(
    spark: SparkSession, lake: Lake, streams: StreamGroup
) -> None:
    streams.add("silver", start_lake_silver(spark, lake))
    streams.add("gold", start_gold(lake.tail_silver(spark), lake.layer("gold")))


def start_lake(
    messages: DataFrame,
    lake: Lake,
    streams: StreamGroup,
    decoded: DataFrame | None = None,
) -> None:
    """Start the Bronze, Silver and Gold queries in `streams`, resuming from checkpoints if they exist."""
    streams.add("bronze", start_bronze(messages, lake.layer("bronze"), decoded))
    _start_silver_and_gold(messages.sparkSession, lake, streams)


def ingest_backlog(
    messages: DataFrame, lake: Lake, decoded: DataFrame | None = None
) -> None:
    """Ingest the backlog into Bronze before the layers run concurrently, so Silver never sees a partial backlog."""
    if lake.trigger != AVAILABLE_NOW:
        with StreamGroup(one_by_one=True) as streams:
            streams.add(
                "bronze",
                start_bronze(
                    messages,
                    replace(lake, trigger=AVAILABLE_NOW).layer("bronze"),
                    decoded,
                ),
            )


def run_lake(spark: SparkSession, topic: Topic, lake: Lake) -> None:
    """Ingest a topic into the lake until interrupted or, with the `AVAILABLE_NOW` trigger, until caught up.

    If a layer fails, stop the others and raise `LayerFailedError` with the name of the failed layer.
    """
    messages = topic.subscribe(spark)
    ingest_backlog(messages, lake)
    with StreamGroup(one_by_one=lake.trigger == AVAILABLE_NOW) as streams:
        start_lake(messages, lake, streams)
        streams.wait()


def backfill(
    spark: SparkSession,
    archive_dir: str,
    lake: Lake,
    pattern: str = CSV_NAMES,
    manifest: DataFrame | None = None,
) -> None:
    """Load unprocessed CSV archive files through all three layers in size-limited micro-batches, then stop.

    See `csv_archive` for `pattern` and `manifest`. This job shares the Silver and Gold checkpoints with `run_lake`,
    so the two must not run concurrently on the same lake.
    """
    lake = replace(lake, trigger=AVAILABLE_NOW)
    with StreamGroup(one_by_one=True) as streams:
        with tune_for_small_files(spark):
            bronze_query = start_archive_bronze(
                spark, archive_dir, lake.layer("bronze_archive"), pattern, manifest
            )
            streams.add("bronze_archive", bronze_query)
        _start_silver_and_gold(spark, lake, streams)
