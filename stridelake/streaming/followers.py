"""Registry of the lake's downstream consumer jobs and their input streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.errors import MissingInputError
from stridelake.functions.scores import STEP_GOAL
from stridelake.operators.cleaning import rejected_reports
from stridelake.operators.messages import filter_malformed_messages
from stridelake.schemas import (
    ARCHIVE_BRONZE_SCHEMA,
    LANDED_SLEEP_SCHEMA,
    MESSAGES_SCHEMA,
    RAW_SLEEP_SCHEMA,
)
from stridelake.sources import files
from stridelake.sources.batch_folder import read_by_date, read_folder, tail_folder
from stridelake.sources.topic import FolderTopic, Topic
from stridelake.streaming import live_tables
from stridelake.streaming.alerts import start_goal_alerts
from stridelake.streaming.lake import Lake
from stridelake.streaming.runtime import AVAILABLE_NOW, Layer, StreamGroup
from stridelake.streaming.sessions import SESSION_GAP, read_sessions, start_sessions
from stridelake.streaming.silver import (
    LATE_REPORTS_SCHEMA,
    Cutoff,
    read_silver,
    start_bounded_silver,
)
from stridelake.streaming.sleep_feed import start_sleep
from stridelake.streaming.star_feed import start_full_star_feed


@dataclass(frozen=True)
class Feeds:
    """Input sources and thresholds for consumer jobs.

    All consumers require a lake, and some also require its topic. Sleep data comes from a CSV or Parquet folder.
    """

    spark: SparkSession
    lake: Lake
    topic: Topic | None = None
    sleep_csv: str | None = None
    sleep_dir: str | None = None
    alert_topic: Topic | None = None
    goal: int = STEP_GOAL
    cutoff: Cutoff = Cutoff()
    session_gap: timedelta = SESSION_GAP

    def messages(self, bounded: bool = True) -> DataFrame:
        """Stream messages from the topic."""
        if self.topic is None:
            raise MissingInputError("this job reads the topic, but none was given")
        return self.topic.subscribe(self.spark, bounded)

    def sleep(self) -> DataFrame:
        """Stream sleep records from `sleep_dir` if set, otherwise from the lake."""
        if self.sleep_dir is None:
            return self.lake.tail_sleep(self.spark)
        return tail_folder(self.spark, self.sleep_dir, RAW_SLEEP_SCHEMA, bounded=True)

    def bronze(self, bounded: bool = True) -> DataFrame:
        """Stream the lake's Bronze layer."""
        return self.lake.tail_bronze(self.spark, bounded)

    def silver(self) -> DataFrame:
        """Stream the lake's Silver layer."""
        return self.lake.tail_silver(self.spark)


class Consumer(NamedTuple):
    """Callbacks to start a job that writes to its layer and, if the output is a single table, to read it."""

    start: Callable[[Feeds, Layer], StreamingQuery]
    read: Callable[[SparkSession, Layer], DataFrame] | None = None


def _make_append_reader(schema: str) -> Callable[[SparkSession, Layer], DataFrame]:
    return lambda spark, layer: read_folder(spark, layer.path, schema)


def _start_alerts(feeds: Feeds, layer: Layer) -> StreamingQuery:
    alert_topic = feeds.alert_topic or FolderTopic(layer.path)
    return start_goal_alerts(
        feeds.messages(bounded=False), alert_topic, layer, feeds.goal
    )


def _start_on_time_silver(feeds: Feeds, layer: Layer) -> StreamingQuery:
    return start_bounded_silver(
        feeds.bronze(bounded=False),
        layer,
        feeds.lake.layer("silver_late").path,
        feeds.cutoff,
    )


def _start_sleep(feeds: Feeds, _: Layer) -> StreamingQuery:
    if feeds.sleep_csv is None:
        raise MissingInputError(
            "this job reads a folder of sleep CSV files, but none was given"
        )
    return start_sleep(feeds.spark, feeds.sleep_csv, feeds.lake)


# Schemas of the quarantine tables written by consumers, keyed by folder name.
_QUARANTINE_SCHEMAS = {
    "silver_late": LATE_REPORTS_SCHEMA,
    "sleep_quarantine": LANDED_SLEEP_SCHEMA,
}

CONSUMERS = {
    "sleep": Consumer(
        start=_start_sleep,
        read=lambda spark, layer: read_by_date(
            spark, layer.path, LANDED_SLEEP_SCHEMA, "sleep_date"
        ),
    ),
    "silver_on_time": Consumer(start=_start_on_time_silver, read=read_silver),
    "rejects": Consumer(
        start=lambda feeds, layer: layer.append_rows(rejected_reports(feeds.bronze())),
        read=_make_append_reader(f"{ARCHIVE_BRONZE_SCHEMA}, reason string"),
    ),
    "malformed": Consumer(
        start=lambda feeds, layer: layer.append_rows(
            filter_malformed_messages(feeds.messages())
        ),
        read=_make_append_reader(f"{MESSAGES_SCHEMA}, reason string"),
    ),
    "gold_running": Consumer(
        start=lambda feeds, layer: live_tables.DAILY_KPI.start(layer, feeds.silver()),
        read=live_tables.DAILY_KPI.read,
    ),
    "gold_newest": Consumer(
        start=lambda feeds, layer: live_tables.LATEST_KPI.start(
            layer, feeds.messages()
        ),
        read=live_tables.LATEST_KPI.read,
    ),
    "wellness": Consumer(
        start=lambda feeds, layer: live_tables.WELLNESS_WITH_SLEEP.start(
            layer, feeds.bronze(), feeds.sleep()
        ),
        read=live_tables.WELLNESS_WITH_SLEEP.read,
    ),
    "segments": Consumer(
        start=lambda feeds, layer: live_tables.RUNNING_SEGMENTS.start(
            layer, feeds.silver()
        ),
        read=live_tables.RUNNING_SEGMENTS.read,
    ),
    "sliding_week": Consumer(
        start=lambda feeds, layer: live_tables.SLIDING_KPI.start(
            layer, feeds.silver(), goal=feeds.goal
        ),
        read=live_tables.SLIDING_KPI.read,
    ),
    "throughput": Consumer(
        start=lambda feeds, layer: live_tables.HOURLY_THROUGHPUT.start(
            layer, feeds.messages()
        ),
        read=live_tables.HOURLY_THROUGHPUT.read,
    ),
    "streaks": Consumer(
        start=lambda feeds, layer: live_tables.CURRENT_STREAKS.start(
            layer, feeds.bronze(), goal=feeds.goal
        ),
        read=live_tables.CURRENT_STREAKS.read,
    ),
    "sessions": Consumer(
        start=lambda feeds, layer: start_sessions(
            feeds.bronze(), layer, feeds.session_gap
        ),
        read=read_sessions,
    ),
    "star": Consumer(
        start=lambda feeds, _: start_full_star_feed(feeds.spark, feeds.lake)
    ),
    "gold_console": Consumer(
        start=lambda feeds, layer: live_tables.start_kpi_console(feeds.silver(), layer)
    ),
    "goal_alerts": Consumer(start=_start_alerts),
}


def run_consumers(feeds: Feeds, *names: str) -> None:
    """Run the named consumers until all finish or one fails. Each writes to the lake folder of the same name."""
    with StreamGroup(one_by_one=feeds.lake.trigger == AVAILABLE_NOW) as streams:
        for name in names:
            streams.add(name, CONSUMERS[name].start(feeds, feeds.lake.layer(name)))
        streams.wait()


def read_lake_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Return the current Bronze, Silver and Gold tables and the outputs of consumers that have run, keyed by name."""
    tables = {
        "bronze": lake.read_bronze(spark),
        "silver": lake.read_silver(spark),
        "gold": lake.read_gold(spark),
    }
    for name, consumer in CONSUMERS.items():
        if consumer.read and files.exists(spark, lake.layer(name).checkpoint):
            tables[name] = consumer.read(spark, lake.layer(name))
    for name, schema in _QUARANTINE_SCHEMAS.items():
        if files.exists(spark, lake.layer(name).path):
            tables[name] = lake.read(spark, name, schema)
    return tables
