"""Message topics backed by Kafka, or by a Parquet folder with the same schema for deployments without a broker."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from stridelake.errors import StrideLakeError
from stridelake.schemas import MESSAGES_SCHEMA
from stridelake.sources import files
from stridelake.sources.batch_folder import (
    write_noop,
    publish_folder,
    read_folder,
    tail_folder,
)
from stridelake.sources.tables import get_bytes_per_batch

_KAFKA_SCHEME = "kafka://"

# Approximate size of one activity report.
_BYTES_PER_MESSAGE = 512

# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
_OFFSETS_PER_DELIVERY = 1 << 33


class Topic(Protocol):
    """Interface for publishing and consuming unkeyed messages."""

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish the binary `payload` column. `delivery_id` identifies the batch so that retries can be detected."""

    def subscribe(self, spark: SparkSession, bounded: bool = True) -> DataFrame:
        """Stream all messages from the earliest offset, using `schemas.MESSAGES_SCHEMA`.

        If `bounded`, a backlog is split into size-limited micro-batches, which may separate messages that arrived
        together. Otherwise, it is read in a single batch.
        """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch, with the same schema as `subscribe`."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the lake's message schema."""
    return records.select(
        col("offset").alias("topic_offset"),
        col("partition").cast("long").alias("topic_partition"),
        col("timestamp").alias("kafka_timestamp"),
        col("value").alias("payload"),
    )


@contextmanager
def _require_kafka_connector(spark: SparkSession) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        package = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
        raise StrideLakeError(
            f"Spark's Kafka connector is missing: submit with --packages {package}"
        ) from error


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Writes are at-least-once: task retries may send duplicates."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def source_options(self) -> dict[str, str]:
        """Connector options for reading."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    @property
    def sink_options(self) -> dict[str, str]:
        """Connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish the messages from all tasks in parallel."""
        with _require_kafka_connector(messages.sparkSession):
            messages.select(col("payload").alias("value")).write.format(
                "kafka"
            ).options(**self.sink_options).save()

    def subscribe(self, spark: SparkSession, bounded: bool = True) -> DataFrame:
        """Stream the topic from its earliest offsets."""
        limit = (
            {
                "maxOffsetsPerTrigger": math.ceil(
                    get_bytes_per_batch(spark) / _BYTES_PER_MESSAGE
                )
            }
            if bounded
            else {}
        )
        with _require_kafka_connector(spark):
            return from_kafka_records(
                spark.readStream.format("kafka")
                .options(**limit | self.source_options)
                .load()
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic from its earliest to its latest offsets."""
        with _require_kafka_connector(spark):
            return from_kafka_records(
                spark.read.format("kafka").options(**self.source_options).load()
            )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder. Publishing is atomic and idempotent per delivery ID."""

    path: str

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append the messages. Each write task acts as one topic partition."""
        spark = messages.sparkSession
        folder_name = f"delivery={delivery_id or uuid.uuid4().hex}"
        if files.exists(spark, f"{self.path}/{folder_name}"):
            write_noop(messages)
            return
        base_offset = files.count_children(spark, self.path) * _OFFSETS_PER_DELIVERY
        offset = base_offset + monotonically_increasing_id() % _OFFSETS_PER_DELIVERY
        records = messages.select(
            offset.alias("topic_offset"),
            spark_partition_id().cast("long").alias("topic_partition"),
            current_timestamp().alias("kafka_timestamp"),
            "payload",
        )
        publish_folder(records, self.path, folder_name)

    def subscribe(self, spark: SparkSession, bounded: bool = True) -> DataFrame:
        """Stream messages from the folder, which does not need to exist yet."""
        return tail_folder(spark, self.path, MESSAGES_SCHEMA, bounded)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_folder(spark, self.path, MESSAGES_SCHEMA)


def open_topic(address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value&...]`. Any other address is a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    _, servers, path, query_string, _ = urlsplit(address)
    if not servers or not path.strip("/"):
        raise StrideLakeError("a Kafka address has the form kafka://host:port/name")
    return KafkaTopic(servers, path.strip("/"), dict(parse_qsl(query_string)))
