"""JSON serialization and deserialization of activity report messages."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    is_valid_utf8,
    length,
    lit,
    struct,
    to_json,
    when,
)

from stridelake.functions.json_text import parse_object
from stridelake.schemas import ACTIVITY_FIELDS, MESSAGE_COLUMNS, MESSAGE_FIELDS


def build_json_payload(values: Mapping[str, Column]) -> Column:
    """Serialize the values as a UTF-8 JSON object in a column named `payload`."""
    payload_struct = struct(*[value.alias(key) for key, value in values.items()])
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return to_json(payload_struct, options).cast("binary").alias("payload")


def encode_reports(raw_activity: DataFrame, ingestion_time: datetime) -> DataFrame:
    """Encode each raw activity row as a message, preserving strings and replacing nulls with empty strings.

    Messages are timestamped with `ingestion_time` in UTC. A naive datetime is assumed to be in UTC.
    """
    if ingestion_time.tzinfo is not None:
        ingestion_time = ingestion_time.astimezone(timezone.utc).replace(tzinfo=None)
    values = {
        field.header: coalesce(field.column, lit("")) for field in ACTIVITY_FIELDS
    }
    return raw_activity.select(
        build_json_payload(
            {**values, "ingestion_timestamp": lit(ingestion_time.isoformat())}
        )
    )


def _parse_payload() -> Column:
    return parse_object(col("payload"), [field.header for field in MESSAGE_FIELDS])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the 16 decoded string fields and a `well_formed` flag. All 16 fields are null for malformed messages."""
    # The generator blocks predicate pushdown. Without it, each field reference would parse the payload again.
    parsed = messages.select("*", explode(array(_parse_payload())).alias("report"))
    fields = [
        col("report")[field.header].alias(field.column) for field in MESSAGE_FIELDS
    ]
    return parsed.select(
        *messages.columns, *fields, col("report").isNotNull().alias("well_formed")
    )


def build_bronze_rows(messages: DataFrame) -> DataFrame:
    """Build one Bronze row per message, with its string fields and Kafka timestamp."""
    return decode_messages(messages).select(*MESSAGE_COLUMNS, "kafka_timestamp")


def filter_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be decoded, with their original columns and a failure `reason`."""
    payload = col("payload")
    reason = (
        when(payload.isNull(), "null")
        .when(length(payload) == 0, "empty")
        .when(~is_valid_utf8(payload.cast("string")), "encoding")
        .otherwise("json")
    )
    return messages.filter(_parse_payload().isNull()).withColumn("reason", reason)
