"""Publish the activity export to the topic."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from stridelake.operators.messages import encode_reports
from stridelake.schemas import ACTIVITY_FIELDS
from stridelake.sources.csv_export import read_activity_csv, with_all_fields
from stridelake.sources.topic import Topic

log = logging.getLogger(__name__)


def publish_export(
    spark: SparkSession,
    activity_csv: str,
    topic: Topic,
    timestamp: datetime | None = None,
    *,
    multiline: bool = False,
) -> int:
    """Publish each export row as a JSON message with `timestamp` (default: now), and return the message count.

    Raises `MissingInputError` before publishing anything if the export is missing.
    """
    activity_df = with_all_fields(
        read_activity_csv(spark, activity_csv, multiline=multiline), ACTIVITY_FIELDS
    )
    observation = Observation()
    messages_df = encode_reports(activity_df, timestamp or datetime.now(timezone.utc))
    topic.publish(messages_df.observe(observation, count("*").alias("messages")))
    log.info("published %d messages from %s", observation.get["messages"], activity_csv)
    return observation.get["messages"]
