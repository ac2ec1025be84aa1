"""Alerts for users who reach the daily step goal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, from_json, struct
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.scores import STEP_GOAL
from stridelake.operators.cleaning import filter_valid_reports
from stridelake.operators.messages import decode_messages, build_json_payload
from stridelake.schemas import USER_DAY
from stridelake.sources import files
from stridelake.sources.batch_folder import write_noop
from stridelake.sources.topic import Topic
from stridelake.streaming.runtime import Layer
from stridelake.streaming.silver import deduplicate_new_keys, with_key_markers

ALERT_SCHEMA = (
    "user_id string, activity_date date, reached_at timestamp, total_steps int"
)


def start_goal_alerts(
    messages: DataFrame, topic: Topic, layer: Layer, goal: int = STEP_GOAL
) -> StreamingQuery:
    """Publish one JSON alert per user-day as soon as a valid report meets the step goal.

    A commit marker next to the checkpoint prevents replayed batches from being republished. Duplicates can occur on
    Kafka only after a crash during publishing, and consumers can deduplicate them by `alert_id`.
    """
    goal_met = filter_valid_reports(decode_messages(messages)).filter(
        col("total_steps") >= goal
    )
    alerts = with_key_markers(
        goal_met,
        USER_DAY,
        struct(col("kafka_timestamp").alias("reached_at"), "total_steps"),
    )
    fields = {name: col(name) for name in (*USER_DAY, "reached_at", "total_steps")}
    payload = build_json_payload(
        {
            "alert_id": concat_ws("_", "user_id", col("activity_date").cast("string")),
            **fields,
        }
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a replayed batch gets the same delivery ID.
        delivery_id = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        commit_marker_path = f"{layer.checkpoint}_sent/{delivery_id}"
        if files.exists(batch_df.sparkSession, commit_marker_path):
            write_noop(batch_df)
        else:
            topic.publish(
                deduplicate_new_keys(batch_df, USER_DAY).select(payload), delivery_id
            )
            files.write_bytes(batch_df.sparkSession, commit_marker_path, b"")

    return layer.for_each_batch(alerts, publish_batch)


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse the JSON payloads of an alert topic into typed columns."""
    return messages.select(
        from_json(col("payload").cast("string"), ALERT_SCHEMA).alias("alert")
    ).select("alert.*")
