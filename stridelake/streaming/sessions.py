"""Sessionize each user's reports by arrival time, starting a new upload session after an inactivity gap.

`session_window` is unsuitable here. It has no update mode, so it would delay each user's last session; it needs
a watermark, which drops late rows; and it shuffles all rows of a hot key to one task. Instead each micro-batch is
pre-aggregated into partial sessions, which are merged with stored sessions that overlap them or lie within the gap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.cleaning import cast_activity_column
from stridelake.sources.batch_folder import UpsertFolder
from stridelake.sources.scratch import cached
from stridelake.streaming.runtime import Layer

SESSION_GAP = timedelta(minutes=30)

_STORED_SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, row_count bigint, first_activity_date date, "
    "last_activity_date date, absorbed boolean"
)


def _session_aggregations() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial sessions into one session."""
    return {
        "session_end": F.max("session_end"),
        "row_count": F.sum("row_count"),
        "first_activity_date": F.min("first_activity_date"),
        "last_activity_date": F.max("last_activity_date"),
    }


def _build_partial_sessions(bronze: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate rows per user and time bucket. A bucket spans at most the gap, so its rows share a session."""
    arrival_ts = col("kafka_timestamp")
    activity_date = cast_activity_column("activity_date")
    return (
        bronze.filter(col("user_id") != "")
        .groupBy(
            "user_id",
            (
                unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), gap_micros + 1)
            ).alias("slot"),
        )
        .agg(
            F.min(arrival_ts).alias("session_start"),
            F.max(arrival_ts).alias("session_end"),
            count("*").alias("row_count"),
            F.min(activity_date).alias("first_activity_date"),
            F.max(activity_date).alias("last_activity_date"),
        )
        .drop("slot")
    )


def _compute_session_changes(
    stored_df: DataFrame, partials_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new and updated sessions, plus `absorbed` tombstones for stored sessions merged into an earlier one."""
    combined_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        partials_df.withColumn("is_new", lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    gap_end = (
        F.max(unix_micros("session_end")).over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + gap_micros
    )
    is_session_start = coalesce(unix_micros("session_start") > gap_end, lit(True))
    session_window = Window.partitionBy("user_id", "opened_at")
    is_absorbed = ~col("is_new") & (col("session_start") != col("opened_at"))
    return (
        combined_df.withColumn("opens", is_session_start)
        .withColumn(
            "opened_at",
            F.max(when(col("opens"), col("session_start"))).over(user_window),
        )
        .withColumns(
            {
                name: agg_expr.over(session_window)
                for name, agg_expr in _session_aggregations().items()
            }
        )
        .withColumns(
            {"absorbed": is_absorbed, "changed": bool_or("is_new").over(session_window)}
        )
        .filter(col("changed") & (col("opens") | col("absorbed")))
        .select(*partials_df.columns, "absorbed")
    )


def _folder(layer: Layer) -> UpsertFolder:
    start_day_expr = "unix_seconds(session_start) div 86400"
    return UpsertFolder(
        layer.path, _STORED_SESSION_SCHEMA, ("user_id", "session_start"), start_day_expr
    )


def _drop_absorbed_sessions(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(~col("absorbed")).drop("absorbed")


def read_sessions(spark: SparkSession, layer: Layer) -> DataFrame:
    """Read all sessions, including those that are still open."""
    return _drop_absorbed_sessions(_folder(layer).read(spark))


def read_candidate_sessions(
    partials_df: DataFrame, layer: Layer, gap_micros: int
) -> DataFrame:
    """Read only the stored sessions within one gap of the time range spanned by the same user's partial sessions."""
    start = unix_micros("session_start")
    end = unix_micros("session_end")
    ranges_df = partials_df.groupBy(col("user_id").alias("sender")).agg(
        F.min(start).alias("first"), F.max(end).alias("last")
    )
    (min_end_micros,) = ranges_df.agg(F.min("first") - gap_micros).first()
    is_within_gap = (end >= col("first") - gap_micros) & (
        start <= col("last") + gap_micros
    )

    def filter_candidates(stored_df: DataFrame) -> DataFrame:
        recent_df = stored_df.filter(
            col("session_end") >= timestamp_micros(lit(min_end_micros).cast("long"))
        )
        return recent_df.join(
            ranges_df, (col("user_id") == col("sender")) & is_within_gap, "left_semi"
        )

    return _drop_absorbed_sessions(
        _folder(layer).read(partials_df.sparkSession, filter_candidates)
    )


def start_sessions(
    bronze: DataFrame, layer: Layer, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain the sessions table. Rows exactly `gap` apart share a session, and rows may arrive out of order."""
    gap_micros = gap // timedelta(microseconds=1)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df, gap_micros)) as partials_df:
            _folder(layer).upsert(
                _compute_session_changes(
                    read_candidate_sessions(partials_df, layer, gap_micros),
                    partials_df,
                    gap_micros,
                ),
                batch_id,
            )

    return layer.for_each_batch(
        bronze.select("user_id", "activity_date", "kafka_timestamp"), upsert_sessions
    )
