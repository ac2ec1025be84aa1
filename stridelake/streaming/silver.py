"""Silver layer: typed, validated reports, deduplicated by user-day."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.dates import arrival_lag_days, utc_midnight
from stridelake.operators.cleaning import (
    build_arrival_order_struct,
    filter_valid_reports,
)
from stridelake.schemas import MESSAGE_COLUMNS, SILVER_SCHEMA, USER_DAY
from stridelake.sources.batch_folder import append_batch, day_number, read_by_date
from stridelake.sources.scratch import cached
from stridelake.streaming.runtime import Layer

LATE_REPORTS_SCHEMA = f"{SILVER_SCHEMA}, reason string"

_SILVER_COLUMNS = (*MESSAGE_COLUMNS, "kafka_timestamp", "processing_timestamp")

# The watermark starts at the epoch and drops event times at or before it, such as those produced by a reset clock.
_EARLIEST_EVENT_TIME = datetime(1970, 1, 2, tzinfo=UTC)


def _flag_new_keys(
    stream: DataFrame, keys: Sequence[str], *min_columns: str
) -> DataFrame:
    """In update mode, emit one marker row per key in each micro-batch, with `is_new` true for previously unseen keys.

    The state holds the key and a few timestamps, not the report. Unlike `dropDuplicates`, an aggregation combines
    duplicates before the shuffle. Spark stores the batch timestamp in the offset log, so a replay emits the same rows.
    """
    first_seen = F.min("batch_time")
    last_seen = F.max("batch_time")
    min_exprs = [F.min(name).alias(name) for name in min_columns]
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            first_seen.alias("processing_timestamp"),
            (first_seen == last_seen).alias("is_new"),
            *min_exprs,
        )
    )


def with_key_markers(
    stream: DataFrame, keys: Sequence[str], ordering_struct: Column
) -> DataFrame:
    """Union every input row, as its keys and a `row` struct, with one marker per key. See `deduplicate_new_keys`."""
    rows_df = stream.select(*keys, ordering_struct.alias("row"))
    return _flag_new_keys(stream, keys).unionByName(rows_df, allowMissingColumns=True)


def deduplicate_new_keys(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum `row` for each previously unseen key in a micro-batch from `with_key_markers`."""
    return (
        batch_df.groupBy(*keys)
        .agg(
            F.min("row").alias("first"),
            *[F.max(name).alias(name) for name in ("is_new", "processing_timestamp")],
        )
        .filter("is_new")
        .select(*keys, "first.*", "processing_timestamp")
    )


def _append_silver(
    batch_df: DataFrame,
    batch_id: int,
    path: str,
    counts: Mapping[int, int] | None = None,
) -> None:
    deduplicated_df = deduplicate_new_keys(batch_df, USER_DAY).select(*_SILVER_COLUMNS)
    append_batch(
        deduplicated_df, batch_id, path, by_date="activity_date", counts=counts
    )


def read_silver(spark: SparkSession, layer: Layer) -> DataFrame:
    """Read all accepted user-days. Filtering on `activity_date` prunes the files of other dates."""
    return read_by_date(spark, layer.path, SILVER_SCHEMA, "activity_date")


def start_silver(
    bronze: DataFrame, layer: Layer, require_keys: bool = True
) -> StreamingQuery:
    """Append the first valid report per user-day from a stream whose micro-batches are in arrival order.

    Lateness is unbounded, so deduplication state is never evicted.
    """
    valid_df = filter_valid_reports(bronze, require_keys)
    marked_df = with_key_markers(
        valid_df, USER_DAY, build_arrival_order_struct(valid_df)
    )
    return layer.for_each_batch(
        marked_df,
        lambda batch_df, batch_id: _append_silver(batch_df, batch_id, layer.path),
    )


def start_silver_on_files(
    bronze: DataFrame, read_snapshot: Callable[[SparkSession], DataFrame], layer: Layer
) -> StreamingQuery:
    """Start a variant of `start_silver` for a file stream batched by size, regardless of arrival order.

    The stream only identifies new user-days. Their reports come from `read_snapshot`, a current batch read of the same
    folder, so deduplication also covers files not yet streamed. Both inputs have each row's file time as `written_at`.
    Older files are not opened, and Parquet statistics prune files whose rows all arrived later.
    """

    def write_batch(markers_df: DataFrame, batch_id: int) -> None:
        with cached(markers_df.filter("is_new")) as new_keys_df:
            written_ts = col("written_at")
            arrival_ts = col("kafka_timestamp")
            bounds = F.min(unix_micros(written_ts)).alias("since"), F.max(
                unix_micros(arrival_ts)
            ).alias("until")
            by_day = new_keys_df.groupBy(day_number("activity_date").alias("day"))
            daily_stats = by_day.agg(count("*").alias("new_keys"), *bounds).collect()
            min_written = min((row.since for row in daily_stats), default=None)
            max_arrival = max(
                (row.until for row in daily_stats if row.until is not None),
                default=None,
            )
            since, until = (
                timestamp_micros(lit(micros).cast("long"))
                for micros in (min_written, max_arrival)
            )
            snapshot_df = read_snapshot(new_keys_df.sparkSession).filter(
                (written_ts >= since) & ((arrival_ts <= until) | arrival_ts.isNull())
            )
            candidates_df = filter_valid_reports(snapshot_df).select(
                *USER_DAY, build_arrival_order_struct(snapshot_df).alias("row")
            )
            counts = {row.day: row.new_keys for row in daily_stats}
            _append_silver(
                new_keys_df.unionByName(candidates_df, allowMissingColumns=True),
                batch_id,
                layer.path,
                counts,
            )

    return layer.for_each_batch(
        _flag_new_keys(
            filter_valid_reports(bronze), USER_DAY, "written_at", "kafka_timestamp"
        ),
        write_batch,
    )


def lag_days() -> Column:
    """Return the number of days from a typed report's activity date to its arrival."""
    return arrival_lag_days(col("kafka_timestamp"), col("activity_date"))


class Cutoff(NamedTuple):
    """The maximum number of days before and after its activity date that a report may arrive and still be on time."""

    days_early: int = 1
    days_late: int = 7

    def on_time(self) -> Column:
        """Return a predicate that is true if a typed report arrived within the bounds."""
        return lag_days().between(-self.days_early, self.days_late)


def start_bounded_silver(
    bronze: DataFrame, layer: Layer, late_dir: str, bounds: Cutoff = Cutoff()
) -> StreamingQuery:
    """Append the first on-time report per user-day, evicting state for user-days that can no longer arrive on time.

    Every other valid report is a duplicate or is written to `late_dir` with a `reason`: 'early', 'late', or 'forgotten'
    if its arrival timestamp was on time but it is read after its date's state was evicted, as in a backfill.

    Only on-time rows advance the watermark, so a report dated far in the future cannot make others late. The latest
    date seen is at most `days_early` past the arrival date, and later on-time rows are at most `days_late` before it.
    One extra day of delay makes the boundary inclusive, and another lets a topic partition lag by up to a day.
    """
    valid_df = filter_valid_reports(bronze)
    watermark_days = bounds.days_early + bounds.days_late + 2
    watermarked_df = (
        valid_df.filter(bounds.on_time())
        .withColumn(
            "day_start",
            greatest(utc_midnight(col("activity_date")), lit(_EARLIEST_EVENT_TIME)),
        )
        .withWatermark("day_start", f"{watermark_days} days")
    )
    lateness_reason = when(lag_days() < -bounds.days_early, "early").when(
        lag_days() > bounds.days_late, "late"
    )
    reports_df = valid_df.select(
        *USER_DAY,
        build_arrival_order_struct(valid_df).alias("row"),
        lateness_reason.alias("reason"),
    )
    markers_df = _flag_new_keys(watermarked_df, [*USER_DAY, "day_start"]).drop(
        "day_start"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The watermark drops markers for entire dates, so the few dates with markers determine which have expired.
            day = day_number("activity_date")
            new_key_counts = dict(
                batch_df.dropna(subset="is_new")
                .groupBy(day)
                .agg(count_if("is_new"))
                .collect()
            )
            is_within_watermark = day.isin(list(new_key_counts))
            _append_silver(
                batch_df.filter(isnull("reason") & is_within_watermark),
                batch_id,
                layer.path,
                new_key_counts,
            )
            reason = coalesce("reason", when(~is_within_watermark, "forgotten")).alias(
                "reason"
            )
            rejected_df = batch_df.select(*USER_DAY, "row.*", reason).dropna(
                subset="reason"
            )
            timestamped_df = rejected_df.withColumn(
                "processing_timestamp", current_timestamp()
            )
            append_batch(
                timestamped_df.select(*_SILVER_COLUMNS, "reason"), batch_id, late_dir
            )

    return layer.for_each_batch(
        markers_df.unionByName(reports_df, allowMissingColumns=True), write_batch
    )
