"""Start, monitor and stop streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stridelake.errors import LayerFailedError
from stridelake.session import default_settings, get_parallelism_settings

log = logging.getLogger(__name__)

# Process all available data, then terminate.
AVAILABLE_NOW = {"availableNow": True}

# State grows with the number of user-days, so it must be stored off-heap. Explicit session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Layer:
    """The output path, checkpoint location and trigger options of a streaming query."""

    path: str
    checkpoint: str
    trigger: Mapping[str, object] = field(default_factory=dict)

    def append_rows(self, stream: DataFrame) -> StreamingQuery:
        """Append a stateless stream using Spark's built-in exactly-once Parquet sink."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", self.path),
        )

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent to handle replays."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(write_batch),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        with default_settings(
            spark, {**_STATE_STORE_SETTINGS, **get_parallelism_settings(spark)}
        ):
            return (
                writer.queryName(self.path)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


@contextmanager
def _wrap_query_failure(name: str) -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as error:
        raise LayerFailedError(name, error) from error


class StreamGroup:
    """A group of related streaming queries, added in upstream-to-downstream order.

    Exiting the `with` block stops them all. A query failure is raised as `LayerFailedError` with the query's name.
    With `one_by_one`, intended for self-terminating queries, each runs to completion as it is added.
    """

    def __init__(self, one_by_one: bool = False):
        self.queries: dict[str, StreamingQuery] = {}
        self._one_by_one = one_by_one
        self._logged_batches: dict[str, int] = {}

    def add(self, name: str, query: StreamingQuery) -> None:
        """Register a started query with the group."""
        self.queries[name] = query
        if self._one_by_one:
            with _wrap_query_failure(name):
                query.awaitTermination()
            self._log_progress()

    def drain(self) -> None:
        """Block until every query has processed all available input."""
        for name, query in self.queries.items():
            with _wrap_query_failure(name):
                query.processAllAvailable()

    def wait(self, poll_seconds: float = 0.5) -> None:
        """Block until all queries terminate or any query fails.

        Polls in Python rather than blocking in the JVM, so the wait can be interrupted cleanly.
        """
        while True:
            terminated = {
                name: query
                for name, query in self.queries.items()
                if not query.isActive
            }
            self._log_progress()
            for name, query in terminated.items():
                with _wrap_query_failure(name):
                    query.awaitTermination()
            if len(terminated) == len(self.queries):
                return
            time.sleep(poll_seconds)

    def _log_progress(self) -> None:
        """Log each query's latest micro-batch, unless it is empty or already logged."""
        for name, query in self.queries.items():
            progress = query.lastProgress if log.isEnabledFor(logging.INFO) else None
            if (
                progress
                and progress.numInputRows
                and self._logged_batches.get(name) != progress.batchId
            ):
                self._logged_batches[name] = progress.batchId
                seconds = progress.batchDuration / 1000
                log.info(
                    "%s: batch %d read %d rows in %.1f s",
                    name,
                    progress.batchId,
                    progress.numInputRows,
                    seconds,
                )

    def stop(self) -> None:
        """Stop all queries, upstream first, even if stopping one of them fails."""
        with ExitStack() as stack:
            for query in reversed(self.queries.values()):
                stack.callback(query.stop)

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, *_) -> None:
        self.stop()
