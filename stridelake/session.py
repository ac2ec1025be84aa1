"""Spark session helpers and recommended job settings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

# Performance tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the parallelism settings that adaptive query execution cannot tune.

    Stateful streams keep one state store per shuffle partition, and parallel file listing runs one task per path.
    """
    shuffle_conf_key = "spark.sql.shuffle.partitions"
    parallelism = (
        str(spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else spark.conf.get(shuffle_conf_key)
    )
    return {
        shuffle_conf_key: parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, unless spark-submit or `settings` override them.

    If `master` is omitted, the master from spark-submit is used.
    """
    builder = SparkSession.builder.appName("stridelake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_conf_defaults(
        spark, {**RECOMMENDED_SETTINGS, **get_parallelism_settings(spark)}
    )
    return spark


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
