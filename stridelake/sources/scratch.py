"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stridelake.errors import StrideLakeError
from stridelake.session import is_local_mode
from stridelake.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _get_local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="stridelake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the library's scratch folder under the shared checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/stridelake"
    if is_local_mode(spark):
        return _get_local_scratch_root()
    raise StrideLakeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path for a job run that has none configured."""
    return files.make_unique_path(get_scratch_root(spark), job)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for intermediate files that is deleted when the application exits."""
    return files.create_app_temp_folder(spark, get_scratch_root(spark), purpose)


def write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is retained until the application exits.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the planner an accurate size.
    """
    folder = new_work_folder(rows.sparkSession, "table")
    return write_and_reopen(rows, f"{folder}/rows")


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so long-running streams do not accumulate files."""
    with files.temporary_folder(
        rows.sparkSession, get_scratch_root(rows.sparkSession), "table"
    ) as folder:
        yield write_and_reopen(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on local disk until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
