"""Intermediate tables of an operator, in the shared folder that the cluster names in `spark.checkpoint.dir`.

Each step of an operator ends in a written table. A lost executor then costs at most that step's tasks, the step's
shuffle files can go at once, and the planner knows the true size of what it joins next.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stridelake.session import default_settings, get_parallelism_settings
from stridelake.sources import files
from stridelake.sources.scratch import get_scratch_root

# These defaults do not affect results, and explicit session settings take precedence.
_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.parquet.compression.codec": "zstd",
}

# A single row can be several megabytes, so the Parquet writer must check its buffer sizes early.
_WRITE_OPTIONS = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 16 << 20}


class Workspace:
    """Writes each intermediate table to its own temporary directory and manages cleanup."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ExitStack] = {}

    def table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` to Parquet and return a DataFrame that remains valid until released."""
        with ExitStack() as cleanup:
            folder = cleanup.enter_context(
                files.temporary_folder(
                    self._spark, get_scratch_root(self._spark), "step"
                )
            )
            df.write.options(**_WRITE_OPTIONS).parquet(
                f"{folder}/rows", partitionBy=partition_by
            )
            table = self._spark.read.schema(df.schema).parquet(f"{folder}/rows")
            self._folders[table] = cleanup.pop_all()
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed downstream."""
        for table in tables:
            self._folders.pop(table).close()

    def close(self) -> None:
        """Delete all remaining tables."""
        self.release(*self._folders)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is cleaned up on exit. Use `scratch.materialize` for results that must outlive it."""
    ws = Workspace(spark)
    with default_settings(spark, {**_SETTINGS, **get_parallelism_settings(spark)}):
        try:
            yield ws
        finally:
            ws.close()
