"""Replay historical data through the streaming jobs.

Jobs that keep the first report per key depend on arrival order. A file stream reads files by modification time, which
is unrelated to the arrival order of a stored table's rows. A table that fits in one micro-batch is still streamed in
place, since the jobs order the rows within a batch. A larger one is first partitioned into arrival-time slices,
without a shuffle, and the slices are fed to the running queries sequentially.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, lpad, percentile_approx, unix_micros

from stridelake.sources import files
from stridelake.sources.batch_folder import tail_folder
from stridelake.sources.scratch import new_work_folder
from stridelake.sources.tables import (
    get_bytes_per_batch,
    read_table,
    stream_table,
    table_path,
)
from stridelake.streaming.runtime import StreamGroup


@dataclass(frozen=True)
class Replay:
    """Stored rows exposed as a `stream` in `kafka_timestamp` order. Rows with equal timestamps share a slice.

    `deliveries` holds, for each slice in order, its staging path and the target path from which the stream reads it.
    """

    stream: DataFrame
    deliveries: tuple[tuple[str, str], ...] = ()

    @classmethod
    def of_table(cls, spark: SparkSession, tables_dir: str, table_name: str) -> Replay:
        """Create a replay of a source table, deriving the number of slices from its size."""
        slices = math.ceil(
            files.size_in_bytes(spark, table_path(tables_dir, table_name))
            / get_bytes_per_batch(spark)
        )
        if slices <= 1:
            return cls(stream_table(spark, tables_dir, table_name))
        return cls.in_slices(read_table(spark, tables_dir, table_name), slices)

    @classmethod
    def in_slices(cls, df: DataFrame, slices: int) -> Replay:
        """Create a replay with slices of roughly equal size, even if arrival times are skewed."""
        spark = df.sparkSession
        arrival_micros = unix_micros("kafka_timestamp")
        (lower_bounds,) = df.agg(
            percentile_approx(arrival_micros, [i / slices for i in range(slices)])
        ).first()
        preceding_bounds = F.filter(
            lit(lower_bounds or [0]), lambda bound: bound <= arrival_micros
        )
        work_dir = new_work_folder(spark, "replay")
        sliced_df = df.withColumn(
            "slice", lpad(array_size(preceding_bounds).cast("string"), 6, "0")
        )
        sliced_df.write.partitionBy("slice").parquet(f"{work_dir}/waiting")

        slice_dirs = [
            name
            for name in files.list_child_names(spark, f"{work_dir}/waiting")
            if name.startswith("slice=")
        ]
        deliveries = tuple(
            (f"{work_dir}/waiting/{name}", f"{work_dir}/delivered/{name}")
            for name in slice_dirs
        )
        return cls(tail_folder(spark, f"{work_dir}/delivered", df.schema), deliveries)

    def play(self, streams: StreamGroup) -> None:
        """Feed all rows to the queries that read `stream`, fully processing each slice before delivering the next."""
        streams.drain()
        for staging_path, target_path in self.deliveries:
            files.rename(self.stream.sparkSession, staging_path, target_path)
            streams.drain()
