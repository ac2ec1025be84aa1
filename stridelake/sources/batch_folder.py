"""Exactly-once Parquet folder sinks for streaming micro-batches.

Spark's built-in file sink supports only append mode. These sinks support update-mode queries through `foreachBatch`.
Each batch is staged and then renamed to `batch_id=<n>`, so it becomes visible atomically, and a replayed batch is
detected by its existing folder. This requires a file system with atomic renames.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridelake.errors import StrideLakeError
from stridelake.sources import files
from stridelake.sources.scratch import cached
from stridelake.sources.staged_writes import create_folder
from stridelake.sources.tables import (
    read_parquet_or_empty,
    create_small_table,
    get_stream_options,
)

_BATCH, _DAY, _PART = "batch_id", "day", "part"

# A date gets its own partition if it meets the row threshold, or is a top-N date with the minimum share of the batch.
_ROWS_WORTH_A_FOLDER = 10_000
_FULLEST_DATES = 7
_SHARE_WORTH_A_FOLDER = 0.005

# Sentinel day number for null dates.
_NULL_DAY_NUMBER = -(2**31)


def _shuffle_hash(rows: DataFrame) -> Column:
    return xxhash64(*rows.columns, spark_partition_id())


def publish_folder(
    rows: DataFrame,
    parent: str,
    name: str,
    partition_by: str | None = None,
    *sort_by: Column,
    in_ranges: bool = False,
) -> None:
    """Write the rows as Parquet and publish them atomically as the new folder `parent/name`.

    Files within a partition hold consecutive ranges of `sort_by`. Set `in_ranges` to skip the shuffle when the rows
    are already range-partitioned.
    """
    writer = rows.write
    if partition_by:
        # Range partitioning writes one file for a small partition and splits a large one. A rebalance would too, but
        # it requires adaptive query execution, which stateful streams disable.
        partitioned_df = (
            rows
            if in_ranges
            else rows.repartitionByRange(partition_by, *sort_by, _shuffle_hash(rows))
        )
        writer = partitioned_df.sortWithinPartitions(
            partition_by, *sort_by
        ).write.partitionBy(partition_by)
    create_folder(rows.sparkSession, writer.format("parquet"), f"{parent}/{name}")


def write_noop(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch without writing it; a stateful query commits state only when its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read all visible Parquet files in a folder, or return an empty DataFrame if it does not exist."""
    return read_parquet_or_empty(spark, path, schema, recursiveFileLookup=True)


def read_by_date(
    spark: SparkSession, path: str, schema: str, date_column: str
) -> DataFrame:
    """Read date-partitioned batches like `read_folder`, with partition pruning for filters on `date_column`."""
    df = read_parquet_or_empty(spark, path, f"{schema}, {_BATCH} bigint, {_DAY} date")
    date_partitioned_df = df.filter(isnotnull(_DAY)).withColumn(date_column, col(_DAY))
    return date_partitioned_df.unionByName(df.filter(isnull(_DAY))).drop(_BATCH, _DAY)


def tail_folder(
    spark: SparkSession, path: str, schema: str | StructType, bounded: bool = False
) -> DataFrame:
    """Stream the files that `read_folder` would read. The stream can start before anything is written.

    `bounded` limits the micro-batch size for a backlog, so rows that arrived together may be split across batches.
    """
    files.make_folder(spark, path)
    reader = spark.readStream.schema(schema).options(
        **get_stream_options(spark, bounded)
    )
    return reader.parquet(path, recursiveFileLookup=True)


def _list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    names = files.list_child_names(spark, path)
    return sorted(
        int(name.partition("=")[2]) for name in names if name.startswith(f"{_BATCH}=")
    )


def day_number(date: Column | str) -> Column:
    """Return days since the Unix epoch, or a sentinel for null dates. Used to key the counts for `append_batch`."""
    return coalesce(unix_date(date), lit(_NULL_DAY_NUMBER))


def count_rows_by_day(rows: DataFrame, date_column: str) -> Counter[int]:
    """Count the rows for each `day_number`."""
    return Counter(dict(rows.groupBy(day_number(date_column)).count().collect()))


def _repartition_by_day_counts(
    rows: DataFrame, day: Column, counts: Mapping[int, int], num_partitions: int
) -> DataFrame:
    """Repartition the rows evenly, following the day order in `counts`. A large day spans several partitions.

    This avoids the extra pass that `repartitionByRange` would need to sample a distribution that is already known.
    """
    start_offsets = accumulate(counts.values(), initial=0)
    day_ranges_df = create_small_table(
        rows.sparkSession,
        zip(counts, start_offsets, counts.values()),
        "_day int, _start long, _rows long",
    )
    row_offset = col("_start") + pmod(_shuffle_hash(rows), "_rows")
    partition_id = (
        (row_offset / (sum(counts.values()) // num_partitions + 1))
        .cast("int")
        .alias("_task")
    )
    assigned_df = rows.join(
        broadcast(day_ranges_df), day == col("_day"), "left"
    ).select(*rows.columns, partition_id)
    return assigned_df.repartitionById(num_partitions, "_task").drop("_task")


def _publish_by_date(
    rows: DataFrame, parent: str, name: str, date: Column, counts: Counter[int]
) -> None:
    """Write one partition per high-volume date. Other dates share one, to avoid hundreds of small files per batch.

    The shared partition is sorted by date, so that readers can skip data using Parquet statistics. The other files
    also retain the date column, because a stream that starts on an empty folder cannot discover partitions.
    """
    min_top_day_rows = _SHARE_WORTH_A_FOLDER * counts.total()
    top_days = {
        day
        for day, count in counts.most_common(_FULLEST_DATES)
        if count >= min_top_day_rows
    }
    high_volume_days = top_days | {
        day for day, count in counts.items() if count >= _ROWS_WORTH_A_FOLDER
    }
    sorted_days = sorted(counts, key=lambda day: (day in high_volume_days, day))
    ordered_counts = {day: counts[day] for day in sorted_days if counts[day]}
    # Use one task per output folder, including the shared one, plus extra tasks for larger batches.
    target_partitions = (
        len(high_volume_days) + 1 + counts.total() // _ROWS_WORTH_A_FOLDER
    )
    num_partitions = min(
        target_partitions,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned_df = _repartition_by_day_counts(
        rows, day_number(date), ordered_counts, num_partitions
    )
    partition_date = when(day_number(date).isin(high_volume_days), date)
    publish_folder(
        partitioned_df.withColumn(_DAY, partition_date),
        parent,
        name,
        _DAY,
        date,
        in_ranges=True,
    )


def append_batch(
    batch_df: DataFrame,
    batch_id: int,
    path: str,
    by_date: str | None = None,
    counts: Mapping[int, int] | None = None,
) -> None:
    """Idempotently append a micro-batch to a folder, partitioned by the `by_date` column if given.

    Passing precomputed row `counts` by `day_number` avoids caching the batch and scanning it an extra time. The counts
    affect only the file layout, never which rows are written.
    """
    spark = batch_df.sparkSession
    name = f"{_BATCH}={batch_id}"
    is_replay = files.exists(spark, f"{path}/{name}")
    # Only the latest batch can be replayed, and a new checkpoint starts at batch 0. Other batches skip the listing.
    if (is_replay or batch_id == 0) and max(
        _list_batch_ids(spark, path), default=0
    ) > batch_id:
        raise StrideLakeError(
            f"{path} holds batches after {batch_id}, so it was written under another checkpoint"
        )
    if is_replay:
        write_noop(batch_df)
    elif not by_date:
        publish_folder(batch_df, path, name)
    elif counts is not None:
        _publish_by_date(batch_df, path, name, col(by_date), Counter(counts))
    else:
        with cached(batch_df):
            _publish_by_date(
                batch_df, path, name, col(by_date), count_rows_by_day(batch_df, by_date)
            )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class UpsertFolder:
    """A merge-on-read table whose batches hold only changed rows. Reads return the latest version of each key.

    `part_by` is a SQL expression that maps each key to an integer partition ID, such as its day number. Every
    `snapshot_every` batches, changed partitions are compacted into a snapshot, and an index maps each partition to its
    snapshot. Reads merge in only the later batches. This class never deletes data: snapshot partitions that the latest
    index does not reference, and the batches it covers, can be left to the storage retention policy.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    part_by: str
    snapshot_every: int = 100

    @property
    def _snapshots(self) -> str:
        return f"{self.path}_snapshots"

    @property
    def _indexes(self) -> str:
        return f"{self._snapshots}/_indexes"

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch, which must have at most one row per key."""
        append_batch(batch_df, batch_id, self.path)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._snapshot(batch_df.sparkSession, batch_id)

    def read(
        self,
        spark: SparkSession,
        filter_fn: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Return the latest row for each key.

        `filter_fn` is applied before versions are merged, to enable file skipping and reduce the shuffle. If it keeps
        a row, it must also keep all later versions of that row.
        """
        last_snapshot_id, snapshot_by_partition = self._index(spark)
        changes_df = self._changes_after(spark, last_snapshot_id, filter_fn)
        if not snapshot_by_partition:
            return changes_df
        snapshot_df = filter_fn(self._read_parts(spark, snapshot_by_partition))
        in_changed_partition = col(_PART).isin(self._parts_of(changes_df))
        return self._applied(
            changes_df, snapshot_df.filter(in_changed_partition)
        ).unionByName(snapshot_df.filter(~in_changed_partition).drop(_PART))

    def _snapshot(self, spark: SparkSession, batch_id: int) -> None:
        (last_snapshot_id, snapshot_by_partition), name = (
            self._index(spark),
            f"{_BATCH}={batch_id}",
        )
        if last_snapshot_id == batch_id:
            return
        changes_df = self._changes_after(spark, last_snapshot_id, _identity)
        changed_partitions = self._parts_of(changes_df)
        if not files.exists(spark, f"{self._snapshots}/{name}"):
            merged_df = self._applied(
                changes_df,
                self._read_parts(spark, snapshot_by_partition).filter(
                    col(_PART).isin(changed_partitions)
                ),
            )
            publish_folder(
                merged_df.withColumn(_PART, expr(self.part_by)),
                self._snapshots,
                name,
                _PART,
            )
        updated_index = snapshot_by_partition | dict.fromkeys(
            changed_partitions, batch_id
        )
        files.write_bytes(
            spark,
            f"{self._indexes}/{name}",
            json.dumps(sorted(updated_index.items())).encode(),
        )

    def _index(self, spark: SparkSession) -> tuple[int, dict[int, int]]:
        """Return the latest snapshot's batch ID and the mapping from each partition to its snapshot."""
        last_snapshot_id = max(_list_batch_ids(spark, self._indexes), default=-1)
        return last_snapshot_id, (
            dict(
                json.loads(
                    files.read_bytes(
                        spark, f"{self._indexes}/{_BATCH}={last_snapshot_id}"
                    )
                )
            )
            if last_snapshot_id >= 0
            else {}
        )

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [
            partition_id
            for (partition_id,) in rows.selectExpr(self.part_by).distinct().collect()
        ]

    def _changes_after(
        self,
        spark: SparkSession,
        last_snapshot_id: int,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the latest version of each row in the batches after `last_snapshot_id`."""
        folders = [
            f"{self.path}/{_BATCH}={batch_id}"
            for batch_id in _list_batch_ids(spark, self.path)
            if batch_id > last_snapshot_id
        ]
        versions_df = _read_subfolders(
            spark, self.path, folders, f"{self.schema}, {_BATCH} bigint"
        )
        columns = versions_df.drop(_BATCH).columns
        versions_df = filter_fn(versions_df)
        if len(folders) > 1:
            latest_values = [
                max_by(name, _BATCH).alias(name)
                for name in columns
                if name not in self.keys
            ]
            versions_df = versions_df.groupBy(*self.keys).agg(*latest_values)
        return versions_df.select(*columns)

    def _applied(self, changes_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(
            snapshot_df.drop(_PART).join(changes_df, list(self.keys), "left_anti")
        )

    def _read_parts(
        self, spark: SparkSession, snapshot_by_partition: Mapping[int, int]
    ) -> DataFrame:
        folders = [
            f"{self._snapshots}/{_BATCH}={batch_id}/{_PART}={partition_id}"
            for partition_id, batch_id in snapshot_by_partition.items()
        ]
        schema = f"{self.schema}, {_BATCH} bigint, {_PART} bigint"
        return _read_subfolders(spark, self._snapshots, folders, schema).drop(_BATCH)


def _read_subfolders(
    spark: SparkSession, base_path: str, folders: list[str], schema: str
) -> DataFrame:
    """Read the given partition folders without listing files in other partitions."""
    if not folders:
        return create_small_table(spark, [], schema)
    return spark.read.schema(schema).option("basePath", base_path).parquet(*folders)
