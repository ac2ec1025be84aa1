"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.sources import files
from stridelake.sources.scratch import new_work_folder

# A batch of output rows, mapping each column name to an Arrow array, NumPy array or list.
Columns = dict[str, object]

_BYTES_PER_ROW = 64


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@functools.cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip file so that Python workers can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in _iter_source_files(
            resources.files("stridelake"), "stridelake"
        ):
            zip_file.writestr(name, content)
    path = (
        files.make_unique_path(new_work_folder(spark, "library"), "stridelake") + ".zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualified_path(spark, path))


def _as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, whole: str | None = None
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, ending each with the row that brings its cumulative `text` size to `max_bytes` or more.

    If `whole` names a key column, consecutive rows with the same key are never split across tables.
    """
    pending: list[pa.RecordBatch] = []
    flush_offset = max_bytes
    for batch in filter(len, batches):
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        row_offsets = np.cumsum(row_sizes) - row_sizes
        split_points = np.arange(len(batch))
        if whole:
            keys = batch[whole].to_numpy()
            split_points = np.flatnonzero(
                np.diff(
                    keys, prepend=pending[-1][whole][-1].as_py() if pending else keys[0]
                )
            )
        start = 0
        split_offsets = row_offsets[split_points]
        while (index := np.searchsorted(split_offsets, flush_offset)) < len(
            split_points
        ):
            yield pa.Table.from_batches(
                [*pending, batch[start : split_points[index]]]
            ).combine_chunks()
            pending = []
            start = split_points[index]
            flush_offset = split_offsets[index] + max_bytes
        pending.append(batch[start:])
        flush_offset -= row_sizes.sum()
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column dicts instead of record batches."""
    _ship_library(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(batches):
        for columns in function(batches):
            yield from _as_table(columns, schema).to_batches()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, ddl)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.Table], Columns],
    ddl: str,
    max_bytes: int = 1 << 20,
    whole: str | None = None,
) -> DataFrame:
    """Rebatch each partition with `rebatch_by_bytes` and apply `function` to every resulting table."""
    return map_partitions(
        rows,
        lambda batches: map(function, rebatch_by_bytes(batches, max_bytes, whole)),
        ddl,
    )


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by `keys` and apply `function` to each group. The caller is responsible for bounding group size."""
    _ship_library(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_group(group: pa.Table) -> pa.Table:
        return _as_table(function(group.combine_chunks()), schema)

    return rows.groupBy(*keys).applyInArrow(process_group, ddl)
