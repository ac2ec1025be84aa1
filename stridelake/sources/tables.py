"""Readers for the source tables, which are stored in a single folder as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake import schemas
from stridelake.sources import files

TABLE_SCHEMAS = {
    "activity_rows": schemas.RAW_ACTIVITY_SCHEMA,
    "sleep_rows": schemas.RAW_SLEEP_SCHEMA,
    "activity_files": schemas.ARCHIVED_FILES_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "bronze_activity": schemas.BRONZE_SCHEMA,
    "stored_users": schemas.STORED_USERS_SCHEMA,
    "stored_activity": schemas.STORED_ACTIVITY_SCHEMA,
    "stored_sleep": schemas.STORED_SLEEP_SCHEMA,
    "stored_wellness": schemas.STORED_WELLNESS_SCHEMA,
}

# Config key for the micro-batch size in on-disk bytes, and the default size per shuffle partition.
BYTES_PER_BATCH_KEY = "spark.stridelake.bytesPerBatch"
_BYTES_PER_PARTITION = 256 << 20

# By default, a file stream ignores files much older than the newest one, which would skip historical data.
_UNLIMITED_FILE_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a folder."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size in on-disk bytes, which limits the input per task and the work lost on failure."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(
        spark.conf.get(BYTES_PER_BATCH_KEY, None)
        or num_partitions * _BYTES_PER_PARTITION
    )


def get_stream_options(spark: SparkSession, bounded: bool = True) -> dict[str, object]:
    """Return file stream options that accept files of any age and, if `bounded`, limit the micro-batch size."""
    return {"maxFileAge": _UNLIMITED_FILE_AGE} | (
        {"maxBytesPerTrigger": get_bytes_per_batch(spark)} if bounded else {}
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a source table's files in size-limited micro-batches, with no ordering guarantee."""
    # A file stream requires a folder or a glob, and a glob also matches a single file.
    path_glob = table_path(tables_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**get_stream_options(spark))
        .parquet(path_glob)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as labels or fitted coefficients, that does not require Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, ddl: str, **options: object
) -> DataFrame:
    """Read a Parquet folder with the given schema, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_small_table(spark, [], ddl)
    return spark.read.schema(ddl).options(**options).parquet(path)
