"""Staged writes that commit only complete output and keep a backup of the data they replace.

Spark's overwrite mode deletes existing files first, so a failed job loses data. This module writes to a hidden staging
folder and then renames the output into place, which requires a file system with atomic renames. Replaced data is moved
to `_superseded`, next to the target, where it can be inspected or restored.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stridelake.sources import files

# Prefixes for the target's hidden sibling folders.
_PENDING_WHOLE = "_pending_whole_"
_PENDING_PARTITIONS = "_pending_partitions_"
_SUPERSEDED = "_superseded/"


def _sibling_path(target: str, prefix: str) -> str:
    parent, separator, name = target.rstrip("/").rpartition("/")
    return f"{parent}{separator}{prefix}{name}"


def create_folder(
    spark: SparkSession,
    writer: DataFrameWriter,
    target: str,
    check: Callable[[str], None] | None = None,
) -> None:
    """Write the output to a new folder atomically. `check` receives the staging path and can raise to abort."""
    with files.temporary_folder(
        spark, target.rpartition("/")[0] or ".", "_staging"
    ) as staging_dir:
        writer.save(f"{staging_dir}/rows")
        if check:
            check(f"{staging_dir}/rows")
        files.rename(spark, f"{staging_dir}/rows", target)


def replace_folder(
    spark: SparkSession,
    writer: DataFrameWriter,
    target: str,
    by_partition: bool = False,
    check: Callable[[str], None] | None = None,
) -> None:
    """Overwrite a folder with the writer's output. With `by_partition`, overwrite only the partitions in the output.

    The writer's query may read from the target folder. Concurrent writers are not supported.
    """
    finish_replacement(spark, target)
    create_folder(
        spark,
        writer,
        _sibling_path(target, _PENDING_PARTITIONS if by_partition else _PENDING_WHOLE),
        check,
    )
    finish_replacement(spark, target)


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Commit fully staged output to the target. This also completes an overwrite interrupted in an earlier run."""
    table_dir = _sibling_path(target, _PENDING_WHOLE)
    partitions_dir = _sibling_path(target, _PENDING_PARTITIONS)
    backup_dir = files.make_unique_path(
        _sibling_path(target, _SUPERSEDED), f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )

    def replace_with_backup(
        staged_path: str, target_path: str, backup_path: str
    ) -> None:
        if files.exists(spark, target_path):
            files.rename(spark, target_path, backup_path)
        files.rename(spark, staged_path, target_path)

    if files.exists(spark, table_dir):
        replace_with_backup(table_dir, target, backup_dir)
    if files.exists(spark, partitions_dir):
        for name in files.list_child_names(spark, partitions_dir):
            if "=" in name:
                replace_with_backup(
                    f"{partitions_dir}/{name}",
                    f"{target}/{name}",
                    f"{backup_dir}/{name}",
                )
        files.rename(spark, partitions_dir, f"{backup_dir}/_finished")


def replace_parquet(rows: DataFrame, target: str) -> DataFrame:
    """Overwrite a Parquet folder with a DataFrame and read it back."""
    replace_folder(rows.sparkSession, rows.write.format("parquet"), target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)
