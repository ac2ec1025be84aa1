"""Readers for folders of CSV files whose headers may differ.

Spark's CSV reader applies one schema to a whole folder, and whole-file reads would assign a large file to a single
task. Instead, files are read as lines in splittable blocks, and each line is joined with its file's header.

Copying an archive often loses the original file names or modification times. A *manifest* table restores them by
mapping each `entry` to a `file_path` and `modified_at`. An entry is a file's path relative to the archive or, for files
without their own entry, the name of the top-level folder that contains them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    first,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    url_decode,
)

from stridelake.functions.csv_text import (
    split_fields,
    split_records,
    strip_byte_order_mark,
    strip_carriage_return,
)
from stridelake.functions.parsing import non_empty
from stridelake.schemas import ACTIVITY_FIELDS, Field
from stridelake.session import default_settings, get_parallelism_settings
from stridelake.sources import files
from stridelake.sources.scratch import new_work_folder, write_and_reopen
from stridelake.sources.tables import get_stream_options

log = logging.getLogger(__name__)

# Glob for a case-insensitive .csv extension with an optional compression suffix.
CSV_NAMES = "*.[cC][sS][vV]{,.gz,.bz2}"

# Spark's default file open cost of 4 MB limits a task to 32 files, however small they are.
_OPEN_COST_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task list many folders and read many small files. Explicit settings take precedence.

    File streams read these settings for every micro-batch, so they benefit only while running inside the context.
    """
    return default_settings(
        spark, {**get_parallelism_settings(spark), **_OPEN_COST_SETTINGS}
    )


def _listing_options(pattern: str) -> dict[str, object]:
    return {"recursiveFileLookup": True, "pathGlobFilter": pattern}


def _read_and_warn_skipped(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the matching files as lines and log a warning if any files are skipped."""
    files.require_path(spark, folder, "archive folder")
    with tune_for_small_files(spark):
        text_df = spark.read.options(**_listing_options(pattern)).text(
            folder, lineSep="\n"
        )
    input_file_count = files.count_input_files(text_df)
    if (
        skipped_count := files.file_count(spark, folder)
        - input_file_count
        - files.exists(spark, f"{folder}/_SUCCESS")
    ) > 0:
        log.warning(
            "skipping %d files below %s that start with _ or . or do not match %s",
            skipped_count,
            folder,
            pattern,
        )
    return text_df


def _relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(
        decoded_path, lit(len(files.absolute_path(spark, folder).rstrip("/")) + 2)
    )


def _with_file_location(text_df: DataFrame, line_col: Column) -> DataFrame:
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("block"),
        line_col.alias("line"),
    )
    return lines_df.filter(~col("line").isin("", "\r")).withColumn(
        "line", strip_carriage_return(col("line"))
    )


def scan_lines(spark: SparkSession, folder: str, pattern: str = CSV_NAMES) -> DataFrame:
    """Recursively read the non-empty lines of a folder's files, with each line's source file and block.

    Hidden files and files that do not match the glob `pattern` are skipped and counted in a warning.
    """
    return _with_file_location(
        _read_and_warn_skipped(spark, folder, pattern), col("value")
    )


def tail_lines(
    spark: SparkSession, folder: str, pattern: str = CSV_NAMES, multiline: bool = False
) -> DataFrame:
    """Stream lines in the `scan_lines` format, processing each file once in micro-batches of bounded size.

    `multiline` allows line breaks inside quoted fields, but requires reading each file whole.
    """
    _read_and_warn_skipped(spark, folder, pattern)
    reader = spark.readStream.options(
        **_listing_options(pattern), **get_stream_options(spark)
    )
    line_col = (
        explode(split_records(strip_byte_order_mark(col("value"))))
        if multiline
        else col("value")
    )
    with tune_for_small_files(spark):
        return _with_file_location(
            reader.text(folder, wholetext=multiline, lineSep="\n"), line_col
        )


def _with_ordinal(lines_df: DataFrame) -> DataFrame:
    """Add an `ordinal` column to lines directly after the scan.

    Ordinals are consecutive within a block, but the starting value is non-deterministic, so materialize the result
    before reusing it.
    """
    return lines_df.withColumn("ordinal", monotonically_increasing_id())


def _build_block_layouts(
    lines_df: DataFrame, folder: str, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per block with its file's field positions and the offset from ordinal to record number."""
    cumulative_window = Window.partitionBy("file_uri").orderBy("block")
    positions = [
        array_position("header", field.header).cast("int") - 1 for field in fields
    ]
    return (
        lines_df.groupBy("file_uri", "block", "modified_at")
        .agg(F.min(struct("ordinal", "line")).alias("first"), count("*").alias("lines"))
        .withColumn("header", split_fields(first("first.line").over(cumulative_window)))
        .select(
            "file_uri",
            "block",
            "modified_at",
            _relative_path(lines_df.sparkSession, folder, col("file_uri")).alias(
                "file_path"
            ),
            (
                F.sum("lines").over(cumulative_window)
                - col("lines")
                - col("first.ordinal")
            ).alias("shift"),
            array(*positions).alias("positions"),
        )
    )


def _apply_manifest(layouts_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Override each file's path and modification time with its manifest values, if any."""
    metadata_df = manifest.select(
        "entry", struct("file_path", "modified_at").alias("listed")
    )
    entries_df = manifest.select(col("entry").alias("own_entry")).distinct()
    join_key = coalesce("own_entry", substring_index("file_path", "/", 1))
    with_entry_df = layouts_df.join(
        entries_df, col("file_path") == col("own_entry"), "left"
    )
    joined_df = with_entry_df.join(metadata_df, join_key == col("entry"), "left")
    restored_columns = {
        name: coalesce(f"listed.{name}", name) for name in ("file_path", "modified_at")
    }
    return joined_df.withColumns(restored_columns).select(*layouts_df.columns)


def parse_records_by_header(
    lines_df: DataFrame,
    folder: str,
    work_dir: str,
    fields: Sequence[Field] = ACTIVITY_FIELDS,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Parse scanned lines into `file_path`, `modified_at`, `record_number` and one string column per field.

    Missing columns, empty fields and missing trailing fields are null; extra fields are ignored.

    The lines and layouts are materialized under `work_dir`, and the result reads from there. This gives Spark size
    statistics, so it shuffles the lines only if the layouts are too large to broadcast. Even then skew is bounded,
    because each join key covers at most one block regardless of file size.
    """
    lines_df = write_and_reopen(_with_ordinal(lines_df), f"{work_dir}/lines")
    layouts_df = _build_block_layouts(lines_df, folder, fields)
    layouts_df = write_and_reopen(
        layouts_df if manifest is None else _apply_manifest(layouts_df, manifest),
        f"{work_dir}/layouts",
    )
    records_df = (
        lines_df.drop("modified_at")
        .join(layouts_df, ["file_uri", "block"])
        .withColumn("record_number", col("ordinal") + col("shift"))
        .filter(col("record_number") > 0)
    )
    # Spark still splits each line only once. If fields were extracted in a separate projection, codegen would fuse it
    # with the downstream casts into one method that is too large for the JVM to compile.
    raw_values = split_fields(col("line"))
    positions = col("positions")
    field_columns = [
        non_empty(get(raw_values, positions[index])).alias(field.column)
        for index, field in enumerate(fields)
    ]
    return records_df.select(
        "file_path", "modified_at", "record_number", *field_columns
    )


def read_archive(
    spark: SparkSession,
    folder: str,
    pattern: str = CSV_NAMES,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Read all activity records under a folder as raw strings; `file_path` is relative to the folder."""
    lines_df = scan_lines(spark, folder, pattern)
    with tune_for_small_files(spark):
        return parse_records_by_header(
            lines_df, folder, new_work_folder(spark, "archive"), manifest=manifest
        )


def read_folder_lines(
    spark: SparkSession, folder: str, pattern: str = CSV_NAMES
) -> DataFrame:
    """Read the files under a folder as rows of `file_path`, a sortable `position` and `line`.

    Each file also gets a row with a null line, so that empty files appear in the result.
    """
    lines_df = _with_ordinal(scan_lines(spark, folder, pattern)).withColumn(
        "position", struct("block", "ordinal")
    )
    file_uris_df = files.list_input_files(lines_df).toDF("file_uri")
    return lines_df.unionByName(file_uris_df, allowMissingColumns=True).select(
        _relative_path(spark, folder, col("file_uri")).alias("file_path"),
        "position",
        "line",
    )


def explode_table_lines(archived_files_df: DataFrame) -> DataFrame:
    """Explode rows of `file_path` and `csv_text` into lines, like `read_folder_lines`. Empty lines become null."""
    lines = split(strip_byte_order_mark(col("csv_text")), "\n")
    return archived_files_df.select(
        "file_path", posexplode(lines).alias("position", "line")
    ).withColumn("line", non_empty(strip_carriage_return(col("line"))))
