"""Readers and writers for CSV exports: a single file, or a folder of files with the same header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, min_by, monotonically_increasing_id

from stridelake.errors import MissingInputError, StrideLakeError
from stridelake.functions.parsing import parse_integer
from stridelake.schemas import ACTIVITY_FIELDS, SLEEP_FIELDS, SLEEP_MEASURES, Field
from stridelake.sources import files
from stridelake.sources.staged_writes import replace_folder

# Quotes inside a field are escaped by doubling; Spark's default escape character is a backslash.
_CSV_OPTIONS = {"header": True, "escape": '"'}


def _get_common_header(lines_df: DataFrame, path: str) -> list[str | None]:
    """Return the raw header names from files read with `header=False`. Raise if the headers differ between files."""
    first_blocks_df = lines_df.filter(col("_metadata.file_block_start") == 0).select(
        "_metadata.file_path",
        array(*lines_df.columns).alias("names"),
        monotonically_increasing_id().alias("place"),
    )
    headers_df = (
        first_blocks_df.groupBy("file_path")
        .agg(min_by("names", "place").alias("names"))
        .select("names")
        .distinct()
    )
    first_header, *other_headers = headers_df.take(2)
    if other_headers:
        raise StrideLakeError(f"the CSV files in {path} have different headers")
    return first_header.names


def read_csv(
    spark: SparkSession, path: str, fields: Sequence[Field], *, multiline: bool = False
) -> DataFrame:
    """Read the `fields` present in the header as raw strings, aliased to their column names. Empty fields are null.

    Header names must match exactly, and the first occurrence of a duplicate name is used. Files with mismatched
    headers fail the job instead of being read by position; use `csv_archive` for such folders. `multiline` allows
    line breaks inside quoted fields, but makes files non-splittable.

    Raises `MissingInputError` if there is no header, as in an empty file or folder.
    """
    # `charToEscapeQuoteEscaping` defaults to NUL, which makes the parser drop that character from quoted fields.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, charToEscapeQuoteEscaping='"'
    )
    try:
        raw_df = reader.csv(path, enforceSchema=False)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise MissingInputError(f"no CSV files in {path}") from error
    if not raw_df.columns:
        raise MissingInputError(f"no header line in {path}")
    header = raw_df.columns
    # Spark appends the column index to empty or duplicate names, which then fail its own header validation.
    if any(name.endswith(str(position)) for position, name in enumerate(header)):
        positional_schema = ", ".join(
            f"field_{position} string" for position in range(len(header))
        )
        header = _get_common_header(
            reader.csv(
                path, schema=positional_schema, header=False, enforceSchema=True
            ),
            path,
        )
        raw_df = reader.csv(
            path, schema=positional_schema, header=True, enforceSchema=True
        )
    present_fields = [field for field in fields if field.header in header]
    return raw_df.select(
        *[
            raw_df[header.index(field.header)].alias(field.column)
            for field in present_fields
        ]
    )


def with_all_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select exactly the given fields, adding any missing ones as null string columns."""
    missing_columns = {
        field.column: lit(None).cast("string")
        for field in fields
        if field.column not in df.columns
    }
    return df.withColumns(missing_columns).select(*[field.column for field in fields])


def read_activity_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the activity export as raw strings. Columns missing from the file are omitted."""
    files.require_path(spark, path, "activity input")
    return read_csv(spark, path, ACTIVITY_FIELDS, multiline=multiline)


def read_sleep_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the sleep export, casting the totals to integers and leaving `sleep_day` as a string."""
    files.require_path(spark, path, "sleep input")
    return cast_sleep_totals(
        with_all_fields(
            read_csv(spark, path, SLEEP_FIELDS, multiline=multiline), SLEEP_FIELDS
        )
    )


def cast_sleep_totals(raw_sleep_df: DataFrame) -> DataFrame:
    """Cast the three sleep totals from strings to integers."""
    return raw_sleep_df.withColumns(
        {measure: parse_integer(col(measure)) for measure in SLEEP_MEASURES}
    )


def write_csv(
    df: DataFrame, path: str, fields: Sequence[Field], **options: object
) -> list[str]:
    """Overwrite the export at `path` with the `fields` present in the DataFrame, and return the header names."""
    present_fields = [field for field in fields if field.column in df.columns]
    export_df = df.select(
        *[col(field.column).alias(field.header) for field in present_fields]
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    replace_folder(
        df.sparkSession,
        export_df.write.format("csv").options(
            **_CSV_OPTIONS, **whitespace_options, **options
        ),
        path,
    )
    return [field.header for field in present_fields]
