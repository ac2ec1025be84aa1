"""Plain Parquet tables that support full overwrites, partition overwrites and appends without risking data loss."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from stridelake.errors import StrideLakeError
from stridelake.sources import files
from stridelake.sources.staged_writes import finish_replacement, replace_folder
from stridelake.sources.tables import read_parquet_or_empty


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema, optionally partitioned by one column. Not safe for concurrent writers.

    If `derived_as` is set, the partition column is computed from that SQL expression and is not part of the schema.
    """

    path: str
    schema: str
    partition_by: str | None = None
    derived_as: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    @property
    def stored_schema(self) -> str:
        """The schema including the partition column, even if it is derived."""
        return (
            f"{self.schema}, {self.partition_by} int"
            if self.derived_as
            else self.schema
        )

    def read(
        self, spark: SparkSession, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the table with an optional `in_partitions_of` filter. Return an empty DataFrame if it does not exist."""
        df = read_parquet_or_empty(spark, self.path, self.stored_schema)
        return (df if partition_filter is None else df.filter(partition_filter)).select(
            *self.columns
        )

    def read_for_update(
        self, spark: SparkSession, partition_filter: Column | None = None
    ) -> DataFrame:
        """Complete any interrupted overwrite, then read the table. Only the table's writer should call this."""
        finish_replacement(spark, self.path)
        return self.read(spark, partition_filter)

    def read_partitions_for_update(self, df: DataFrame) -> DataFrame:
        """Like `read_for_update`, but read only the partitions in `df`. Skip scanning `df` if the table is missing."""
        spark = df.sparkSession
        finish_replacement(spark, self.path)
        return self.read(
            spark, self.in_partitions_of(df) if files.exists(spark, self.path) else None
        )

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Build a partition pruning filter that matches the partition values in `df`."""
        values = [
            value
            for (value,) in df.selectExpr(self.derived_as or self.partition_by)
            .distinct()
            .collect()
        ]
        predicate = col(self.partition_by).isin(values)
        return predicate | isnull(self.partition_by) if None in values else predicate

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        If `expected_rows` is set and the staged row count differs, raise an error and leave the table unchanged.
        """

        def validate(staging_path: str) -> None:
            row_count = (
                df.sparkSession.read.schema(self.schema).parquet(staging_path).count()
            )
            if row_count != expected_rows:
                raise StrideLakeError(
                    f"{self.path} is left as it was: {row_count} rows instead of {expected_rows}"
                )

        replace_folder(
            df.sparkSession,
            self._writer(df),
            self.path,
            check=None if expected_rows is None else validate,
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched."""
        replace_folder(
            df.sparkSession,
            self._writer(df),
            self.path,
            by_partition=self.partition_by is not None,
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._writer(df).mode("append").save(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.columns)
        if not self.partition_by:
            return df.write.format("parquet")
        if self.derived_as:
            df = df.withColumn(self.partition_by, expr(self.derived_as))
        # Rebalance to write one file per small partition while still splitting large partitions across tasks.
        return (
            df.hint("rebalance", self.partition_by)
            .write.format("parquet")
            .partitionBy(self.partition_by)
        )
