"""A salted lookup join that keeps partitions balanced when join keys are skewed.

Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle, which is not the
case for a lookup just aggregated on the join key. Hot keys are therefore salted in proportion to their row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from stridelake.functions.aggregates import coalesce_zero, total

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_ROWS_PER_SALT_BUCKET = 20_000


class HotKeys(NamedTuple):
    """The values of `columns` that would fill more than half of an average shuffle partition.

    `pieces` maps each hot key's hash to its number of salt buckets. There are at most twice as many hot keys as
    shuffle partitions, which bounds the data that is collected and broadcast.
    """

    columns: tuple[str, ...]
    pieces: dict[int, int]

    @classmethod
    def among(
        cls,
        key_counts: DataFrame,
        columns: Sequence[str],
        min_rows_per_bucket: int = MIN_ROWS_PER_SALT_BUCKET,
    ) -> HotKeys:
        """Detect hot keys in a materialized table that lists each key with its `row_count`."""
        target_buckets = 2 * int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_rows, max_key_rows = key_counts.agg(
            total("row_count"), coalesce_zero(F.max("row_count"))
        ).first()
        bucket_size = max(min_rows_per_bucket, total_rows / target_buckets)
        hot_keys = key_counts.filter(col("row_count") > bucket_size).select(
            xxhash64(*columns), ceil(col("row_count") / bucket_size)
        )
        return cls(
            tuple(columns),
            dict(hot_keys.collect()) if max_key_rows > bucket_size else {},
        )

    def salted(self, join_keys: Sequence[str]) -> list[str]:
        """Return the join keys for the outputs of `dealt` and `copied`, including the salt column if needed."""
        return [*join_keys, "_piece"] if self.pieces else list(join_keys)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of the key's salt buckets. Any assignment gives the same join result."""
        if not self.pieces:
            return df
        # The partition ID spreads out exact duplicates. Row order is not used, so a retried task assigns the same salt.
        salt = pmod(
            F.hash(*df.columns).cast("long") + spark_partition_id(), col("_pieces")
        )
        return self._with_piece_count(df).select(
            *df.columns, salt.cast("int").alias("_piece")
        )

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row of a hot key across all of the key's salt buckets."""
        if not self.pieces:
            return lookup
        salts = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_piece_count(lookup).select(
            *lookup.columns, salts.alias("_piece")
        )

    def _with_piece_count(self, df: DataFrame) -> DataFrame:
        bucket_count_map = map_from_arrays(
            lit(list(self.pieces)).cast("array<bigint>"),
            lit(list(self.pieces.values())),
        )
        one_row = df.sparkSession.range(1, numPartitions=1)
        bucket_counts = broadcast(
            one_row.select(explode(bucket_count_map).alias("_key_hash", "_pieces"))
        )
        return df.join(
            bucket_counts, xxhash64(*self.columns) == col("_key_hash"), "left"
        ).fillna({"_pieces": 1})


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting the hot keys.

    Supports inner, left, semi and anti joins. `join_keys` must include `hot_keys.columns`.
    """
    joined = (
        hot_keys.dealt(df)
        .join(hot_keys.copied(lookup), hot_keys.salted(join_keys), how)
        .drop("_piece")
    )
    return joined.select(
        *df.columns, *[column for column in joined.columns if column not in df.columns]
    )
