"""Exact ranks and quantiles for groups of any size.

Spark's exact `percentile` and its ranking windows both process an entire group in one task. This module counts values
first, which collapses ties before the shuffle. The distinct values are then split into narrow buckets that are sorted
independently, so only a group's bucket totals are shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, log, try_divide, when

from stridelake.functions.aggregates import OVERFLOW_SCALE, with_overflow_fallback
from stridelake.operators.skew import HotKeys, join_null_safe, lookup_join
from stridelake.sources.scratch import materialize

# Each bucket spans about 0.1% of its values' magnitude. Boundaries are fixed, so they need no pass over the data.
_BUCKETS_PER_LOG_UNIT = 1024
_MIN_LOG_VALUE = -746


def _log_bucket(value: Column) -> Column:
    magnitude = ceil(
        (log(F.abs(value.cast("double"))) - _MIN_LOG_VALUE) * _BUCKETS_PER_LOG_UNIT
    )
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def count_values(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Count the rows per group and `value` as `weight`. Nulls get weight 0, so all-null groups are preserved."""
    return (
        df.select(*group_cols, value.alias("value"))
        .groupBy(*group_cols, "value")
        .agg(count("value").alias("weight"))
    )


def with_ranks(value_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `below` (the total weight of smaller values) and the group's `size` and `mean` to each value count."""
    bucketed = value_counts.withColumn("band", _log_bucket(col("value")))
    group_window = Window.partitionBy(*group_cols)
    weighted_sums = [
        F.sum(col("value") / scale * col("weight")) for scale in (1.0, OVERFLOW_SCALE)
    ]
    means = [
        try_divide(
            F.sum(col("mass")[index]).over(group_window),
            F.sum("weight").over(group_window),
        )
        for index in (0, 1)
    ]
    bucket_stats = (
        bucketed.groupBy(*group_cols, "band")
        .agg(F.sum("weight").alias("weight"), array(*weighted_sums).alias("mass"))
        .select(
            *group_cols,
            "band",
            (F.sum("weight").over(group_window.orderBy("band")) - col("weight")).alias(
                "below"
            ),
            F.sum("weight").over(group_window).alias("size"),
            with_overflow_fallback(*means).alias("mean"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(bucketed, bucket_stats, [*group_cols, "band"])
        .withColumn(
            "below",
            col("below") + F.sum("weight").over(cumulative_window) - col("weight"),
        )
        .drop("band")
    )


def quantile(probability: float) -> Column:
    """Aggregate `with_ranks` output to an exact quantile, interpolated linearly at position p * (n - 1)."""
    position = (col("size") - 1) * probability

    def value_at_rank(rank: Column) -> Column:
        contains_rank = (col("below") <= rank) & (rank < col("below") + col("weight"))
        return F.max(when(contains_rank, col("value").cast("double")))

    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def with_group_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's `peer_count`, descending `rank` (shared by ties) and `share_below` within its group.

    The value and group columns must be non-null. The input is read twice, so it should be materialized.
    """
    rank_lookup = with_ranks(
        count_values(df, group_cols, col(value_col)), group_cols
    ).select(
        *group_cols,
        col("value").alias(value_col),
        col("weight").alias("row_count"),
        col("size").alias("peer_count"),
        (col("size") - col("below") - col("weight") + 1).alias("rank"),
        (col("below") / col("size")).alias("share_below"),
    )
    rank_lookup = materialize(rank_lookup)
    join_keys = [*group_cols, value_col]
    return lookup_join(
        df,
        rank_lookup.drop("row_count"),
        join_keys,
        HotKeys.among(rank_lookup, join_keys),
    )
