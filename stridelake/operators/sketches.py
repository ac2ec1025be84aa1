"""Single-pass estimates from mergeable sketches, which shuffle fixed-size summaries instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stridelake.operators.cleaning import has_user_day
from stridelake.operators.statistics import QUARTILES
from stridelake.sources.tables import create_small_table

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def approximate_quartiles(
    df: DataFrame, measures: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each measure's exact count, min and max, and KLL quartile estimates accurate to within `rank_error`."""
    # A sketch of size k has a rank error of about 2.3 / k^0.97 at 99% confidence; this leaves a 3x safety margin.
    sketch_size = min(math.ceil(10 / rank_error), 65_535)

    def build_summary(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("values"),
            F.min(measure).alias("low"),
            F.max(measure).alias("high"),
            kll_sketch_agg_double(measure, sketch_size).alias("sketch"),
        )

    values = df.select(*[col(measure).cast("double") for measure in measures])
    partial_stats = (
        _group_for_merge(values)
        .agg(array(*map(build_summary, measures)).alias("parts"))
        .select(inline("parts"))
    )
    merged = kll_merge_agg_double("sketch", sketch_size)
    estimates = when(
        F.sum("values") > 0,
        kll_sketch_get_quantile_double(merged, lit(list(QUARTILES.values()))),
    )
    stats = partial_stats.groupBy("measure").agg(
        F.sum("values").alias("value_count"),
        F.min("low").alias("min_value"),
        *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("high").alias("max_value"),
    )
    measure_names = create_small_table(
        df.sparkSession, [(measure,) for measure in measures], "measure string"
    )
    return measure_names.join(stats, "measure", "left").fillna({"value_count": 0})


def estimate_active_users(
    activity: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate the distinct users with steps in each trailing period, for every date that has an active user.

    One HyperLogLog sketch is built per date and reused, in place of the raw rows, by each period containing that date.
    """
    daily_sketches = (
        activity.filter(has_user_day() & (col("total_steps") > 0))
        .groupBy("activity_date")
        .agg(hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("users"))
    )
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(day_offset < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in periods
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(periods) - 1)))
        )
        .groupBy(date_add("activity_date", day_offset).alias("activity_date"))
        .agg(F.min(day_offset).alias("age"), *estimates)
        .filter(day_offset == 0)
        .drop("age")
    )


def find_heavy_hitters(
    bronze: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find the user IDs that account for at least `min_share` of the rows with an ID, using a frequent-items sketch.

    Counts are accurate to within `max_error` of the total row count. There are no false negatives, and no ID with a
    share below `min_share - 2 * max_error` is returned.
    """
    # The sketch's error is at most 3.5 / max_tracked.
    max_tracked = math.ceil(4 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    sketches = _group_for_merge(
        bronze.select("user_id").filter(col("user_id") != "")
    ).agg(
        expr(f"approx_top_k_accumulate(user_id, {max_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    top_users = merged.select(
        inline("top").alias("user_id", "estimated_rows"), "total_rows"
    )
    return top_users.filter(
        col("estimated_rows") >= (min_share - max_error) * col("total_rows")
    )
