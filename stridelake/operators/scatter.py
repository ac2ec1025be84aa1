"""Data for the scatter plot of steps against calories, coloured by very active minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stridelake.functions.labels import activity_level

POINT_COLUMNS = ("total_steps", "calories", "very_active_minutes")


def scatter_points(activity: DataFrame) -> DataFrame:
    """Return one point per typed row in which all three point columns are non-null."""
    return activity.select(*POINT_COLUMNS).dropna()


def build_scatter_grid(
    activity: DataFrame, step_bin_width: int = 500, calorie_bin_width: float = 100.0
) -> DataFrame:
    """Bin the points into a grid, with each cell's lower bounds, point count and mean very active minutes."""
    # Use the remainder because it is exact for doubles of any size, whereas `floor` returns a 64-bit integer.
    calories = col("calories")
    remainder = calories % calorie_bin_width
    calories_from = (
        calories - remainder - when(remainder < 0, calorie_bin_width).otherwise(0.0)
    )
    return (
        scatter_points(activity)
        .groupBy(
            (floor(col("total_steps") / step_bin_width) * step_bin_width).alias(
                "steps_from"
            ),
            calories_from.alias("calories_from"),
        )
        .agg(
            count("*").alias("point_count"),
            avg("very_active_minutes").alias("mean_very_active_minutes"),
        )
    )


def _sample_key_gap(copy_index: Column, seed: int) -> Column:
    """Return the gap between a point's `copy_index`-th smallest sample key (zero-based) and the previous one.

    For n exponential sample keys, the gaps are independent and exponential with rate n - copy_index (Renyi, 1953).
    """
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), *POINT_COLUMNS, copy_index.cast("long")), 12
    )
    return -log((hash_bits + 0.5) / 2.0**52) / (col("copies") - copy_index)


def _keep_smallest_sample_keys(df: DataFrame, limit: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("activity_level").orderBy("ticket", *POINT_COLUMNS)
    )
    return (
        df.withColumn("place", row_number).filter(col("place") <= limit).drop("place")
    )


def stratified_sample(
    activity: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` points from each activity level, uniformly and without replacement.

    Each row gets a pseudo-random sample key (`ticket`), and the rows with the smallest keys are selected. Keys are
    derived from value hashes, so the sample is independent of partitioning and row order. Duplicate points are
    aggregated into counts, and only keys that could be selected are generated. Each task keeps only its smallest
    keys before the shuffle.
    """
    point_counts = (
        scatter_points(activity)
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("activity_level", activity_level(col("total_steps")))
    )
    candidates = _keep_smallest_sample_keys(
        point_counts.withColumn("ticket", _sample_key_gap(lit(0), seed)), sample_size
    )
    point_window = Window.partitionBy("activity_level", *POINT_COLUMNS).orderBy("copy")
    exploded = candidates.withColumn(
        "copy", explode(sequence(lit(0), least("copies", lit(sample_size)) - 1))
    )
    keyed_points = exploded.withColumn(
        "ticket", F.sum(_sample_key_gap(col("copy"), seed)).over(point_window)
    )
    level_counts = point_counts.groupBy(col("activity_level").alias("level")).agg(
        F.sum("copies").alias("level_points")
    )
    return (
        _keep_smallest_sample_keys(keyed_points, sample_size)
        .join(level_counts, col("activity_level").eqNullSafe(col("level")))
        .select("activity_level", "level_points", *POINT_COLUMNS)
    )
