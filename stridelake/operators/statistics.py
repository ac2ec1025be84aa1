"""Descriptive statistics: summaries, histograms, densities and correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from stridelake.functions.aggregates import (
    OVERFLOW_SCALE,
    pearson,
    with_overflow_fallback,
)
from stridelake.operators.comoments import compute_moments_by_null_pattern, pool_moments
from stridelake.operators.ranks import quantile, count_values, with_ranks
from stridelake.sources.tables import create_small_table

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_HISTOGRAM_SCHEMA = "bin_index int, bin_from double, bin_to double, row_count bigint"
_DENSITY_SCHEMA = (
    "point_index int, grid_value double, density double, scaled_count double"
)
_CORRELATIONS_SCHEMA = (
    "measure_a string, measure_b string, pair_count bigint, correlation double"
)

# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0, so truncating it loses no precision.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-30


def count_measure_values(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for several measures in one scan, with each measure's name in `measure`."""
    wide_df = rows.select(*by, *[col(measure).cast("double") for measure in measures])
    if not by:
        # An all-null row has zero weight but ensures that every measure appears even if the input is empty.
        wide_df = wide_df.unionByName(
            rows.sparkSession.range(1, numPartitions=1).drop("id"),
            allowMissingColumns=True,
        )
    return count_values(
        wide_df.unpivot(list(by), list(measures), "measure", "value"),
        [*by, "measure"],
        col("value"),
    )


def summarize(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group from value counts."""
    sample_size = F.sum("weight")

    def scaled_stddev(scale: float) -> Column:
        sum_of_squares = F.sum(
            col("weight") * F.pow(col("value") / scale - col("mean") / scale, 2)
        )
        return sqrt(try_divide(sum_of_squares, sample_size - 1))

    overflow_safe_stddev = with_overflow_fallback(
        scaled_stddev(1.0), scaled_stddev(OVERFLOW_SCALE)
    )
    stddev = when(count("value") > 1, overflow_safe_stddev).when(sample_size > 1, 0.0)
    return (
        with_ranks(counts, by)
        .groupBy(*by)
        .agg(
            sample_size.alias("value_count"),
            F.max("mean").alias("mean_value"),
            stddev.alias("std_value"),
            F.min("value").alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max("value").alias("max_value"),
        )
    )


def describe(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply `summarize` to each measure of typed rows, optionally by group. Nulls are ignored per measure."""
    return summarize(count_measure_values(rows, measures, by), [*by, "measure"])


class Distribution(NamedTuple):
    """Value counts for one measure, with the summary statistics needed for its histogram and density estimate."""

    counts: DataFrame
    size: int
    low: float | None
    high: float | None
    mean: float | None

    @classmethod
    def of(cls, counts: DataFrame) -> Distribution:
        """Build a distribution from value counts. Materialize `counts` first, since each chart rescans it."""
        counts = counts.filter(col("weight") > 0).select(
            col("value").cast("double"), "weight"
        )
        mean = F.sum(col("value") * col("weight")) / F.sum("weight")
        sample_size, low, high, mean = counts.agg(
            F.sum("weight"), F.min("value"), F.max("value"), mean
        ).first()
        return cls(counts, sample_size or 0, low, high, mean)

    def standard_deviation(self) -> float:
        """Compute the sample standard deviation using the precomputed mean."""
        (sum_of_squares,) = self.counts.agg(
            F.sum(col("weight") * F.pow(col("value") - self.mean, 2))
        ).first()
        return math.sqrt(sum_of_squares / (self.size - 1))


def _sum_by_slot(amounts_df: DataFrame, num_slots: int) -> DataFrame:
    """Sum `amount` for each `slot` in `range(num_slots)`, filling empty slots with zero."""
    zeros_df = (
        amounts_df.sparkSession.range(num_slots, numPartitions=1)
        .toDF("slot")
        .withColumn("amount", lit(0))
    )
    slot = col("slot").cast("int").alias("slot")
    return (
        amounts_df.unionByName(zeros_df)
        .groupBy(slot)
        .agg(F.sum("amount").alias("amount"))
    )


def histogram(distribution: Distribution, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins from min to max. Every bin except the last excludes its upper edge."""
    counts_df, sample_size, low, high, _ = distribution
    if not sample_size:
        return create_small_table(counts_df.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    # Multiply before dividing so that the quotient is exact for integer values on bin edges.
    bin_index = least(floor(bins * (col("value") - low) / (high - low)), lit(bins - 1))
    slot = col("slot")
    return _sum_by_slot(
        counts_df.select(bin_index.alias("slot"), col("weight").alias("amount")), bins
    ).select(
        slot.alias("bin_index"),
        (low + slot * (high - low) / bins).alias("bin_from"),
        (low + (slot + 1) * (high - low) / bins).alias("bin_to"),
        col("amount").alias("row_count"),
    )


def kernel_density(
    distribution: Distribution, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid from min to max.

    `scaled_count` scales the curve to match a histogram with `bins` bins. Each distinct value is evaluated
    once, and only at grid points within the kernel cutoff.
    """
    counts_df, sample_size, low, high, _ = distribution
    if low == high:
        return create_small_table(counts_df.sparkSession, [], _DENSITY_SCHEMA)
    bandwidth = distribution.standard_deviation() * sample_size**-0.2
    spacing = (high - low) / (points - 1)
    center_index = floor((col("value") - low) / spacing)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / spacing) + 1
    indices = sequence(
        greatest(center_index - radius, lit(0)),
        least(center_index + radius, lit(points - 1)),
    )
    grid_value = low + col("slot") * (high - low) / (points - 1)
    distance = (grid_value - col("value")) / bandwidth
    kernels_df = counts_df.withColumn("slot", explode(indices)).select(
        "slot", (col("weight") * exp(-distance * distance / 2)).alias("amount")
    )
    estimate = col("amount") / (sample_size * bandwidth * math.sqrt(2 * math.pi))
    density = when(estimate < _NEGLIGIBLE_DENSITY, 0.0).otherwise(estimate)
    return _sum_by_slot(kernels_df, points).select(
        col("slot").alias("point_index"),
        grid_value.alias("grid_value"),
        density.alias("density"),
        (density * sample_size * (high - low) / bins).alias("scaled_count"),
    )


def compare_pairs(
    rows: DataFrame, pairs: Sequence[tuple[tuple, Column, Column]], label_ddl: str
) -> DataFrame:
    """Compare several column pairs in one scan, using pairwise-complete rows.

    Each pair is `(labels, x, y)`, and `label_ddl` is the schema of the labels. Returns one row per pair with its
    labels, `pair_count`, `mean_x`, `mean_y`, `mean_abs_gap` and `correlation`.
    """
    values = array(
        *[
            struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
            for _, x, y in pairs
        ]
    )
    stats_df = (
        rows.select(posexplode(values).alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            avg(F.abs(col("x") - col("y"))).alias("mean_abs_gap"),
            pearson("x", "y").alias("correlation"),
        )
    )
    indexed_labels = [(index, *labels) for index, (labels, _, _) in enumerate(pairs)]
    labels_df = create_small_table(
        rows.sparkSession, indexed_labels, f"pair int, {label_ddl}"
    )
    return (
        labels_df.join(stats_df, "pair", "left").fillna({"pair_count": 0}).drop("pair")
    )


def correlation_matrix(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete Pearson correlations for all ordered measure pairs; null if either is constant."""
    moments_by_pattern = compute_moments_by_null_pattern(rows, measures)
    cells = []
    for (i, measure_a), (j, measure_b) in product(enumerate(measures), repeat=2):
        pair_moments = pool_moments(moments_by_pattern, sorted([i, j]))
        correlation = None
        if pair_moments and pair_moments.varies.all():
            correlation = (
                1.0 if i == j else pair_moments.correlation()[0, 1].clip(-1, 1)
            )
        cells.append(
            (
                measure_a,
                measure_b,
                pair_moments.count if pair_moments else 0,
                correlation,
            )
        )
    return create_small_table(rows.sparkSession, cells, _CORRELATIONS_SCHEMA)
