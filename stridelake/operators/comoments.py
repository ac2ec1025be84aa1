"""Overflow-safe means and covariances of multiple columns, computed in one wide aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    covar_pop,
    create_map,
    isnull,
    lit,
    when,
)

# Sums of squares of larger values could overflow.
SAFE_MAGNITUDE = 1e100


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


class Moments(NamedTuple):
    """Row count, means, population covariances, minima and maxima of columns, each divided by its scale factor `unit`.

    The factor is 1, or the column's largest magnitude if that exceeds `SAFE_MAGNITUDE`. All-null columns yield NaN.
    """

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray
    unit: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Unlike a variance check, this is unaffected by floating-point error."""
        return self.low < self.high

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    def correlation(self, stop: int | None = None) -> np.ndarray:
        """Return the correlation matrix of the columns in the slice `[:stop]`, all of which must be non-constant."""
        stddevs = self.deviation[:stop]
        return self.covariance[:stop, :stop] / np.outer(stddevs, stddevs)


def _compute_moments(
    df: DataFrame, columns: Sequence[str], scales: dict[str, np.ndarray]
) -> dict[str, Moments]:
    null_pattern = concat(*[when(isnull(name), "-").otherwise("x") for name in columns])
    default_scale = np.ones(len(columns))
    values = [col(name).cast("double") for name in columns]
    if scales:
        scale_map = create_map(
            *[
                lit(item)
                for key, scale in scales.items()
                for item in (key, scale.tolist())
            ]
        )
        values = [
            value / scale_map[null_pattern][index] for index, value in enumerate(values)
        ]
    stats_df = (
        df.select(*values, null_pattern)
        .toDF(*columns, "_pattern")
        .groupBy("_pattern")
        .agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(
                *[covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]
            ),
            array(*map(F.min, columns)),
            array(*map(F.max, columns)),
        )
    )
    moments = {}
    for key, count, *stats in sorted(stats_df.collect()):
        mean, triangle, low, high = (np.array(stat, float) for stat in stats)
        moments[key] = Moments(
            count,
            mean,
            build_symmetric_matrix(triangle, len(columns)),
            low,
            high,
            scales.get(key, default_scale),
        )
    return moments


def compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str]
) -> list[Moments]:
    """Compute moments for each group of rows with the same null pattern. Use with at most a dozen columns.

    This takes one pass, plus a second with rescaled values if any are too large to square safely.
    """
    moments = _compute_moments(df, columns, {})
    max_abs = {
        key: np.maximum(-group.low, group.high) for key, group in moments.items()
    }
    if any((magnitudes > SAFE_MAGNITUDE).any() for magnitudes in max_abs.values()):
        scales = {
            key: np.where(magnitudes > SAFE_MAGNITUDE, magnitudes, 1.0)
            for key, magnitudes in max_abs.items()
        }
        moments = _compute_moments(df, columns, scales)
    return list(moments.values())


def pool_moments(groups: Sequence[Moments], indices: Sequence[int]) -> Moments | None:
    """Pool moments for the columns at `indices` over groups where all are non-null. Return None if no group qualifies."""
    indices = list(indices)
    groups = [group for group in groups if not np.isnan(group.low[indices]).any()]
    if not groups:
        return None
    scale = np.max([group.unit[indices] for group in groups], axis=0)
    counts = [group.count for group in groups]
    factors = np.array([group.unit[indices] / scale for group in groups])
    group_means = factors * [group.mean[indices] for group in groups]
    pooled_mean = np.average(group_means, axis=0, weights=counts)
    second_moments = [
        group.covariance[np.ix_(indices, indices)] * np.outer(factor, factor)
        + np.outer(mean_diff, mean_diff)
        for group, factor, mean_diff in zip(groups, factors, group_means - pooled_mean)
    ]
    low = (factors * [group.low[indices] for group in groups]).min(axis=0)
    high = (factors * [group.high[indices] for group in groups]).max(axis=0)
    return Moments(
        sum(counts),
        pooled_mean,
        np.average(second_moments, axis=0, weights=counts),
        low,
        high,
        scale,
    )
