"""Single-pass means and covariances, and principal component analysis (PCA) based on them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stridelake.operators.comoments import (
    Moments,
    compute_moments_by_null_pattern,
    pool_moments,
)
from stridelake.sources.tables import create_small_table

_COMPONENTS_SCHEMA = "component int, measure string, loading double, eigenvalue double, variance_share double"

# Loadings whose magnitudes are within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-12


def weighted_sum(
    columns: Sequence[Column], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus an intercept as a column expression."""
    terms = (
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over the rows where all `columns` are non-null. Return None if there are no such rows."""
    return pool_moments(
        compute_moments_by_null_pattern(df, columns), range(len(columns))
    )


def principal_components(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the eigenvectors of the measures' correlation matrix, ordered by descending eigenvalue.

    Each is signed so that its largest-magnitude loading is positive. The result is empty if any measure is constant.
    """
    stats = compute_moments(df, measures)
    loadings = []
    if stats and stats.varies.all():
        eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation())
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            max_index = np.argmax(
                np.abs(eigenvector) >= np.abs(eigenvector).max() - _TIE_TOLERANCE
            )
            eigenvalue = max(eigenvalue, 0.0)
            for measure, loading in zip(
                measures, eigenvector * np.sign(eigenvector[max_index])
            ):
                loadings.append(
                    (
                        component,
                        measure,
                        loading,
                        eigenvalue,
                        eigenvalue / len(measures),
                    )
                )
    return create_small_table(df.sparkSession, loadings, _COMPONENTS_SCHEMA)
