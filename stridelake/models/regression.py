"""Least-squares and Huber regression."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    when,
)

from stridelake.errors import StrideLakeError
from stridelake.models.moments import compute_moments, weighted_sum
from stridelake.operators.comoments import build_symmetric_matrix
from stridelake.sources.scratch import materialize
from stridelake.sources.tables import create_small_table

_LEAST_SQUARES_SCHEMA = "term string, coefficient double, training_rows bigint, rmse double, r_squared double"
_HUBER_SCHEMA = "term string, coefficient double, user_days bigint, mean_loss double"

# Predictors whose correlation matrix has an eigenvalue below this are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12

# Below this fraction of unexplained variance, subtracting two moments suffers from catastrophic cancellation.
_PERFECT_FIT_TOLERANCE = 1e-6

_HUBER_TOLERANCE = 1e-10
_MIN_DAMPING = 1e-9
_MAX_PASSES = 500


def fit_least_squares(
    rows: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept in one pass. The result is empty if there is no unique solution."""
    stats = compute_moments(rows, [*predictors, target])
    if (
        not stats
        or not stats.varies[:-1].all()
        or np.linalg.eigvalsh(stats.correlation(-1))[0] < _COLLINEARITY_TOLERANCE
    ):
        return create_small_table(rows.sparkSession, [], _LEAST_SQUARES_SCHEMA)

    scale = stats.deviation[:-1]
    target_cov = stats.covariance[:-1, -1]
    target_var = stats.covariance[-1, -1]
    slopes = np.linalg.solve(stats.correlation(-1), target_cov / scale) / scale
    intercept = stats.mean[-1] - slopes @ stats.mean[:-1]
    mse = target_var - slopes @ target_cov
    if mse < _PERFECT_FIT_TOLERANCE * target_var:
        *features, label = (
            col(name) / float(unit)
            for name, unit in zip((*predictors, target), stats.unit)
        )
        residual = label - weighted_sum(features, slopes, intercept)
        (mse,) = rows.agg(avg(residual * residual)).first()
    target_unit = stats.unit[-1]
    metrics = (
        stats.count,
        target_unit * math.sqrt(mse),
        1 - mse / target_var if stats.varies[-1] else None,
    )
    terms = zip(
        ("intercept", *predictors),
        (target_unit * intercept, *(target_unit / stats.unit[:-1] * slopes)),
    )
    return create_small_table(
        rows.sparkSession, [(*term, *metrics) for term in terms], _LEAST_SQUARES_SCHEMA
    )


class _HuberEvaluation(NamedTuple):
    """Huber loss, negative gradient and curvature at the given coefficients, each averaged over the rows."""

    coefficients: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the update: a Newton step at damping 0, or an IRLS step, which never increases the loss, at 1."""
        hessian = self.inlier_curvature + damping * self.outlier_curvature
        # Scale to a unit diagonal so that low curvature is not mistaken for collinearity.
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        return (
            np.linalg.lstsq(hessian / np.outer(scale, scale), self.descent / scale)[0]
            / scale
        )

    def promised_gain(self) -> float:
        """Estimate the remaining loss reduction at several damping values, as inlier curvature can mask small ones."""
        return max(
            self.descent @ self.step(damping)
            for damping in np.geomspace(_MIN_DAMPING, 1, 4)
        )


def _evaluate_huber_loss(
    rows: DataFrame,
    target: str,
    terms: Sequence[Column],
    delta: float,
    coefficients: np.ndarray,
) -> _HuberEvaluation:
    residual = col("residual")
    abs_residual = F.abs("residual")
    is_inlier = abs_residual <= delta
    products = [a * b for a, b in combinations_with_replacement(terms, 2)]
    loss, neg_gradient, *curvatures = (
        rows.withColumn("residual", col(target) - weighted_sum(terms, coefficients))
        .agg(
            avg(
                when(is_inlier, residual * residual / 2).otherwise(
                    delta * (abs_residual - delta / 2)
                )
            ),
            array(
                *[
                    avg(
                        when(is_inlier, residual).otherwise(delta * signum(residual))
                        * term
                    )
                    for term in terms
                ]
            ),
            array(
                *[avg(when(is_inlier, product).otherwise(0.0)) for product in products]
            ),
            array(
                *[
                    avg(when(is_inlier, 0.0).otherwise(product * delta / abs_residual))
                    for product in products
                ]
            ),
        )
        .first()
    )
    matrices = [
        build_symmetric_matrix(curvature, len(terms)) for curvature in curvatures
    ]
    return _HuberEvaluation(coefficients, loss, np.array(neg_gradient), *matrices)


def _minimize(
    evaluate: Callable[[np.ndarray], _HuberEvaluation], initial_guess: np.ndarray
) -> _HuberEvaluation:
    """Minimize the loss by damped Newton iteration. The loss is piecewise quadratic, so a few passes usually suffice."""
    best, damping = evaluate(initial_guess), 1.0
    for _ in range(_MAX_PASSES):
        if best.promised_gain() <= _HUBER_TOLERANCE * best.loss:
            return best
        candidate = evaluate(best.coefficients + best.step(damping))
        if candidate.loss < best.loss:
            best = candidate
            damping = max(damping / 30, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 10, 1)
        else:
            return best
    raise StrideLakeError(f"the robust fit did not converge in {_MAX_PASSES} passes")


def fit_huber(
    rows: DataFrame, target: str, predictors: Sequence[str], delta: float
) -> DataFrame:
    """Fit a linear model by minimizing mean Huber loss: quadratic for residuals up to `delta` and linear beyond.

    MLlib's Huber regression estimates its own threshold, so it cannot use a fixed one in the target's units.
    """
    training_df = materialize(
        rows.select(
            *[col(name).cast("double") for name in (*predictors, target)]
        ).dropna()
    )
    row_count, target_median, medians, stddevs = training_df.agg(
        count("*"),
        percentile_approx(target, 0.5, 100),
        array(*[percentile_approx(name, 0.5, 100) for name in predictors]),
        array(*map(stddev_pop, predictors)),
    ).first()
    if not row_count:
        return create_small_table(rows.sparkSession, [], _HUBER_SCHEMA)

    scales = [stddev or 1.0 for stddev in stddevs]
    terms = [
        lit(1.0),
        *[
            (col(name) - median) / scale
            for name, median, scale in zip(predictors, medians, scales)
        ],
    ]
    initial_guess = np.array([target_median, *np.zeros(len(predictors))])
    fit = _minimize(
        partial(_evaluate_huber_loss, training_df, target, terms, delta), initial_guess
    )
    slopes = fit.coefficients[1:] / scales
    coefficients = zip(
        ("intercept", *predictors), (fit.coefficients[0] - slopes @ medians, *slopes)
    )
    return create_small_table(
        rows.sparkSession,
        [(*term, row_count, fit.loss) for term in coefficients],
        _HUBER_SCHEMA,
    )
