"""Daily step trend, adjusted for changes in the set of reporting users.

Steps are modelled with user and date fixed effects. Eliminating the user effects leaves one equation per date, but
building that matrix requires all pairs of each user's dates. Conjugate gradient needs only matrix-vector products, each
one scan of the users' date lists and a sum per date. Vectors have one entry per date, regardless of the user count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    split,
)

from stridelake.errors import StrideLakeError
from stridelake.sources.scratch import materialize
from stridelake.sources.tables import create_small_table

_TREND_SCHEMA = (
    "activity_date date, user_count bigint, mean_steps double, adjusted_steps double"
)
_TOLERANCE = 1e-10


def _mean_over_user_dates(values: np.ndarray) -> Column:
    """Average a per-date vector over the dates on which each user reported."""
    # Pass one string for the optimizer to constant-fold into an array; `lit` would send each entry to the JVM separately.
    vector = split(lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")
    return aggregate(
        "slots", lit(0.0), lambda acc, date_index: acc + vector[date_index]
    ) / array_size("slots")


def _sum_per_date(users_df: DataFrame, user_value: Column) -> np.ndarray:
    """Sum `user_value` over the users who reported on each date."""
    exploded_df = users_df.select("slots", user_value.alias("figure")).select(
        explode("slots").alias("slot"), "figure"
    )
    return np.array(
        [
            total
            for _, total in sorted(exploded_df.groupBy("slot").sum("figure").collect())
        ]
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    start: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Run conjugate gradient from the initial guess `start`, using `weights` as a diagonal preconditioner.

    Every update has weighted mean 0 within each connected component of dates. Each component therefore retains its
    mean from `start`, and the components never need to be computed.
    """
    convergence_threshold = _TOLERANCE**2 * (weights @ (start**2 + 1))
    solution, direction = start, residual / weights
    error = residual @ direction
    for _ in range(10 * len(start) + 10):
        if error <= convergence_threshold:
            return solution
        direction_product = matvec(direction)
        step_size = error / (direction @ direction_product)
        solution = solution + step_size * direction
        residual = residual - step_size * direction_product
        prev_error = error
        error = residual @ (residual / weights)
        direction = residual / weights + error / prev_error * direction
    raise StrideLakeError("the date effects did not converge")


def adjusted_step_trend(step_days: DataFrame) -> DataFrame:
    """Return each date's unadjusted mean steps and the least-squares estimate for a fixed user population."""
    spark = step_days.sparkSession
    user_days_df = materialize(step_days)
    daily_stats = sorted(
        user_days_df.groupBy("activity_date")
        .agg(count("*"), avg("total_steps"))
        .collect()
    )
    if not daily_stats:
        return create_small_table(spark, [], _TREND_SCHEMA)
    dates, user_counts, mean_steps = zip(*daily_stats)
    weights = np.array(user_counts, dtype=float)
    raw_means = np.array(mean_steps)

    date_index_df = create_small_table(
        spark, enumerate(dates), "slot int, activity_date date"
    )
    users_df = materialize(
        user_days_df.join(broadcast(date_index_df), "activity_date")
        .groupBy("user_id")
        .agg(
            collect_list("slot").alias("slots"), avg("total_steps").alias("mean_steps")
        )
        .drop("user_id")
    )
    adjusted_means = _solve_conjugate_gradient(
        lambda values: weights * values
        - _sum_per_date(users_df, _mean_over_user_dates(values)),
        weights,
        start=raw_means,
        residual=_sum_per_date(
            users_df, _mean_over_user_dates(raw_means) - col("mean_steps")
        ),
    )
    return create_small_table(
        spark, zip(dates, user_counts, mean_steps, adjusted_means), _TREND_SCHEMA
    )
