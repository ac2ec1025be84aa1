"""Changepoint detection that splits each user's step history into phases by optimal partitioning (Jackson et al., 2005).

Spark reduces each user to one value per date and distributes users across tasks. The dynamic programming step cannot
be expressed in SQL, so it runs in NumPy, vectorized over all users in an Arrow batch.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs that differ by less than this fraction of a user's total squared deviation are treated as tied.
_TIE_TOLERANCE = 1e-12


def find_phase_lengths(
    histories: Sequence[np.ndarray], min_days: int, penalty: float
) -> list[list[int]]:
    """Return the minimum-cost phase lengths for each history, breaking ties by fewer changepoints, then earlier ones.

    The cost is the squared deviation from the phase means plus `penalty` * sample variance * ln(n) per changepoint.
    Suffixes are solved from shortest to longest. Entry `offset + k` of the flat arrays covers a user's last k days.
    """
    sizes = np.array([len(history) for history in histories])
    offsets = np.cumsum(sizes + 1) - sizes - 1
    centred = [history[::-1] - history.mean() for history in histories]
    sum_squares = np.array([values @ values for values in centred])
    split_penalty = penalty * sum_squares / np.maximum(sizes - 1, 1) * np.log(sizes)
    suffix_sum = np.concatenate(
        [np.concatenate(([0.0], values.cumsum())) for values in centred]
    )
    cost = np.zeros(len(suffix_sum))
    n_phases = np.zeros(len(suffix_sum), int)
    next_len = np.zeros(len(suffix_sum), int)

    for suffix_len in range(min_days, sizes.max() + 1):
        users = np.flatnonzero(sizes >= suffix_len)
        # Candidate lengths remaining after the suffix's first phase, earliest changepoint first.
        remainders = np.append(np.arange(suffix_len - min_days, min_days - 1, -1), 0)
        idx = offsets[users] + suffix_len
        next_idx = offsets[users, None] + remainders
        explained = (suffix_sum[idx, None] - suffix_sum[next_idx]) ** 2 / (
            suffix_len - remainders
        )
        candidate_costs = cost[next_idx] - explained + split_penalty[users, None]
        is_optimal = (
            candidate_costs
            <= (candidate_costs.min(axis=1) + _TIE_TOLERANCE * sum_squares[users])[
                :, None
            ]
        )
        split = np.where(is_optimal, n_phases[next_idx], suffix_len).argmin(axis=1)
        best = np.arange(len(users)), split
        cost[idx], n_phases[idx], next_len[idx] = (
            candidate_costs[best],
            n_phases[next_idx[best]] + 1,
            remainders[split],
        )

    def backtrack_lengths(offset: int, suffix_len: int) -> list[int]:
        lengths = []
        while suffix_len:
            lengths.append(int(suffix_len - next_len[offset + suffix_len]))
            suffix_len = next_len[offset + suffix_len]
        return lengths

    return list(map(backtrack_lengths, offsets, sizes))


def detect_step_phases(
    step_days: DataFrame, min_days: int = 7, penalty: float = 3.0
) -> DataFrame:
    """Return one row per user and phase of at least `min_days` days, with its date range and mean steps."""

    @pandas_udf("array<int>")
    def phase_lengths_udf(steps: pd.Series) -> pd.Series:
        return pd.Series(
            find_phase_lengths(
                [np.asarray(history, float) for history in steps], min_days, penalty
            )
        )

    histories = step_days.groupBy("user_id").agg(
        sort_array(collect_list(struct("activity_date", "total_steps"))).alias("days")
    )
    lengths = col("lengths")

    def summarize_phase(length, index):
        start = aggregate(
            F.slice(lengths, 1, index),
            lit(1),
            lambda acc, prior_length: acc + prior_length,
        )
        days = F.slice("days", start, length)
        total_steps = aggregate(
            days, lit(0).cast("long"), lambda acc, day: acc + day["total_steps"]
        )
        return struct(
            element_at(days, 1)["activity_date"].alias("start_date"),
            element_at(days, -1)["activity_date"].alias("end_date"),
            length.alias("day_count"),
            (total_steps / length).alias("mean_steps"),
        )

    return histories.withColumn(
        "lengths", phase_lengths_udf("days.total_steps")
    ).select("user_id", inline(transform(lengths, summarize_phase)))
