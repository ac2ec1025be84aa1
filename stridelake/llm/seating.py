"""Table count sampling for the Pitman-Yor Chinese restaurant process (CRP).

Predictions only need the number of tables per dish, not the full seating arrangement. Given a dish's customer count,
its table count has probability proportional to `S(customers, tables) * rate ** tables`, where `S` is a generalised
Stirling number, the weighted count of seating arrangements (Teh, "A Bayesian interpretation of interpolated
Kneser-Ney", 2006). The rate is the product of the discount, the dish's probability under the parent distribution and a
per-restaurant Gamma auxiliary variable. Dishes are conditionally independent given these, so one Gibbs step resamples
them all at once.
"""

from __future__ import annotations

import functools

import numpy as np
from numpy.random import Generator

from stridelake.llm import arrays

# Table counts are sampled exactly up to this customer count, and from a normal approximation above it.
MAX_EXACT_CUSTOMERS = 512

_CELLS_PER_BATCH = 1 << 20


@functools.lru_cache(maxsize=4)
def log_stirling(discount: float, customers: int) -> np.ndarray:
    """Compute `log S(c, t)` for all `c` and `t` up to `customers`.

    In the recurrence, each new customer either opens a table or joins an existing one.
    """
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[0, 0] = 0
    for n_seated in range(customers):
        log_s[n_seated + 1, 1:] = log_s[n_seated, :-1]
        table_counts = np.arange(1, n_seated + 1)
        log_join_weights = log_s[n_seated, table_counts] + np.log(
            n_seated - discount * table_counts
        )
        log_s[n_seated + 1, table_counts] = np.logaddexp(
            log_s[n_seated + 1, table_counts], log_join_weights
        )
    return log_s


def _sample_exact(
    customers: int, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    support = np.arange(1, customers + 1)
    log_weights = (
        log_stirling(discount, MAX_EXACT_CUSTOMERS)[customers, support]
        + np.log(rates)[:, None] * support
    )
    cum_weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True)).cumsum(
        axis=1
    )
    return 1 + (cum_weights < rng.random((len(rates), 1)) * cum_weights[:, -1:]).sum(
        axis=1
    )


def _sample_asymptotic(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample table counts from a normal approximation.

    Tables after the first follow a Poisson process, tilted so the expected customer count matches the observed one.
    """
    low = np.full(len(rates), -60.0)
    high = np.full(len(rates), 60.0)
    for _ in range(50):
        odds = np.exp(mid := (low + high) / 2)
        other_table_customers = rates * odds * (1 + odds) ** -discount
        exceeds_target = other_table_customers + (1 - discount) * odds > customers - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = -rates * np.expm1(-discount * np.log1p(odds)) / discount
    customer_variance = other_table_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    stddev = np.sqrt(np.maximum(mean - other_table_customers**2 / customer_variance, 0))
    return np.clip(np.rint(rng.normal(1 + mean, stddev)), 1, customers)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count and rate."""
    table_counts = np.minimum(customers, 1).astype(np.int64)
    rates = np.maximum(rates, 1e-300)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[np.argsort(customers[exact_idx], kind="stable")]
    batch_ids = np.cumsum(customers[exact_idx]) // _CELLS_PER_BATCH
    for start, count in zip(
        *arrays.find_runs(
            arrays.mark_run_starts(customers[exact_idx])
            | arrays.mark_run_starts(batch_ids)
        )
    ):
        dish_idx = exact_idx[start : start + count]
        table_counts[dish_idx] = _sample_exact(
            customers[dish_idx[0]], rates[dish_idx], discount, rng
        )
    use_approx = customers > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = _sample_asymptotic(
        customers[use_approx], rates[use_approx], discount, rng
    )
    return table_counts


def sample_restaurant_rate(
    total_tables: np.ndarray | float,
    discount: float,
    concentration: float,
    rng: Generator,
) -> np.ndarray:
    """Sample the per-restaurant factor of the rate, given the restaurant's total table count."""
    return discount * rng.gamma(concentration / discount + total_tables)
