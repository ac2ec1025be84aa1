"""Detect accounts whose data suggests a faulty tracker, a shared account or manual entry.

The normal relationship between steps, distances, minutes and calories is modelled as a robust Gaussian in log space.
Each user-day is then checked for symptoms. Healthy trackers also show occasional symptoms, so each account is scored
by how unlikely its number of symptom days is under the baseline rate across all accounts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from stridelake.functions.scores import MINUTES_PER_DAY, SATURATED_STEPS
from stridelake.models.moments import compute_moments, weighted_sum
from stridelake.operators.cleaning import has_user_day
from stridelake.operators.habits import user_history_window
from stridelake.operators.ranks import with_group_rank
from stridelake.operators.segments import active_minutes
from stridelake.schemas import MEASURES, USER_DAY
from stridelake.sources.scratch import materialize

# Assumed saturation rate of a healthy step counter, regardless of the rate observed across all devices.
_CHANCE_SATURATION_RATE = 1e-12

# The symptoms that indicate each cause.
SYMPTOMS_BY_CAUSE = {
    "faulty": ("misfit", "saturated", "frozen", "impossible"),
    "shared": ("conflicting",),
    "hand-fed": ("even_hundred", "logged"),
}

_SYMPTOMS = tuple(
    symptom for symptoms in SYMPTOMS_BY_CAUSE.values() for symptom in symptoms
)
_FEATURES = (
    "log_steps",
    "log_distance",
    "log_zone_distance",
    "log_minutes",
    "log_calories",
)

# Squared Mahalanobis distance threshold: the 99.99th percentile of chi-squared with five degrees of freedom.
_OUTLIER_DISTANCE = 25.7

# Distances are reported to two decimals, so this noise floor regularises the covariance matrix.
_RESOLUTION = 0.03

# Baseline rate floor for all symptoms but saturation, so one anomalous day in clean data does not flag an account.
_MIN_BASELINE_RATE = 1e-3

_REFITS = 2


def _aggregate_user_days(activity: DataFrame) -> DataFrame:
    """Aggregate to one row per user-day, so accounts with many duplicate reports get no extra weight in the model.

    Measures are cumulative within a day, so each takes its maximum. `variants` counts the distinct step totals.
    """
    steps = col("total_steps")
    max_exprs = [F.max(name).alias(name) for name in MEASURES if name != "total_steps"]
    user_days_df = (
        activity.filter(has_user_day())
        .groupBy(*USER_DAY, steps)
        .agg(*max_exprs)
        .groupBy(*USER_DAY)
        .agg(
            count(steps).alias("variants"),
            F.max(steps).alias("total_steps"),
            *max_exprs,
        )
    )
    zone_distance = sum(
        (col(name) for name in MEASURES if name.endswith("_active_distance")), lit(0.0)
    )
    raw_features = (
        steps,
        col("tracker_distance"),
        zone_distance,
        active_minutes(),
        col("calories"),
    )
    is_impossible = (least(*MEASURES) < 0) | (
        active_minutes() + col("sedentary_minutes") > MINUTES_PER_DAY
    )
    return user_days_df.select(
        *USER_DAY,
        steps,
        "variants",
        is_impossible.alias("impossible"),
        (col("logged_activities_distance") > 0).alias("logged"),
        *[
            when((steps > 0) & (value >= 0), log(value + 0.01)).alias(feature)
            for feature, value in zip(_FEATURES, raw_features)
        ],
    )


def _fit_outlier_detector(user_days_df: DataFrame) -> Column:
    """Fit a Gaussian to the user-days, iteratively excluding outliers, and return a boolean outlier column."""
    quartiles = user_days_df.agg(
        *[percentile_approx(feature, [0.25, 0.75], 1000) for feature in _FEATURES]
    ).first()
    is_outlier = lit(False)
    for feature, (q1, q3) in zip(_FEATURES, (pair or (0.0, 0.0) for pair in quartiles)):
        is_outlier |= ~col(feature).between(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
    for _ in range(_REFITS):
        inlier_stats = compute_moments(user_days_df.filter(~is_outlier), _FEATURES)
        if not inlier_stats:
            return lit(False)
        whitening_matrix = np.linalg.inv(
            np.linalg.cholesky(
                inlier_stats.covariance + _RESOLUTION**2 * np.eye(len(_FEATURES))
            )
        )
        deviations = [
            weighted_sum(
                [col(feature) for feature in _FEATURES], row, -row @ inlier_stats.mean
            )
            for row in whitening_matrix
        ]
        is_outlier = (
            sum((F.pow(deviation, 2) for deviation in deviations), lit(0.0))
            > _OUTLIER_DISTANCE
        )
    return is_outlier


def _count_symptom_days(user_days_df: DataFrame) -> DataFrame:
    """Count total days and days with each symptom per account.

    A conflicting day combines reports from several trackers, so it is excluded from the other symptom counts.
    """
    steps = col("total_steps")
    # A partial-day report and its correction explain two distinct step totals; a third implies another tracker.
    is_conflicting = col("variants") > 2
    symptoms_df = user_days_df.withColumns(
        {
            "misfit": _fit_outlier_detector(user_days_df.filter(~is_conflicting)),
            "saturated": steps == SATURATED_STEPS,
            "frozen": (steps % 100 > 0)
            & (steps == lag(steps).over(user_history_window())),
            "even_hundred": (steps > 0) & (steps % 100 == 0),
        }
    )
    count_exprs = [
        count_if(
            is_conflicting
            if symptom == "conflicting"
            else col(symptom) & ~is_conflicting
        ).alias(f"{symptom}_days")
        for symptom in _SYMPTOMS
    ]
    return symptoms_df.groupBy("user_id").agg(count("*").alias("days"), *count_exprs)


def _log_likelihood_ratio(symptom: str, baseline_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of an account's symptom rate against the baseline, or 0 if not above it."""
    expected_rate = (
        _CHANCE_SATURATION_RATE
        if symptom == "saturated"
        else min(max(baseline_rate, _MIN_BASELINE_RATE), 0.999)
    )
    symptom_days = col(f"{symptom}_days")
    total_days = col("days")
    rate = symptom_days / total_days
    symptom_free_term = when(
        symptom_days < total_days,
        (total_days - symptom_days) * log((1 - rate) / (1 - expected_rate)),
    ).otherwise(0.0)
    return when(
        rate > expected_rate,
        symptom_days * log(rate / expected_rate) + symptom_free_term,
    ).otherwise(0.0)


def rank_suspect_accounts(activity: DataFrame, false_alarms: float = 0.01) -> DataFrame:
    """Rank all accounts in the typed activity data by `suspicion`, including the underlying symptom day counts.

    `suspected_cause` is set when the score exceeds a threshold chosen so that the expected total number of false
    positives among healthy trackers is about `false_alarms`.
    """
    accounts_df = materialize(
        _count_symptom_days(materialize(_aggregate_user_days(activity)))
    )
    rate_exprs = [avg(col(f"{symptom}_days") / col("days")) for symptom in _SYMPTOMS]
    account_count, *baseline_rates = accounts_df.agg(count("*"), *rate_exprs).first()
    symptom_scores = {
        symptom: _log_likelihood_ratio(symptom, rate or 0.0)
        for symptom, rate in zip(_SYMPTOMS, baseline_rates)
    }
    cause_scores = [
        struct(
            sum(symptom_scores[symptom] for symptom in symptoms).alias("weight"),
            lit(cause).alias("cause"),
        )
        for cause, symptoms in SYMPTOMS_BY_CAUSE.items()
    ]
    threshold = math.log(max(account_count, 1) * len(_SYMPTOMS) / false_alarms)
    scored_df = accounts_df.withColumn(
        "strongest", greatest(*cause_scores)
    ).withColumns(
        {
            "suspicion": col("strongest.weight"),
            "flagged": col("strongest.weight") > threshold,
        }
    )
    is_flagged = col("flagged")
    flagged_count = scored_df.agg(count_if("flagged")).scalar()
    return with_group_rank(scored_df, ["flagged"], "suspicion").select(
        (col("rank") + when(is_flagged, 0).otherwise(flagged_count)).alias(
            "suspicion_rank"
        ),
        "user_id",
        "suspicion",
        when(is_flagged, col("strongest.cause")).alias("suspected_cause"),
        *accounts_df.columns[1:],
    )
