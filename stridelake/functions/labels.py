"""Category labels for users and days. Thresholds are inclusive lower bounds, and null inputs get a null label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

Thresholds = tuple[float, float]

# Lower bounds of the middle and top categories, for daily steps and daily active minutes.
STEP_THRESHOLDS: Thresholds = (5_000, 10_000)
ACTIVE_MINUTE_THRESHOLDS: Thresholds = (180, 240)

# Category labels from lowest to highest.
USER_SEGMENTS = ("Sedentary", "Active", "Power User")
ACTIVITY_LEVELS = ("Sedentary", "Active", "Highly Active")
ENGAGEMENT_LEVELS = ("Low", "Medium", "High")

UNKNOWN = "Unknown"
ALL = "All"


def _classify(value: Column, cuts: Thresholds, labels: tuple[str, str, str]) -> Column:
    return (
        when(value < cuts[0], labels[0])
        .when(value < cuts[1], labels[1])
        .when(value.isNotNull(), labels[2])
    )


def user_segment(mean_steps: Column, cuts: Thresholds = STEP_THRESHOLDS) -> Column:
    """Classify a user by mean daily steps."""
    return _classify(mean_steps, cuts, USER_SEGMENTS)


def activity_level(steps: Column, cuts: Thresholds = STEP_THRESHOLDS) -> Column:
    """Classify a single day by its step count."""
    return _classify(steps, cuts, ACTIVITY_LEVELS)


def engagement(
    mean_active_minutes: Column, cuts: Thresholds = ACTIVE_MINUTE_THRESHOLDS
) -> Column:
    """Classify a user by mean daily active minutes."""
    return _classify(mean_active_minutes, cuts, ENGAGEMENT_LEVELS)


def coalesce_unknown(label: Column) -> Column:
    """Replace a null label with `UNKNOWN` so that it can be charted."""
    return coalesce(label, lit(UNKNOWN))
