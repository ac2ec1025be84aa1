"""The three wellness scores. Each is 100 when its targets are met exactly, and null if an input is null.

They serve different consumers and are intentionally separate: the streaming score has no sleep data, the
dashboard export score includes intensity, and the warehouse score weights steps and sleep equally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

STEP_GOAL = 10_000
MINUTES_PER_DAY = 1440

# Value reported by a saturated 16-bit step counter.
SATURATED_STEPS = 65_535


def activity_score(steps: Column, sedentary_minutes: Column) -> Column:
    """Compute the streaming score: 50 points for the step goal and 50 for eight non-sedentary hours."""
    return (
        steps / STEP_GOAL * 50
        + (MINUTES_PER_DAY - sedentary_minutes.cast("double")) / 480 * 50
    )


def composite_score(
    steps: Column,
    very_active_minutes: Column,
    minutes_asleep: Column,
    cap: float | None = None,
) -> Column:
    """Compute the export score: 40 points for the step goal, 30 for a very active hour, 30 for seven hours asleep."""
    score = (
        steps / STEP_GOAL * 40
        + very_active_minutes / 60 * 30
        + minutes_asleep / 60 / 7 * 30
    )
    return score if cap is None else when(score > cap, float(cap)).otherwise(score)


def steps_sleep_score(steps: Column, minutes_asleep: Column) -> Column:
    """Compute the warehouse score: 50 points for the step goal and 50 for eight hours asleep."""
    return (steps / STEP_GOAL * 0.5 + minutes_asleep / 60 / 8 * 0.5) * 100
