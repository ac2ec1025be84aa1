"""Reconciliation of a stored wellness fact table against its source fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stridelake.functions.aggregates import coalesce_zero
from stridelake.functions.labels import activity_level
from stridelake.functions.parsing import finite_or_null
from stridelake.functions.scores import steps_sleep_score
from stridelake.operators.cleaning import filter_valid_fact_rows
from stridelake.operators.star import FACT_KEY


def audit_wellness_fact(
    wellness: DataFrame, activity: DataFrame, sleep: DataFrame, tolerance: float
) -> DataFrame:
    """Return user-days whose wellness row is 'missing', an 'orphan', 'repeated', or has a 'score' or 'level' mismatch.

    The three fact tables are unioned and aggregated once, which avoids a join and collapses duplicates before the
    only shuffle.
    """
    dfs = [
        wellness.select(
            *FACT_KEY, "wellness_score", "activity_level", lit(True).alias("scored")
        ),
        activity.select(*FACT_KEY, "total_steps", lit(True).alias("tracked")),
        sleep.select(*FACT_KEY, "total_minutes_asleep"),
    ]
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    steps = F.max("total_steps")
    user_days = (
        filter_valid_fact_rows(
            unioned.withColumn("date_key", col("date_key").try_cast("int"))
        )
        .groupBy(*FACT_KEY)
        .agg(
            count("tracked").alias("activity_rows"),
            count("scored").alias("wellness_rows"),
            F.max(finite_or_null(col("wellness_score"))).alias("stored_score"),
            steps_sleep_score(
                steps, coalesce_zero(F.max("total_minutes_asleep"))
            ).alias("expected_score"),
            F.max("activity_level").alias("stored_level"),
            activity_level(steps).alias("expected_level"),
        )
    )
    has_activity = col("activity_rows") > 0
    has_wellness = col("wellness_rows") > 0
    stored = col("stored_score")
    expected = col("expected_score")
    finding = (
        when(has_activity & ~has_wellness, "missing")
        .when(has_wellness & ~has_activity, "orphan")
        .when(col("wellness_rows") > 1, "repeated")
        .when(
            (F.abs(stored - expected) > tolerance)
            | (stored.isNull() != expected.isNull()),
            "score",
        )
        .when(~col("stored_level").eqNullSafe(col("expected_level")), "level")
    )
    detail_cols = user_days.drop(*FACT_KEY, "activity_rows").columns
    return user_days.select(*FACT_KEY, finding.alias("finding"), *detail_cols).dropna(
        subset="finding"
    )
