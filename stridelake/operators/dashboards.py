"""Population-level reports for dashboards. Inputs named `*_days` have one row per user-day."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc,
    lit,
    max_by,
    median,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from stridelake.functions.aggregates import coalesce_zero
from stridelake.functions.dates import date_from_key, week_start
from stridelake.functions.labels import ALL, activity_level, coalesce_unknown
from stridelake.functions.scores import (
    STEP_GOAL,
    activity_score,
    composite_score,
    steps_sleep_score,
)
from stridelake.operators.cleaning import has_user_day
from stridelake.operators.ranks import with_group_rank
from stridelake.operators.star import deduplicate_users
from stridelake.operators.statistics import compare_pairs
from stridelake.schemas import USER_DAY
from stridelake.sources.scratch import materialize

SUBTOTAL_MEASURES = (
    "total_steps",
    "total_distance",
    "calories",
    "very_active_minutes",
    "fairly_active_minutes",
    "lightly_active_minutes",
    "sedentary_minutes",
)
SCORE_INPUTS = ("total_steps", "very_active_minutes", "sedentary_minutes")


def compute_monthly_subtotals(
    activity_days: DataFrame, step_goal: int = STEP_GOAL
) -> DataFrame:
    """Compute totals by month and activity level, with subtotals and a grand total labelled 'All'.

    The input is pre-aggregated per user, so the cube expands user-months rather than user-days.
    """
    dimensions = ("year_month", "activity_level")
    sum_exprs = [F.sum(measure).alias(measure) for measure in SUBTOTAL_MEASURES]
    user_totals = (
        activity_days.groupBy(
            "user_id",
            trunc("activity_date", "month").alias("month"),
            coalesce_unknown(activity_level(col("total_steps"))).alias(
                "activity_level"
            ),
        )
        .agg(
            count("*").alias("user_days"),
            count_if(col("total_steps") >= step_goal).alias("goal_days"),
            *sum_exprs,
        )
        .withColumn("year_month", date_format("month", "yyyy-MM"))
    )
    count_exprs = [
        F.sum("user_days").alias("user_days"),
        count_distinct("user_id").alias("user_count"),
        F.sum("goal_days").alias("goal_days"),
    ]
    return (
        user_totals.cube(*dimensions)
        .agg(*count_exprs, *sum_exprs)
        .fillna(ALL, subset=dimensions)
    )


def compare_scores(activity_days: DataFrame, sleep_days: DataFrame) -> DataFrame:
    """Compare the three wellness scores pairwise on the user-days that have all three."""
    user_days = activity_days.dropna(subset=SCORE_INPUTS).join(
        sleep_days, list(USER_DAY), "left"
    )
    steps, very_active, sedentary = (col(name) for name in SCORE_INPUTS)
    minutes_asleep = coalesce_zero("total_minutes_asleep")
    scores = {
        "activity": activity_score(steps, sedentary),
        "composite": composite_score(steps, very_active, minutes_asleep),
        "steps_sleep": steps_sleep_score(steps, minutes_asleep),
    }
    pairs = [((a, b), scores[a], scores[b]) for a, b in combinations(sorted(scores), 2)]
    column_renames = {"pair_count": "user_days", "mean_x": "mean_a", "mean_y": "mean_b"}
    return compare_pairs(
        user_days, pairs, "score_a string, score_b string"
    ).withColumnsRenamed(column_renames)


def compute_sleep_coverage(activity: DataFrame, dated_sleep: DataFrame) -> DataFrame:
    """Count each user's dates with activity only, sleep only or both. Inputs are typed and may contain duplicates."""
    records = activity.filter(has_user_day()).select(
        *USER_DAY, lit(True).alias("active")
    )
    records = records.unionByName(
        dated_sleep.select(*USER_DAY, lit(False).alias("active"))
    )
    user_days = records.groupBy(*USER_DAY).agg(
        bool_or("active").alias("active"), (~bool_and("active")).alias("slept")
    )
    has_activity = col("active")
    has_sleep = col("slept")
    return user_days.groupBy("user_id").agg(
        count_if(has_activity & has_sleep).alias("both_days"),
        count_if(~has_sleep).alias("activity_only_days"),
        count_if(~has_activity).alias("sleep_only_days"),
        try_divide(count_if(has_activity & has_sleep), count_if(has_activity)).alias(
            "sleep_coverage"
        ),
    )


def build_user_profiles(
    users: DataFrame,
    activity_days: DataFrame,
    sleep_days: DataFrame,
    step_goal: int = STEP_GOAL,
) -> DataFrame:
    """Build one profile per user in the dimension, with tenure, step statistics, goal days and sleep statistics."""
    steps = col("total_steps")
    best_day_sort_key = when(
        steps.isNotNull(), struct(steps, -unix_date("activity_date"))
    )
    activity_stats = activity_days.groupBy("user_id").agg(
        count("*").alias("tracked_days"),
        F.max("activity_date").alias("last_tracked_date"),
        avg(steps).alias("mean_steps"),
        median(steps).alias("median_steps"),
        F.max(steps).alias("best_steps"),
        max_by("activity_date", best_day_sort_key).alias("best_date"),
        count_if(steps >= step_goal).alias("goal_days"),
    )
    sleep_stats = sleep_days.groupBy("user_id").agg(
        count("total_minutes_asleep").alias("nights"),
        avg("total_minutes_asleep").alias("mean_minutes_asleep"),
    )
    profiles = (
        deduplicate_users(users)
        .join(activity_stats, "user_id", "left")
        .join(sleep_stats, "user_id", "left")
    )
    return profiles.fillna(0, subset=["tracked_days", "goal_days", "nights"])


def rank_weekly_leaders(step_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` users by steps. Each task keeps only its local top N before the final shuffle."""
    weekly_totals = step_days.groupBy(
        week_start(col("activity_date")).alias("week_start"), "user_id"
    ).agg(
        F.sum("total_steps").alias("week_steps"),
        count("*").cast("int").alias("day_count"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("week_start").orderBy(desc("week_steps"), "user_id")
    )
    ranked = weekly_totals.select(
        "week_start", row_number.alias("place"), "user_id", "week_steps", "day_count"
    )
    return ranked.filter(col("place") <= top_n)


def compute_daily_ranks(step_days: DataFrame) -> DataFrame:
    """Compute each user's exact step rank per date and the fraction of that date's users with fewer steps.

    Ranks are computed per distinct step count and joined back, so no single task has to sort an entire date.
    """
    ranked = with_group_rank(materialize(step_days), ["activity_date"], "total_steps")
    return ranked.withColumnRenamed("rank", "step_rank")


def compute_weekly_retention(users: DataFrame, activity_fact: DataFrame) -> DataFrame:
    """Compute the fraction of each weekly cohort of new users that took steps in each week, from week 0 onward."""
    cohorts = materialize(
        deduplicate_users(users)
        .dropna()
        .select("user_id", week_start(col("first_seen_date")).alias("cohort_week"))
    )
    active_weeks = (
        activity_fact.filter(col("total_steps") > 0)
        .select("user_id", week_start(date_from_key(col("date_key"))).alias("week"))
        .distinct()
    )
    active_counts = (
        active_weeks.join(cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_users"))
    retention = (col("active_users") / col("cohort_users")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "weeks_since", "cohort_users", "active_users", retention
    )
