"""Per-user predictions: step goal probability, sleep imputation, dropout risk and next week's steps.

Each model materializes its examples once, fits on the training split and scores the rest. Inputs have one row per
user-day, so per-user windows and groups are bounded by the number of calendar dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    exp,
    floor,
    get,
    isnull,
    least,
    lit,
    log,
    log1p,
    posexplode,
    size,
    sort_array,
    when,
)

from stridelake.functions.aggregates import coalesce_zero
from stridelake.functions.binding import let
from stridelake.functions.dates import is_weekend
from stridelake.functions.scores import MINUTES_PER_DAY, SATURATED_STEPS, STEP_GOAL
from stridelake.models.learning import (
    clip,
    fit_residual_correction,
    fit_probability,
    shrunk_mean,
    with_snapshot_dates,
)
from stridelake.operators.habits import user_history_window
from stridelake.schemas import USER_DAY
from stridelake.sources.scratch import materialize

_BASELINE_SLEEP_MINUTES = 420.0


def _valid_steps() -> Column:
    """Return the step count, or null if the tracker was unworn or saturated, as neither reflects actual activity."""
    steps = col("total_steps")
    return when((steps > 0) & (steps != SATURATED_STEPS), steps)


def _on_weekend() -> Column:
    return is_weekend(col("activity_date"))


def _shrunk_mean_over(value: Column, window: WindowSpec) -> Column:
    return shrunk_mean(F.sum(value).over(window), count(value).over(window))


def predict_goal_probabilities(
    step_days: DataFrame, start_date: date, goal: int = STEP_GOAL
) -> DataFrame:
    """Predict the probability of reaching the step goal for each user-day on or after `start_date`.

    The model is trained on days before `start_date`. All window frames end on the previous date to avoid leakage.
    """
    user_days = step_days.withColumns(
        {
            "reached_goal": col("total_steps") >= goal,
            "level": clip(log(_valid_steps() / goal), -2.0, 1.5),
        }
    )
    goal_sign = when(col("reached_goal"), 1.0).otherwise(-1.0)
    log_ratio = col("level")
    history_window, month_window, week_window, yesterday_window = (
        user_history_window().rangeBetween(start, -1)
        for start in (Window.unboundedPreceding, -28, -7, -1)
    )
    day_type_mean = when(
        _on_weekend(), _shrunk_mean_over(when(_on_weekend(), log_ratio), history_window)
    ).otherwise(_shrunk_mean_over(when(~_on_weekend(), log_ratio), history_window))
    features = {
        "hits_month": _shrunk_mean_over(goal_sign, month_window),
        "level_ever": _shrunk_mean_over(log_ratio, history_window),
        "level_month": _shrunk_mean_over(log_ratio, month_window),
        "level_week": _shrunk_mean_over(log_ratio, week_window),
        "level_yesterday": _shrunk_mean_over(log_ratio, yesterday_window),
        "level_like_days": day_type_mean,
        "unfamiliarity": 1 / (count("*").over(month_window) + 1),
        "weekend": _on_weekend().cast("double"),
    }
    examples = materialize(
        user_days.withColumns(features).select(*USER_DAY, "reached_goal", *features)
    )
    is_training = col("activity_date") < lit(start_date)
    probability = fit_probability(
        examples.filter(is_training),
        list(features),
        col("reached_goal"),
        fallback=(col("hits_month") + 1) / 2,
    )
    return examples.filter(~is_training).select(
        *USER_DAY, "reached_goal", probability.alias("goal_probability")
    )


def estimate_sleep(
    activity_days: DataFrame, sleep_days: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Estimate minutes asleep for each activity day whose sleep record is missing or held out.

    Sleep on every `hold_out_every`-th day of the month is held out from training and returned with the estimate.
    Untracked minutes would predict the holdout well but are not used as a feature: trackers record a missed night as
    sedentary time, so the signal is absent on exactly the days that need an estimate.
    """
    minutes_asleep = when(col("total_minutes_asleep") > 0, col("total_minutes_asleep"))
    is_held_out = dayofmonth("activity_date") % hold_out_every == 0
    user_days = (
        activity_days.withColumn("tracked", lit(True))
        .join(sleep_days, list(USER_DAY), "full")
        .withColumns(
            {
                "held_out_minutes": when(is_held_out, minutes_asleep),
                "known": when(
                    ~is_held_out,
                    clip(minutes_asleep, 0, MINUTES_PER_DAY) - _BASELINE_SLEEP_MINUTES,
                ),
                "level": log(_valid_steps()),
            }
        )
    )
    label = col("known")
    user_window = Window.partitionBy("user_id")

    def leave_one_out_count(window: WindowSpec) -> Column:
        return count(label).over(window) - label.isNotNull().cast("int")

    def leave_one_out_mean(window: WindowSpec) -> Column:
        return shrunk_mean(
            F.sum(label).over(window) - coalesce_zero(label),
            leave_one_out_count(window),
        )

    features = {
        "habit": leave_one_out_mean(user_window),
        "habit_nearby": leave_one_out_mean(user_history_window().rangeBetween(-7, 7)),
        "unfamiliarity": 1 / (leave_one_out_count(user_window) + 1),
        "weekend": _on_weekend().cast("double"),
        "exertion": clip(
            coalesce_zero(col("level") - avg("level").over(user_window)), -2.0, 2.0
        ),
    }
    example_columns = (*USER_DAY, "tracked", "held_out_minutes", "known", *features)
    examples = materialize(user_days.withColumns(features).select(*example_columns))
    offset = fit_residual_correction(
        examples.filter(label.isNotNull()), list(features), label, baseline=col("habit")
    )
    estimate = clip(_BASELINE_SLEEP_MINUTES + offset, 0.0, float(MINUTES_PER_DAY))
    return examples.filter(col("tracked") & label.isNull()).select(
        *USER_DAY, "held_out_minutes", estimate.alias("estimated_minutes")
    )


def _is_training_or_scoring_row(horizon: int) -> Column:
    """Check whether a row is the as-of snapshot or an earlier snapshot whose label was known by the as-of date."""
    return (col("days_back") == 0) | (col("days_back") >= horizon)


def dropout_risks(activity_days: DataFrame, as_of: date, period: int = 14) -> DataFrame:
    """Predict the risk that each user seen in the `period` days up to `as_of` is not seen in the next `period` days.

    The model is trained on weekly snapshots across the full history whose labels were known by `as_of`. Features are
    computed from the user's entire history up to each snapshot.
    """
    seen_date = when(isnull("days_back"), col("activity_date"))
    log_steps = log(_valid_steps())
    history_window, prior_window = (
        user_history_window().rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -period)
    )
    recent_window = user_history_window().rangeBetween(1 - period, 0)
    label_window = user_history_window().rangeBetween(1, period)
    aggregates = {
        "silence": datediff("activity_date", F.max(seen_date).over(history_window)),
        "tenure": datediff("activity_date", F.min(seen_date).over(history_window)),
        "days_seen": count(seen_date).over(history_window),
        "days_seen_lately": count(seen_date).over(recent_window),
        "days_worn_lately": count(log_steps).over(recent_window),
        "trend": avg(log_steps).over(recent_window) - avg(log_steps).over(prior_window),
        "dropped_out": count(seen_date).over(label_window) == 0,
    }
    snapshots = (
        with_snapshot_dates(activity_days, as_of, period)
        .withColumns(aggregates)
        .filter(_is_training_or_scoring_row(period))
    )
    days_inactive = col("silence")
    active_span = col("tenure") - days_inactive + 1
    miss_rate = (active_span - col("days_seen") + 1) / (active_span + 10)
    features = {
        "silent_days": days_inactive.cast("double"),
        "log_silence": log1p(days_inactive),
        "surprise": -days_inactive * log(miss_rate),
        "miss_rate": miss_rate,
        "log_span": log(active_span),
        "missed_lately": 1
        - col("days_seen_lately") / least(active_span, period - days_inactive),
        "unworn_lately": 1 - col("days_worn_lately") / col("days_seen_lately"),
        "step_trend": clip(coalesce_zero("trend"), -1.5, 1.5),
    }
    examples = materialize(snapshots.withColumns(features))
    is_scoring = col("days_back") == 0
    risk = fit_probability(
        examples.filter(~is_scoring),
        list(features),
        col("dropped_out"),
        fallback=(days_inactive + 1) / (period + 1),
    )
    return examples.filter(is_scoring).select(
        "user_id",
        date_sub(lit(as_of), days_inactive).alias("last_seen_date"),
        "dropped_out",
        risk.alias("dropout_risk"),
    )


def _median(ordered: Column) -> Column:
    middle_values = [
        get(ordered, floor((size(ordered) - offset) / 2).cast("int"))
        for offset in (0, 1)
    ]
    return middle_values[0] / 2 + middle_values[1] / 2


def step_forecasts(
    step_days: DataFrame, as_of: date, horizon: int = 7, active_within: int = 28
) -> DataFrame:
    """Forecast daily steps for the `horizon` days after `as_of`, for users seen in the last `active_within` days.

    The baseline is the user's recent median. Adjustments for the last week, the full history and the day type (weekday
    or weekend) are fitted on weekly snapshots across the full history whose labels were known by `as_of`.
    """
    log_steps = log(_valid_steps())
    history_window, recent_window, week_window = (
        user_history_window().rangeBetween(start, 0)
        for start in (Window.unboundedPreceding, 1 - active_within, -6)
    )
    actuals = [
        F.max("total_steps").over(user_history_window().rangeBetween(lead, lead))
        for lead in range(1, horizon + 1)
    ]
    aggregates = {
        "recent_steps": collect_list(_valid_steps()).over(recent_window),
        "last_week": avg(log_steps).over(week_window),
        "recent": avg(log_steps).over(recent_window),
        "long_run": avg(log_steps).over(history_window),
        "weekends": avg(when(_on_weekend(), log_steps)).over(history_window),
        "weekdays": avg(when(~_on_weekend(), log_steps)).over(history_window),
        "actuals": array(*actuals),
    }
    snapshots = (
        with_snapshot_dates(step_days, as_of, active_within)
        .withColumns(aggregates)
        .filter(_is_training_or_scoring_row(horizon))
        .withColumn("baseline", let(sort_array("recent_steps"), _median))
        .drop("recent_steps", "total_steps")
    )
    target_days = materialize(snapshots).select(
        "*", posexplode("actuals").alias("ahead", "total_steps")
    )
    target_days = target_days.withColumn(
        "activity_date", date_add(lit(as_of), col("ahead") + 1 - col("days_back"))
    )
    log_baseline = log("baseline")
    log_means = {name: col(name) for name in ("last_week", "recent", "long_run")}
    log_means["like_days"] = when(_on_weekend(), col("weekends")).otherwise(
        col("weekdays")
    )
    features = {
        f"{name}_shift": clip(coalesce_zero(mean - log_baseline), -1.5, 1.5)
        for name, mean in log_means.items()
    }
    examples = target_days.withColumns(features)
    is_scoring = col("days_back") == 0

    # Fitting in log space targets the median, which minimizes absolute error.
    training_df = examples.filter(
        ~is_scoring & _valid_steps().isNotNull() & log_baseline.isNotNull()
    )
    forecast = exp(
        fit_residual_correction(
            training_df, list(features), log(_valid_steps()), log_baseline
        )
    )
    return examples.filter(is_scoring).select(
        "user_id",
        col("activity_date").alias("forecast_date"),
        col("total_steps").alias("actual_steps"),
        coalesce_zero(forecast).alias("forecast_steps"),
    )
