"""Named queries that fit a model and return its coefficients or its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridelake.models import (
    clusters,
    date_effects,
    faults,
    moments,
    phases,
    predictions,
    regression,
)
from stridelake.queries import inputs
from stridelake.schemas import HEADLINE_MEASURES


def calorie_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a least-squares regression of calories on the other four headline measures.

    Uses the export rows where all five measures are non-null. Returns one row per term with its coefficient and the
    goodness of fit, or no rows if the solution is not unique.
    """
    predictors = [measure for measure in HEADLINE_MEASURES if measure != "calories"]
    return regression.fit_least_squares(
        inputs.load_exported_activity(spark, tables_dir), "calories", predictors
    )


def robust_calorie_fit(
    spark: SparkSession, tables_dir: str, delta: float = 300.0
) -> DataFrame:
    """Fit an outlier-robust regression of calories on steps and very active minutes.

    Minimises the Huber loss over the stored user-days, so residuals beyond `delta` calories are penalised only
    linearly. Returns one row per term with its coefficient and the mean loss.
    """
    predictors = ["total_steps", "very_active_minutes"]
    activity_df = inputs.load_activity_days(
        spark, tables_dir, [*predictors, "calories"]
    )
    return regression.fit_huber(activity_df, "calories", predictors, delta)


def activity_principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run principal component analysis (PCA) on the five headline measures.

    Uses the correlation matrix of the stored user-days. Returns each measure's loading on each component, with the
    component's explained variance ratio, or no rows if any measure is constant.
    """
    return moments.principal_components(
        inputs.load_activity_days(spark, tables_dir, HEADLINE_MEASURES),
        HEADLINE_MEASURES,
    )


def adjusted_daily_step_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the daily step trend, controlling for which users report on each date.

    Fits stored steps with user and date fixed effects. Returns one row per date with the raw mean steps and the mean
    adjusted to a constant user population.
    """
    return date_effects.adjusted_step_trend(inputs.load_step_days(spark, tables_dir))


def activity_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect change points in each user's daily steps.

    Splits each user's stored days into the best-fitting phases of at least 7 days, with a penalty per change point.
    Returns one row per phase with its date range, day count and mean steps.
    """
    return phases.detect_step_phases(inputs.load_step_days(spark, tables_dir))


def user_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster users into three segments, as an alternative to the fixed thresholds.

    Runs k-means on the stored users' standardised means of steps and of very active, lightly active and sedentary
    minutes. Returns each user who has all four features, with a cluster numbered from 0 by ascending steps.
    """
    return clusters.behaviour_clusters(
        inputs.load_activity_days(spark, tables_dir, clusters.BEHAVIOUR_MEASURES)
    )


def next_day_goal_model(
    spark: SparkSession, tables_dir: str, first_day: date = date(2024, 1, 15)
) -> DataFrame:
    """Predict whether users will reach the next day's step goal, to help target reminders.

    Trains on the stored days before `first_day`. Returns each user-day from that date onwards, with the probability of
    reaching 10,000 steps, predicted from earlier days only, and the actual outcome.
    """
    return predictions.predict_goal_probabilities(
        inputs.load_step_days(spark, tables_dir), first_day
    )


def missing_sleep_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute minutes asleep for days with no sleep record, instead of defaulting to 0.

    Returns an estimate for each stored activity day with no night in the training set. Nights on every fifth day of
    the month are held out and returned alongside their estimates for validation.
    """
    activity_df = inputs.load_activity_days(spark, tables_dir, ["total_steps"])
    return predictions.estimate_sleep(
        activity_df, inputs.load_sleep_days(spark, tables_dir)
    )


def user_dropout_model(
    spark: SparkSession, tables_dir: str, as_of: date = date(2024, 1, 21)
) -> DataFrame:
    """Predict churn risk so that users can be re-engaged before they drop out.

    Returns each user seen in the 14 days up to `as_of`, with the probability of no reports in the next 14 days and the
    actual outcome from the stored fact table. Predictions use only data up to `as_of`.
    """
    return predictions.dropout_risks(
        inputs.load_activity_days(spark, tables_dir, ["total_steps"]), as_of
    )


def steps_week_forecast(
    spark: SparkSession, tables_dir: str, as_of: date = date(2024, 1, 28)
) -> DataFrame:
    """Forecast each user's daily steps for the week after `as_of`.

    Returns seven rows for each user with steps in the 28 days up to `as_of`, with the forecast and the actual steps
    where available. Forecasts use only data up to `as_of`.
    """
    return predictions.step_forecasts(inputs.load_step_days(spark, tables_dir), as_of)


def faulty_tracker_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank accounts by how anomalous their data is, for review by support.

    Returns every account with a dated export row, ranked by how unlikely its count of anomalous days is for a working
    tracker. Includes the counts and, for clear cases, a suspected cause: 'faulty', 'shared' or 'hand-fed'.
    """
    return faults.rank_suspect_accounts(
        inputs.load_exported_activity(spark, tables_dir)
    )
