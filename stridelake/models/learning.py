"""Shared helpers for the predictive models: MLlib training and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from stridelake.functions.aggregates import varies
from stridelake.models.moments import weighted_sum
from stridelake.operators.habits import user_history_window
from stridelake.schemas import USER_DAY

# Ridge penalty expressed as a number of pseudo-examples, so regularization weakens as the training set grows.
_PRIOR_EXAMPLES = 2.0


def _fit_linear_score(
    family: str, examples: DataFrame, features: Sequence[str], label: Column
) -> Column | None:
    """Fit a GLM and return its linear predictor as a column expression, or None without two distinct labels."""
    training_df = examples.select(*features, label.cast("double").alias("label"))
    row_count, label_varies = training_df.agg(F.count("*"), varies("label")).first()
    if not label_varies:
        return None
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    # IRLS converges in a few passes, whereas a quasi-Newton solver needs dozens.
    model = GeneralizedLinearRegression(
        family=family, regParam=_PRIOR_EXAMPLES / row_count, tol=1e-3
    ).fit(assembled_df)
    return weighted_sum(
        [col(name) for name in features], model.coefficients.toArray(), model.intercept
    )


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability, or `fallback` if the label does not vary."""
    score = _fit_linear_score("binomial", examples, features, label)
    return fallback if score is None else 1 / (1 + exp(-score))


def fit_residual_correction(
    examples: DataFrame, features: Sequence[str], target: Column, baseline: Column
) -> Column:
    """Fit a linear model to the baseline's residuals and return the baseline plus the predicted residual."""
    correction = _fit_linear_score("gaussian", examples, features, target - baseline)
    return baseline if correction is None else baseline + correction


def shrunk_mean(total: Column, count: Column, prior_weight: float = 1.0) -> Column:
    """Return the mean with shrinkage towards 0, which is strongest for small samples. An empty sample gives 0."""
    return coalesce(total, lit(0.0)) / (count + prior_weight)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def with_snapshot_dates(
    user_days: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Add a row with null measures for each user and snapshot date, for computing point-in-time features and labels.

    Snapshots are taken weekly from `as_of` back to the start of history, on dates when the user was seen within the
    last `lookback_days` days. Only snapshot rows have `days_back`. Windows over the result need no further shuffle.
    """
    age_days = datediff(lit(as_of), "activity_date")
    days_back = col("days_back")
    max_offset = age_days - pmod(age_days, 7)
    min_offset = greatest(lit(0), age_days - lookback_days + 1, col("next_elapsed") + 1)
    offsets = when(
        min_offset <= max_offset, sequence(max_offset, min_offset, lit(-7))
    ).otherwise(array())
    measures = {
        name: when(days_back.isNull(), col(name))
        for name in user_days.columns
        if name not in USER_DAY
    }
    return (
        user_days.withColumn("next_elapsed", lead(age_days).over(user_history_window()))
        .withColumn("days_back", explode(array_append(offsets, lit(None).cast("int"))))
        .withColumns(
            {
                **measures,
                "activity_date": coalesce(
                    date_sub(lit(as_of), days_back), "activity_date"
                ),
            }
        )
        .drop("next_elapsed")
    )
