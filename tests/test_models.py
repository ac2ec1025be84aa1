"""Test fitted models against brute-force solutions and predictions against held-out data."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, dayofmonth, desc, lit, pmod, when

from stridelake.models import (
    clusters,
    date_effects,
    faults,
    moments,
    phases,
    predictions,
    regression,
)
from stridelake.models.learning import fit_residual_correction, fit_probability
from stridelake.queries import inputs
from stridelake.queries import models as queries
from stridelake.schemas import ACTIVITY_FIELDS, HEADLINE_MEASURES, typed_ddl
from tests.building import make_df
from tests.comparing import assert_rows, to_tuples

DAILY_STEPS_SCHEMA = "user_id string, activity_date date, total_steps int"
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["habitual_dir", "large_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


def to_matrix(df, columns) -> np.ndarray:
    return np.array(to_tuples(df.select(*columns).dropna()), dtype=float)


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_least_squares_matches_numpy(spark, tables_dir):
    data = to_matrix(
        inputs.load_exported_activity(spark, tables_dir), HEADLINE_MEASURES
    )
    design = with_intercept(data[:, :-1])
    target = data[:, -1]
    coefficients = np.linalg.lstsq(design, target)[0]
    mse = np.mean((target - design @ coefficients) ** 2)
    fit_rows = queries.calorie_regression(spark, tables_dir).collect()
    assert [row.term for row in fit_rows] == ["intercept", *HEADLINE_MEASURES[:-1]]
    assert [row.coefficient for row in fit_rows] == pytest.approx(
        coefficients, rel=1e-7, abs=0
    )
    assert fit_rows[0][2:] == pytest.approx(
        (len(data), np.sqrt(mse), 1 - mse / target.var()), rel=1e-9
    )


def test_least_squares_edge_cases(spark):
    def fit(rows):
        return regression.fit_least_squares(
            make_df(spark, "a double, b double, y double", rows), "y", ["a", "b"]
        )

    assert fit([(x, x * 0.1 + 3, x * x) for x in range(20)]).isEmpty()
    assert fit([(x, 0.1, x * x) for x in range(20)]).isEmpty()
    assert fit([(1, 2, 3), (2, 1, 5)]).isEmpty()
    exact_fit_df = fit([(x, x % 3, 7 + 2 * x - x % 3) for x in range(20)])
    assert_rows(
        exact_fit_df,
        [
            (term, value, 20, 0.0, 1.0)
            for term, value in (("intercept", 7.0), ("a", 2.0), ("b", -1.0))
        ],
    )
    assert fit([(x, x % 3, 4) for x in range(20)]).first() == (
        "intercept",
        4.0,
        20,
        0.0,
        None,
    )


def assert_least_huber_loss(fit_df, data, delta=300):
    design = with_intercept(data[:, :-1])
    target = data[:, -1]

    def huber_loss(coefficients):
        abs_residual = abs(target - design @ coefficients)
        return np.where(
            abs_residual <= delta,
            abs_residual**2 / 2,
            delta * (abs_residual - delta / 2),
        ).mean()

    irls_coefficients = np.zeros(design.shape[1])
    for _ in range(1000):
        sqrt_weights = np.sqrt(
            delta / np.maximum(abs(target - design @ irls_coefficients), delta)
        )
        irls_coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], target * sqrt_weights
        )[0]
    rows = fit_df.collect()
    assert {row.user_days for row in rows} == {len(data)}
    assert rows[0].mean_loss == pytest.approx(
        huber_loss([row.coefficient for row in rows]), rel=1e-9
    )
    assert rows[0].mean_loss <= huber_loss(irls_coefficients) * (1 + 1e-8) + 1e-12


def test_robust_fit_minimises_huber_loss(spark, tables_dir):
    columns = ["total_steps", "very_active_minutes", "calories"]
    data = to_matrix(inputs.load_activity_days(spark, tables_dir, columns), columns)
    assert_least_huber_loss(queries.robust_calorie_fit(spark, tables_dir), data)


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 1, 2000)],
        [(x, 0.1, 1500 + x) for x in range(30)],
        [(x, 2 * x, 1e9 if x % 9 == 0 else 1500 + x) for x in range(30)],
        [(x, x * x % 7, x * 7919 % 13 * 1e5) for x in range(30)],
    ],
    ids=["one day", "constant predictor", "collinear with gross errors", "no inliers"],
)
def test_robust_fit_handles_degenerate_inputs(spark, rows):
    fit_df = regression.fit_huber(
        make_df(spark, "a double, b double, y double", rows).coalesce(1),
        "y",
        ["a", "b"],
        300.0,
    )
    assert_least_huber_loss(fit_df, np.array(rows, dtype=float))


def test_pca_decomposes_correlation_matrix(spark, tables_dir):
    correlation = np.corrcoef(
        to_matrix(
            inputs.load_activity_days(spark, tables_dir, HEADLINE_MEASURES),
            HEADLINE_MEASURES,
        ).T
    )
    pca_pdf = to_pandas(queries.activity_principal_components(spark, tables_dir))
    loadings = pca_pdf.pivot(index="component", columns="measure", values="loading")[
        list(HEADLINE_MEASURES)
    ].to_numpy()
    eigenvalues = pca_pdf.groupby("component").eigenvalue.first().to_numpy()
    assert loadings.T @ np.diag(eigenvalues) @ loadings == pytest.approx(
        correlation, abs=1e-9
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(5), abs=1e-9)
    assert list(eigenvalues) == sorted(eigenvalues, reverse=True)
    assert (loadings.max(axis=1) == abs(loadings).max(axis=1)).all()
    assert list(pca_pdf.variance_share) == pytest.approx(list(pca_pdf.eigenvalue / 5))


def test_pca_is_empty_when_a_measure_is_constant(spark):
    assert moments.principal_components(
        make_df(spark, "a double, b double", [(1, 0.1), (2, 0.1)]), ["a", "b"]
    ).isEmpty()


def test_date_effects_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(0)
    chain_panel = [
        (f"chain{user}", user + offset) for user in range(8) for offset in range(2)
    ]
    random_panel = [
        (f"crowd{user}", day)
        for user in range(30)
        for day in range(20, 30)
        if rng.random() < 0.5
    ]
    rows, expected = [], []
    for panel in (chain_panel, random_panel, [("loner", 40)]):
        steps_pdf = pd.DataFrame(panel, columns=["user", "day"]).assign(
            steps=rng.integers(0, 20_000, len(panel))
        )
        design = pd.get_dummies(
            steps_pdf[["day", "user"]], columns=["day", "user"]
        ).to_numpy(float)
        daily_pdf = steps_pdf.groupby("day").steps.agg(["size", "mean"])
        effects = np.linalg.lstsq(design, steps_pdf.steps)[0][: len(daily_pdf)]
        adjusted = (
            effects
            - np.average(effects, weights=daily_pdf["size"])
            + steps_pdf.steps.mean()
        )
        rows += [
            (user, NEW_YEAR + timedelta(day), steps)
            for user, day, steps in steps_pdf.itertuples(index=False)
        ]
        expected += zip(daily_pdf["size"], daily_pdf["mean"], adjusted)
    actual = sorted(
        to_tuples(
            date_effects.adjusted_step_trend(make_df(spark, DAILY_STEPS_SCHEMA, rows))
        )
    )
    assert np.array([row[1:] for row in actual]) == pytest.approx(
        np.array(expected), rel=1e-6
    )


def test_date_effects_have_zero_mean_residual_per_date(spark, tables_dir):
    trend_pdf = to_pandas(queries.adjusted_daily_step_trend(spark, tables_dir))
    steps_pdf = to_pandas(inputs.load_step_days(spark, tables_dir)).merge(
        trend_pdf, on="activity_date"
    )
    detrended = steps_pdf.total_steps - steps_pdf.adjusted_steps
    residual = detrended - detrended.groupby(steps_pdf.user_id).transform("mean")
    assert residual.groupby(steps_pdf.activity_date).mean().abs().max() < 1e-3
    assert steps_pdf.adjusted_steps.mean() == pytest.approx(
        steps_pdf.total_steps.mean()
    )


def optimal_segment_lengths(
    steps: list[int], min_days: int, penalty: float
) -> list[int]:
    """Return the segment lengths of the lowest-cost segmentation, using exhaustive search and exact arithmetic."""
    size = len(steps)
    split_cost = (
        Fraction(penalty * np.var(steps, ddof=1) * np.log(size)) if size > 1 else 0
    )
    candidates = []
    for num_splits in range(max(size // min_days, 1)):
        for change_points in combinations(
            range(min_days, size - min_days + 1), num_splits
        ):
            segments = [
                steps[start:end]
                for start, end in zip((0, *change_points), (*change_points, size))
            ]
            if not change_points or min(map(len, segments)) >= min_days:
                sse = sum(
                    sum(x * x for x in segment)
                    - Fraction(sum(segment) ** 2, len(segment))
                    for segment in segments
                )
                candidates.append(
                    (
                        sse + num_splits * split_cost,
                        num_splits,
                        list(map(len, segments)),
                    )
                )
    return min(candidates)[2]


@pytest.mark.parametrize(
    "min_days, penalty, longest", [(7, 3.0, 30), (3, 0.5, 15), (2, 0.0, 10)]
)
def test_phase_lengths_match_brute_force_segmentation(min_days, penalty, longest):
    rng = np.random.default_rng(min_days)
    histories = []
    for size in rng.integers(1, longest + 1, 150):
        levels = rng.choice([0, 3000, 9000], size).repeat(rng.integers(1, 12, size))[
            :size
        ]
        histories.append(levels + rng.choice([0, 1, 900]) * rng.integers(0, 2, size))
    actual = phases.find_phase_lengths(
        [history.astype(float) for history in histories], min_days, penalty
    )
    assert actual == [
        optimal_segment_lengths(history.tolist(), min_days, penalty)
        for history in histories
    ]
    assert any(len(lengths) > 1 for lengths in actual)


def test_phases_cover_each_day_once(spark, tables_dir):
    expected = []
    for user, user_pdf in (
        to_pandas(inputs.load_step_days(spark, tables_dir))
        .sort_values("activity_date")
        .groupby("user_id")
    ):
        (lengths,) = phases.find_phase_lengths(
            [user_pdf.total_steps.to_numpy(float)], 7, 3.0
        )
        for length, end in zip(lengths, accumulate(lengths)):
            phase_pdf = user_pdf.iloc[end - length : end]
            dates = phase_pdf.activity_date
            expected.append(
                (user, dates.min(), dates.max(), length, phase_pdf.total_steps.mean())
            )
    assert_rows(queries.activity_change_points(spark, tables_dir), expected)


def assert_good_clusters(users_pdf: pd.DataFrame, num_clusters: int):
    features = users_pdf.filter(like="mean_").loc[:, lambda pdf: pdf.nunique() > 1]
    scaled = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(users_pdf.cluster_id).mean().to_numpy()
    nearest_cluster = (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(users_pdf.cluster_id) == set(range(num_clusters))
    assert (nearest_cluster == users_pdf.cluster_id).mean() >= 0.98
    assert users_pdf.groupby("cluster_id").mean_steps.mean().is_monotonic_increasing
    assert (
        compute_inertia(users_pdf.cluster_id)
        <= compute_inertia(np.digitize(users_pdf.mean_steps, [5000, 10_000])) + 1e-9
    )


def test_clusters_converge_with_inertia_no_higher_than_fixed_segments(
    spark, tables_dir
):
    assert_good_clusters(
        to_pandas(queries.user_behaviour_clusters(spark, tables_dir)), 3
    )


@pytest.mark.parametrize(
    "steps, count",
    [
        ([100, 100, 200, 4000], 3),
        ([12_000, 12_000, 30_000], 2),
        ([1, 20_000, 20_001], 3),
    ],
)
def test_no_cluster_is_empty_when_some_step_segments_are_empty(spark, steps, count):
    schema = "user_id string, " + ", ".join(
        f"{measure} int" for measure in clusters.BEHAVIOUR_MEASURES
    )
    activity_df = make_df(
        spark, schema, [(str(user), value, 5, 5, 5) for user, value in enumerate(steps)]
    )
    assert_good_clusters(to_pandas(clusters.behaviour_clusters(activity_df)), count)


def scramble_column(df, condition, column="total_steps"):
    noise = pmod(F.hash(*df.columns), 20_000) + 1
    return df.withColumn(column, when(condition, noise).otherwise(col(column)))


def test_goal_model_beats_base_rate(spark, learnable_dir):
    steps_pdf = to_pandas(inputs.load_step_days(spark, learnable_dir))
    train_mask = steps_pdf.activity_date < date(2024, 1, 15)
    result_pdf = to_pandas(queries.next_day_goal_model(spark, learnable_dir))
    baseline_brier = (
        ((steps_pdf.total_steps[train_mask] >= 10_000).mean() - result_pdf.reached_goal)
        ** 2
    ).mean()
    assert len(result_pdf) == (~train_mask).sum()
    assert (
        (result_pdf.goal_probability - result_pdf.reached_goal) ** 2
    ).mean() <= 0.8 * baseline_brier


def test_goal_model_does_not_leak_future_data(spark, tables_dir):
    steps_df = inputs.load_step_days(spark, tables_dir)
    cutoff = lit(date(2024, 1, 20))
    original_df, scrambled_df = (
        predictions.predict_goal_probabilities(df, date(2024, 1, 15))
        .where(col("activity_date") <= cutoff)
        .drop("reached_goal")
        for df in (steps_df, scramble_column(steps_df, col("activity_date") >= cutoff))
    )
    assert_rows(scrambled_df, to_tuples(original_df))
    assert to_pandas(original_df).goal_probability.between(0, 1).all()


def test_sleep_model_beats_mean_baseline_on_held_out_nights(spark, learnable_dir):
    train_df = inputs.load_sleep_days(spark, learnable_dir).where(
        "total_minutes_asleep > 0 AND day(activity_date) % 5 != 0"
    )
    activity_df = inputs.load_activity_days(spark, learnable_dir, ["total_steps"])
    unmatched_df = activity_df.join(train_df, ["user_id", "activity_date"], "left_anti")
    result_pdf = to_pandas(queries.missing_sleep_model(spark, learnable_dir))
    estimates = (
        result_pdf.estimated_minutes,
        to_pandas(train_df).total_minutes_asleep.mean(),
    )
    errors = [result_pdf.held_out_minutes - estimate for estimate in estimates]
    assert len(result_pdf) == unmatched_df.count()
    assert np.sqrt((errors[0] ** 2).mean()) <= 0.85 * np.sqrt((errors[1] ** 2).mean())


def test_sleep_model_does_not_leak_held_out_nights(spark, tables_dir):
    activity_df = inputs.load_activity_days(spark, tables_dir, ["total_steps"])
    sleep_df = inputs.load_sleep_days(spark, tables_dir)
    original_df, without_holdout_df = (
        predictions.estimate_sleep(activity_df, df).drop("held_out_minutes")
        for df in (sleep_df, sleep_df.where(dayofmonth("activity_date") % 5 != 0))
    )
    assert_rows(without_holdout_df, to_tuples(original_df))
    assert to_pandas(original_df).estimated_minutes.between(0, 1440).all()


def test_dropout_model_meets_auc_threshold(spark, learnable_dir):
    result_pdf = to_pandas(queries.user_dropout_model(spark, learnable_dir))
    churned_risks, retained_risks = (
        result_pdf.dropout_risk[result_pdf.dropped_out == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(churned_risks), len(retained_risks)) >= 50
    assert (np.sign(churned_risks[:, None] - retained_risks).mean() + 1) / 2 >= 0.85


def test_dropout_model_labels_recent_users_without_leakage(spark, tables_dir):
    activity_df = inputs.load_activity_days(spark, tables_dir, ["total_steps"])
    as_of = date(2024, 1, 21)
    expected = []
    for user, dates in to_pandas(activity_df).groupby("user_id").activity_date:
        if recent_dates := [day for day in dates if 0 <= (as_of - day).days < 14]:
            expected.append(
                (
                    user,
                    max(recent_dates),
                    not any(0 < (day - as_of).days <= 14 for day in dates),
                )
            )
    result_df = predictions.dropout_risks(activity_df, as_of)
    past_only_df = predictions.dropout_risks(
        activity_df.where(col("activity_date") <= as_of), as_of
    )
    assert_rows(result_df.drop("dropout_risk"), expected)
    assert_rows(
        past_only_df.drop("dropped_out"), to_tuples(result_df.drop("dropped_out"))
    )
    assert to_pandas(result_df).dropout_risk.between(0, 1).all()


def test_forecast_beats_last_value_baseline(spark, learnable_dir):
    history_pdf = to_pandas(
        inputs.load_step_days(spark, learnable_dir).where(
            "activity_date <= '2024-01-28'"
        )
    )
    last_steps = (
        history_pdf.sort_values("activity_date").groupby("user_id").total_steps.last()
    )
    result_pdf = to_pandas(queries.steps_week_forecast(spark, learnable_dir))
    errors = [
        (result_pdf.actual_steps - forecast).abs().mean()
        for forecast in (result_pdf.forecast_steps, result_pdf.user_id.map(last_steps))
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_covers_one_week_per_user_without_leakage(spark, tables_dir):
    steps_df = inputs.load_step_days(spark, tables_dir)
    as_of = date(2024, 1, 28)
    steps = {(user, day): value for user, day, value in to_tuples(steps_df)}
    users = {user for user, day in steps if 0 <= (as_of - day).days < 28}
    forecast_dates = [as_of + timedelta(horizon) for horizon in range(1, 8)]
    result_df = predictions.step_forecasts(steps_df, as_of)
    scrambled_df = predictions.step_forecasts(
        scramble_column(steps_df, col("activity_date") > as_of), as_of
    )
    assert_rows(
        result_df.drop("forecast_steps"),
        [
            (user, day, steps.get((user, day)))
            for user in users
            for day in forecast_dates
        ],
    )
    assert_rows(
        scrambled_df.drop("actual_steps"), to_tuples(result_df.drop("actual_steps"))
    )
    assert (
        to_pandas(result_df).forecast_steps.between(0, np.inf, inclusive="left").all()
    )


def test_forecasts_and_dropout_risks_use_full_history(spark, habitual_dir):
    as_of = date(2024, 1, 28)
    recent_df = inputs.load_step_days(spark, habitual_dir)
    prior_year_df = recent_df.withColumn(
        "activity_date", date_sub("activity_date", 364)
    )
    for model in (predictions.step_forecasts, predictions.dropout_risks):
        recent_rows, full_rows = (
            sorted(to_tuples(model(df, as_of)))
            for df in (recent_df, recent_df.union(prior_year_df))
        )
        assert [row[:-1] for row in recent_rows] == [row[:-1] for row in full_rows]
        assert (
            np.median(
                [
                    abs(recent[-1] / (full[-1] or 1) - 1)
                    for recent, full in zip(recent_rows, full_rows)
                ]
            )
            > 1e-3
        )


def test_forecast_ignores_saturated_counters_but_keeps_high_step_counts(spark):
    rows = [
        (user, NEW_YEAR - timedelta(days_ago), 62_000)
        for user in ("runner", "sticks")
        for days_ago in range(40)
    ]
    rows = [
        (user, day, 65_535 if user == "sticks" and day.day % 3 else steps)
        for user, day, steps in rows
    ]
    forecasts = to_pandas(
        predictions.step_forecasts(make_df(spark, DAILY_STEPS_SCHEMA, rows), NEW_YEAR)
    ).forecast_steps
    assert forecasts.tolist() == pytest.approx([62_000] * 14)


@pytest.mark.parametrize("count", [2, 49, 50])
def test_models_fit_small_training_sets(spark, count):
    train_df = spark.range(count).select(
        (col("id") % 2 * 2.0 - 1).alias("x"), lit(3.0).alias("constant")
    )
    probability_col = fit_probability(
        train_df, ["x", "constant"], col("x") > 0, fallback=lit(0.5)
    )
    estimate_col = fit_residual_correction(
        train_df, ["x", "constant"], 10 * col("x"), baseline=lit(0.0)
    )
    for x, probability, estimate in to_tuples(
        train_df.select("x", probability_col, estimate_col)
    ):
        assert (probability - 0.5) * x > (
            0.3 if count > 2 else 0.05
        ) and estimate * x > (9 if count > 2 else 4)


def test_predictions_fall_back_without_training_data(spark):
    steps_df = make_df(spark, DAILY_STEPS_SCHEMA, [("new", NEW_YEAR, 0)])
    assert_rows(
        predictions.predict_goal_probabilities(steps_df, NEW_YEAR),
        [("new", NEW_YEAR, False, 0.5)],
    )
    assert_rows(
        predictions.dropout_risks(steps_df, NEW_YEAR), [("new", NEW_YEAR, True, 1 / 15)]
    )
    assert {
        row.forecast_steps
        for row in predictions.step_forecasts(steps_df, NEW_YEAR).collect()
    } == {0.0}
    empty_sleep_df = make_df(
        spark, "user_id string, activity_date date, total_minutes_asleep int", []
    )
    assert_rows(
        predictions.estimate_sleep(steps_df, empty_sleep_df),
        [("new", NEW_YEAR, None, 420.0)],
    )


def test_injected_faults_rank_first_with_expected_cause(spark):
    rng = np.random.default_rng(4)

    def make_row(user, day, steps, distance_scale=1.0):
        distance = steps * rng.normal(0.0007, 0.00003) * distance_scale
        distances = (
            distance,
            distance,
            0.0,
            0.2 * distance,
            0.1 * distance,
            0.7 * distance,
            0.0,
        )
        minutes = (20, 10, int(steps / rng.normal(35, 3)), 700)
        return (
            user,
            NEW_YEAR + timedelta(day),
            int(steps),
            *distances,
            *minutes,
            rng.normal(1600 + steps / 15, 150),
        )

    def sample_steps():
        return rng.lognormal(8.9, 0.3)

    # Synthetic data: 150 healthy trackers, plus one for each type of anomaly.
    rows = [
        make_row(f"sound{user}", day, sample_steps())
        for user in range(150)
        for day in range(40)
    ]
    for day in range(40):
        rows += [
            make_row("metres", day, sample_steps(), 1000),
            make_row("frozen", day, 7321),
        ]
        rows += [make_row("typist", day, sample_steps() // 500 * 500)]
        rows += [make_row("gym", day, sample_steps()) for _ in range(5)]
    rows += [
        make_row("overflow", day, sample_steps() if day else 65_535)
        for day in range(40)
    ]
    ranked = (
        faults.rank_suspect_accounts(make_df(spark, typed_ddl(ACTIVITY_FIELDS), rows))
        .sort("suspicion_rank")
        .collect()
    )
    causes = {
        "metres": "faulty",
        "frozen": "faulty",
        "overflow": "faulty",
        "typist": "hand-fed",
        "gym": "shared",
    }
    assert {row.user_id: row.suspected_cause for row in ranked[:5]} == causes
    assert [row.suspected_cause for row in ranked[5:]] == [None] * 150
    assert all(
        row.suspicion_rank
        == 1 + sum(other.suspicion > row.suspicion for other in ranked)
        for row in ranked
    )


def test_three_distinct_step_totals_per_day_count_as_conflict(spark):
    rng = np.random.default_rng(5)
    rows = [
        {
            "user_id": f"{num_totals} totals",
            "activity_date": NEW_YEAR + timedelta(day),
            "total_steps": int(steps),
        }
        for num_totals in (2, 3)
        for day in range(300)
        for steps in np.repeat(rng.choice(30_000, num_totals, replace=False), 2)
    ]
    ranked_df = faults.rank_suspect_accounts(
        make_df(spark, typed_ddl(ACTIVITY_FIELDS), rows)
    )
    assert_rows(
        ranked_df.select("user_id", "conflicting_days"),
        [("2 totals", 0), ("3 totals", 300)],
    )


def test_account_with_most_records_is_flagged_as_shared(spark, sample_dir):
    top_user_id, _ = (
        inputs.load_exported_activity(spark, sample_dir)
        .groupBy("user_id")
        .count()
        .sort(desc("count"))
        .first()
    )
    shared_df = queries.faulty_tracker_detection(spark, sample_dir).where(
        "suspected_cause = 'shared'"
    )
    assert_rows(shared_df.select("user_id", "suspicion_rank"), [(top_user_id, 1)])
