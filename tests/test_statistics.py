"""Test exact statistics against NumPy, and estimates and samples against their documented error bounds."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from stridelake.models.regression import fit_least_squares
from stridelake.operators import scatter, sketches, statistics
from stridelake.operators.ranks import count_values
from stridelake.queries import inputs
from stridelake.queries import statistics as queries
from stridelake.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_rows, to_tuples

POINTS_SCHEMA = "total_steps int, calories double, very_active_minutes int"


def make_single_column_df(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


def make_distribution(spark, values):
    return statistics.Distribution.of(
        count_values(make_single_column_df(spark, values), [], col("x"))
    )


@pytest.mark.parametrize(
    "values",
    [
        [1, 2, 3, 10],
        [0.1] * 7,
        [
            *np.random.default_rng(0).normal(size=999)
            * 10.0 ** np.arange(-9, 9).repeat(56)[:999],
            0.0,
            -0.0,
        ],
        list(1e9 + np.random.default_rng(1).random(500)),
    ],
    ids=["few", "constant", "all magnitudes", "one narrow band"],
)
def test_summary_matches_numpy(spark, values):
    summary = statistics.describe(
        make_single_column_df(spark, [*values, None]), ["x"]
    ).first()
    expected = [
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert list(summary)[1:] == pytest.approx(expected, rel=1e-9)


def test_single_value_has_null_stddev_one_populated_bin_and_no_density(spark):
    assert_rows(
        statistics.describe(make_single_column_df(spark, [5]), ["x"]),
        [("x", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)],
    )
    distribution = make_distribution(spark, [5, 5])
    assert_rows(
        statistics.histogram(distribution, bins=2), [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 2)]
    )
    assert statistics.kernel_density(distribution).isEmpty()


def test_histogram_bins_are_right_open_except_last(spark):
    bins = statistics.histogram(make_distribution(spark, [-10, 0, 9, 20, 30]), bins=4)
    assert_rows(
        bins,
        [(0, -10.0, 0.0, 1), (1, 0.0, 10.0, 2), (2, 10.0, 20.0, 0), (3, 20.0, 30.0, 2)],
    )


def test_truncated_kde_matches_full_kde(spark):
    values = np.append(
        np.random.default_rng(2).integers(0, 100, 3000), 1_000_000
    ).astype(float)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    full_kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    curve = statistics.kernel_density(make_distribution(spark, values))
    actual = [row.density for row in curve.sort("point_index").collect()]
    assert actual == pytest.approx(
        np.where(full_kde < 1e-30, 0, full_kde), rel=1e-9, abs=0
    )
    assert actual.count(0) > 100


def assert_within_rank_error(row, values):
    values = np.sort(values[~np.isnan(values)])
    assert (row.value_count, row.min_value, row.max_value) == (
        len(values),
        values[0],
        values[-1],
    )
    for name, probability in statistics.QUARTILES.items():
        assert (
            np.searchsorted(values, row[name], "left")
            <= (probability + 0.001) * len(values) + 1
        )
        assert (
            np.searchsorted(values, row[name], "right")
            >= (probability - 0.001) * len(values) - 1
        )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    activity = inputs.load_exported_activity(spark, tables_dir).toArrow()
    for row in queries.approx_summary_quartiles(spark, tables_dir).collect():
        assert_within_rank_error(row, activity[row.measure].to_numpy().astype(float))


def test_approx_quartiles_are_null_for_all_null_input(spark):
    assert_rows(
        sketches.approximate_quartiles(make_single_column_df(spark, [None]), ["x"]),
        [("x", 0, *[None] * 5)],
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_active_users_are_estimated_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    active_users_by_date: dict[date, set] = {}
    activity = inputs.load_exported_activity(spark, tables_dir).select(
        "user_id", "activity_date", "total_steps"
    )
    for user_id, day, steps in to_tuples(activity.dropna()):
        if steps > 0:
            active_users_by_date.setdefault(day, set()).add(user_id)
    estimates = queries.approx_active_users(spark, tables_dir).collect()
    assert sorted(row.activity_date for row in estimates) == sorted(
        active_users_by_date
    )
    for day, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7, 28), window_estimates):
            exact = len(
                set().union(
                    *[
                        active_users_by_date.get(day - timedelta(lag), ())
                        for lag in range(window_days)
                    ]
                )
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_finds_heavy_hitters_among_many_low_volume_users(spark):
    top_user_counts = {"flood": 60_000, "on the line": 2000, "just below": 1599}
    user_ids = [
        *Counter(top_user_counts).elements(),
        *map(str, range(200_000 - sum(top_user_counts.values()))),
        *["", None] * 5000,
    ]
    np.random.default_rng(3).shuffle(user_ids)
    actual = sketches.find_heavy_hitters(
        make_df(
            spark, "user_id string", [(user_id,) for user_id in user_ids]
        ).repartition(9)
    ).collect()
    assert {row.user_id for row in actual} == {"flood", "on the line"}
    assert all(
        row.total_rows == 200_000
        and abs(row.estimated_rows - top_user_counts[row.user_id]) <= 400
        for row in actual
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_heavy_senders_agree_with_exact_counts(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    user_ids = to_tuples(
        read_table(spark, tables_dir, "bronze_activity").select("user_id")
    )
    exact_counts = Counter(user_id for (user_id,) in user_ids if user_id)
    actual = queries.approx_heavy_senders(spark, tables_dir).collect()
    exact_total = exact_counts.total()
    assert (
        {row.user_id for row in actual}
        >= {
            user_id
            for user_id, count in exact_counts.items()
            if count >= 0.01 * exact_total
        }
        != set()
    )
    for user_id, estimate, total_rows in actual:
        assert (
            total_rows == exact_total
            and exact_counts[user_id] >= 0.008 * exact_total
            and abs(estimate - exact_counts[user_id]) <= 0.002 * exact_total
        )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_stratified_sample_is_deterministic_and_representative(spark, request, tables):
    activity = inputs.load_exported_activity(spark, request.getfixturevalue(tables))
    points = to_tuples(scatter.scatter_points(activity))
    sample = to_tuples(scatter.stratified_sample(activity))
    assert_rows(scatter.stratified_sample(activity.repartition(7)), sample)
    assert not Counter(row[2:] for row in sample) - Counter(points)
    for level, low, high in (
        ("Sedentary", -np.inf, 5000),
        ("Active", 5000, 10_000),
        ("Highly Active", 10_000, np.inf),
    ):
        population = np.array([point for point in points if low <= point[0] < high])
        stratum_sample = np.array(
            [row[2:] for row in sample if row[:2] == (level, len(population))]
        )
        assert len(stratum_sample) == min(500, len(population))
        assert (
            abs(stratum_sample.mean(axis=0) - population.mean(axis=0))
            <= population.std(axis=0) / 4
        ).all()


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    unique_rows = [(1 + i % 4000, float(i), 0) for i in range(20_000)]
    df = make_df(spark, POINTS_SCHEMA, [(0, 0.0, 0)] * 10_000 + unique_rows)
    duplicate_counts = [
        scatter.stratified_sample(df, 900, seed).filter("total_steps = 0").count()
        for seed in range(3)
    ]
    assert duplicate_counts == pytest.approx([300] * 3, abs=55)
    assert len(set(duplicate_counts)) > 1


def test_statistics_do_not_overflow_on_extreme_value(spark):
    df = make_df(
        spark,
        "x double, y double",
        [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (1e200, 8.0), (5.0, None)],
    )
    summary = statistics.describe(df.dropna(), ["x"]).first()
    assert (summary.mean_value, summary.std_value) == pytest.approx((2.5e199, 5e199))
    expected_correlations = [
        ("x", "x", 5, 1.0),
        ("x", "y", 4, 1.0),
        ("y", "x", 4, 1.0),
        ("y", "y", 4, 1.0),
    ]
    assert_rows(statistics.correlation_matrix(df, ["x", "y"]), expected_correlations)
    slope = fit_least_squares(df, "y", ["x"]).filter("term = 'x'").first()
    assert (slope.coefficient * 1e200, slope.r_squared) == pytest.approx((8, 1))
