"""Test named queries on small datasets against hand-computed results for edge cases."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from stridelake.queries import audits, dashboards, habits, segments, statistics, streams
from tests.building import parse_utc, make_message, report, write_tables
from tests.comparing import assert_rows

parse_date = date.fromisoformat


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def day(user_id: str | None, date_key: int, steps: int | None, **measures) -> dict:
    return {"user_id": user_id, "date_key": date_key, "total_steps": steps, **measures}


def make_sleep_row(
    user_id: str, date_key: int, asleep: int | None, in_bed: int | None = None
) -> dict:
    return {
        "user_id": user_id,
        "date_key": date_key,
        "total_minutes_asleep": asleep,
        "total_time_in_bed": in_bed,
    }


def active(user_id: str, steps: object, *minutes: object) -> dict:
    columns = ("very_active_minutes", "fairly_active_minutes", "lightly_active_minutes")
    return report(user_id, None, steps, **dict(zip(columns, map(str, minutes))))


def test_rolling_windows_span_calendar_days_not_rows(ask):
    days = [
        day("u", 20240101, 2000),
        day("u", 20240107, 4000),
        day("u", 20240108, 6000),
        day("u", 20240129, 8000),
    ]
    result = ask(
        habits.rolling_wellness_trend,
        stored_activity=days,
        stored_sleep=[make_sleep_row("u", 20240107, 480)],
    )
    expected = [
        (parse_date("2024-01-01"), 10.0, 1, 1, 2000.0, 2000.0, 10.0, 10.0),
        (parse_date("2024-01-07"), 70.0, 2, 2, 3000.0, 3000.0, 40.0, 40.0),
        (parse_date("2024-01-08"), 30.0, 2, 3, 5000.0, 4000.0, 50.0, 110 / 3),
        (parse_date("2024-01-29"), 40.0, 1, 3, 8000.0, 6000.0, 40.0, 140 / 3),
    ]
    assert_rows(result.drop("user_id"), expected)


def test_streaks_span_year_boundary_and_longest_tie_goes_to_earliest(ask):
    steps = {
        20231231: 10_000,
        20240101: 11_000,
        20240102: 9999,
        20240103: 12_000,
        20240104: 13_000,
        20240106: 10_000,
    }
    days = [day("u", key, count) for key, count in steps.items()] + [
        day("u", 20240101, 5),
        day("u", 20240105, None),
    ]
    expected = [
        ("u", parse_date("2023-12-31"), parse_date("2024-01-01"), 2, 21_000, True),
        ("u", parse_date("2024-01-03"), parse_date("2024-01-04"), 2, 25_000, False),
        ("u", parse_date("2024-01-06"), parse_date("2024-01-06"), 1, 10_000, False),
    ]
    assert_rows(ask(habits.goal_streaks, stored_activity=days), expected)


def test_tracking_gaps_are_bounded_by_wear_days_and_count_reported_non_wear_days(ask):
    steps = [
        ("2/20", 0),
        ("2/27", 5),
        ("2/28", 0),
        ("02/28", -1),
        ("3/1", None),
        ("3/2", 0),
        ("3/2", 1),
        ("3/3", 1),
    ]
    rows = [
        report("u", f"{month_day}/2024", count)
        for month_day, count in [*steps, ("3/9", 0)]
    ]
    assert_rows(
        ask(habits.tracking_gaps, activity_rows=rows),
        [("u", parse_date("2024-02-28"), parse_date("2024-03-01"), 3, 2)],
    )


def test_steps_equal_to_iqr_bounds_are_not_outliers(ask):
    # With 17 values, Q1 and Q3 are the 5th and 13th values: 4000 and 6000.
    steps = [999, 1000, *[4000] * 6, *[6000] * 7, 9000, 9001]
    days = [day("u", 20240101 + offset, count) for offset, count in enumerate(steps)]
    days += [
        day("too few", 20240101 + offset, 5 if offset else 50_000)
        for offset in range(13)
    ]
    expected = [
        ("u", parse_date("2024-01-01"), 999, 1e3, 9e3, "low"),
        ("u", parse_date("2024-01-17"), 9001, 1e3, 9e3, "high"),
    ]
    assert_rows(ask(habits.unusual_step_days, stored_activity=days), expected)


def test_negative_lag_joins_sleep_to_earlier_activity(ask):
    nights = [make_sleep_row("u", 20240110, 400), make_sleep_row("u", 20240120, 500)]
    days = [
        day("u", 20240109, 1),
        day("u", 20240119, 2),
        day("u", 20240112, 9),
        day("u", 20240122, 3),
    ]
    days += [day("u", 20240110, 7), day("other", 20240120, 8)]
    result = ask(
        habits.sleep_activity_lag_correlation, stored_activity=days, stored_sleep=nights
    )
    assert result.count() == 21
    expected = [
        (-1, "total_steps", 2, 1.0),
        (0, "total_steps", 1, None),
        (2, "total_steps", 2, -1.0),
    ]
    assert_rows(result.filter("pair_count > 0"), expected)


def test_subtotals_count_distinct_users_at_every_grouping_level(ask):
    days = [
        day("a", 20240131, 10_000),
        day("a", 20240201, 10_000),
        day("b", 20240201, 5000),
        day("a", 20240202, None),
    ]
    expected = [
        ("2024-01", "Highly Active", 1, 1, 1, 10_000),
        ("2024-01", "All", 1, 1, 1, 10_000),
        ("2024-02", "Highly Active", 1, 1, 1, 10_000),
        ("2024-02", "Active", 1, 1, 0, 5000),
        ("2024-02", "Unknown", 1, 1, 0, None),
        ("2024-02", "All", 3, 2, 1, 15_000),
        ("All", "Highly Active", 2, 1, 2, 20_000),
        ("All", "Active", 1, 1, 0, 5000),
        ("All", "Unknown", 1, 1, 0, None),
        ("All", "All", 4, 2, 2, 25_000),
    ]
    assert_rows(
        ask(dashboards.monthly_kpi_subtotals, stored_activity=days),
        [row + (None,) * 6 for row in expected],
    )


def test_score_comparison_uses_only_days_with_all_three_scores(ask):
    # Activity, composite and steps-and-sleep scores: 100, 100 and 93.75 on the first day, 50, 0 and 0 on the second.
    days = [
        day("u", 20240101, 10_000, very_active_minutes=60, sedentary_minutes=960),
        day("u", 20240102, 0, very_active_minutes=0, sedentary_minutes=960),
        day("u", 20240103, 7),
    ]
    result = ask(
        dashboards.wellness_score_comparison,
        stored_activity=days,
        stored_sleep=[make_sleep_row("u", 20240101, 420)],
    )
    expected = [
        ("activity", "composite", 2, 75.0, 50.0, 25.0, 1.0),
        ("activity", "steps_sleep", 2, 75.0, 46.875, 28.125, 1.0),
        ("composite", "steps_sleep", 2, 50.0, 46.875, 3.125, 1.0),
    ]
    assert_rows(result, expected)


def test_coverage_counts_distinct_dates_across_formats(ask):
    rows = [
        report("a", date_str, None)
        for date_str in ("3/1/2024", "03/01/2024", "3/2/2024", "never")
    ]
    sleep_keys = [
        ("a", "2024-03-01 14:00:00"),
        ("a", "3/1/2024"),
        ("a", "3/3/2024"),
        ("b", "3/1/2024"),
        ("", "3/1/2024"),
    ]
    result = ask(
        dashboards.activity_sleep_coverage,
        activity_rows=rows,
        sleep_rows=[(*key, 1, 1, 1) for key in sleep_keys],
    )
    assert_rows(result, [("a", 1, 1, 1, 0.5), ("b", 0, 0, 1, None)])


def test_profile_picks_earliest_max_step_day_and_includes_users_without_facts(ask):
    users = [
        ("a", parse_date("2024-01-02")),
        ("a", parse_date("2023-12-01")),
        ("idle", None),
        (None, None),
    ]
    days = [
        day("a", 20240101 + offset, steps)
        for offset, steps in enumerate([1000, 10_000, 3000, 10_000, None])
    ]
    nights = [make_sleep_row("a", 20240301, 400), make_sleep_row("a", 20240101, None)]
    result = ask(
        dashboards.user_wellness_profile,
        stored_users=users,
        stored_activity=[*days, day("unlisted", 20240101, 1)],
        stored_sleep=nights,
    )
    expected = [
        (
            "a",
            parse_date("2023-12-01"),
            5,
            parse_date("2024-01-05"),
            6000.0,
            6500.0,
            10_000,
            parse_date("2024-01-02"),
            2,
            1,
            400.0,
        ),
        ("idle", None, 0, None, None, None, None, None, 0, 0, None),
    ]
    assert_rows(result, expected)


def test_leaderboard_breaks_ties_by_user_id_in_week_spanning_year_boundary(ask):
    days = [
        day("z", 20241230, 60),
        day("z", 20250105, 41),
        day("z", 20250106, 1),
        day("Z", 20250101, 100),
    ]
    days += [day(user, 20241231, 100) for user in "abcdefghi"]
    first_week = [
        (1, "z", 101, 2),
        *[(rank, user, 100, 1) for rank, user in enumerate("Zabcdefgh", 2)],
    ]
    expected = [(parse_date("2024-12-30"), *row) for row in first_week] + [
        (parse_date("2025-01-06"), 1, "z", 1, 1)
    ]
    assert_rows(ask(dashboards.weekly_step_leaderboard, stored_activity=days), expected)


def test_tied_step_counts_share_rank_and_skip_next_rank(ask):
    days = [
        day(user, 20240101, steps) for user, steps in zip("abcde", [9, 5, 5, 0, None])
    ] + [day("a", 20240102, 1)]
    expected = [
        ("a", 9, 4, 1, 0.75),
        ("b", 5, 4, 2, 0.25),
        ("c", 5, 4, 2, 0.25),
        ("d", 0, 4, 4, 0.0),
    ]
    result = ask(dashboards.daily_step_standing, stored_activity=days)
    assert_rows(result.drop("activity_date"), [*expected, ("a", 1, 1, 1, 0.0)])


def test_retention_ignores_pre_cohort_weeks_and_counts_inactive_users_in_cohort_size(
    ask,
):
    users = [
        ("a", parse_date("2024-01-07")),
        ("a", parse_date("2024-02-01")),
        ("idle", parse_date("2024-01-01")),
        ("undated", None),
    ]
    days = [day("a", key, 1) for key in (20231231, 20240101, 20240115, 20240121)]
    days += [day("idle", 20240108, 0), day("undated", 20240108, 5)]
    result = ask(dashboards.cohort_retention, stored_users=users, stored_activity=days)
    assert_rows(
        result,
        [(parse_date("2024-01-01"), week_offset, 2, 1, 0.5) for week_offset in (0, 2)],
    )


def test_null_date_rows_affect_segment_but_are_excluded_from_daily_trend(ask):
    rows = [report("a", "3/1/2024", steps) for steps in (0, 0, 7500)]
    rows += [report("a", None, 32_500), report("", "3/1/2024", None)]
    result = ask(
        dashboards.segment_daily_trend,
        activity_rows=rows,
        sleep_rows=[("a", "3/1/2024", 1, 210, 0)] * 2,
    )
    expected = [
        ("Power User", 3, 1, 2500.0, 420.0, 55.0, 45.0),
        ("Unknown", 1, 0, None, 0.0, None, None),
    ]
    assert_rows(result.drop("activity_date"), expected)


def test_grid_assigns_boundary_values_to_upper_bin(ask):
    points = [
        (-1, "-0.5", "1"),
        (500, "100", "10"),
        (999, "199.9", "20"),
        (499, "100", "3"),
        (1, "NaN", "1"),
    ]
    rows = [
        report(None, None, steps, calories=calories, very_active_minutes=minutes)
        for steps, calories, minutes in points
    ]
    expected = [(-500, -100.0, 1, 1.0), (0, 100.0, 1, 3.0), (500, 100.0, 2, 15.0)]
    assert_rows(ask(statistics.steps_calories_grid, activity_rows=rows), expected)


ENGAGEMENT_ROWS = [
    active("low", 4999, 59, 60, 60),
    active("low", 5000, 60, 60, 60),
    active("medium", 5000, 60, 60, 60),
    active("high", 9999, 250, -10, 0),
    active("unknown", "n/a", 300, 300, ""),
]


def test_engagement_level_changes_exactly_at_thresholds(ask):
    expected = [
        ("low", 2, 179.5, "Low"),
        ("medium", 1, 180.0, "Medium"),
        ("high", 1, 240.0, "High"),
    ]
    assert_rows(
        ask(segments.engagement_segments, activity_rows=ENGAGEMENT_ROWS),
        [*expected, ("unknown", 0, None, None)],
    )


def test_matrix_cross_tabulates_segments_by_engagement_level(ask):
    expected = [
        ("Sedentary", 1, 0, 0, 0, 1),
        ("Active", 0, 1, 1, 0, 2),
        ("Unknown", 0, 0, 0, 1, 1),
    ]
    assert_rows(
        ask(segments.segment_engagement_matrix, activity_rows=ENGAGEMENT_ROWS), expected
    )


def test_segment_refresh_upserts_incoming_days_into_stored_activity(ask):
    days = [
        day("moves", 20240301, 1000),
        day("moves", 20240302, 2000),
        day("stays", 20240301, 5000),
    ]
    bronze = [
        report("moves", "3/2/2024", 9000, "2024-03-03"),
        report("moves", "3/2/2024", 1, "2024-03-04"),
    ]
    bronze += [report("stays", "3/2/2024", 14_998), report("new", "3/2/2024", 0)]
    result = ask(
        segments.segment_refresh_changes, stored_activity=days, bronze_activity=bronze
    )
    assert_rows(
        result,
        [
            ("moves", 1500.0, "Sedentary", 5000.0, "Active"),
            ("new", None, None, 0.0, "Sedentary"),
        ],
    )


def test_skipped_month_is_absent_and_final_month_has_no_transition(ask):
    days = [
        day("a", 20231231, 1),
        day("a", 20240101, 5000),
        day("b", 20231201, 1),
        day("b", 20240201, 1),
    ]
    expected = [
        (parse_date("2023-12-01"), "Sedentary", "Active", 1, 0.5),
        (parse_date("2023-12-01"), "Sedentary", "Absent", 1, 0.5),
        (parse_date("2024-01-01"), "Active", "Absent", 1, 1.0),
    ]
    assert_rows(
        ask(
            segments.segment_monthly_transitions,
            stored_activity=[*days, day("a", 20240301, None)],
        ),
        expected,
    )


def test_sleep_efficiency_includes_naps_and_skips_incomplete_rows(ask):
    rows = [
        ("a", "3/1/2024", 1, 300, 400),
        ("a", "2024-03-01 14:00:00", 1, 60, 100),
        ("a", "3/2/2024", 1, 390, 500),
    ]
    rows += [
        ("a", "3/3/2024", 1, 999, None),
        ("b", "3/1/2024", 1, 5, 0),
        ("b", "3/2/2024", 1, 7, 0),
    ]
    rows += [("c", "3/1/2024", 1, 100, 300), ("c", "3/2/2024", 1, 300, 200)]
    expected = [
        ("a", 2, 750, 1000, 0.75, None),
        ("b", 2, 12, 0, None, None),
        ("c", 2, 400, 500, 0.8, -1.0),
    ]
    assert_rows(ask(segments.sleep_efficiency_by_user, sleep_rows=rows), expected)


def test_sleep_efficiency_assigns_users_without_steps_to_unknown_segment(ask):
    nights = [
        make_sleep_row("a", 20240101, 100, 200),
        make_sleep_row("a", 20240102, 200, 400),
        make_sleep_row("b", 20240101, 0, 0),
    ]
    nights += [make_sleep_row("a", 20240103, 400)]
    result = ask(
        segments.sleep_efficiency_by_segment,
        stored_sleep=nights,
        stored_activity=[day("a", 20230101, 10_000)],
    )
    assert_rows(
        result,
        [
            ("Power User", 2, 1, 0.5, 1.0),
            ("Unknown", 1, 1, None, None),
            ("All", 3, 2, 0.5, 1.0),
        ],
    )


def test_dropped_correction_is_flagged_only_when_latest_values_differ(ask):
    steps_by_user = {
        "lowered": [9, 9, 4],
        "restored": [5, 8, 5],
        "respelled": ["7", "+7", "oops"],
    }
    rows = [
        report(user, "3/1/2024", steps_by_user[user][i], f"2024-03-0{i + 2}")
        for user in steps_by_user
        for i in range(3)
    ]
    expected = (
        "lowered",
        parse_date("2024-03-01"),
        3,
        parse_utc("2024-03-02"),
        9,
        2000.0,
        parse_utc("2024-03-04"),
        4,
        2000.0,
        -5,
    )
    assert_rows(ask(audits.dropped_corrections_audit, bronze_activity=rows), [expected])


def test_sleep_rows_with_different_date_formats_are_not_duplicates(ask):
    rows = [("a", "3/1/2024", None, 420, 1)] * 2 + [
        (user, "2024-03-01", None, 420, 1) for user in "ab"
    ]
    result = ask(
        audits.sleep_double_count_audit,
        sleep_rows=[*rows, ("b", "3/1/2024", None, 420, 1)],
    )
    assert_rows(result, [("a", parse_date("2024-03-01"), 3, 2, 1260, 840, 30.0)])


def test_reconciliation_compares_max_steps_with_null_safe_equality(ask):
    exported = [("same", 1), ("same", 5), ("blank", None), ("other", 5), ("lost", 5)]
    ingested = [
        ("same", 5),
        ("blank", "n/a"),
        ("other", None),
        ("extra", 1),
        ("Extra", 1),
    ]
    result = ask(
        audits.export_to_bronze_reconciliation,
        activity_rows=[report(user, "3/1/2024", steps) for user, steps in exported],
        bronze_activity=[report(user, "03/01/2024", steps) for user, steps in ingested],
    )
    assert_rows(result, [(parse_date("2024-03-01"), 1, 2, 2, 1)])


def test_column_quality_distinguishes_missing_from_unparseable_values(ask):
    rows = [
        report("\N{RUNNER}", None, steps)
        for steps in (None, "", "7", " 7", "7", "-0", "-3", "12.5")
    ]
    result = ask(audits.raw_column_quality, activity_rows=rows)
    expected = [
        ("user_id", 8, 0, 0, None, None, 1, 1),
        ("activity_date", 8, 8, 0, None, None, 0, None),
    ]
    expected += [("total_steps", 8, 2, 1, 1, 1, 5, 4)]
    assert_rows(
        result.filter("column_name IN ('user_id', 'activity_date', 'total_steps')"),
        expected,
    )


def test_arrival_lateness_uses_utc_dates_and_exclusive_thresholds(ask):
    dates = [parse_date("2024-03-31") - timedelta(lag) for lag in (-1, 1, 7, 30, 31)]
    rows = [
        report(None, f"{dt:%m/%d/%Y}", None, "2024-03-31T00:00:01") for dt in dates
    ] + [report("u", "never", 1)]
    result = ask(audits.arrival_lateness_report, bronze_activity=rows)
    assert_rows(result, [(parse_date("2024-03-31"), 5, 7.0, 30.8, 31, 3, 2, 1)])


def test_stale_wellness_audit_reports_first_matching_finding(ask):
    scores = {
        "sound": 75.0009,
        "stale": 25.0,
        "twice": 75.0,
        "orphan": 1.0,
        "unscored": float("nan"),
        "cased": 75.0,
    }
    wellness = [
        (user, 20240101, score, "active" if user == "cased" else "Active")
        for user, score in scores.items()
    ]
    users = [*scores.keys() - {"orphan"}, "missing"]
    result = ask(
        audits.stale_wellness_audit,
        stored_wellness=[
            *wellness,
            ("twice", 20240101, None, None),
            ("sound", 2**32 + 20240101, 0.0, None),
        ],
        stored_activity=[
            day(user, 20240101, steps) for user in users for steps in (5000, 1)
        ],
        stored_sleep=[
            make_sleep_row(user, 20240101, 480) for user in [*users, "sleeper"]
        ],
    )
    expected = [
        ("missing", "missing", 0, None, 75.0),
        ("orphan", "orphan", 1, 1.0, None),
        ("twice", "repeated", 2, 75.0, 75.0),
        ("stale", "score", 1, 25.0, 75.0),
        ("unscored", "score", 1, None, 75.0),
        ("cased", "level", 1, 75.0, 75.0),
    ]
    assert_rows(result.drop("date_key", "stored_level", "expected_level"), expected)


def test_dates_six_days_apart_share_exactly_one_sliding_window(ask):
    rows = [
        report("a", "3/1/2024", 10_000),
        report("a", "3/7/2024", 1, sedentary_minutes=None),
    ]
    window_metrics = (
        [(1, 10_000, 1, 100.0)] * 6 + [(2, 10_001, 1, 100.0)] + [(1, 1, 0, None)] * 6
    )
    expected = [
        (parse_date("2024-02-24") + timedelta(offset), *row)
        for offset, row in enumerate(window_metrics)
    ]
    assert_rows(ask(streams.sliding_week_kpi_stream, bronze_activity=rows), expected)


def test_hourly_window_includes_start_and_counts_lag_over_seven_days_as_late(ask):
    events = [("3/3/2024", 1), ("3/2/2024", 1), ("3/2/2024", -1)]
    messages = [
        make_message(offset, report("u", *fields, "2024-03-10T08:00"))
        for offset, fields in enumerate(events)
    ]
    payload_bytes = sum(len(message["payload"]) for message in messages)
    messages += [
        (7, 0, parse_utc("2024-03-10T07:59:59.999999"), None),
        (8, 0, parse_utc("2024-03-10T08:59:59"), b"[]"),
    ]
    expected = [
        (parse_utc("2024-03-10T07:00"), 1, 0, 1, 0, 0, 0),
        (parse_utc("2024-03-10T08:00"), 4, payload_bytes + 2, 1, 1, 2, 1),
    ]
    assert_rows(
        ask(streams.hourly_throughput_stream, topic_messages=messages), expected
    )


def test_upsert_keeps_latest_valid_message_by_timestamp_then_partition_then_offset(ask):
    messages = [
        make_message(
            2,
            report("u", "3/1/2024", 4, "2024-03-03", sedentary_minutes=None),
            partition=1,
        ),
        make_message(1, report("u", "3/1/2024", 5, "2024-03-03"), partition=1),
        make_message(9, report("u", "3/1/2024", 6, "2024-03-03"), partition=0),
        make_message(9, report("u", "3/1/2024", 7, "2024-03-02"), partition=2),
        make_message(9, report("u", "3/1/2024", -1, "2024-03-04"), partition=1),
    ]
    result = ask(streams.gold_corrections_upsert_stream, topic_messages=messages)
    assert_rows(
        result,
        [
            (
                "u",
                parse_date("2024-03-01"),
                4,
                2000.0,
                30,
                None,
                None,
                parse_utc("2024-03-03"),
                4,
            )
        ],
    )
