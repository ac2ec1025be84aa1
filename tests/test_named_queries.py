"""Every named query against its SQL, on realistic, awkward and empty tables."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from stridelake.queries import (
    audits,
    dashboards,
    habits,
    get_named_queries,
    segments,
    statistics,
    streams,
    warehouse,
)
from stridelake.session import run_concurrently
from stridelake.sources.files import size_in_bytes
from stridelake.sources.tables import BYTES_PER_BATCH_KEY, table_path
from tests.building import split_tables_into_files
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    audits.arrival_lateness_report: audits.ARRIVAL_LATENESS_SQL,
    audits.csv_schema_drift_report: audits.CSV_SCHEMA_DRIFT_SQL,
    audits.delivery_latency_report: audits.DELIVERY_LATENCY_SQL,
    audits.dropped_corrections_audit: audits.DROPPED_CORRECTIONS_SQL,
    audits.export_to_bronze_reconciliation: audits.EXPORT_RECONCILIATION_SQL,
    audits.malformed_message_quarantine: audits.MALFORMED_MESSAGES_SQL,
    audits.raw_column_quality: audits.RAW_COLUMN_QUALITY_SQL,
    audits.silver_rejects: audits.SILVER_REJECTS_SQL,
    audits.sleep_double_count_audit: audits.SLEEP_DOUBLE_COUNT_SQL,
    audits.stale_wellness_audit: audits.STALE_WELLNESS_SQL,
    dashboards.activity_sleep_coverage: dashboards.SLEEP_COVERAGE_SQL,
    dashboards.cohort_retention: dashboards.COHORT_RETENTION_SQL,
    dashboards.daily_step_standing: dashboards.DAILY_STANDING_SQL,
    dashboards.daily_wellness_table: dashboards.DAILY_WELLNESS_SQL,
    dashboards.gold_kpi_rebuild: dashboards.GOLD_KPI_SQL,
    dashboards.monthly_kpi_subtotals: dashboards.MONTHLY_SUBTOTALS_SQL,
    dashboards.segment_daily_trend: dashboards.SEGMENT_DAILY_TREND_SQL,
    dashboards.silver_wellness_table: dashboards.SILVER_WELLNESS_SQL,
    dashboards.user_wellness_profile: dashboards.USER_PROFILES_SQL,
    dashboards.weekly_step_leaderboard: dashboards.WEEKLY_LEADERS_SQL,
    dashboards.wellness_score_comparison: dashboards.SCORE_COMPARISON_SQL,
    habits.goal_streaks: habits.GOAL_STREAKS_SQL,
    habits.rolling_wellness_trend: habits.ROLLING_TREND_SQL,
    habits.sleep_activity_lag_correlation: habits.SLEEP_LAG_CORRELATION_SQL,
    habits.tracking_gaps: habits.TRACKING_GAPS_SQL,
    habits.unusual_step_days: habits.UNUSUAL_STEP_DAYS_SQL,
    segments.engagement_segments: segments.ENGAGEMENT_SEGMENTS_SQL,
    segments.segment_engagement_matrix: segments.SEGMENT_ENGAGEMENT_MATRIX_SQL,
    segments.segment_monthly_transitions: segments.MONTHLY_TRANSITIONS_SQL,
    segments.segment_refresh_changes: segments.SEGMENT_CHANGES_SQL,
    segments.sleep_efficiency_by_segment: segments.SLEEP_EFFICIENCY_BY_SEGMENT_SQL,
    segments.sleep_efficiency_by_user: segments.SLEEP_EFFICIENCY_BY_USER_SQL,
    segments.user_step_segments: segments.STEP_SEGMENTS_SQL,
    statistics.activity_correlation_matrix: statistics.CORRELATION_MATRIX_SQL,
    statistics.activity_summary_stats: statistics.SUMMARY_STATS_SQL,
    statistics.silver_exploration_report: statistics.SILVER_CHART_FIGURES_SQL,
    statistics.silver_stats_by_segment: statistics.SILVER_STATS_BY_SEGMENT_SQL,
    statistics.steps_calories_grid: statistics.SCATTER_GRID_SQL,
    statistics.steps_calories_points: statistics.SCATTER_POINTS_SQL,
    statistics.steps_histogram: statistics.STEPS_HISTOGRAM_SQL,
    statistics.steps_kernel_density: statistics.STEPS_DENSITY_SQL,
    streams.bronze_ingest_stream: streams.BRONZE_SQL,
    streams.current_streak_stream: streams.CURRENT_STREAKS_SQL,
    streams.goal_alerts_stream: streams.GOAL_ALERTS_SQL,
    streams.gold_corrections_upsert_stream: streams.CORRECTED_GOLD_SQL,
    streams.gold_kpi_stream: dashboards.GOLD_KPI_SQL,
    streams.hourly_throughput_stream: streams.HOURLY_THROUGHPUT_SQL,
    streams.lake_end_to_end_stream: streams.TOPIC_GOLD_SQL,
    streams.running_segments_stream: streams.RUNNING_SEGMENTS_SQL,
    streams.silver_clean_stream: streams.SILVER_SQL,
    streams.silver_late_cutoff_stream: streams.ON_TIME_SILVER_SQL,
    streams.sliding_week_kpi_stream: streams.SLIDING_WEEK_SQL,
    streams.star_incremental_stream: streams.ACTIVITY_WITH_DIMENSIONS_SQL,
    streams.upload_sessions_stream: streams.UPLOAD_SESSIONS_SQL,
    streams.wellness_with_sleep_stream: streams.WELLNESS_WITH_SLEEP_SQL,
    warehouse.dim_date_load: warehouse.DIM_DATE_SQL,
    warehouse.dim_user_load: warehouse.DIM_USER_SQL,
    warehouse.dim_user_merge: warehouse.MERGED_USERS_SQL,
    warehouse.fact_activity_load: warehouse.FACT_ACTIVITY_SQL,
    warehouse.fact_activity_upsert: warehouse.UPSERTED_ACTIVITY_SQL,
    warehouse.fact_sleep_load: warehouse.FACT_SLEEP_SQL,
    warehouse.fact_sleep_upsert: warehouse.UPSERTED_SLEEP_SQL,
    warehouse.fact_wellness_load: warehouse.FACT_WELLNESS_SQL,
    warehouse.star_key_violations: warehouse.KEY_VIOLATIONS_SQL,
    warehouse.star_schema_load: warehouse.STAR_CONTROL_TOTALS_SQL,
    warehouse.star_schema_merge: warehouse.MERGED_STAR_TOTALS_SQL,
    warehouse.star_schema_repair: warehouse.REPAIRED_STAR_TOTALS_SQL,
    warehouse.star_weekday_report: warehouse.WEEKDAY_REPORT_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_its_sql(spark, query, sample_dir, awkward_dir, empty_dir):
    def compare(tables_dir: str) -> None:
        # A session of its own keeps each run's views and settings apart.
        assert_matches_sql(
            query(spark.newSession(), tables_dir), REFERENCE_SQL[query], tables_dir
        )

    run_concurrently(
        spark,
        *[
            partial(compare, tables_dir)
            for tables_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.fixture(scope="module")
def scattered_dirs(sample_dir, awkward_dir, tmp_path_factory) -> list[str]:
    return [
        split_tables_into_files(folder, tmp_path_factory.mktemp("scattered"))
        for folder in (sample_dir, awkward_dir)
    ]


@pytest.mark.parametrize(
    "query", [query for query in REFERENCE_SQL if query.__module__ == streams.__name__]
)
def test_stream_matches_its_sql_over_several_batches(spark, query, scattered_dirs):
    def compare(tables_dir: str) -> None:
        session = spark.newSession()
        sizes = [
            size_in_bytes(spark, table_path(tables_dir, name))
            for name in ("topic_messages", "bronze_activity")
        ]
        session.conf.set(BYTES_PER_BATCH_KEY, min(sizes) * 3 // 5)
        assert_matches_sql(query(session, tables_dir), REFERENCE_SQL[query], tables_dir)

    run_concurrently(
        spark, *[partial(compare, tables_dir) for tables_dir in scattered_dirs]
    )


@pytest.mark.parametrize(
    "query",
    [query for query in get_named_queries().values() if query not in REFERENCE_SQL],
)
def test_query_without_sql_copes_with_empty_tables(spark, empty_dir, query):
    expected_rows = 13 if query is statistics.approx_summary_quartiles else 0
    assert len(query(spark, empty_dir).collect()) == expected_rows


def test_the_readme_lists_every_query_with_its_summary():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    rows = [
        f"| `{name}` | {query.__doc__.splitlines()[0]} |"
        for name, query in get_named_queries().items()
    ]
    assert [row for row in rows if row not in readme] == []
