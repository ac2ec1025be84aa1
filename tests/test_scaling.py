"""Query plan scalability tests: partition balance under skew, pruning, and no single-partition stages."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import col, count, date_add, lit, spark_partition_id, when

from stridelake.operators.cleaning import (
    deduplicate_reports,
    cast_activity,
    filter_valid_reports,
)
from stridelake.operators.messages import decode_messages
from stridelake.operators.skew import HotKeys, lookup_join
from stridelake.operators.sleep import aggregate_daily_sleep
from stridelake.operators.wellness import COPARTITION_SETTINGS, build_wellness_extract
from stridelake.queries import (
    audits,
    dashboards,
    habits,
    segments,
    statistics,
    warehouse,
)
from stridelake.schemas import SLEEP_MEASURES
from stridelake.sources.csv_archive import read_archive
from stridelake.sources.tables import read_table
from tests.building import generate_edge_case_tables, write_archive
from tests.comparing import assert_rows, to_tuples


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate joins on large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which a third of the rows are exact duplicates with the hot key."""
    key = (
        when(col("id") % 3 == 0, lit(hot_key))
        .otherwise(col("id") % 5000)
        .cast("string")
    )
    return spark.range(900_000, numPartitions=16).select(key.alias("user_id"))


@pytest.mark.parametrize(
    "hot_key, how", [(7, "left"), (7, "inner"), (None, "left"), (-1, "left_anti")]
)
def test_lookup_join_reduces_skew_and_matches_plain_join(
    spark, shuffled_joins, hot_key, how
):
    df = make_skewed_df(spark, hot_key)
    lookup = spark.range(2500).select(
        col("id").cast("string").alias("user_id"), col("id").alias("found")
    )
    hot_keys = HotKeys.among(
        df.groupBy("user_id").agg(count("*").alias("row_count")), ["user_id"]
    )
    baseline = df.join(lookup, "user_id", how)
    balanced = lookup_join(df, lookup, ["user_id"], hot_keys, how)
    assert_rows(
        balanced.groupBy(balanced.columns).count(),
        to_tuples(baseline.groupBy(baseline.columns).count()),
    )
    assert largest_task_share(baseline) > 0.33
    assert largest_task_share(balanced) < 0.15


def test_wellness_extract_distributes_hot_user_across_partitions(spark, shuffled_joins):
    date_cols = {"activity_date": lit("2024-03-01").cast("date")}
    activity = make_skewed_df(spark, 7).withColumns(
        {**date_cols, "total_steps": lit(5000), "very_active_minutes": lit(0)}
    )
    sleep_cols = {
        **date_cols,
        "total_minutes_asleep": lit(420),
        "total_time_in_bed": lit(450),
    }
    sleep_days = (
        activity.filter("user_id = '7'")
        .select("user_id")
        .distinct()
        .withColumns(sleep_cols)
    )
    extract = build_wellness_extract(activity, sleep_days)
    hot_row_count = activity.filter("user_id = '7'").count()
    totals = extract.groupBy("user_segment", "wellness_score").count()
    assert_rows(
        totals,
        [("Active", 50.0, hot_row_count), ("Active", 20.0, 900_000 - hot_row_count)],
    )
    assert largest_task_share(extract) < 0.15


@pytest.mark.parametrize(
    "broadcast_bytes", [-1, 200_000], ids=["many users", "few users"]
)
def test_copartitioned_extract_shuffles_activity_once_without_skew(
    spark, shuffled_joins, configure, broadcast_bytes
):
    for key, value in {
        **COPARTITION_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }.items():
        configure(key, value)
    numeric_id = col("user_id").cast("int")
    date = date_add(lit("2024-03-01").cast("date"), numeric_id % 9)
    activity_cols = {
        "activity_date": date,
        "total_steps": numeric_id,
        "very_active_minutes": numeric_id,
    }
    sleep_cols = {
        "sleep_day": date.cast("string"),
        **dict.fromkeys(SLEEP_MEASURES, numeric_id),
    }
    extract = build_wellness_extract(
        make_skewed_df(spark, 7).withColumns(activity_cols),
        aggregate_daily_sleep(make_skewed_df(spark, 7).withColumns(sleep_cols)),
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*very_active_minutes", get_query_plan(extract)
            )
        )
        == 1
    )
    assert largest_task_share(extract.filter("total_minutes_asleep >= 0")) < 0.15


@pytest.mark.parametrize(
    "query",
    [
        audits.dropped_corrections_audit,
        audits.arrival_lateness_report,
        audits.csv_schema_drift_report,
        dashboards.daily_step_standing,
        dashboards.daily_wellness_table,
        dashboards.weekly_step_leaderboard,
        habits.sleep_activity_lag_correlation,
        statistics.activity_correlation_matrix,
        statistics.activity_summary_stats,
        statistics.scatter_stratified_sample,
        statistics.steps_kernel_density,
        warehouse.star_key_violations,
    ],
)
def test_plan_has_no_cross_join_python_or_single_partition(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        get_query_plan(query(spark, sample_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    pruned_schema = "ReadSchema: struct<user_id:string,total_steps:string>"
    assert pruned_schema in get_query_plan(
        segments.user_step_segments(spark, sample_dir)
    )
    assert "GreaterThan(total_steps,0)" in get_query_plan(
        dashboards.cohort_retention(spark, sample_dir)
    )


def test_leaderboard_applies_partial_limit_before_final_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        dashboards.weekly_step_leaderboard(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [statistics.activity_summary_stats, statistics.scatter_stratified_sample]
)
def test_reused_counts_scan_source_once(spark, sample_dir, query):
    result = query(spark, sample_dir)
    result.collect()
    assert get_query_plan(result).split("Initial Plan")[0].count("Scan parquet") == 1


def test_validation_does_not_reparse_json_payload(spark, sample_dir):
    decoded = decode_messages(read_table(spark, sample_dir, "topic_messages"))
    assert (
        get_query_plan(filter_valid_reports(decoded)).count("from_json")
        == get_query_plan(decoded).count("from_json")
        > 0
    )


def test_cast_codegen_stays_below_jit_method_size_limit(
    spark, shuffled_joins, sample_dir, tmp_path
):
    archive = write_archive(
        tmp_path, generate_edge_case_tables(seed=2)["activity_files"]
    )
    for df in (
        cast_activity(read_archive(spark, archive)),
        deduplicate_reports(read_table(spark, sample_dir, "bronze_activity")),
        filter_valid_reports(
            decode_messages(read_table(spark, sample_dir, "topic_messages"))
        ),
        statistics.activity_summary_stats(spark, sample_dir),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000
