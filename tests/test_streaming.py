"""Tests for the streaming jobs across micro-batches, restarts and batch replays."""

from __future__ import annotations

import json
import os
import random
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stridelake.errors import LayerFailedError
from stridelake.operators.keys import check_star_keys
from stridelake.operators.wellness import compute_row_kpis
from stridelake.plans.warehouse import Warehouse, load_star
from stridelake.queries import streams as statements
from stridelake.schemas import (
    BRONZE_SCHEMA,
    LANDED_SLEEP_SCHEMA,
    MESSAGES_SCHEMA,
    RAW_SLEEP_SCHEMA,
    SILVER_SCHEMA,
    USER_DAY,
)
from stridelake.sources import scratch
from stridelake.sources.batch_folder import append_batch, tail_folder
from stridelake.sources.tables import BYTES_PER_BATCH_KEY, table_path
from stridelake.sources.topic import FolderTopic
from stridelake.streaming import live_tables, sleep_feed
from stridelake.streaming.alerts import decode_alerts, start_goal_alerts
from stridelake.streaming.followers import Feeds, run_consumers, read_lake_tables
from stridelake.streaming.lake import (
    Lake,
    backfill,
    run_lake,
    start_bronze,
    start_lake,
    start_lake_silver,
)
from stridelake.streaming.replay import Replay
from stridelake.streaming.runtime import AVAILABLE_NOW, Layer, StreamGroup
from stridelake.streaming.sessions import (
    read_sessions,
    read_candidate_sessions,
    start_sessions,
)
from stridelake.streaming.silver import (
    LATE_REPORTS_SCHEMA,
    start_bounded_silver,
    start_silver,
)
from stridelake.streaming.star_feed import (
    join_activity_dimensions,
    refresh_user_days,
    run_star,
    start_star_feed,
)
from tests.building import (
    make_arrow_table,
    parse_utc,
    generate_edge_case_tables,
    make_df,
    make_message,
    report,
    write_archive,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows, to_tuples
from tests.test_scaling import get_query_plan


class Inbox:
    """A streaming source directory that tests write rows to as Parquet files."""

    def __init__(self, spark, parent_dir: Path, schema: str):
        self.spark = spark
        self.schema = schema
        self.path = parent_dir / uuid.uuid4().hex
        self.path.mkdir()

    def add(self, *rows) -> Path:
        pq.write_table(make_arrow_table(self.schema, rows), self.path / "_arriving")
        return (self.path / "_arriving").rename(
            self.path / f"{uuid.uuid4().hex}.parquet"
        )

    def stream(self):
        return tail_folder(self.spark, str(self.path), self.schema)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"), AVAILABLE_NOW)


@pytest.fixture
def bronze(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path, BRONZE_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path, MESSAGES_SCHEMA)


def delete_last_commit(layer: Layer) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(layer.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def count_executed_stages(spark, query) -> int:
    """Wait for the query to terminate and count the stages that ran tasks."""
    query.awaitTermination()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks > 0 for stage in stages if stage)


def test_silver_keeps_first_valid_report_across_restarts_and_replays(
    spark, lake, bronze
):
    def run():
        start_silver(bronze.stream(), lake.layer("silver")).awaitTermination()

    run()
    assert lake.read_silver(spark).isEmpty()
    bronze.add(
        report("early", "3/5/2024", 100, "2024-03-06T09:00"),
        report(
            "early",
            "03/05/2024",
            900,
            "2024-03-06T08:00",
            ingestion_timestamp="clock not set",
        ),
        report("tied", "3/5/2024", 8, "2024-03-06"),
        report("tied", "3/5/2024", 10, "2024-03-06"),
        report("invalid first", "3/5/2024", -1, "2024-03-06"),
    )
    run()
    bronze.add(
        report("early", "3/5/2024", 1, "2024-03-01"),
        report("invalid first", "3/5/2024", 0, "2024-03-07"),
        report("a year late", "3/5/2023", 5, "2024-03-07"),
    )
    run()
    delete_last_commit(lake.layer("silver"))
    run()
    bronze.add(report("a year late", "3/5/2023", 6, "2024-03-08"))
    run()
    silver_df = lake.read_silver(spark).filter("processing_timestamp IS NOT NULL")
    assert_rows(
        silver_df.select("user_id", "total_steps", "ingestion_timestamp"),
        [
            ("early", 900, "clock not set"),
            ("tied", 8, None),
            ("invalid first", 0, None),
            ("a year late", 5, None),
        ],
    )


def test_silver_keeps_null_keys_when_keys_not_required(spark, lake, bronze):
    bronze.add(
        report(None, "3/5/2024", 1), report("u", "never", 2), report("u", "never", None)
    )
    start_silver(
        bronze.stream(), lake.layer("silver"), require_keys=False
    ).awaitTermination()
    assert_rows(
        lake.read_silver(spark).select("user_id", "total_steps"), [(None, 1), ("u", 2)]
    )


def test_bounded_silver_evicts_old_state_without_dropping_on_time_reports(
    spark, lake, bronze
):
    def run():
        query = start_bounded_silver(
            bronze.stream(), lake.layer("silver"), lake.layer("late").path
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    bronze.add(
        report("old", "2/1/2024", 1, "2024-02-02"),
        report("far ahead", "9/1/2024", 2, "2024-02-02"),
    )
    run()
    bronze.add(report("a day early", "3/11/2024", 3, "2024-03-10T00:00"))
    assert run()["numRowsTotal"] == 1
    bronze.add(
        report("a week late", "3/3/2024", 4, "2024-03-10T23:59:59"),
        report("too late", "3/2/2024", 5, "2024-03-10T00:01"),
        report("a day early", "3/11/2024", 6, "2024-03-12"),
    )
    assert run()["numRowsDroppedByWatermark"] == 0
    bronze.add(*[report("backfilled", "1/5/2024", 7, "2024-01-06")] * 2)
    run()
    assert_rows(lake.read_silver(spark).select("total_steps"), [(1,), (3,), (4,)])
    expected_quarantined = [
        ("far ahead", "early"),
        ("too late", "late"),
        *[("backfilled", "forgotten")] * 2,
    ]
    assert_rows(
        lake.read(spark, "late", LATE_REPORTS_SCHEMA).select("user_id", "reason"),
        expected_quarantined,
    )


def test_bounded_silver_keeps_epoch_dates_after_clock_reset(spark, lake, bronze):
    for steps in (1, 2):
        bronze.add(
            *[
                report("u", day, steps, arrival="1970-01-01")
                for day in ("12/31/1969", "1/1/1970")
            ]
        )
        start_bounded_silver(
            bronze.stream(), lake.layer("silver"), lake.layer("late").path
        ).awaitTermination()
    silver_df = lake.read_silver(spark).select("activity_date", "total_steps")
    assert_rows(silver_df, [(date(1969, 12, 31), 1), (date(1970, 1, 1), 1)])


def test_bounded_silver_counts_once_and_advances_watermark_without_shuffling_reports(
    spark, lake, bronze
):
    bronze.add(report("timely", "3/9/2024", 1), report("late", "1/1/2024", 2))
    query = start_bounded_silver(
        bronze.stream(), lake.layer("silver"), lake.layer("late").path
    )
    assert 0 < count_executed_stages(spark, query) <= 12
    assert count_committed_batches(lake.layer("silver")) == 2


def test_bounded_silver_handles_nulls_duplicates_and_replays(
    spark, lake, bronze, configure
):
    # Disable no-data batches, or the last batch (replayed below) would only advance the watermark.
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "false")

    def run():
        start_bounded_silver(
            bronze.stream(), lake.layer("silver"), lake.layer("late").path
        ).awaitTermination()

    null_ts_report = {**report("untimed", "3/1/2024", 1), "kafka_timestamp": None}
    duplicates = [report("copied", "3/9/2024", 2), report("late", "1/1/2024", 3)] * 2
    bronze.add(
        *duplicates,
        null_ts_report,
        {**null_ts_report, "activity_date": "3/9/2024"},
        report(None, "3/9/2024", 4),
        {},
    )
    run()
    bronze.add(
        report("copied", "3/9/2024", 0),
        report("new", "3/10/2024", 5),
        report("new", None, 6),
    )
    run()
    delete_last_commit(lake.layer("silver"))
    run()
    silver_df = lake.read_silver(spark).filter("processing_timestamp IS NOT NULL")
    assert_rows(silver_df.select("user_id", "total_steps"), [("copied", 2), ("new", 5)])
    expected_quarantined = [
        ("late", "late"),
        ("late", "late"),
        ("untimed", "forgotten"),
    ]
    assert_rows(
        lake.read(spark, "late", LATE_REPORTS_SCHEMA).select("user_id", "reason"),
        expected_quarantined,
    )


def test_lake_resumes_without_losing_or_duplicating_rows(spark, lake, topic):
    source = FolderTopic(str(topic.path))
    run_lake(spark, source, lake)
    topic.add(
        make_message(0, report("a", "3/5/2024", 10_000, "2024-03-06")),
        (1, 0, parse_utc("2024-03-06"), b"{"),
    )
    run_lake(spark, source, lake)
    topic.add(make_message(2, report("a", "3/5/2024", 99, "2024-03-07")))
    topic.add(make_message(3, report("b", "3/5/2024", 0, "2024-03-07")))
    run_lake(spark, source, lake)
    for name in ("bronze", "silver", "gold"):
        delete_last_commit(lake.layer(name))
    run_lake(spark, source, lake)
    assert_rows(
        lake.read_gold(spark).select("user_id", "wellness_score"),
        [("a", 100.0), ("b", 50.0)],
    )
    assert_rows(
        lake.accounts(spark),
        [(date(2024, 3, 6), 2, 1, 0, 1, 10_000), (date(2024, 3, 7), 2, 0, 1, 1, 0)],
    )


def test_lake_silver_partitions_reports_without_counting_or_sampling(spark, lake):
    make_df(
        spark, BRONZE_SCHEMA, [report("a", f"3/{day}/2024", 1) for day in (5, 6)]
    ).write.parquet(lake.layer("bronze").path)
    assert 0 < count_executed_stages(spark, start_lake_silver(spark, lake)) <= 7
    assert lake.read_silver(spark).count() == 2


def test_lake_silver_handles_nulls_duplicates_and_batches_without_new_rows(spark, lake):
    null_ts_report = {**report("untimed", "3/5/2024", 1), "kafka_timestamp": None}
    duplicate = report("copied", "3/6/2024", 2)
    for rows in (
        [null_ts_report, report(None, "3/5/2024", 3)],
        [duplicate, duplicate, report("a", None, 4)],
        [duplicate, null_ts_report],
        [{}],
    ):
        make_df(spark, BRONZE_SCHEMA, rows).write.mode("append").parquet(
            lake.layer("bronze").path
        )
        start_lake_silver(spark, lake).awaitTermination()
    silver_df = lake.read_silver(spark).filter("processing_timestamp IS NOT NULL")
    assert_rows(
        silver_df.select("user_id", "total_steps"), [("untimed", 1), ("copied", 2)]
    )


def test_ingests_topic_file_with_old_mtime(spark, lake, topic):
    for offset, modified_at in enumerate(["2024-06-09", "2024-06-01"]):
        os.utime(
            topic.add(make_message(offset, report("a", "3/5/2024", 1))),
            (parse_utc(modified_at).timestamp(),) * 2,
        )
        run_lake(spark, FolderTopic(str(topic.path)), lake)
    assert lake.read_bronze(spark).count() == 2


def count_committed_batches(layer: Layer) -> int:
    return sum(
        path.name.isdigit() for path in Path(layer.checkpoint, "commits").iterdir()
    )


def test_backlog_is_processed_in_bounded_batches_without_changing_silver_output(
    spark, lake, topic, tmp_path, configure
):
    messages = generate_edge_case_tables(seed=6)["topic_messages"]
    for part in range(4):
        topic.add(*messages[part::4])
    configure(BYTES_PER_BATCH_KEY, 20_000)
    with StreamGroup(one_by_one=True) as streams:
        streams.add(
            "bronze",
            start_bronze(
                FolderTopic(str(topic.path)).subscribe(spark), lake.layer("bronze")
            ),
        )
        streams.add("silver", start_lake_silver(spark, lake))
    assert (
        min(count_committed_batches(lake.layer(name)) for name in ("bronze", "silver"))
        > 1
    )
    tables_dir = write_tables(tmp_path / "tables", topic_messages=messages)
    assert_matches_sql(
        compute_row_kpis(lake.read_silver(spark)), statements.TOPIC_GOLD_SQL, tables_dir
    )


def test_silver_date_filter_includes_late_rows_and_prunes_other_partitions(
    spark, lake, bronze
):
    march_6_reports = [report(f"u{i}", "3/6/2024", 3) for i in range(300)]
    bronze.add(
        report("a", "3/5/2023", 1),
        report("a", "3/5/2024", 2),
        report("b", "3/5/2024", 2),
        *march_6_reports,
    )
    start_silver(bronze.stream(), lake.layer("silver")).awaitTermination()
    late_partition_files, small_partition_files, large_partition_files = (
        list(Path(lake.layer("silver").path).glob(f"*/day={day}/*.parquet"))
        for day in ("2023-03-05", "2024-03-05", "2024-03-06")
    )
    assert (len(late_partition_files), len(small_partition_files)) == (0, 1) and len(
        large_partition_files
    ) > 1
    for file in large_partition_files:
        # Corrupt the file so that the query fails if it is opened.
        file.write_text("not Parquet")
    assert_rows(
        lake.read_silver(spark)
        .filter("activity_date < '2024-03-06'")
        .select("total_steps"),
        [(1,), (2,), (2,)],
    )


def test_layer_failure_identifies_layer_and_stops_all_streams(spark, tmp_path, topic):
    lake = Lake(str(tmp_path / "lake"))
    with pytest.raises(LayerFailedError) as exc_info, StreamGroup() as streams:
        start_lake(topic.stream(), lake, streams)
        streams.drain()
        # Inject a corrupt file that only Silver reads.
        Path(lake.layer("bronze_archive").path, "broken.parquet").write_text(
            "not Parquet"
        )
        streams.wait()
    assert exc_info.value.layer == "silver"
    assert not spark.streams.active


def test_multi_batch_backfill_breaks_ties_like_single_batch(
    spark, lake, tmp_path, configure
):
    def make_csv_file(file_index: int) -> dict:
        records = [
            f"{user},9/1/2023,{9 - file_index},1" for user in range(file_index + 1)
        ]
        text = "\n".join(["Id,ActivityDate,TotalSteps,Calories", *records])
        return {
            "file_path": f"{file_index}.csv",
            "modified_at": parse_utc("2023-10-02"),
            "csv_text": text,
        }

    configure(BYTES_PER_BATCH_KEY, 1)
    backfill(
        spark,
        write_archive(tmp_path / "archive", map(make_csv_file, (2, 0, 3, 1))),
        lake,
    )
    assert (
        count_committed_batches(lake.layer("bronze_archive"))
        == 4
        <= count_committed_batches(lake.layer("silver"))
    )
    assert_rows(
        lake.read_gold(spark).select("user_id", "total_steps"),
        [(str(user), 9 - user) for user in range(4)],
    )


def test_backfill_orders_records_by_file_and_is_idempotent(
    spark, lake, topic, tmp_path
):
    def add_archive_file(path: str, modified_at: str, *records: str) -> str:
        text = "\n".join(
            [
                "TotalSteps,Id,ActivityDate,Calories",
                *[f"{record},9/1/2023,1" for record in records],
            ]
        )
        return write_archive(
            tmp_path / "archive",
            [
                {
                    "file_path": path,
                    "modified_at": parse_utc(modified_at),
                    "csv_text": text,
                }
            ],
        )

    add_archive_file("a.csv", "2023-10-02", "1,by time", "5,by path")
    add_archive_file(
        "b.csv", "2023-10-02", "1,by path", "7,by position", "1,by position"
    )
    archive_dir = add_archive_file("z/c.csv", "2023-10-01", "3,by time")
    backfill(spark, archive_dir, lake)
    backfill(spark, archive_dir, lake)
    assert lake.read_bronze(spark).count() == 6

    backfill(
        spark, add_archive_file("found later.csv", "2001-01-01", "9,ancient"), lake
    )
    topic.add(make_message(0, report("by time", "9/1/2023", 1)))
    run_lake(spark, FolderTopic(str(topic.path)), lake)
    expected = [("by time", 3), ("by path", 5), ("by position", 7), ("ancient", 9)]
    assert_rows(lake.read_gold(spark).select("user_id", "total_steps"), expected)


def test_running_kpi_sums_across_batches_without_double_counting_replays(
    spark, lake, tmp_path, capsys
):
    silver = Inbox(spark, tmp_path, SILVER_SCHEMA)
    layer = lake.layer("gold")
    user_day = {"user_id": "u", "activity_date": date(2024, 3, 5)}
    for row, expected_totals in (
        ({"total_steps": 4000}, (4000, None, None, None, None)),
        (
            {"total_steps": 6000, "sedentary_minutes": 960},
            (10_000, None, None, 960, 100.0),
        ),
    ):
        silver.add({**user_day, **row})
        live_tables.DAILY_KPI.start(layer, silver.stream()).awaitTermination()
        delete_last_commit(layer)
        live_tables.DAILY_KPI.start(layer, silver.stream()).awaitTermination()
        assert_rows(
            live_tables.DAILY_KPI.read(spark, layer),
            [(*user_day.values(), *expected_totals)],
        )
    live_tables.start_kpi_console(
        silver.stream(), lake.layer("console")
    ).awaitTermination()
    assert "|10000 " in capsys.readouterr().out


def test_wellness_score_is_written_immediately_and_updated_when_sleep_arrives(
    spark, lake, bronze, tmp_path
):
    sleep = Inbox(spark, tmp_path, RAW_SLEEP_SCHEMA)
    table = live_tables.WELLNESS_WITH_SLEEP

    def run_and_read_scores():
        table.start(
            lake.layer("wellness"), bronze.stream(), sleep.stream()
        ).awaitTermination()
        return table.read(spark, lake.layer("wellness")).select(
            "user_id", "has_sleep", "wellness_score"
        )

    bronze.add(report("a", "3/5/2024", 10_000))
    sleep.add(("b", "3/5/2024", 1, None, None))
    assert_rows(run_and_read_scores(), [("a", False, 55.0)])
    bronze.add(report("b", "3/5/2024", 0))
    sleep.add(*[("a", "2024-03-05", 1, 210, 230)] * 2)
    assert_rows(run_and_read_scores(), [("a", True, 85.0), ("b", True, 15.0)])


def test_ingests_sleep_file_with_old_mtime(spark, lake, tmp_path):
    make_df(spark, BRONZE_SCHEMA, [report("a", "3/5/2024", 0)]).write.parquet(
        lake.layer("bronze").path
    )
    sleep = Inbox(spark, tmp_path, RAW_SLEEP_SCHEMA)
    inputs = Feeds(spark, lake, sleep_dir=str(sleep.path))
    for modified_at in ("2024-06-01", "2024-03-06"):
        os.utime(
            sleep.add(("a", "3/5/2024", 1, 200, 210)),
            (parse_utc(modified_at).timestamp(),) * 2,
        )
        run_consumers(inputs, "wellness")
    assert read_lake_tables(spark, lake)["wellness"].first().total_minutes_asleep == 400


def test_alert_is_sent_once_after_crash_recovery(spark, lake, topic):
    layer = lake.layer("alerts")
    alerts_topic = FolderTopic(layer.path)

    def run():
        start_goal_alerts(topic.stream(), alerts_topic, layer).awaitTermination()

    for offset, steps in enumerate([9999, 10_000, 15_000]):
        topic.add(
            make_message(
                offset,
                report("u", "3/5/2024", steps, f"2024-03-05T2{offset}:00:00.000001"),
            )
        )
        run()
        delete_last_commit(layer)
    run()
    assert_rows(
        decode_alerts(alerts_topic.read(spark)),
        [("u", date(2024, 3, 5), parse_utc("2024-03-05T21:00:00.000001"), 10_000)],
    )
    assert (
        json.loads(alerts_topic.read(spark).first().payload)["reached_at"]
        == "2024-03-05T21:00:00.000001Z"
    )


def test_replayed_batch_is_not_republished_to_non_idempotent_topic(spark, lake, topic):
    published = []
    non_idempotent_topic = SimpleNamespace(
        publish=lambda messages, delivery: published.extend(to_tuples(messages))
    )
    topic.add(make_message(0, report("u", "3/5/2024", 10_000)))
    for _ in range(2):
        start_goal_alerts(
            topic.stream(), non_idempotent_topic, lake.layer("alerts")
        ).awaitTermination()
        delete_last_commit(lake.layer("alerts"))
    assert [json.loads(payload)["alert_id"] for (payload,) in published] == [
        "u_2024-03-05"
    ]


def test_running_segments_resume_from_checkpoint(spark, lake, tmp_path):
    silver = Inbox(spark, tmp_path, SILVER_SCHEMA)
    layer = lake.layer("segments")
    table = live_tables.RUNNING_SEGMENTS
    for day, steps in ((6, 4000), (5, 16_000)):
        silver.add(
            {"user_id": "u", "activity_date": date(2024, 3, day), "total_steps": steps}
        )
        table.start(layer, silver.stream()).awaitTermination()
        delete_last_commit(layer)
    assert_rows(
        table.read(spark, layer),
        [("u", 2, 20_000, date(2024, 3, 6), 10_000.0, "Power User")],
    )


def test_star_feed_resumes_from_checkpoint(spark, lake, bronze):
    layer = lake.layer("star")
    for reports in (
        [report("a", "3/5/2024", 1)],
        [report("a", "3/5/2024", 2), report("a", "3/3/2024", 3)],
    ):
        bronze.add(*reports)
        start_star_feed(bronze.stream(), layer).awaitTermination()
        delete_last_commit(layer)
    joined_df = join_activity_dimensions(spark, Warehouse(layer.path)).select(
        "total_steps", "first_seen_date", "day_name"
    )
    assert_rows(
        joined_df, [(1, date(2024, 3, 3), "Tuesday"), (3, date(2024, 3, 3), "Sunday")]
    )


def test_streamed_star_rescores_on_late_sleep_and_matches_full_load(
    spark, lake, topic, tmp_path
):
    sleep_dir = tmp_path / "nights"

    def run():
        tables = run_star(topic.stream(), str(sleep_dir), lake).read(spark)
        assert check_star_keys(tables).filter("violations > 0").isEmpty()
        return tables

    topic.add(
        make_message(0, report("a", "3/5/2024", 10_000)),
        make_message(1, report("c", "3/6/2024", 0)),
    )
    assert_rows(
        run()["fact_wellness_kpi"].select("user_id", "wellness_score"),
        [("a", 50.0), ("c", 0.0)],
    )
    unaffected_files = set(
        Path(lake.layer("star").path).glob("fact_*/date_key=20240306/*")
    )

    (sleep_dir / "1.csv").write_text(
        "TotalMinutesAsleep,SleepDay,Id\n240,3/5/2024,a\n480,3/1/2024,b\n1,never,a\n1,never,"
    )
    assert_rows(
        run()["fact_wellness_kpi"].select("user_id", "wellness_score"),
        [("a", 75.0), ("c", 0.0)],
    )
    for name in ("sleep", "star"):
        delete_last_commit(lake.layer(name))
    (sleep_dir / "2.csv").write_text(
        "Id,SleepDay,TotalMinutesAsleep\r\na,2024-03-05 14:00:00,240\r\n"
    )
    topic.add(
        make_message(2, report("b", "3/1/2024", 0)),
        make_message(3, report("a", "3/5/2024", 1, "2024-03-11")),
    )
    streamed_tables = run()
    expected_scores = [("a", 100.0), ("b", 50.0), ("c", 0.0)]
    assert_rows(
        streamed_tables["fact_wellness_kpi"].select("user_id", "wellness_score"),
        expected_scores,
    )
    assert_rows(
        lake.read(spark, "sleep_quarantine", LANDED_SLEEP_SCHEMA).select("status"),
        [("no_day",), ("no_user",)],
    )
    assert unaffected_files and all(path.exists() for path in unaffected_files)

    full_load_warehouse = Warehouse(str(tmp_path / "loaded"))
    load_star(lake.read_bronze(spark), lake.read_sleep(spark), full_load_warehouse)
    for name, expected_df in full_load_warehouse.read(spark).items():
        assert_rows(streamed_tables[name], to_tuples(expected_df))


def test_sleep_and_quarantine_writes_reuse_cached_parsed_rows(
    spark, lake, tmp_path, monkeypatch
):
    plans = []

    def spy_append_batch(df, *args, **kwargs):
        plans.append(get_query_plan(df))
        append_batch(df, *args, **kwargs)

    monkeypatch.setattr(sleep_feed, "append_batch", spy_append_batch)
    # Synthetic records: an exact duplicate and several deliberately malformed lines.
    lines = [
        "Id,SleepDay,TotalMinutesAsleep",
        "a,3/5/2024,1",
        "a,3/5/2024,1",
        "b,3/5/2024,x",
        ",3/5/2024,2",
        "",
        "c",
    ]
    (tmp_path / "nights").mkdir()
    (tmp_path / "nights" / "1.csv").write_text("\n".join(lines))
    sleep_feed.start_sleep(spark, str(tmp_path / "nights"), lake).awaitTermination()
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]
    assert_rows(
        lake.read_sleep(spark).select("user_id", "total_minutes_asleep"),
        [("a", 1), ("a", 1), ("b", None)],
    )
    quarantined_df = lake.read(spark, "sleep_quarantine", LANDED_SLEEP_SCHEMA)
    assert_rows(
        quarantined_df.select("user_id", "status"), [(None, "no_user"), ("c", "no_day")]
    )


def write_silver_and_sleep(
    spark, lake: Lake, activity_records: list[tuple], sleep_records: list[tuple]
) -> None:
    """Write the Silver and sleep layers from (user, day in March 2024, steps or minutes asleep) tuples."""
    silver_rows = [
        (user, date(2024, 3, day), steps) for user, day, steps in activity_records
    ]
    sleep_rows = [
        (user, f"3/{day}/2024", date(2024, 3, day), 1, minutes)
        for user, day, minutes in sleep_records
    ]
    append_batch(
        make_df(spark, SILVER_SCHEMA, silver_rows),
        0,
        lake.layer("silver").path,
        by_date="activity_date",
    )
    append_batch(
        make_df(spark, LANDED_SLEEP_SCHEMA, sleep_rows),
        0,
        lake.layer("sleep").path,
        by_date="sleep_date",
    )


def refresh_and_read_star(spark, lake: Lake, *keys: tuple) -> dict:
    user_days = [(user, day and date(2024, 3, day)) for user, day in keys]
    warehouse = Warehouse(lake.layer("star").path)
    refresh_user_days(
        make_df(spark, "user_id string, activity_date date", user_days), lake, warehouse
    )
    return warehouse.read(spark)


def test_refresh_loads_new_dates_without_materializing_keys_or_facts(
    spark, lake, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    write_silver_and_sleep(
        spark, lake, [("a", 5, 10_000), ("a", 6, 0)], [("a", 5, 480), ("a", 6, 240)]
    )
    materialized_columns = []
    write_and_reopen = scratch.write_and_reopen

    def spy_write_and_reopen(df, path):
        materialized_columns.append(df.columns)
        return write_and_reopen(df, path)

    monkeypatch.setattr(scratch, "write_and_reopen", spy_write_and_reopen)
    for day in (5, 6):
        tables = refresh_and_read_star(spark, lake, ("a", day))
    assert_rows(
        tables["fact_wellness_kpi"].select("date_key", "wellness_score"),
        [(20240305, 100.0), (20240306, 25.0)],
    )
    assert materialized_columns and list(USER_DAY) not in materialized_columns
    assert not any(
        {"date_key", "kafka_timestamp"} & set(columns)
        for columns in materialized_columns
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [-1, 200_000], ids=["many keys", "few keys"]
)
def test_refresh_deduplicates_keys_and_loads_only_requested_user_days(
    spark, lake, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    sleep_records = [
        ("a", 5, 120),
        ("a", 5, 120),
        ("a", 5, None),
        ("night only", 5, None),
        ("not given", 5, 480),
    ]
    write_silver_and_sleep(
        spark, lake, [("a", 5, 10_000), ("a", 6, 1), ("not given", 5, 1)], sleep_records
    )
    assert all(df.isEmpty() for df in refresh_and_read_star(spark, lake).values())
    tables = refresh_and_read_star(
        spark, lake, ("a", 5), ("a", 5), ("a", None), (None, 5), ("night only", 5)
    )
    assert_rows(tables["fact_daily_activity"].select("activity_id"), [("a_20240305",)])
    assert_rows(
        tables["fact_sleep"].select("user_id", "total_minutes_asleep"),
        [("a", 240), ("night only", 0)],
    )
    assert_rows(
        tables["fact_wellness_kpi"].select("user_id", "wellness_score"), [("a", 75.0)]
    )


def test_candidate_sessions_are_limited_to_batch_users_within_gap(spark, lake, bronze):
    bronze.add(
        *[
            report(user, None, None, f"2024-03-0{day}")
            for user in "abc"
            for day in (1, 5, 9)
        ]
    )
    start_sessions(bronze.stream(), lake.layer("sessions")).awaitTermination()
    intervals = [
        ("a", parse_utc("2024-03-01T00:30"), parse_utc("2024-03-01T00:40")),
        ("b", parse_utc("2024-03-08"), parse_utc("2024-03-08T23:30")),
    ]
    batch_sessions_df = make_df(
        spark,
        "user_id string, session_start timestamp, session_end timestamp",
        intervals,
    )
    candidates_df = read_candidate_sessions(
        batch_sessions_df, lake.layer("sessions"), gap_micros=30 * 60 * 10**6
    )
    assert_rows(
        candidates_df.select("user_id", "session_start"),
        [("a", parse_utc("2024-03-01")), ("b", parse_utc("2024-03-09"))],
    )


def test_late_row_merges_two_sessions(spark, lake, bronze):
    def ingest_and_read_sessions(*arrival_times):
        bronze.add(
            *[report("u", None, None, f"2024-03-{time}") for time in arrival_times]
        )
        start_sessions(bronze.stream(), lake.layer("sessions")).awaitTermination()
        return read_sessions(spark, lake.layer("sessions")).select("row_count")

    assert_rows(
        ingest_and_read_sessions("05T23:30", "06T00:30", "06T01:00:00.000001"),
        [(1,), (1,), (1,)],
    )
    assert_rows(ingest_and_read_sessions("06T00:00"), [(3,), (1,)])


def live_table_callbacks(table: live_tables.LiveTable):
    return lambda stream, layer: table.start(layer, stream), table.read


@pytest.mark.parametrize(
    "source, start, read, statement",
    [
        (
            "topic_messages",
            *live_table_callbacks(live_tables.LATEST_KPI),
            statements.CORRECTED_GOLD_SQL,
        ),
        (
            "topic_messages",
            *live_table_callbacks(live_tables.HOURLY_THROUGHPUT),
            statements.HOURLY_THROUGHPUT_SQL,
        ),
        (
            "bronze_activity",
            *live_table_callbacks(live_tables.CURRENT_STREAKS),
            statements.CURRENT_STREAKS_SQL,
        ),
        (
            "bronze_activity",
            start_sessions,
            read_sessions,
            statements.UPLOAD_SESSIONS_SQL,
        ),
    ],
    ids=["corrections", "throughput", "streaks", "sessions"],
)
def test_results_are_independent_of_order_batching_restarts_and_replays(
    spark, lake, tmp_path, source, start, read, statement
):
    rows = generate_edge_case_tables(seed=4)[source]
    random.Random(0).shuffle(rows)
    inbox = Inbox(
        spark,
        tmp_path,
        MESSAGES_SCHEMA if source == "topic_messages" else BRONZE_SCHEMA,
    )
    layer = lake.layer("table")
    for part in range(3):
        inbox.add(*rows[part::3])
        start(inbox.stream(), layer).awaitTermination()
        if part == 1:
            delete_last_commit(layer)
    assert_matches_sql(
        read(spark, layer),
        statement,
        write_tables(tmp_path / "tables", **{source: rows}),
    )


def test_replay_emits_balanced_slices_in_arrival_order_without_splitting_ties(
    spark, tmp_path
):
    epoch_report = report("u", "3/5/2024", 1, arrival="1970-01-01")
    bronze_df = make_df(
        spark,
        BRONZE_SCHEMA,
        [*generate_edge_case_tables(seed=5)["bronze_activity"], epoch_report],
    )
    replay = Replay.in_slices(bronze_df, slices=5)
    batches = []

    def collect_arrival_times(batch_df, _):
        batches.append(
            [arrival for (arrival,) in to_tuples(batch_df.select("kafka_timestamp"))]
        )

    with StreamGroup() as streams:
        streams.add(
            "notes",
            Lake(str(tmp_path))
            .layer("notes")
            .for_each_batch(replay.stream, collect_arrival_times),
        )
        replay.play(streams)
    assert (len(batches), sum(map(len, batches))) == (5, bronze_df.count())
    assert all(
        max(earlier) < min(later) for earlier, later in zip(batches, batches[1:])
    )
    assert max(map(len, batches)) < 0.3 * bronze_df.count()


def test_replay_slices_table_only_when_it_exceeds_batch_size(
    spark, sample_dir, configure
):
    table_bytes = Path(table_path(sample_dir, "bronze_activity")).stat().st_size
    for batch_bytes, expected_slices in ((table_bytes, 0), (table_bytes - 1, 2)):
        configure(BYTES_PER_BATCH_KEY, batch_bytes)
        assert (
            len(Replay.of_table(spark, sample_dir, "bronze_activity").deliveries)
            == expected_slices
        )
