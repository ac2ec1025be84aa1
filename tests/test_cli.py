"""Test the CLI end to end, from a CSV export to the lake, its streaming consumers and the star schema."""

from __future__ import annotations

import signal
from datetime import date
from types import SimpleNamespace

import pytest

from stridelake.cli import main
from stridelake.operators.star import FACT_SLEEP
from stridelake.plans.warehouse import Warehouse
from stridelake.schemas import BRONZE_SCHEMA
from stridelake.streaming import runtime
from stridelake.streaming.followers import CONSUMERS, read_lake_tables
from stridelake.streaming.lake import Lake
from tests.building import make_df, report
from tests.comparing import to_tuples

ACTIVITY_CSV = "Id,ActivityDate,TotalSteps,VeryActiveMinutes,Calories\na,3/1/2024,12000,30,2500\nb,3/1/2024,n/a,0,1800\n"
SLEEP_CSV = "Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed\na,3/1/2024 12:00:00 AM,1,420,450\n"


def test_all_jobs_run_in_sequence(spark, tmp_path, capsys, caplog):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "activity.csv").write_text(ACTIVITY_CSV)
    (tmp_path / "nights").mkdir()
    for path in ("sleep.csv", "nights/sleep.csv"):
        (tmp_path / path).write_text(SLEEP_CSV)
    commands = [
        "publish @raw/activity.csv @topic --clock 2024-03-02T08:00:00",
        "lake @topic @lake --until-done",
        "drift @raw",
        "backfill @raw @lake",
        f"follow @lake {' '.join(CONSUMERS)} --topic @topic --sleep-csv @nights --until-done",
        "feed @topic @nights @lake --until-done --database fed_star",
        "accounts @lake --output @accounts",
        "quarantine @lake @quarantine --topic @topic",
        "compact @lake @compacted",
        "star @lake @sleep.csv @star",
        "star @lake @sleep.csv @star --merge",
        "extract @raw @extract --sleep-csv @sleep.csv",
        "explore @raw @report",
        "explore @lake @silver_report --from-lake",
    ]
    for command in commands:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()]) == 0
        ), command

    assert caplog.text.count(" bronze: batch 0 read 2 rows") == 1
    assert Lake(str(tmp_path / "lake")).read_gold(spark).count() == 1
    assert spark.read.parquet(str(tmp_path / "lake" / "goal_alerts")).count() == 1
    assert (
        spark.read.parquet(str(tmp_path / "quarantine" / "rejected_reports")).count()
        == 2
    )
    assert spark.read.parquet(str(tmp_path / "silver_report" / "scatter")).count() == 1
    assert (
        read_lake_tables(spark, Lake(str(tmp_path / "lake")))["wellness"]
        .first()
        .total_minutes_asleep
        == 420
    )
    assert spark.table("fed_star.fact_sleep").count() == 1
    assert "fact_wellness_kpi" in capsys.readouterr().out

    tables = "segments JOIN dim_user USING (user_id) JOIN streaks USING (user_id)"
    statement = f"SELECT concat(user_segment, '/', current_streak, '/', (SELECT count(*) FROM rejects)) FROM {tables}"
    assert (
        main(
            [
                "sql",
                statement,
                "--lake",
                str(tmp_path / "lake"),
                "--warehouse",
                str(tmp_path / "star"),
            ]
        )
        == 0
    )
    assert "Power User/1/2" in capsys.readouterr().out


def test_named_query_prints_results(spark, sample_dir, capsys):
    assert main(["query", "segment_engagement_matrix", sample_dir]) == 0
    assert "Power User" in capsys.readouterr().out


def test_named_query_accepts_options(spark, sample_dir, tmp_path):
    output = str(tmp_path / "forecast")
    assert (
        main(
            [
                "query",
                "steps_week_forecast",
                sample_dir,
                "--as-of",
                "2023-12-31",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert {
        day for (day,) in to_tuples(spark.read.parquet(output).select("forecast_date"))
    } == {date(2024, 1, day) for day in range(1, 8)}


def test_consumers_apply_threshold_options(spark, tmp_path):
    rows = [
        report("a", "3/1/2024", 6000, "2024-03-04T08:00"),
        report("a", "3/3/2024", 6000, "2024-03-04T08:20"),
    ]
    make_df(spark, BRONZE_SCHEMA, rows).write.parquet(str(tmp_path / "bronze"))
    options = "--goal 6000 --days-late 2 --session-gap 10 --until-done".split()
    assert (
        main(
            ["follow", str(tmp_path), "streaks", "silver_on_time", "sessions", *options]
        )
        == 0
    )
    tables = read_lake_tables(spark, Lake(str(tmp_path)))
    assert (
        tables["streaks"].first().goal_days,
        tables["silver_late"].count(),
        tables["sessions"].count(),
    ) == (2, 1, 2)


def test_star_job_fails_on_key_violations(spark, awkward_dir, tmp_path, caplog):
    root = str(tmp_path / "star")
    database_args = ["--database", "repaired_star"]
    assert main(["repair", awkward_dir, root, *database_args]) == 0
    Warehouse(root).table(FACT_SLEEP).append(
        make_df(spark, FACT_SLEEP.schema, [{"user_id": "ghost", "date_key": 1}])
    )
    (tmp_path / "sleep.csv").write_text(SLEEP_CSV)
    assert (
        main(
            [
                "star",
                str(tmp_path),
                str(tmp_path / "sleep.csv"),
                root,
                "--merge",
                *database_args,
            ]
        )
        == 1
    )
    assert "breaks its keys" in caplog.text


def test_missing_input_exits_with_error_message(spark, tmp_path, caplog):
    assert main(["extract", str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1
    assert main(["follow", str(tmp_path / "lake"), "throughput"]) == 1
    assert (
        "activity input not found" in caplog.text and "reads the topic" in caplog.text
    )


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_active_lake_streams(spark, tmp_path, monkeypatch, number):
    monkeypatch.setattr(
        runtime, "time", SimpleNamespace(sleep=lambda _: signal.raise_signal(number))
    )
    assert main(["lake", str(tmp_path / "topic"), str(tmp_path / "lake")]) == 130
    assert not spark.streams.active
