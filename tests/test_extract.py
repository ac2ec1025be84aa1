"""Test the dashboard extract and the exploratory report end to end from CSV input."""

from __future__ import annotations

import csv
import random
from datetime import date
from pathlib import Path

import pytest

from stridelake.errors import MissingInputError, StrideLakeError
from stridelake.plans.exploration import explore_export
from stridelake.plans.extract import export_wellness, read_extract
from stridelake.schemas import ACTIVITY_FIELDS
from stridelake.sources.csv_export import read_activity_csv, write_csv
from tests.building import make_df
from tests.comparing import assert_rows

ACTIVITY_CSV = """Id,ActivityDate,TotalSteps,VeryActiveMinutes,LightlyActiveMinutes,SedentaryMinutes,Calories
u1,3/1/2024,10000,60,200,960,2500
u1,3/2/2024,20000,120,250,480,3400
u2,3/1/2024,4000,0,150,1200,1800
u2,3/2/2024,6000,30,100,1080,2000
u3,3/3/2024,0,0,0,1440,0
u4,3/1/2024,10000,15,300,720,2300
"""
SLEEP_CSV = """Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed
u1,3/1/2024 12:00:00 AM,1,420,450
u1,3/2/2024 12:00:00 AM,1,300,320
u1,3/2/2024 1:30:00 PM,1,120,130
u2,3/1/2024 12:00:00 AM,1,210,240
u2,3/1/2024 12:00:00 AM,1,210,240
u9,3/1/2024 12:00:00 AM,1,400,410
"""
HEADER = (
    "Id,ActivityDate,TotalSteps,Calories,VeryActiveMinutes,LightlyActiveMinutes,SedentaryMinutes,"
    "TotalMinutesAsleep,TotalTimeInBed,UserSegment,WellnessScore"
).split(",")


@pytest.fixture
def run(spark, tmp_path):
    def run_export(
        activity: str = ACTIVITY_CSV, sleep: str | None = SLEEP_CSV, **options
    ):
        (tmp_path / "activity.csv").write_text(activity)
        if sleep:
            (tmp_path / "sleep.csv").write_text(sleep)
        paths = [str(tmp_path / name) for name in ("activity.csv", "sleep.csv", "out")]
        return export_wellness(spark, *paths, **options)

    return run_export


def read_output_records(path: str) -> list[dict]:
    return [
        record
        for file in Path(path).glob("*.csv")
        for record in csv.DictReader(file.read_text().splitlines())
    ]


def test_extract_has_sleep_segment_and_score(spark, run):
    export = run()
    assert (export.row_count, export.columns) == (6, HEADER)
    assert list(read_output_records(export.path)[0]) == HEADER
    columns = (
        "user_id",
        "activity_date",
        "total_minutes_asleep",
        "user_segment",
        "wellness_score",
    )
    assert_rows(
        read_extract(spark, export.path).select(*columns),
        [
            ("u1", date(2024, 3, 1), 420, "Power User", 100.0),
            ("u1", date(2024, 3, 2), 420, "Power User", 170.0),
            ("u2", date(2024, 3, 1), 420, "Active", 46.0),
            ("u2", date(2024, 3, 2), 0, "Active", 39.0),
            ("u3", date(2024, 3, 3), 0, "Sedentary", 0.0),
            ("u4", date(2024, 3, 1), 0, "Power User", 47.5),
        ],
    )


def test_options_deduplicate_sleep_drop_naps_and_cap_score(spark, run):
    export = run(distinct_sleep=True, midnight_only=True, score_cap=100)
    sleep_df = read_extract(spark, export.path).filter("total_minutes_asleep > 0")
    assert_rows(
        sleep_df.select("total_minutes_asleep", "wellness_score"),
        [(420, 100.0), (300, 100.0), (210, 31.0)],
    )


def test_export_overwrites_previous_output_and_preserves_other_files(run, tmp_path):
    run()
    (tmp_path / "out" / "notes.txt").write_text("keep me")
    export = run("".join(ACTIVITY_CSV.splitlines(keepends=True)[:2]))
    assert [record["Id"] for record in read_output_records(export.path)] == ["u1"]
    assert (tmp_path / "out" / "notes.txt").exists()


def test_export_tolerates_missing_sleep_input_and_optional_columns(run, caplog):
    export = run(
        'VeryActiveMinutes,TotalSteps,ActivityDate,Id\n60,10000,never," 0,7"\n',
        sleep=None,
    )
    assert "sleep input is absent" in caplog.text
    missing_columns = ("Calories", "LightlyActiveMinutes", "SedentaryMinutes")
    assert export.columns == [name for name in HEADER if name not in missing_columns]
    assert list(read_output_records(export.path)[0].values()) == [
        " 0,7",
        "",
        "10000",
        "60",
        "0",
        "0",
        "Power User",
        "70.0",
    ]


def test_missing_required_input_raises_and_preserves_previous_export(
    spark, run, tmp_path
):
    export = run()
    with pytest.raises(MissingInputError, match="TotalSteps"):
        run("Id,ActivityDate,totalsteps,VeryActiveMinutes\nu1,3/1/2024,1,1\n")
    with pytest.raises(MissingInputError, match="not found"):
        export_wellness(
            spark, str(tmp_path / "absent.csv"), None, str(tmp_path / "out")
        )
    assert len(read_output_records(export.path)) == 6


@pytest.mark.parametrize("create", [Path.mkdir, Path.touch], ids=["folder", "file"])
def test_empty_input_is_treated_as_missing(spark, run, tmp_path, caplog, create):
    empty_path = tmp_path / "sleep.csv"
    create(empty_path)
    assert run(sleep=None).row_count == 6
    assert "sleep input is absent" in caplog.text
    assert explore_export(spark, str(empty_path), str(tmp_path / "report")) is None
    with pytest.raises(MissingInputError):
        export_wellness(spark, str(empty_path), None, str(tmp_path / "out"))


def test_duplicate_header_names_use_first_occurrence(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffId,calories,Calories,Id\nfirst,1,2,second\n")
    assert_rows(read_activity_csv(spark, str(tmp_path / "a.csv")), [("first", "2")])


def test_header_with_numeric_suffix_is_not_treated_as_duplicate(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Id,ActivityDate,TotalSteps2,TotalSteps,Calories4\nu,3/1/2024,1,2,3\n"
    )
    assert_rows(read_activity_csv(spark, str(tmp_path)), [("u", "3/1/2024", "2")])
    (tmp_path / "b.csv").write_text(
        "Id,TotalSteps,TotalSteps2,ActivityDate,Calories4\nu,2,1,3/1/2024,3\n"
    )
    with pytest.raises(StrideLakeError, match="different headers"):
        read_activity_csv(spark, str(tmp_path))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random strings with a high proportion of CSV special characters.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a,""\\ \t\r\n#\0\ufeff', k=rng.randrange(1, 6)))
        for _ in range(10_000)
    ]
    rows = [*zip(texts, reversed(texts)), (None, None), ("Id", "Calories")]
    write_csv(
        make_df(spark, "user_id string, calories string", rows),
        str(tmp_path / "export"),
        ACTIVITY_FIELDS,
    )
    assert_rows(
        read_activity_csv(spark, str(tmp_path / "export"), multiline=True), rows
    )


def test_files_with_different_headers_are_not_read_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,TotalSteps\nu,1\n")
    (tmp_path / "b.csv").write_text("TotalSteps,Id\n1,u\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_activity_csv(spark, str(tmp_path)).collect()


def test_report_writes_each_chart_and_returns_statistics(spark, tmp_path):
    (tmp_path / "activity.csv").write_text(ACTIVITY_CSV)
    report = explore_export(
        spark, str(tmp_path / "activity.csv"), str(tmp_path / "report")
    )
    stats = {
        (section, subject, item): value
        for section, subject, item, value in report.collect()
    }
    steps_summary = [
        stats["summary", "total_steps", item]
        for item in ("count", "mean", "std", "p25", "p50", "p75")
    ]
    assert steps_summary == pytest.approx(
        [6, 8333.333333, 6860.515044, 4500, 8000, 10_000]
    )
    assert stats["summary", "total_distance", "mean"] is None
    assert stats["correlation", "calories", "total_steps"] == pytest.approx(0.911289)
    assert stats["scatter", "total_steps", "points"] == 6
    assert len(stats) == 13 * 8 + 30 + 200 + 25 + 1
    charts = {path.name for path in (tmp_path / "report").iterdir()}
    assert charts == {"summary", "histogram", "density", "correlation", "scatter"}


def test_report_is_skipped_without_input(spark, tmp_path, caplog):
    assert (
        explore_export(spark, str(tmp_path / "absent.csv"), str(tmp_path / "report"))
        is None
    )
    assert "skipping the report" in caplog.text
    assert not (tmp_path / "report").exists()
