"""Test reading archived CSV files using per-file headers. The ragged files are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import col

from stridelake.errors import MissingInputError
from stridelake.functions.csv_text import split_fields
from stridelake.operators.audits import detect_schema_drift
from stridelake.queries.audits import CSV_SCHEMA_DRIFT_SQL
from stridelake.schemas import ACTIVITY_FIELDS
from stridelake.sources.csv_archive import read_folder_lines, read_archive, scan_lines
from tests.building import (
    parse_utc,
    generate_edge_case_tables,
    make_df,
    write_archive,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows, to_tuples


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(0)
    lines = {
        "".join(rng.choices('a,," \\', k=rng.randrange(1, 12))) for _ in range(5000)
    }
    lines.add('"' + '""' * 20_000 + '",b')
    df = make_df(spark, "line string", [(line,) for line in lines]).withColumn(
        "fields", split_fields(col("line"))
    )
    assert dict(to_tuples(df)) == {line: next(csv.reader([line])) for line in lines}


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    files = generate_edge_case_tables(seed=2)["activity_files"]
    expected = []
    for file in files:
        lines = [
            line
            for line in file["csv_text"]
            .removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .split("\n")
            if line
        ]
        header, *records = csv.reader(lines or [""])
        for record_number, record in enumerate(records, start=1):
            padded = record + [""] * len(header)
            values = [
                padded[header.index(field.header)] if field.header in header else ""
                for field in ACTIVITY_FIELDS
            ]
            expected.append(
                (
                    file["file_path"],
                    file["modified_at"],
                    record_number,
                    *[value or None for value in values],
                )
            )
    assert_rows(
        read_archive(spark, write_archive(tmp_path / "old files", files)), expected
    )


def test_large_file_is_split_across_tasks_and_numbered_in_order(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    records = "".join(f"{i},u\r\n\r\n" for i in range(1, 5001))
    (tmp_path / "large.csv").write_bytes(
        ("\n" * 9000 + "TotalSteps,Id\r\n" + records).encode()
    )
    assert scan_lines(spark, str(tmp_path)).select("block").distinct().count() > 10
    actual_df = read_archive(spark, str(tmp_path)).select(
        "record_number", "total_steps", "user_id"
    )
    assert_rows(actual_df, [(i, str(i), "u") for i in range(1, 5001)])


def test_many_small_files_are_listed_once_and_share_tasks(spark, tmp_path):
    # A new session has none of the recommended settings.
    session = spark.newSession()
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    paths = [f"{i}/day.csv" for i in range(100 * cores)]
    files = [
        {
            "file_path": path,
            "modified_at": parse_utc("2023-10-01"),
            "csv_text": f"Id\n{path}",
        }
        for path in paths
    ]
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        records_df = read_archive(session, write_archive(tmp_path, files))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(
        records_df.select("file_path", "user_id"), [(path, path) for path in paths]
    )
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup("small files")
    ]
    stages = [
        info
        for job in jobs
        for stage_id in job.stageIds
        if (info := tracker.getStageInfo(stage_id))
    ]
    assert max(stage.numTasks for stage in stages) <= 2 * cores
    assert sum(stage.name.startswith("text at") for stage in stages) == 1
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_manifest_lookup_falls_back_from_file_to_folder_entry(spark, tmp_path):
    copied_at = parse_utc("2023-10-05")
    created_at = parse_utc("2023-10-01")
    paths = ["top.csv", "box/a.csv", "box/b.csv", "other/c.csv"]
    write_archive(
        tmp_path,
        [
            {"file_path": path, "modified_at": copied_at, "csv_text": f"Id\n{path}"}
            for path in paths
        ],
    )
    entries = [
        ("top.csv", "first", created_at),
        ("box/a.csv", "second", created_at),
        ("box", "third", created_at),
    ]
    manifest = make_df(
        spark, "entry string, file_path string, modified_at timestamp", entries
    )
    actual_df = read_archive(spark, str(tmp_path), manifest=manifest).select(
        "user_id", "file_path", "modified_at"
    )
    restored = [
        ("top.csv", "first", created_at),
        ("box/a.csv", "second", created_at),
        ("box/b.csv", "third", created_at),
    ]
    assert_rows(actual_df, [*restored, ("other/c.csv", "other/c.csv", copied_at)])


def test_reads_mixed_case_and_compressed_csv_files_and_logs_skipped_files(
    spark, tmp_path, caplog
):
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"Id\nzipped\n"))
    for name in ("a.csv", "b.Csv", "_c.csv", "d.txt", "e.csv.1"):
        (tmp_path / name).write_text("Id\nplain\n")
    actual_df = read_archive(spark, str(tmp_path)).select("file_path", "user_id")
    assert_rows(
        actual_df, [("a.csv", "plain"), ("b.Csv", "plain"), ("z.csv.gz", "zipped")]
    )
    assert "skipping 3 files" in caplog.text
    assert read_archive(spark, str(tmp_path), pattern="*").count() == 5


def test_folder_schema_drift_matches_reference_sql(spark, tmp_path):
    files = generate_edge_case_tables(seed=3)["activity_files"]
    drift_df = detect_schema_drift(
        read_folder_lines(spark, write_archive(tmp_path / "archive", files))
    )
    assert_matches_sql(
        drift_df,
        CSV_SCHEMA_DRIFT_SQL,
        write_tables(tmp_path / "tables", activity_files=files),
    )


def test_missing_folder_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_archive(spark, str(tmp_path / "absent"))
