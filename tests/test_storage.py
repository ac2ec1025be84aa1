"""Tests for batch folders, scratch storage, quarantine and compaction."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stridelake.errors import StrideLakeError
from stridelake.operators.cleaning import filter_valid_reports
from stridelake.plans.maintenance import (
    compact_bronze,
    describe_arrival_dates,
    quarantine_reports,
)
from stridelake.sources.batch_folder import UpsertFolder, append_batch, read_by_date
from stridelake.sources.parquet_table import ParquetTable
from stridelake.sources.scratch import materialize, get_scratch_root
from stridelake.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_rows, to_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def test_upserts_are_idempotent_and_preserved_by_snapshots(spark, tmp_path):
    table = UpsertFolder(
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ("key",),
        "ascii(key) % 2",
        snapshot_every=2,
    )
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {}, {"b": 5}]
    ):
        for _ in range(2):
            table.upsert(make_df(spark, KEY_VALUE_SCHEMA, updates.items()), batch_id)
        expected |= updates
        assert_rows(table.read(spark), expected.items())
    for file in Path(table.path).glob("batch_id=[0-3]/*.parquet"):
        file.unlink()
    assert_rows(table.read(spark), expected.items())


def test_snapshot_writes_only_changed_partitions(spark, tmp_path):
    table = UpsertFolder(
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        ("key",),
        "length(key)",
        snapshot_every=1,
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("cc", 1)]), 0)
    for _ in range(2):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), 1)
        assert_rows(table.read(spark), [("a", 2), ("b", 1), ("cc", 1)])
        # Simulate a job failure between writing the snapshot and writing its index.
        Path(f"{table.path}_snapshots", "_indexes", "batch_id=1").unlink()
    written_partitions = {
        "/".join(folder.parts[-2:])
        for folder in Path(f"{table.path}_snapshots").glob("*/part=*")
    }
    assert written_partitions == {
        "batch_id=0/part=1",
        "batch_id=0/part=2",
        "batch_id=1/part=1",
    }


def test_replace_raises_and_preserves_table_on_row_count_mismatch(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), expected_rows=1)
    with pytest.raises(StrideLakeError, match="1 rows instead of 2"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), expected_rows=2)
    assert_rows(table.read_for_update(spark), [("a", 1)])


def test_append_batch_rejects_folder_from_another_checkpoint(spark, tmp_path):
    append_batch(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 7, str(tmp_path))
    with pytest.raises(StrideLakeError, match="another checkpoint"):
        append_batch(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), 0, str(tmp_path))


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_sparse_dates_are_combined_into_few_files_sorted_by_date(spark, tmp_path):
    schema = "reported date, value int"
    hot_date = date(2024, 3, 1)
    rows = [(hot_date, value) for value in range(100)] + [
        (hot_date - timedelta(1 + value % 40), value) for value in range(200)
    ]
    append_batch(make_df(spark, schema, rows), 0, str(tmp_path), by_date="reported")
    partition_dirs = sorted(tmp_path.glob("batch_id=0/day=*"))
    assert [path.name for path in partition_dirs[6:]] == [
        "day=2024-03-01",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]
    dates_per_file = sorted(
        pq.ParquetFile(file).read()["reported"].to_pylist()
        for file in partition_dirs[-1].glob("*.parquet")
    )
    assert len(dates_per_file) <= 4
    assert all(
        previous <= current
        for previous, current in pairwise(
            day for days in dates_per_file for day in days
        )
    )
    stored = read_by_date(spark, str(tmp_path), schema, "reported")
    for day in (hot_date, hot_date - timedelta(7)):
        assert_rows(
            stored.filter(col("reported") == day),
            [row for row in rows if row[0] == day],
        )


@pytest.mark.parametrize("busy", [date(2024, 3, 1), None], ids=["dated", "undated"])
def test_hot_date_writes_are_balanced_across_tasks(spark, tmp_path, busy):
    rows = [(busy, value) for value in range(40_000)] + [(date(2023, 1, 1), 0)]
    append_batch(
        make_df(spark, "reported date, value int", rows),
        0,
        str(tmp_path),
        by_date="reported",
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("batch_id=0/*/*.parquet")
    ]
    assert sum(rows_per_file) == len(rows) and max(rows_per_file) < 0.3 * len(rows)


@pytest.mark.parametrize("counts", [{}, {0: 1}, {0: 0, 7: 1_000_000}])
def test_append_batch_preserves_rows_when_counts_are_inaccurate(
    spark, tmp_path, counts
):
    schema = "reported date, value int"
    rows = [(date(1970, 1, 1), 1)] * 2 + [(date(2024, 3, 1), None), (None, 2)]
    append_batch(
        make_df(spark, schema, rows),
        0,
        str(tmp_path),
        by_date="reported",
        counts=counts,
    )
    assert_rows(read_by_date(spark, str(tmp_path), schema, "reported"), rows)


def test_scratch_root_uses_local_disk_only_in_local_mode():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(cluster_session) == "hdfs:///shared/stridelake"
    assert Path(get_scratch_root(make_fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(StrideLakeError, match="spark.checkpoint.dir"):
            get_scratch_root(make_fake_session(master, {}))


def test_materialize_writes_under_scratch_root(spark):
    materialized = materialize(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert_rows(materialized, [("a", 1)])
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialized.inputFiles()
    )


def test_quarantined_and_valid_rows_reconcile_with_bronze(spark, awkward_dir, tmp_path):
    bronze = read_table(spark, awkward_dir, "bronze_activity")
    rejected = quarantine_reports(bronze, str(tmp_path)).drop("reason")
    assert_rows(
        filter_valid_reports(bronze.exceptAll(rejected)),
        to_tuples(filter_valid_reports(bronze)),
    )
    assert rejected.count() + filter_valid_reports(bronze).count() == bronze.count()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_compaction_preserves_rows_and_is_idempotent(spark, request, tables, tmp_path):
    bronze = read_table(
        spark, request.getfixturevalue(tables), "bronze_activity"
    ).repartition(9)
    for _ in range(2):
        compacted = compact_bronze(bronze, str(tmp_path))
    assert_rows(compacted.drop("arrival_date"), to_tuples(bronze))

    rows_by_date = defaultdict(list)
    for row in to_tuples(bronze):
        rows_by_date[row[-1].date()].append(row)
    expected = []
    for day, rows in rows_by_date.items():
        user_ids = {row[0] for row in rows if row[0]}
        arrival_times = [row[-1] for row in rows]
        expected.append(
            (
                day,
                len(rows),
                len(set(rows)),
                len(user_ids),
                min(arrival_times),
                max(arrival_times),
                1,
            )
        )
    assert_rows(describe_arrival_dates(compacted), expected)
