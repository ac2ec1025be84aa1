"""Tests for loading, merging and validating the star schema, including failure recovery and idempotency."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from stridelake.errors import StrideLakeError
from stridelake.operators import star
from stridelake.operators.keys import check_star_keys
from stridelake.plans.merging import merge_users, upsert_fact
from stridelake.plans.star_reports import build_conformed_star, build_weekday_report
from stridelake.plans.warehouse import (
    Warehouse,
    compute_control_totals,
    create_tables,
    load_star,
    publish_star,
    register_views,
    repair_star,
    update_star,
)
from stridelake.schemas import (
    BRONZE_SCHEMA,
    RAW_SLEEP_SCHEMA,
    STORED_ACTIVITY_SCHEMA,
    STORED_SLEEP_SCHEMA,
    STORED_USERS_SCHEMA,
)
from stridelake.sources import files
from stridelake.sources.parquet_table import ParquetTable
from stridelake.streaming.star_feed import add_reports
from tests.building import make_df, report
from tests.comparing import assert_rows, to_tuples

REPORTS = [
    report("a", "2/28/2024", 10_000),
    report("b", "3/2/2024", 4000),
    report("x" * 51, "1/1/2020", 1),
]
SLEEP_RECORDS = [
    ("a", "2/28/2024", 1, 480, 500),
    ("sleeper", "2024-03-03", 1, 400, 410),
    ("y" * 51, "1/1/2020", 1, 1, 1),
]


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "the team's star"))


def get_violations(tables):
    return check_star_keys(tables).filter("violations > 0").drop("row_count")


def test_star_load_is_idempotent_and_queryable_with_sql(spark, warehouse):
    database = f"star_{uuid.uuid4().hex}"
    for _ in range(2):
        load_star(
            make_df(spark, BRONZE_SCHEMA, REPORTS),
            make_df(spark, RAW_SLEEP_SCHEMA, SLEEP_RECORDS),
            warehouse,
        )
        totals_df = publish_star(spark, warehouse, database)
    assert_rows(
        totals_df.select("table_name", "row_count", "control_total", "key_violations"),
        [
            ("dim_user", 3, None, 0),
            ("dim_date", 5, None, 0),
            ("fact_daily_activity", 2, 14_000.0, 0),
            ("fact_sleep", 2, 880.0, 0),
            ("fact_wellness_kpi", 2, 120.0, 0),
        ],
    )
    expected_scores = [("Wednesday", 100.0), ("Saturday", 20.0)]
    from_clause = (
        f"{database}.fact_wellness_kpi JOIN {database}.dim_date USING (date_key)"
    )
    assert_rows(
        spark.sql(f"SELECT day_name, wellness_score FROM {from_clause}"),
        expected_scores,
    )
    assert_rows(
        build_weekday_report(spark).select("day_name", "mean_wellness_score"),
        expected_scores,
    )
    for feed, user in (("activity", "x" * 51), ("sleep", "y" * 51)):
        assert_rows(
            spark.read.parquet(f"{warehouse.root}/oversized_ids/{feed}").select(
                "user_id"
            ),
            [(user,)],
        )
    with pytest.raises(StrideLakeError, match="belongs to"):
        create_tables(spark, Warehouse(f"{warehouse.root} too"), database)


def test_incremental_merge_matches_full_load(spark, warehouse, tmp_path):
    full_load_warehouse = Warehouse(str(tmp_path / "whole"))
    load_star(
        make_df(spark, BRONZE_SCHEMA, REPORTS),
        make_df(spark, RAW_SLEEP_SCHEMA, SLEEP_RECORDS),
        full_load_warehouse,
    )
    update_star(
        make_df(spark, BRONZE_SCHEMA, [REPORTS[0], report("b", "3/2/2024", 1)]),
        make_df(spark, RAW_SLEEP_SCHEMA, []),
        warehouse,
    )
    update_star(
        make_df(spark, BRONZE_SCHEMA, REPORTS[1:]),
        make_df(spark, RAW_SLEEP_SCHEMA, SLEEP_RECORDS),
        warehouse,
    )
    for merged_df, expected_df in zip(
        warehouse.read(spark).values(), full_load_warehouse.read(spark).values()
    ):
        assert_rows(merged_df, to_tuples(expected_df))


def test_repair_fixes_keys_and_quarantines_unrepairable_rows(spark, warehouse):
    def make_activity_row(user, date_key, steps):
        return {
            "activity_id": "same",
            "user_id": user,
            "date_key": date_key,
            "total_steps": steps,
        }

    user_rows = [
        ("a", date(2024, 1, 9)),
        ("a", None),
        ("idle", None),
        (None, date(2024, 1, 1)),
    ]
    repairable_rows = [
        make_activity_row("a", 20240102, 100),
        make_activity_row("a", 20240102, 5000),
        make_activity_row("unlisted", 20240104, 7),
    ]
    unrepairable_rows = [
        make_activity_row(None, 20240102, 1),
        make_activity_row("x" * 51, 20240102, 2),
        make_activity_row("a", None, 3),
        make_activity_row("a", 20240230, 4),
    ]
    rows_by_schema = {
        STORED_USERS_SCHEMA: user_rows,
        STORED_ACTIVITY_SCHEMA: repairable_rows + unrepairable_rows,
        STORED_SLEEP_SCHEMA: [(None, "a", 20240102, 1, 480, 490)],
    }
    repair_star(
        *[make_df(spark, schema, rows) for schema, rows in rows_by_schema.items()],
        warehouse,
    )

    tables = warehouse.read(spark)
    assert_rows(get_violations(tables), [])
    assert_rows(
        tables["dim_user"],
        [("a", date(2024, 1, 2)), ("idle", None), ("unlisted", date(2024, 1, 4))],
    )
    repaired_df = tables["fact_daily_activity"].select("activity_id", "total_steps")
    assert_rows(repaired_df, [("a_20240102", 5000), ("unlisted_20240104", 7)])
    assert_rows(
        tables["fact_wellness_kpi"].select("wellness_score"), [(75.0,), (0.035,)]
    )
    quarantined_df = spark.read.parquet(f"{warehouse.root}/beyond_repair/activity")
    assert_rows(quarantined_df.select("total_steps"), [(1,), (2,), (3,), (4,)])


def test_all_declared_keys_are_validated(spark):
    orphan_row = {
        "user_id": "ghost",
        "date_key": 19990101,
        "activity_id": "same",
        "sleep_id": "same",
    }
    rows = {
        True: [orphan_row, orphan_row, {}],
        False: [{"user_id": "a", "date_key": 20240101}] * 2 + [{}],
    }
    tables = {
        table.name: make_df(spark, table.schema, rows[table.is_fact])
        for table in star.STAR_TABLES
    }
    expected = [
        (t.name, rule, 1)
        for t in star.STAR_TABLES
        if t.primary_key
        for rule in ("null_key", "repeated_key")
    ]
    expected += [
        (t.name, rule, 2)
        for t in star.STAR_TABLES
        if t.is_fact
        for rule in ("unknown_user", "unknown_date")
    ]
    assert_rows(get_violations(tables), expected)
    expected_totals = [
        (table, sum(count for name, _, count in expected if name == table))
        for table in tables
    ]
    assert_rows(
        compute_control_totals(tables).select("table_name", "key_violations"),
        expected_totals,
    )


def test_sentinel_date_key_adds_one_dim_date_row_for_weekday_report(spark):
    activity_row = {"user_id": "a", "date_key": 20240101, "total_steps": 10_000}
    rows_by_schema = {
        STORED_USERS_SCHEMA: [("a", None)],
        STORED_ACTIVITY_SCHEMA: [activity_row],
        STORED_SLEEP_SCHEMA: [{**activity_row, "date_key": 99991231}],
    }
    tables = build_conformed_star(
        *[make_df(spark, schema, rows) for schema, rows in rows_by_schema.items()]
    )
    assert_rows(tables["dim_date"].select("date_key"), [(20240101,), (99991231,)])
    register_views(tables)
    assert_rows(
        build_weekday_report(spark).select("day_name", "mean_wellness_score"),
        [("Monday", 50.0)],
    )


def test_star_feed_preserves_key_constraints_after_each_batch(spark, warehouse):
    late_reports = [report("b", "2/26/2024", 7), report("b", "3/2/2024", 9999)]
    for batch in (REPORTS, late_reports, late_reports):
        add_reports(make_df(spark, BRONZE_SCHEMA, batch), warehouse)
        assert_rows(get_violations(warehouse.read(spark)), [])
    tables = warehouse.read(spark)
    assert_rows(
        tables["dim_user"], [("a", date(2024, 2, 28)), ("b", date(2024, 2, 26))]
    )
    assert_rows(
        tables["fact_daily_activity"].select("total_steps"), [(10_000,), (4000,), (7,)]
    )
    assert tables["dim_date"].count() == 6


def test_new_user_on_existing_date_does_not_rewrite_dimensions(spark, warehouse):
    for batch in (REPORTS, [report("c", "3/1/2024", 1), report("a", "3/1/2024", 1)]):
        add_reports(make_df(spark, BRONZE_SCHEMA, batch), warehouse)
    assert_rows(
        warehouse.table(star.DIM_USER).read(spark).select("user_id"),
        [("a",), ("b",), ("c",)],
    )
    assert not Path(warehouse.root, "_superseded").exists()


def test_late_report_rewrites_only_affected_user_bucket(spark, warehouse):
    add_reports(
        make_df(
            spark,
            BRONZE_SCHEMA,
            [report(f"u{n}", f"3/{1 + n % 2}/2024", 1) for n in range(40)],
        ),
        warehouse,
    )
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    add_reports(make_df(spark, BRONZE_SCHEMA, [report("u1", "3/1/2024", 1)]), warehouse)
    (replaced_file,) = files_before - set(Path(warehouse.root).rglob("*.parquet"))
    assert (
        replaced_file.parent.name.startswith("user_bucket=") and len(files_before) > 20
    )
    expected_first_seen = {f"u{n}": date(2024, 3, 1 + n % 2) for n in range(40)} | {
        "u1": date(2024, 3, 1)
    }
    assert_rows(warehouse.table(star.DIM_USER).read(spark), expected_first_seen.items())


def test_merge_users_is_idempotent(spark, warehouse):
    early_date = date(2024, 1, 1)
    late_date = date(2024, 2, 1)
    users_table = warehouse.table(star.DIM_USER)
    users_table.replace(
        make_df(
            spark,
            STORED_USERS_SCHEMA,
            [
                ("moved", late_date),
                ("filled", None),
                ("same", early_date),
                (None, early_date),
            ],
        )
    )
    updates_df = make_df(
        spark,
        STORED_USERS_SCHEMA,
        [
            ("moved", early_date),
            ("filled", early_date),
            ("same", late_date),
            ("new", early_date),
        ],
    )
    expected_actions = {
        "moved": "updated",
        "filled": "updated",
        "same": "unchanged",
        "new": "inserted",
    }
    assert_rows(
        merge_users(users_table, updates_df),
        [(user, early_date, action) for user, action in expected_actions.items()],
    )
    assert_rows(
        merge_users(users_table, updates_df),
        [(user, early_date, "unchanged") for user in expected_actions],
    )
    assert_rows(
        users_table.read(spark), [(user, early_date) for user in expected_actions]
    )


OLD_SLEEP_ROWS = [("a_1", "a", 20240101, 1, 100, 100)] * 2
RETAINED_SLEEP_ROWS = [
    ("b_1", "b", 20240101, 1, 2, 3),
    (None, None, 20240101, 1, 2, 3),
    ("c", "a", None, 1, 2, 3),
    ("d", "a", 0, 1, 2, 3),
]
NEW_SLEEP_ROWS = [
    ("a_20240101", "a", 20240101, None, 400, 420),
    ("a_20240102", "a", 20240102, 1, 410, 430),
]


@pytest.fixture
def sleep_fact(spark, warehouse) -> ParquetTable:
    fact_table = warehouse.table(star.FACT_SLEEP)
    fact_table.replace(
        make_df(spark, STORED_SLEEP_SCHEMA, OLD_SLEEP_ROWS + RETAINED_SLEEP_ROWS)
    )
    return fact_table


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, sleep_fact):
    unaffected_files = set(Path(sleep_fact.path, "date_key=0").iterdir())
    for expected_actions in (("replaced", "inserted"), ("replaced", "replaced")):
        result_df = upsert_fact(
            sleep_fact, make_df(spark, STORED_SLEEP_SCHEMA, NEW_SLEEP_ROWS)
        )
        assert_rows(
            result_df,
            [
                (*row, action)
                for row, action in zip(
                    NEW_SLEEP_ROWS + RETAINED_SLEEP_ROWS,
                    expected_actions + ("kept",) * 4,
                )
            ],
        )
        assert_rows(sleep_fact.read(spark), NEW_SLEEP_ROWS + RETAINED_SLEEP_ROWS)
    assert set(Path(sleep_fact.path, "date_key=0").iterdir()) == unaffected_files


@pytest.mark.parametrize("renames", range(5))
def test_upsert_recovers_from_failure_at_any_step_without_data_loss(
    spark, sleep_fact, monkeypatch, renames
):
    original_rename = files.rename
    allowed_renames = iter(range(renames))

    def rename_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise OSError("lost the cluster")
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", rename_or_fail)
        upsert_fact(sleep_fact, make_df(spark, STORED_SLEEP_SCHEMA, NEW_SLEEP_ROWS))

    upsert_fact(sleep_fact, make_df(spark, STORED_SLEEP_SCHEMA, NEW_SLEEP_ROWS))
    assert_rows(sleep_fact.read(spark), NEW_SLEEP_ROWS + RETAINED_SLEEP_ROWS)


def test_replace_leaves_table_unchanged_when_computation_fails(spark, sleep_fact):
    with pytest.raises(Exception, match="bad input"):
        sleep_fact.replace(
            sleep_fact.read(spark).withColumn(
                "sleep_id", raise_error("bad input").cast("string")
            )
        )
    assert_rows(sleep_fact.read_for_update(spark), OLD_SLEEP_ROWS + RETAINED_SLEEP_ROWS)


def test_replace_backs_up_superseded_rows(spark, sleep_fact, warehouse):
    sleep_fact.replace(make_df(spark, STORED_SLEEP_SCHEMA, NEW_SLEEP_ROWS))
    (backup_dir,) = Path(warehouse.root, "_superseded", "fact_sleep").iterdir()
    assert_rows(
        ParquetTable(str(backup_dir), STORED_SLEEP_SCHEMA, "date_key").read(spark),
        OLD_SLEEP_ROWS + RETAINED_SLEEP_ROWS,
    )
    assert_rows(sleep_fact.read(spark), NEW_SLEEP_ROWS)
