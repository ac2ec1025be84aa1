"""Test data builders. All data is synthetic, including the corrupted payloads and files."""

from __future__ import annotations

import csv
import io
import json
import os
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stridelake.schemas import ACTIVITY_FIELDS, MESSAGE_FIELDS, SLEEP_MEASURES
from stridelake.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(","))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_tables(output_dir: Path, **rows_by_table: Iterable[Mapping | tuple]) -> str:
    """Write all source tables as Parquet. Tables with no rows provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def split_tables_into_files(
    tables_dir: str, output_dir: Path, num_files: int = 3
) -> str:
    """Copy each source table to a directory of part files with overlapping time ranges."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(table_path(tables_dir, name))
        target_dir = Path(table_path(str(output_dir), name))
        target_dir.mkdir()
        for part in range(num_files):
            pq.write_table(table[part::num_files], target_dir / f"part-{part}.parquet")
    return str(output_dir)


def write_archive(output_dir: Path, file_records: Iterable[Mapping]) -> str:
    """Write each record's `csv_text` to its `file_path` and set the mtime to `modified_at`."""
    for record in file_records:
        path = output_dir / record["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(record["csv_text"].encode())
        os.utime(path, (record["modified_at"].timestamp(),) * 2)
    return str(output_dir)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def report(
    user: str | None,
    day: str | None,
    steps: object,
    arrival: str = "2024-03-10",
    **overrides: str | None,
) -> dict:
    """Build a raw activity report with valid defaults, which the arguments can override."""
    defaults = {
        "calories": "2000",
        "very_active_minutes": "30",
        "sedentary_minutes": "960",
    }
    key = {"user_id": user, "activity_date": day, "kafka_timestamp": parse_utc(arrival)}
    return {
        **key,
        "total_steps": None if steps is None else str(steps),
        **defaults,
        **overrides,
    }


def make_message(offset: int, row: Mapping, partition: int = 0) -> dict:
    """Serialize a raw activity report as a Kafka message with a JSON payload."""
    body = {
        field.header: row[field.column]
        for field in MESSAGE_FIELDS
        if field.column in row
    }
    metadata = {
        "topic_offset": offset,
        "topic_partition": partition,
        "kafka_timestamp": row["kafka_timestamp"],
    }
    return {**metadata, "payload": json.dumps(body).encode()}


_USERS = [
    "u1",
    "u1",
    "u1",
    "u2",
    "u2",
    "u3",
    "U1",
    " u1",
    "007",
    "7",
    "",
    None,
    "a,b",
    'say "hi"',
    "back\\slash",
]
_USERS += [
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f3c3",
    "\uff5e",
    "x" * 50,
    "\U0001f3c3" * 50,
    "x" * 51,
    "null",
]
_BAD_DATES = [
    None,
    "",
    "2/30/2024",
    "2024-03-01",
    "3/1/24",
    " 3/1/2024",
    "13/1/2024",
    "1/1/0000",
    "3/1/2024 ",
]
_EDGE_CASE_INTEGERS = [
    None,
    "",
    "0",
    "-0",
    "-1",
    "+7",
    " 12\t",
    "12.5",
    "1e3",
    "\uff11",
    "2147483647",
    "2147483648",
    "1,234",
]
_EDGE_CASE_DECIMALS = [
    None,
    "",
    "0",
    "-0.0",
    "-1",
    ".5",
    "5.",
    "1e3",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1,5",
    " 2 ",
]
_BAD_PAYLOADS = [None, b"", b" ", b"null", b"[1]", b'[{"Id": "u1"}]']
_BAD_PAYLOADS += [b'{"Id": "u1"', b'{"Id": "u1"} x', b'{"Id": "\xff"}']
_FIRST_DAY = date(2023, 12, 24)


def _random_day(rng: random.Random) -> date:
    return _FIRST_DAY + timedelta(rng.choice([rng.randrange(12), rng.randrange(45)]))


def _format_slash_date(rng: random.Random, day: date) -> str:
    return rng.choice([f"{day.month}/{day.day}/{day.year}", day.strftime("%m/%d/%Y")])


def _random_steps(rng: random.Random) -> int:
    return rng.choice(
        [
            0,
            4999,
            5000,
            9999,
            10_000,
            10_000,
            rng.randrange(20_000),
            rng.randrange(20_000),
        ]
    )


def _random_raw_activity(rng: random.Random) -> dict:
    day = _random_day(rng)
    row = {"user_id": rng.choice(_USERS), "activity_date": _format_slash_date(rng, day)}
    if rng.random() < 0.1:
        row["activity_date"] = rng.choice(_BAD_DATES)
    for column, _, sql_type in ACTIVITY_FIELDS[2:]:
        if column == "total_steps":
            valid_value = _random_steps(rng)
        else:
            valid_value = (
                rng.randrange(3) * 70 if sql_type == "int" else rng.randrange(4) * 99.5
            )
        edge_case = rng.choice(
            _EDGE_CASE_INTEGERS if sql_type == "int" else _EDGE_CASE_DECIMALS
        )
        row[column] = edge_case if rng.random() < 0.15 else str(valid_value)
    lag = timedelta(
        days=rng.choice([-2, -1, 0, 1, 1, 1, 7, 8, 31]),
        minutes=rng.choice([0, 0, 30, 60, 91, 1439]),
    )
    return {
        **row,
        "ingestion_timestamp": rng.choice([None, "not set"]),
        "kafka_timestamp": parse_utc(day.isoformat()) + lag,
    }


def _random_raw_sleep(rng: random.Random) -> dict:
    day = _random_day(rng)
    valid_dates = [
        _format_slash_date(rng, day),
        f"{_format_slash_date(rng, day)} 12:00:00 AM",
        f"{_format_slash_date(rng, day)} 1:30:00 PM",
    ]
    valid_dates += [str(day), f"{day} 23:59:59"]
    invalid_dates = [
        None,
        "",
        f"{day} 24:00:00",
        f"{day}T00:00:00",
        f"{_format_slash_date(rng, day)} 13:00:00 PM",
        "2024-1-1",
    ]
    totals = {
        measure: rng.choice([None, 0, -1, 300, 300, 420, 480, 2**31 - 1])
        for measure in SLEEP_MEASURES
    }
    return {
        "user_id": rng.choice([*_USERS, "sleeper"]),
        "sleep_day": rng.choice(valid_dates * 5 + invalid_dates),
        **totals,
    }


def _random_fact_row(
    rng: random.Random, id_column: str, measure_types: Mapping[str, str]
) -> dict:
    user_id = rng.choice([*_USERS, "unlisted"])
    date_key = rng.choice(
        [int(_random_day(rng).strftime("%Y%m%d"))] * 60
        + [None, 0, -20240101, 20240230, 2024011, 202401011]
    )
    row = {
        id_column: rng.choice([f"{user_id}_{date_key}"] * 9 + [None]),
        "user_id": user_id,
        "date_key": date_key,
    }
    for column, sql_type in measure_types.items():
        edge_cases = (
            [None, -1, 0, 65_535]
            if sql_type == "int"
            else [None, float("nan"), float("inf"), -2.5]
        )
        valid_value = (
            _random_steps(rng) if column == "total_steps" else rng.randrange(600)
        )
        row[column] = rng.choice(edge_cases) if rng.random() < 0.15 else valid_value
    return row


def _random_wellness_row(rng: random.Random, activity_row: Mapping) -> dict:
    steps_only_score = (activity_row["total_steps"] or 0) / 200
    score = rng.choice(
        [
            steps_only_score,
            steps_only_score,
            steps_only_score + 0.0005,
            steps_only_score + 0.002,
            None,
            float("nan"),
        ]
    )
    date_key = rng.choice(
        [activity_row["date_key"]] * 20 + [20231201, 2**32 + 20240101]
    )
    level = rng.choice(
        ["Sedentary", "Active", "Highly Active", "active", " Active", None]
    )
    return {
        "user_id": activity_row["user_id"],
        "date_key": date_key,
        "wellness_score": score,
        "activity_level": level,
    }


def _random_csv_file(rng: random.Random, file_index: int) -> dict:
    fields = rng.choice(
        [
            list(ACTIVITY_FIELDS),
            rng.sample(ACTIVITY_FIELDS, 15),
            rng.sample(ACTIVITY_FIELDS, 13),
        ]
    )
    extra_columns = rng.sample(["Note", "calories", "Id", "a,b", ""], rng.randrange(3))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow([field.header for field in fields] + extra_columns)
    for _ in range(rng.choice([0, 5, 40])):
        row = _random_raw_activity(rng)
        record = [row[field.column] for field in fields] + extra_columns
        writer.writerow(rng.choice([record] * 8 + [record[:4], [*record, "surplus"]]))
    content = rng.choice(["", "\ufeff", "\ufeff\r\n"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )
    modified_at = parse_utc("2024-02-01") + timedelta(days=rng.choice([0, 0, 400]))
    return {
        "file_path": f"site {file_index % 3}/{file_index}+%.csv",
        "modified_at": modified_at,
        "csv_text": content,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality rows for all source tables so that ties, duplicates and boundary values are common."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[:40] + rows[:1] * 30, len(rows) + 70)

    activity_types = {field.column: field.sql_type for field in ACTIVITY_FIELDS[2:]}
    sleep_types = dict.fromkeys(SLEEP_MEASURES, "int")
    message_rows = add_duplicates([_random_raw_activity(rng) for _ in range(500)])
    messages = [
        make_message(offset // 3, row, offset % 3)
        for offset, row in enumerate(message_rows)
    ]
    for row, payload in zip(messages, [*_BAD_PAYLOADS, b"{}"]):
        row["payload"] = payload
    unparsed_row = {"kafka_timestamp": parse_utc("2024-01-01")}
    empty_files = [
        {"file_path": path, "modified_at": parse_utc("2024-02-01"), "csv_text": text}
        for path, text in (("empty.csv", ""), ("blank.csv", "\ufeff\r\n\n"))
    ]
    tables = {
        "activity_rows": add_duplicates(
            [_random_raw_activity(rng) for _ in range(500)]
        ),
        "bronze_activity": add_duplicates(
            [*(_random_raw_activity(rng) for _ in range(700)), unparsed_row]
        ),
        "sleep_rows": add_duplicates([_random_raw_sleep(rng) for _ in range(400)]),
        "topic_messages": messages,
        "activity_files": [
            _random_csv_file(rng, file_index) for file_index in range(20)
        ]
        + empty_files,
        "stored_users": [
            (
                rng.choice([*_USERS, "idle"]),
                rng.choice([None, _random_day(rng), _random_day(rng)]),
            )
            for _ in range(25)
        ],
        "stored_activity": add_duplicates(
            [_random_fact_row(rng, "activity_id", activity_types) for _ in range(700)]
        ),
        "stored_sleep": add_duplicates(
            [_random_fact_row(rng, "sleep_id", sleep_types) for _ in range(400)]
        ),
    }
    return tables | {
        "stored_wellness": [
            _random_wellness_row(rng, activity_row)
            for activity_row in tables["stored_activity"][:500]
        ]
    }


def generate_user_behavior_tables(
    seed: int, num_users: int = 400
) -> dict[str, list[dict]]:
    """Generate fact tables with per-user baselines, staggered sign-ups, missing days, churn and some edge-case rows."""
    rng = random.Random(seed)
    edge_case_tables = generate_edge_case_tables(seed)
    # Exclude 65,535-minute sleep outliers: a single one would dominate the squared error of any model.
    activity_rows = edge_case_tables["stored_activity"][:150]
    sleep_rows = [
        row
        for row in edge_case_tables["stored_sleep"][:50]
        if row["total_minutes_asleep"] != 65_535
    ]
    for user in range(num_users):
        baseline_steps = rng.lognormvariate(9, 0.5)
        weekend_factor = rng.uniform(0.6, 1.4)
        mean_sleep_minutes = rng.gauss(420, 55)
        for offset in range(rng.randrange(30), min(rng.randrange(25, 110), 66)):
            day = date(2023, 12, 1) + timedelta(offset)
            key = {"user_id": f"user {user}", "date_key": int(day.strftime("%Y%m%d"))}
            median_steps = baseline_steps * (
                weekend_factor if day.weekday() >= 5 else 1
            )
            if rng.random() < 0.9:
                activity_rows.append(
                    {
                        **key,
                        "total_steps": int(median_steps * rng.lognormvariate(0, 0.3)),
                    }
                )
            if rng.random() < 0.5:
                sleep_rows.append(
                    {
                        **key,
                        "total_minutes_asleep": int(rng.gauss(mean_sleep_minutes, 40)),
                    }
                )
    return {"stored_activity": activity_rows, "stored_sleep": sleep_rows}
