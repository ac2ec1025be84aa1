"""Tests for message encoding, decoding and publishing. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from stridelake.errors import MissingInputError, StrideLakeError
from stridelake.operators.audits import compute_delivery_latency
from stridelake.operators.messages import decode_messages, filter_malformed_messages
from stridelake.plans.publish import publish_export
from stridelake.schemas import (
    ACTIVITY_FIELDS,
    MESSAGE_FIELDS,
    MESSAGES_SCHEMA,
    RAW_ACTIVITY_SCHEMA,
)
from stridelake.sources.csv_export import write_csv
from stridelake.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.building import parse_utc, make_df
from tests.comparing import assert_rows, to_tuples


def decode_payloads(spark, payloads):
    messages_df = make_df(
        spark, "topic_offset bigint, payload binary", enumerate(payloads)
    )
    decoded_df = decode_messages(messages_df).select(
        "topic_offset", "well_formed", "user_id", "total_steps"
    )
    return [row[1:] for row in sorted(to_tuples(decoded_df))]


def test_keys_are_top_level_and_case_sensitive_and_last_duplicate_wins(spark):
    cases = {
        rb' {"TotalSteps" : " 5 ",  "Id":""} ' + b"\r\n": ("", " 5 "),
        rb'{"id": "a", "Device": {"Id": "b", "TotalSteps": "1"}}': (None, None),
        rb'{"Id": "a", "Id": "b", "TotalSteps": "1", "TotalSteps": null}': ("b", None),
        b'{"\\u0049d": "caf\\u00e9 \\"x\\": \\\\"}': ('caf\xe9 "x": \\', None),
        rb'{"Id": "a", "_seal": "1", "_damage": "2"}': ("a", None),
        b"{ }": (None, None),
    }
    assert decode_payloads(spark, cases) == [
        (True, *fields) for fields in cases.values()
    ]


def test_unquoted_values_are_preserved_verbatim(spark):
    values = [
        "12",
        "-0",
        "1.50",
        "1e3",
        "-1E+400",
        "true",
        "123456789012345678901234567890",
        "[]",
    ]
    values += ['[1,  2.0, "]"]', '{ "a" : {"b": ["\\u0041\\"}"]} }']
    payloads = [
        f'{{"TotalSteps"{colon}{value} , "Id": "u"}}'.encode()
        for value in values
        for colon in (":", "\n: ")
    ]
    assert decode_payloads(spark, payloads) == [
        (True, "u", value) for value in values for _ in range(2)
    ]


def test_deeply_nested_or_large_unknown_fields_are_ignored(spark):
    extras = ["[" * depth + "]" * depth for depth in (17, 200, 1001, 50_000)] + [
        '{"Id":' * 1001 + "1" + "}" * 1001
    ]
    extras += [
        "7" * 1200,
        json.dumps(list(range(20_000))),
        json.dumps('"' * 20_000),
        f'0, "{"k" * 60_000}": 0',
    ]
    cases = {
        f'{{"Extra": {extra}, "Id": {user}, "TotalSteps": {steps}}}'.encode(): (
            True,
            user.strip('"'),
            steps,
        )
        for extra in extras
        for user, steps in (('"u"', "7"), ("1.10", "1e3"))
    }
    assert decode_payloads(spark, cases) == list(cases.values())
    assert filter_malformed_messages(
        make_df(spark, MESSAGES_SCHEMA, [{"payload": payload} for payload in cases])
    ).isEmpty()


def test_deeply_nested_or_large_known_fields_are_preserved_unless_malformed(spark):
    valid = ["[ " * 3000 + "1.0" + "]" * 3000, "9" * 1200]
    malformed = [
        "[" * 3000 + "]" * 2999 + "}",
        "[" * 3000 + "1 2" + "]" * 3000,
        "[" * 3000 + "]" * 3001,
    ]
    payloads = [f'{{"TotalSteps": {value}}}'.encode() for value in valid + malformed]
    assert (
        decode_payloads(spark, payloads)
        == [(True, None, value) for value in valid] + [(False, None, None)] * 3
    )


def test_malformed_payload_decodes_to_null_fields(spark):
    valid = b'{"Id": "u", "TotalSteps": "1"}'
    payloads = [
        valid[:-1],
        valid + b"x",
        valid + b"}",
        valid + valid,
        b"[" + valid + b"]",
    ]
    payloads += [valid[:-1] + b",}", b"\xef\xbb\xbf" + valid]
    payloads += [
        valid.replace(b'"', b"'"),
        valid.replace(b'"1"', b"NaN"),
        valid.replace(b'"1"', b"01"),
        b"}",
        b"null",
    ]
    payloads += [
        valid.replace(b"u", b"\xc3"),
        valid.replace(b"u", b"\n"),
        valid.replace(b'u"', b"\\q"),
    ]
    assert decode_payloads(spark, payloads) == [(False, None, None)] * len(payloads)


def reference_decode(payload: bytes):
    """Decode with Python's JSON parser, keeping non-string, non-null top-level values as raw text."""

    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        remaining = payload.decode().strip(" \t\r\n")
        if not isinstance(decoder.decode(remaining), dict):
            return False, None, None
    except ValueError:
        return False, None, None
    fields = {}
    while (remaining := remaining[1:].lstrip()).startswith('"'):
        key, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(remaining)
        fields[key] = (
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:].lstrip()
    return True, fields.get("Id"), fields.get("TotalSteps")


def test_decoding_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    seed_payloads = [
        b'{"Id": "u1", "TotalSteps": "12"}',
        b'{"Id":"a\\"b","N":{"Id":[1,"}"]},"TotalSteps":1.50}',
        b'{"Id": [ 0 ]}',
        b'{"Id":[[],{"a":[{}]}]}',
    ]
    tokens = [bytes([byte]) for byte in b'{}[]":,\\ \n\t0.e-\xff'] + [
        b"",
        b"",
        b"null",
        b'"Id":',
        b'": "',
    ]
    payloads = []
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    actual = decode_payloads(spark, payloads)
    assert [
        (payload, row)
        for payload, row in zip(payloads, actual)
        if row != reference_decode(payload)
    ] == []
    assert sum(well_formed for well_formed, *_ in actual) > 2000


def test_quarantine_reports_first_matching_reason(spark):
    reasons = {
        None: "null",
        b"": "empty",
        b'{"Id": "\xff"}': "encoding",
        b"\xed\xa0\x80": "encoding",
        b" ": "json",
    }
    messages_df = make_df(
        spark, MESSAGES_SCHEMA, [{"payload": payload} for payload in (*reasons, b"{}")]
    )
    assert_rows(
        filter_malformed_messages(messages_df).select("payload", "reason"),
        reasons.items(),
    )


def test_publish_round_trips_export_values(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi"',
        "a,b",
        "two\r\nlines",
        "back\\slash",
        "\U0001f3c3",
        "007",
        "007",
        "",
        None,
    ]
    rows = [{field.column: text for field in ACTIVITY_FIELDS} for text in texts]
    write_csv(
        make_df(spark, RAW_ACTIVITY_SCHEMA, rows),
        str(tmp_path / "export"),
        ACTIVITY_FIELDS[::-1],
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    sent_at = datetime(2024, 6, 1, 10, 30, tzinfo=timezone(timedelta(hours=2)))

    assert publish_export(
        spark, str(tmp_path / "export"), topic, sent_at, multiline=True
    ) == len(texts)

    published = [
        json.loads(payload)
        for (payload,) in to_tuples(topic.read(spark).select("payload"))
    ]
    metadata = {"ingestion_timestamp": "2024-06-01T08:30:00"}
    expected = [
        {**{field.header: text or "" for field in ACTIVITY_FIELDS}, **metadata}
        for text in texts
    ]
    assert sorted(published, key=lambda body: body["Id"]) == sorted(
        expected, key=lambda body: body["Id"]
    )


def test_republish_assigns_new_offsets_and_fills_missing_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("TotalSteps,Id\n1,a\n2,b\n")
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        publish_export(spark, str(tmp_path / "export.csv"), topic)
    messages = topic.read(spark).collect()
    assert len({(row.topic_partition, row.topic_offset) for row in messages}) == 4
    assert set(json.loads(messages[0].payload)) == {
        field.header for field in MESSAGE_FIELDS
    }


def test_nothing_is_published_without_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="not found"):
        publish_export(
            spark, str(tmp_path / "absent.csv"), FolderTopic(str(tmp_path / "topic"))
        )
    assert not (tmp_path / "topic").exists()


def test_latency_excludes_missing_and_future_sender_timestamps(spark):
    timestamps = [
        "2024-03-04T23:59:59",
        "2024-03-04T23:59:59.9995",
        "2024-03-05T00:00:00.000001",
        "not set",
        None,
    ]
    rows = [(timestamp, parse_utc("2024-03-05")) for timestamp in timestamps] + [
        (None, parse_utc("2024-03-06"))
    ]
    latency_df = compute_delivery_latency(
        make_df(spark, "ingestion_timestamp string, kafka_timestamp timestamp", rows)
    )
    assert_rows(
        latency_df.drop("arrival_date"),
        [(5, 2, 1, 500.0, 990.0, 1000), (1, 1, 0, None, None, None)],
    )


def test_kafka_urls_are_parsed_into_connector_options():
    topic = open_topic("kafka://a:9092,b:9092/activity")
    assert topic == KafkaTopic("a:9092,b:9092", "activity")
    assert topic.sink_options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "activity",
    }
    assert (
        topic.source_options.items()
        >= {"subscribe": "activity", "startingOffsets": "earliest"}.items()
    )
    assert (
        open_topic("kafka://a:9092/activity?startingOffsets=latest").source_options[
            "startingOffsets"
        ]
        == "latest"
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(StrideLakeError):
        open_topic("kafka://a:9092")


def test_missing_kafka_connector_error_names_the_package(spark):
    topic = open_topic("kafka://nowhere.invalid:9092/activity")
    for operation in (
        topic.subscribe,
        topic.read,
        lambda session: topic.publish(make_df(session, MESSAGES_SCHEMA, [])),
    ):
        with pytest.raises(StrideLakeError, match="spark-sql-kafka-0-10"):
            operation(spark)


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    messages_df = from_kafka_records(
        make_df(
            spark,
            schema,
            [(None, b"{}", "activity", 3, 17, parse_utc("2024-03-01"), 0)],
        )
    )
    assert messages_df.dtypes == make_df(spark, MESSAGES_SCHEMA, []).dtypes
    assert_rows(messages_df, [(17, 3, parse_utc("2024-03-01"), b"{}")])
