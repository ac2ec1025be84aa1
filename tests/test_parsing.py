"""Boundary tests for raw string parsing, date keys, scores and labels."""

from __future__ import annotations

import math
import random
import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from stridelake.functions import dates, labels, parsing, scores
from stridelake.functions.aggregates import pearson
from tests.building import parse_utc, make_df
from tests.comparing import assert_rows

MARCH_5 = date(2024, 3, 5)


def assert_parse_results(spark, sql_type, column_fn, valid, invalid=()):
    expected = [*valid.items(), *[(value, None) for value in (*invalid, None)]]
    input_df = make_df(spark, f"value {sql_type}", [(value,) for value, _ in expected])
    assert_rows(input_df.withColumn("result", column_fn(col("value"))), expected)


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_integer(spark, any_ansi_mode):
    valid = {
        "0": 0,
        "-0": 0,
        "+7": 7,
        "007": 7,
        " \t12\r\n": 12,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid = ["", " ", "+", "12.5", "12.0", "1e3", "1,234", "1 2", "2147483648"]
    invalid += ["\uff11", "\x001", "1\x7f", "1\xa0"]
    assert_parse_results(spark, "string", parsing.parse_integer, valid, invalid)


def test_parse_decimal(spark, any_ansi_mode):
    valid = {
        "1": 1.0,
        ".5": 0.5,
        "5.": 5.0,
        "-2.5e-1": -0.25,
        "2.141E+03": 2141.0,
        " 3 ": 3.0,
        "1e308": 1e308,
    }
    invalid = ["", ".", "e3", "1e", "1e999", "-1e999", "NaN", "Infinity", "inf"]
    invalid += ["1d", "1f", "0x1p3", "1,5", "2 kcal"]
    assert_parse_results(
        spark, "string", parsing.parse_decimal, valid, [*invalid, "9" * 2500]
    )


def test_numeric_parsers_match_grammar_on_random_strings(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("001199+-.eE \t\v\f\nd\x1c", k=rng.randrange(1, 7)))
        for _ in range(30_000)
    }

    def build_cases(pattern, cast):
        parsed = {
            text: cast(text)
            for text in texts
            if re.fullmatch(rf"\s*[+-]?{pattern}\s*", text, re.ASCII)
        }
        finite = {text: value for text, value in parsed.items() if math.isfinite(value)}
        return finite, texts - finite.keys()

    assert_parse_results(
        spark, "string", parsing.parse_integer, *build_cases(r"\d+", int)
    )
    assert_parse_results(
        spark,
        "string",
        parsing.parse_decimal,
        *build_cases(r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float),
    )


def test_parse_activity_date(spark, any_ansi_mode):
    valid = {
        "3/5/2024": MARCH_5,
        "03/05/2024": MARCH_5,
        "2/29/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = ["", "2/29/2023", "13/1/2024", "0/1/2024", "1/1/0000"]
    invalid += ["3/5/24", "003/5/2024", "2024-03-05", "3/5/2024\n"]
    assert_parse_results(spark, "string", parsing.parse_activity_date, valid, invalid)


def test_parse_sleep_date(spark, any_ansi_mode):
    valid = [
        "3/5/2024",
        "03/05/2024 12:00:00 AM",
        "3/5/2024 11:59:59 PM",
        "2024-03-05",
        "2024-03-05 23:59:59",
    ]
    invalid = [
        "last night",
        "2024-3-5",
        "2024-02-30",
        "2024-03-05T00:00:00",
        "2024-03-05 24:00:00",
    ]
    invalid += [
        "3/5/2024 13:00:00 PM",
        "3/5/2024 1:00:00 am",
        "3/5/2024 13:00:00",
        "3/5/2024 ",
    ]
    assert_parse_results(
        spark,
        "string",
        parsing.parse_sleep_date,
        dict.fromkeys(valid, MARCH_5),
        invalid,
    )


def test_sender_timestamps_are_parsed_as_utc(spark, any_ansi_mode):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-05T23:59:59.5",
        "2024-03-05T00:00:00.000001",
    ]
    valid = {text: parse_utc(text) for text in timestamps}
    invalid = [
        "",
        "not set",
        "2024-03-05",
        "2024-03-05 08:00:00",
        "2024-02-30T08:00:00",
        "2024-03-05T24:00:00",
    ]
    invalid += [
        "2024-03-05T08:00:00.",
        "2024-03-05T08:00:00.1234567",
        "2024-03-05T08:00:00+02:00",
    ]
    assert_parse_results(spark, "string", parsing.parse_sender_clock, valid, invalid)


def test_date_keys(spark, any_ansi_mode):
    valid = {
        20240305: MARCH_5,
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        0,
        -20240305,
        2024035,
        9991231,
        20230229,
        20231131,
        20241301,
        20240001,
        20240100,
        2**31 - 1,
    ]
    assert_parse_results(spark, "int", dates.date_from_key, valid, invalid)
    assert_parse_results(
        spark, "date", dates.date_key, {day: key for key, day in valid.items()}
    )


def test_arrival_dates_are_utc(spark):
    cases = {
        parse_utc("2024-03-05"): MARCH_5,
        parse_utc("2024-03-05T23:59:59.999999"): MARCH_5,
    }
    assert_parse_results(
        spark,
        "timestamp",
        dates.utc_date,
        {**cases, parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31)},
    )


def test_weeks_start_on_monday(spark):
    assert_parse_results(
        spark,
        "date",
        dates.week_start,
        {date(2024, 3, 4): date(2024, 3, 4), date(2023, 1, 1): date(2022, 12, 26)},
    )


def test_day_and_month_names_handle_date_skipped_by_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    assert_parse_results(
        spark,
        "date",
        dates.day_name,
        {date(1994, 12, 31): "Saturday", MARCH_5: "Tuesday"},
    )
    assert_parse_results(
        spark,
        "date",
        dates.month_name,
        {date(1994, 12, 31): "December", MARCH_5: "March"},
    )


def test_label_buckets_include_their_lower_bound(spark):
    assert_parse_results(
        spark,
        "double",
        labels.user_segment,
        {4999.9: "Sedentary", 5000.0: "Active", 10_000.0: "Power User"},
    )
    assert_parse_results(
        spark,
        "int",
        labels.activity_level,
        {-1: "Sedentary", 9999: "Active", 10_000: "Highly Active"},
    )
    assert_parse_results(
        spark,
        "double",
        labels.engagement,
        {179.9: "Low", 180.0: "Medium", 240.0: "High"},
    )


def test_scores_are_100_on_target_and_uncapped(spark):
    assert_parse_results(
        spark,
        "int",
        lambda steps: scores.activity_score(steps, lit(960)),
        {10_000: 100.0, 30_000: 200.0},
    )
    composite = partial(
        scores.composite_score, very_active_minutes=lit(60), minutes_asleep=lit(420)
    )
    assert_parse_results(spark, "int", composite, {10_000: 100.0, 20_000: 140.0})
    assert_parse_results(
        spark,
        "int",
        lambda steps: scores.steps_sleep_score(steps, lit(480)),
        {10_000: 100.0, 0: 50.0},
    )


def test_score_cap_preserves_nulls(spark):
    capped = partial(
        scores.composite_score,
        very_active_minutes=lit(60),
        minutes_asleep=lit(420),
        cap=100,
    )
    assert_parse_results(spark, "int", capped, {0: 60.0, 20_000: 100.0})


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0)], [(0.1, float(y)) for y in range(23)]]
)
def test_correlation_is_null_without_variance(spark, rows):
    assert_rows(
        make_df(spark, "x double, y double", rows)
        .repartition(3)
        .agg(pearson("x", "y")),
        [(None,)],
    )
