"""Tests for timestamp, label and key formats. The malformed strings are synthetic."""

import random
import re
from datetime import date, datetime

from pyspark.sql import functions as F

from nightmiles.functions import clock, formats
from tests.awkward_data import INVALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS
from tests.support import utc_timestamp, frame, collect_rows

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


def parse_in_python(text):
    try:
        ts = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    is_valid = (
        TIMESTAMP_PATTERN.fullmatch(text)
        and abs(ts.utcoffset().total_seconds()) <= 18 * 3600
    )
    return ts if is_valid and text[11:13] != "24" else None


def parse_in_spark(spark, parse_expr, inputs):
    df = frame(spark, "text STRING", [(text,) for text in inputs])
    return dict(collect_rows(df.withColumn("value", parse_expr)))


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    rng = random.Random(0)
    inputs = {*INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS}
    for _ in range(20_000):
        characters = list(
            rng.choice(["2024-02-29T13:50:09Z"] * 9 + EDGE_CASE_TIMESTAMPS)
        )
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(len(characters))] = rng.choice(
                "012369-+:.TZ \t\x00é"
            )
        inputs.add("".join(characters))
    expected = {text: parse_in_python(text) for text in inputs}
    assert sum(value is not None for value in expected.values()) > 500
    assert parse_in_spark(spark, formats.parse_timestamp("text"), inputs) == expected


def test_truncated_marker_parses_as_midnight_or_null(spark):
    marker = "2020-09-14-12"
    prefixes = [marker[:length] for length in range(len(marker) + 1)]
    valid_cases = {
        marker: utc_timestamp("2020-09-14 12:00"),
        "2020-09-14": utc_timestamp("2020-09-14 00:00"),
    }
    expected = {**dict.fromkeys(prefixes), **valid_cases}
    assert (
        parse_in_spark(spark, formats.parse_marker(F.col("text")), prefixes) == expected
    )


def test_parse_count_accepts_only_ascii_digits_in_positive_int16_range(spark):
    valid_cases = {"1": 1, "32767": 32767, "0" * 50 + "12": 12}
    invalid_cases = dict.fromkeys(
        ["", "0", "32768", "+1", "-1", " 1", "1\n", "1.0", "١"]
    )
    assert parse_in_spark(
        spark, formats.parse_count(F.col("text")), [*valid_cases, *invalid_cases]
    ) == {**valid_cases, **invalid_cases}


def test_timestamp_renders_in_every_format(spark):
    ts_col = F.lit(utc_timestamp("2020-09-04 03:07:09.045999"))
    formatters = (formats.format_stamp, formats.format_report_time, formats.hour_key)
    assert spark.range(1).select(
        *(formatter(ts_col) for formatter in formatters)
    ).first() == (
        "2020-09-04T03:07:09Z",
        "2020-09-04T03:07:09.045Z",
        "rotations/year=2020/month=09/day=04/2020-09-04-03.csv",
    )


def test_formats_round_trip_for_every_hour_of_year(spark):
    hours_df = spark.range(366 * 24).select(
        clock.add_seconds(clock.midnight(date(2024, 1, 1)), F.col("id") * 3600).alias(
            "ts"
        )
    )
    formatted_df = hours_df.withColumn("stamp", formats.format_stamp("ts"))
    parse_exprs = (
        formats.parse_timestamp("stamp"),
        formats.parse_hour_key(formats.hour_key("ts")),
    )
    for parse_expr in parse_exprs:
        assert formatted_df.filter(~parse_expr.eqNullSafe(F.col("ts"))).isEmpty()
