"""Column functions on hand-written values, odd ones included."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from activitylake.functions import json_codec
from activitylake.functions.flags import flag_to_boolean, flag_to_double
from activitylake.functions.numbers import parse_decimal, parse_whole
from activitylake.functions.text import contains_text
from activitylake.plans import sensors


def column_values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DECIMALS = [
    ("45,000", None), ("52000.75", 52000.75), (" 42", 42.0), ("1e2", 100.0), ("abc", None),
    ("seven", None), ("", None), (None, None), ("-5", -5.0), ("+3.5e-1", 0.35), (".5", 0.5),
    ("5.", 5.0), ("NaN", None), ("Infinity", None), ("1 2", None), ("\t7\n", 7.0), (" 1200 ", 1200.0),
]


def test_parse_decimal(spark):
    got = column_values(spark, [v for v, _ in DECIMALS], parse_decimal)
    assert got == [e for _, e in DECIMALS]


WHOLES = [
    ("300", 300.0), ("301", 301.0), (" +301 ", 301.0), ("-5", -5.0), ("12.5", None), ("1e3", None),
    ("nan", None), ("abc", None), ("", None), (None, None), ("99999999999999999999999", 1e23),
]


def test_parse_whole(spark):
    got = column_values(spark, [v for v, _ in WHOLES], parse_whole)
    assert got == [e for _, e in WHOLES]


def test_flags(spark):
    values = ["TRUE", "True", "true", "FALSE", "false", "yes", "1", " TRUE", "", None, "2500.5", " 1200 ", "junk"]
    assert column_values(spark, values, flag_to_boolean) == [
        True, True, True, False, False, False, False, False, False, False, False, False, False,
    ]
    assert column_values(spark, values, flag_to_double) == [
        1.0, 1.0, 1.0, 0.0, 0.0, None, 1.0, None, None, None, 2500.5, 1200.0, None,
    ]


def test_flag_on_boolean_column(spark):
    assert column_values(spark, [True, False, None], flag_to_boolean, "boolean") == [True, False, False]


def test_contains_ignores_case_only(spark):
    values = ["Amazing view", "so AMAZING", "ámazing", "a maze", None, "AmAzInGly", "amaz.ng"]
    got = column_values(spark, values, lambda c: contains_text(c, "amazing", ignore_case=True))
    assert got == [True, True, False, False, False, True, False]
    got = column_values(spark, ["a.b", "axb"], lambda c: contains_text(c, "a.b"))
    assert got == [True, False]


# Sensor message values, made up for the test.
MESSAGES = [
    b'{"sensor_id": 12, "temperature": 22.66, "humidity": 33.91, "timestamp": 1772409647}\n',
    b'{"timestamp": 1772409600, "humidity": 40, "sensor_id": 3, "temperature": 85, "battery": 0.9}',
    b'{"sensor_id": "12", "temperature": 22, "humidity": null, "timestamp": 1772409647.5}',
    b'{"sensor_id": 0, "temperature": -40}',
    b'{"sensor_id": 3', b"", b"null", b"[]", b"{}", b"hello", b"\xff\xfe{}", b'{"a": 1} junk',
    b"{'sensor_id': 3, 'timestamp': 1772409600}", b'{"sensor_id": 3, "temperature": NaN, "timestamp": 1}',
]


def test_decode_and_reasons(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "offset long, value binary")
    rows = (
        json_codec.with_reading(df, problem=True).orderBy("offset")
        .select("sensor_id", "temperature", "humidity", "timestamp", "reason").collect()
    )
    first = rows[0]
    assert first["sensor_id"] == 12 and abs(first["temperature"] - 22.66) < 1e-4
    assert first["timestamp"] == datetime.datetime(2026, 3, 2, 0, 0, 47)
    assert first["reason"] is None
    assert rows[1]["sensor_id"] == 3 and rows[1]["temperature"] == 85.0 and rows[1]["reason"] is None
    assert rows[2]["sensor_id"] is None and rows[2]["temperature"] == 22.0
    assert rows[2]["timestamp"] is None and rows[2]["reason"] == "no_sensor"
    assert rows[3]["sensor_id"] == 0 and rows[3]["reason"] == "no_time"
    assert [r["reason"] for r in rows[4:]] == [
        "malformed", "malformed", "malformed", "malformed", "no_sensor", "malformed", "malformed", "malformed",
        "malformed", "malformed",
    ]
    assert all(r["temperature"] is None for r in rows[4:])


def test_messages_parsed_once_are_whole_objects(spark):
    # Made-up messages that begin or end like a flat object.
    shape = '{"sensor_id": 1, "timestamp": 5, "x": %s}'
    flat = [shape % x for x in ("1", "null", '"{"', '"]"', "tru", '"\t"')]
    other = [shape % x for x in ("{}", "[1]", '"}"', r'"\""', r'"\ud800"')]
    other += [shape % 1 + x for x in ("}", " {}", ',"y":1}', " ", "\n", "\f", "]")] + [" " + shape % 1, "\ufeff" + shape % 1]
    df = spark.createDataFrame([(i, t.encode(), t) for i, t in enumerate(flat + other)], "offset long, value binary, t string")
    checked = df.withColumns({"flat": json_codec._is_flat(F.col("t")), "whole": json_codec.is_json_object(F.col("t"))})
    rows = json_codec.with_reading(checked, problem=True).orderBy("offset").collect()
    assert [r.flat for r in rows] == [True] * len(flat) + [False] * len(other)
    assert [r.reason is None for r in rows] == [r.whole for r in rows]
    assert {r.whole for r in rows[: len(flat)]} == {r.whole for r in rows[len(flat) :]} == {True, False}


def test_encode_round_trips(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "offset long, value binary")
    messages = df.withColumn("partition", F.lit(0))
    decoded = sensors.decode(messages)
    encoded = sensors.encode(decoded)
    again = sensors.decode(encoded.withColumnRenamed("value", "value"))
    assert sorted(again.collect()) == sorted(decoded.where("timestamp IS NOT NULL").collect())
    payloads = [json.loads(bytes(r["value"])) for r in encoded.collect()]
    assert all(isinstance(p["timestamp"], int) for p in payloads)
    assert all(None not in p.values() for p in payloads)


@pytest.mark.parametrize("width", ["1 minute"])
def test_window_bounds_half_open(spark, width):
    rows = [(1, 20.0, 50.0, datetime.datetime(2026, 3, 2, 0, 0, 59)),
            (1, 30.0, 60.0, datetime.datetime(2026, 3, 2, 0, 1, 0)),
            (None, 10.0, 10.0, datetime.datetime(2026, 3, 2, 0, 0, 1)),
            (2, 10.0, 10.0, None)]
    df = spark.createDataFrame(rows, "sensor_id int, temperature double, humidity double, timestamp timestamp")
    out = sensors.window_means(df, width).orderBy("window_start", "sensor_id").collect()
    assert [(r["sensor_id"], r["avg_temperature"], r["readings"]) for r in out] == [
        (None, 10.0, 1), (1, 20.0, 1), (1, 30.0, 1),
    ]


def test_out_of_range_times_decode_to_null(spark):
    # Made-up messages with event times no timestamp can hold.
    values = [b'{"sensor_id": 1, "timestamp": 99999999999999}', b'{"sensor_id": 1, "timestamp": -99999999999999}',
              b'{"sensor_id": 1, "timestamp": 9223372036854}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    rows = json_codec.with_reading(df, problem=True).orderBy("offset").select("reason").collect()
    assert [r["reason"] for r in rows] == ["no_time", "no_time", None]
