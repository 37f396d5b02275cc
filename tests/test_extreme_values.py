"""Values at the edge of their types, inputs that leave nothing, and what is handed to a live topic."""

from __future__ import annotations

import math
import os
import tempfile
from unittest import mock

from pyspark.sql import functions as F

from activitylake.functions import json_codec
from activitylake.operators.ordered import with_last, with_running_sum
from activitylake.plans import sensors, usage
from activitylake.sources import files, topic


def messages(spark, scratch, values: list[str]) -> str:
    """A folder with a topic dump of messages made up for the test."""
    folder = tempfile.mkdtemp(prefix="extreme-", dir=scratch)
    rows = [(0, i, None, 0, "sensor_data", None, v.encode()) for i, v in enumerate(values)]
    spark.createDataFrame(rows, topic.MESSAGE_SCHEMA).write.parquet(f"{folder}/sensor_messages.parquet")
    return folder


def test_infinite_readings_survive_publishing(spark, scratch):
    shape = '{{"sensor_id": 1, "temperature": {}, "humidity": {}, "timestamp": 5}}'
    pairs = [("1e60", "-1e60"), ("21.37", "-0.1"), ("1e-45", "3.4028235e38"), ("16777217", "0.30000001")]
    folder = messages(spark, scratch, [shape.format(*p) for p in pairs])
    decoded = sorted((r.temperature, r.humidity) for r in sensors.sensor_decode(spark, folder).collect())
    published = sorted((r.temperature, r.humidity) for r in sensors.sensor_topic_publish(spark, folder).collect())
    assert published == decoded and (math.inf, -math.inf) in published
    texts = [bytes(r.value).decode() for r in sensors.sensor_encode(spark, folder).collect()]
    assert any('"temperature":21.37,' in t for t in texts)


def test_silence_of_a_sensor_with_times_beyond_the_year_9999(spark, scratch):
    times = [1_770_637_200, 1_770_637_260, 1_770_637_200_000 - 60, 1_770_637_200_000]
    folder = messages(spark, scratch, [f'{{"sensor_id": 1, "timestamp": {t}}}' for t in times])
    report = sensors.sensor_health_report(spark, folder).select("longest_silence").first()
    assert report.longest_silence == times[2] - times[1]


def test_ordered_scans_look_both_ways(spark):
    rows = [("a", m * 1_700_000 + k, k) for m in range(5) for k in range(3)] + [("b", 7, 1)]
    frame = spark.createDataFrame(rows, "k string, seconds long, n int").withColumn("t", F.timestamp_seconds("seconds"))
    frame = with_running_sum(frame, "k", "t", "n", "total")
    frame = with_last(frame, "k", "t", F.when(F.col("n") == 1, F.col("seconds")), "following", following=True)
    got = {(r.k, r.seconds): (r.total, r.following) for r in frame.collect()}
    for k, seconds, _ in rows:
        later = [s for key, s, n in rows if key == k and s > seconds and n == 1]
        assert got[k, seconds] == (sum(n for key, s, n in rows if key == k and s <= seconds), min(later, default=None))


def test_reports_of_a_survey_without_complete_rows(spark, scratch):
    folder = tempfile.mkdtemp(prefix="incomplete-", dir=scratch)
    spark.createDataFrame([("1",) + (None,) * 13], usage.SURVEY_SCHEMA).write.parquet(f"{folder}/usage_survey.parquet")
    reports = usage.usage_report_set(spark, folder)
    assert reports.columns == ["report", "grp", "value"] and reports.count() == 0


def test_only_intermediate_tables_of_the_block_are_removed(spark, scratch):
    exists = lambda df: [os.path.exists(f.removeprefix("file://")) for f in df.inputFiles()]
    before = files.materialize(spark, spark.range(3), "removal_probe")
    with files.intermediates_removed(spark):
        within = files.materialize(spark, before, "removal_probe")
        kept = files.read_parquet(spark, files.write_parquet(within, tempfile.mkdtemp(prefix="kept-", dir=scratch) + "/table"))
        paths = within.inputFiles()
    assert paths and not any(os.path.exists(p.removeprefix("file://")) for p in paths)
    assert all(exists(before)) and all(exists(kept)) and kept.count() == 3


def test_what_a_live_topic_is_given(spark):
    options = topic.kafka_options("host:9092", "readings", "latest")
    assert options == {"kafka.bootstrap.servers": "host:9092", "subscribe": "readings", "startingOffsets": "latest"}
    session = mock.MagicMock()
    stream = topic.stream_kafka(session, options)
    session.readStream.format.assert_called_once_with("kafka")
    session.readStream.format().options.assert_called_once_with(**options)
    assert stream is session.readStream.format().options().load()

    values = mock.MagicMock(columns=["partition", "offset", "value"])
    topic.write_kafka(values, "host:9092", "readings")
    values.select.assert_called_once_with("value")
    writer = values.select().write.format
    writer.assert_called_once_with("kafka")
    given = dict(c.args for c in writer().option.mock_calls + writer().option().option.mock_calls if len(c.args) == 2)
    assert given == {"kafka.bootstrap.servers": "host:9092", "topic": "readings"}
    assert json_codec.READING_FIELDS == ["sensor_id", "temperature", "humidity", "timestamp"]
