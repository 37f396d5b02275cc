"""Topic dumps as files and folders, messages that are not one JSON object, and long-running streams."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest

from activitylake.plans import sensors
from activitylake.sources import files, topic
from activitylake.streaming import sensors as streams
from tests.conftest import tables

START = datetime.datetime(2026, 3, 2)


def reading(sensor: int, seconds: float) -> bytes:
    time = int(START.replace(tzinfo=datetime.timezone.utc).timestamp() + seconds)
    return f'{{"sensor_id": {sensor}, "temperature": 20, "humidity": 50, "timestamp": {time}}}'.encode()


def write(spark, path: str, values: list[bytes], parts: int = 1, mode: str = "append", first: int = 0) -> None:
    """Messages made up for the test, one a second."""
    rows = [(0, first + i, START + datetime.timedelta(seconds=first + i), 0, "sensor_data", None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, topic.MESSAGE_SCHEMA).repartition(parts).write.mode(mode).parquet(path)


@pytest.mark.parametrize(
    "job", [sensors.sensor_decode, sensors.sensor_message_quarantine, sensors.sensor_encode, sensors.sensor_window_means,
            sensors.sensor_late_arrivals, streams.sensor_landing_stream, streams.sensor_watermark_means, streams.sensor_complete_means],
)
def test_a_folder_of_part_files_gives_the_same_rows(spark, scratch, job):
    folder = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    topic.read_messages(spark, f"{tables('sf0.001')}/sensor_messages.parquet").repartition(4).write.parquet(f"{folder}/sensor_messages.parquet")
    expected = sorted(map(repr, job(spark, tables("sf0.001")).collect()))
    assert sorted(map(repr, job(spark, folder).collect())) == expected != []


def test_only_one_whole_object_is_a_reading(spark, scratch):
    one = reading(1, 0)
    bad = [one + b"}", one + b" " + one, one + b" junk", one + b"," + one, one + b',"x":' + one, one + b'],"list":[' + one, b"[" + one + b"]", b"1", b"", b"null", one[:-1]]
    good = [one, b" \n" + one + b"\t\n", one[:-1] + b', "list": {"last": [1, "}"]}}']
    folder = tempfile.mkdtemp(prefix="bad-", dir=scratch)
    write(spark, f"{folder}/sensor_messages.parquet", bad + good)
    found = {r["offset"]: r["reason"] for r in sensors.sensor_message_quarantine(spark, folder).collect()}
    assert found == {i: "malformed" for i in range(len(bad))}
    for job in (sensors.sensor_decode, streams.sensor_landing_stream):
        assert {r["offset"] for r in job(spark, folder).collect() if r["sensor_id"] == 1} == {len(bad) + i for i in range(len(good))}


def test_a_reading_from_the_future_does_not_close_windows(spark, scratch):
    base = tempfile.mkdtemp(prefix="ahead-", dir=scratch)
    source, out = f"{base}/topic", f"{base}/out"
    write(spark, source, [reading(1, 0), reading(1, 10**9)])
    streams.watermark_means(topic.stream_messages(spark, source), out, f"{base}/cp")
    write(spark, source, [reading(1, 60 * i) for i in range(30)], first=2)
    streams.watermark_means(topic.stream_messages(spark, source), out, f"{base}/cp")
    assert sum(r["readings"] for r in spark.read.parquet(out).collect()) == 1 + 19
    assert [r["offset"] for r in spark.read.parquet(out + "_ahead").collect()] == [1]


def test_batches_are_limited(spark, scratch):
    base = tempfile.mkdtemp(prefix="limit-", dir=scratch)
    write(spark, f"{base}/topic", [reading(i, i) for i in range(20)], parts=5)
    good, _ = streams.land(topic.stream_messages(spark, f"{base}/topic", files_per_batch=2), f"{base}/good", f"{base}/bad", f"{base}/cp")
    assert len([p for p in good.recentProgress if p["numInputRows"]]) == 3


def test_a_replaced_dump_starts_a_new_stream_and_added_files_resume(spark, scratch):
    folder = tempfile.mkdtemp(prefix="replaced-", dir=scratch)
    dump = f"{folder}/sensor_messages.parquet"
    offsets = lambda: sorted(r["offset"] for r in streams.sensor_landing_stream(spark, folder).collect())
    write(spark, dump, [reading(1, 0), reading(2, 1)])
    assert offsets() == [0, 1]
    write(spark, dump, [reading(3, 2)], first=2)
    assert offsets() == [0, 1, 2]
    write(spark, dump, [reading(4, 3)], mode="overwrite", first=7)
    assert offsets() == [7]


def test_a_stream_goes_on_when_its_oldest_file_has_expired(spark, scratch):
    folder = tempfile.mkdtemp(prefix="expired-", dir=scratch)
    dump = f"{folder}/sensor_messages.parquet"
    offsets = lambda: sorted(r["offset"] for r in streams.sensor_landing_stream(spark, folder).collect())
    write(spark, dump, [reading(1, 0)])
    oldest = glob.glob(f"{dump}/*.parquet")
    write(spark, dump, [reading(2, 1)], first=1)
    assert offsets() == [0, 1]
    for file in oldest:
        os.remove(file)
    write(spark, dump, [reading(3, 2)], first=2)
    assert offsets() == [0, 1, 2]


def test_resent_messages_land_once(spark, scratch):
    base = tempfile.mkdtemp(prefix="resent-", dir=scratch)
    for k, sensors_sent in enumerate([[1, 2, 1, 3], [2, 4], [1, 5, 5]]):  # each write is a batch of its own
        write(spark, f"{base}/topic", [reading(n, n) for n in sensors_sent], first=10 * k)
        streams.without_resent(topic.stream_messages(spark, f"{base}/topic"), f"{base}/out", f"{base}/cp")
    assert sorted(r.sensor_id for r in spark.read.parquet(f"{base}/out").collect()) == [1, 2, 3, 4, 5]
    sent = sensors.sensor_decode(spark, tables("sf0.001")).where("sensor_id is not null and timestamp is not null")
    landed = streams.sensor_readings_once(spark, tables("sf0.001"))
    columns = ["sensor_id", "timestamp", "temperature", "humidity"]
    assert set(map(tuple, landed.select(columns).collect())) == set(map(tuple, sent.select(columns).collect()))
    assert landed.count() < sent.count()


def test_silences_do_not_depend_on_the_order_of_reading(spark, scratch):
    base = tempfile.mkdtemp(prefix="silence-", dir=scratch)
    minutes = [0, 60, 121, 300, 500, 561]  # of sensor 1; a message of no sensor comes last
    rows = [(0, m, START + datetime.timedelta(minutes=m), 0, "sensor_data", None, reading(1, 0)) for m in minutes]
    rows += [(0, 9000, START + datetime.timedelta(minutes=622), 0, "sensor_data", None, b"{}")]
    for k in (4, 0, 6, 2, 1, 5, 3):  # each file is a batch of its own
        spark.createDataFrame([rows[k]], topic.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        streams.silence_alerts(topic.stream_messages(spark, f"{base}/topic"), f"{base}/out", f"{base}/cp")
    alerts = spark.read.parquet(f"{base}/out/alerts").where("version = 6").collect()
    at = lambda t: t and (t - START).total_seconds() / 60
    assert sorted((at(r.silent_since), at(r.back_at) or 0) for r in alerts) == [(60, 121), (121, 300), (300, 500), (500, 561), (561, 0)]


def test_a_saved_table_is_replaced_without_a_gap(spark, monkeypatch):
    files.save_table(spark, spark.range(3), "gap_probe")
    statements, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or sql(self, text, *a, **k))
    files.save_table(spark, spark.range(5), "gap_probe")
    assert not any("DROP" in s for s in statements) and spark.table("activitylake.gap_probe").count() == 5
    files.save_table(spark, spark.range(5).withColumnRenamed("id", "other"), "gap_probe")
    assert spark.table("activitylake.gap_probe").columns == ["other"]
