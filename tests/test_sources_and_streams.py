"""Writers, catalog replacement, key checks, CSV round trips and streaming restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from activitylake.operators.documents import DuplicateKeyError, check_keys
from activitylake.plans import sensors
from activitylake.sources import files, topic
from activitylake.streaming import sensors as streams


def fresh(scratch, name):
    return tempfile.mkdtemp(prefix=name + "-", dir=scratch)


def test_writer_refuses_its_own_input(spark, scratch):
    base = fresh(scratch, "guard")
    src = os.path.join(base, "t")
    spark.range(10).write.parquet(src)
    df = spark.read.parquet(src).where("id > 3")
    with pytest.raises(ValueError, match="refusing"):
        files.write_parquet(df, src, mode="overwrite")
    with pytest.raises(ValueError, match="refusing"):
        files.write_parquet(df, base, mode="overwrite")
    assert spark.read.parquet(src).count() == 10
    files.write_parquet(df, os.path.join(base, "out"))
    assert spark.read.parquet(os.path.join(base, "out")).count() == 6


def test_save_table_replaces_catalog_entry(spark):
    first = files.save_table(spark, spark.range(3), "replace_probe")
    second = files.save_table(spark, spark.range(5), "replace_probe")
    assert first.count() == 3 and second.count() == 5
    assert spark.table("activitylake.replace_probe").count() == 5


def test_key_check(spark):
    check_keys(spark.createDataFrame([("a",), ("b",)], "_id string"))
    with pytest.raises(DuplicateKeyError):
        check_keys(spark.createDataFrame([("a",), ("a",)], "_id string"))
    with pytest.raises(DuplicateKeyError):
        check_keys(spark.createDataFrame([("a",), (None,)], "_id string"))


def test_csv_round_trip_and_inference(spark, scratch):
    # Made-up survey answers with commas, quotes and a line break inside a field.
    rows = [("1", "30", 'says "hi", twice', "TRUE"), ("2", "41", "line one\nline two", "FALSE"), ("3", None, "", "true")]
    df = spark.createDataFrame(rows, "user_id string, age string, watch_reason string, owns_property string")
    path = os.path.join(fresh(scratch, "csv"), "survey")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema=files.all_text_schema(df.columns), line_breaks=True)
    # Quotes, commas and line breaks survive; an empty field reads back as NULL, as CSV readers do.
    expected = [("1", "30", 'says "hi", twice', "TRUE"), ("2", "41", "line one\nline two", "FALSE"), ("3", None, None, "true")]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)
    report = {r["column_name"]: r["data_type"] for r in files.schema_report(spark, files.read_csv(spark, path, infer=True, line_breaks=True)).collect()}
    assert report["user_id"] == "int" and report["age"] == "int" and report["owns_property"] == "boolean"


def make_messages(spark, folder, name, rows):
    """Write made-up topic messages ``(offset, value bytes)`` as one Parquet file in ``folder``."""
    df = spark.createDataFrame(
        [(0, off, datetime.datetime(2026, 3, 2), 0, "sensor_data", None, v) for off, v in rows],
        topic.MESSAGE_SCHEMA,
    )
    tmp = os.path.join(folder, "_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.link(os.path.join(tmp, part), os.path.join(folder, name))


def reading(sensor, temp, ts):
    return f'{{"sensor_id": {sensor}, "temperature": {temp}, "humidity": 50, "timestamp": {ts}}}'.encode()


def test_landing_is_exactly_once_across_restarts(spark, scratch):
    base = fresh(scratch, "landing")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    make_messages(spark, source, "m1.parquet", [(0, reading(1, 20, 1772409600)), (1, b"{broken"), (2, b"{}")])
    out, cp = os.path.join(base, "readings"), os.path.join(base, "quarantine")
    checkpoints = os.path.join(base, "cp")

    def run():
        streams.land(topic.stream_messages(spark, source), out, cp, checkpoints)
        return spark.read.parquet(out), spark.read.parquet(cp)

    good, bad = run()
    assert good.count() == 1 and sorted(r["reason"] for r in bad.collect()) == ["malformed", "no_sensor"]
    good, bad = run()
    assert good.count() == 1 and bad.count() == 2
    make_messages(spark, source, "m2.parquet", [(3, reading(2, 21, 1772409660)), (4, reading(1, 22, 1772409600))])
    good, bad = run()
    assert sorted(r["offset"] for r in good.collect()) == [0, 3, 4] and bad.count() == 2


def test_watermark_means_emit_closed_windows_once(spark, scratch):
    base = fresh(scratch, "means")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    t0 = 1772409600
    rows = [(i, reading(1 + i % 2, 20 + i % 5, t0 + 20 * i)) for i in range(60)]
    make_messages(spark, source, "m1.parquet", rows)
    out, checkpoints = os.path.join(base, "out"), os.path.join(base, "cp")
    streams.watermark_means(topic.stream_messages(spark, source), out, checkpoints, lateness="2 minutes")
    emitted = spark.read.parquet(out)
    batch = sensors.window_means(sensors.decode(topic.read_messages(spark, source)))
    latest = t0 + 20 * 59
    closed = batch.where(F.unix_seconds("window_end") <= latest - 120)
    assert sorted(emitted.collect()) == sorted(closed.collect())
    assert emitted.count() > 0


def test_encoded_readings_round_trip_through_a_topic_folder(spark, scratch):
    base = fresh(scratch, "publish")
    source = os.path.join(base, "in")
    os.makedirs(source)
    rows = [(0, reading(1, 20.5, 1772409600)), (1, b"junk"), (2, b'{"sensor_id": 4, "timestamp": 1772409601}')]
    make_messages(spark, source, "m.parquet", rows)
    decoded = sensors.decode(topic.read_messages(spark, source))
    published = os.path.join(base, "out")
    topic.write_messages(sensors.encode(decoded), published, "sensor_data")
    again = sensors.decode(topic.read_messages(spark, published))
    assert sorted(again.collect()) == sorted(decoded.where("timestamp IS NOT NULL").collect())


def test_complete_mode_revises_a_window_with_a_late_reading(spark, scratch):
    base = fresh(scratch, "complete")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    t0 = 1772409600
    make_messages(spark, source, "m1.parquet", [(0, reading(1, 20, t0)), (1, reading(1, 40, t0 + 3600))])
    checkpoints = os.path.join(base, "cp")
    query = streams.complete_means(topic.stream_messages(spark, source), "complete_probe", checkpoints, available_now=False)
    query.processAllAvailable()
    first = files.current_table(spark, "complete_probe").where("unix_seconds(window_start) = 1772409600").collect()
    make_messages(spark, source, "m2.parquet", [(2, reading(1, 40, t0 + 30))])
    query.processAllAvailable()
    query.stop()
    rows = files.current_table(spark, "complete_probe").where("unix_seconds(window_start) = 1772409600").collect()
    assert [(r["avg_temperature"], r["readings"]) for r in first] == [(20.0, 1)]
    assert [(r["avg_temperature"], r["readings"]) for r in rows] == [(30.0, 2)]


def test_watermark_drops_late_readings_and_keeps_open_windows(spark, scratch):
    base = fresh(scratch, "late")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    t0 = 1772409600
    make_messages(spark, source, "m1.parquet", [(i, reading(1, 20, t0 + 60 * i)) for i in range(11)])
    out, checkpoints = os.path.join(base, "out"), os.path.join(base, "cp")

    def run():
        streams.watermark_means(topic.stream_messages(spark, source), out, checkpoints, lateness="2 minutes")
        return {r["window_start"].timestamp() - t0: (r["avg_temperature"], r["readings"])
                for r in spark.read.parquet(out).collect()}

    first = run()
    assert sorted(first) == [60 * i for i in range(8)]
    # One reading for a window already emitted (too late), one for a window still open,
    # and one that moves the watermark on.
    make_messages(spark, source, "m2.parquet", [(11, reading(1, 100, t0 + 30)), (12, reading(1, 40, t0 + 500)),
                                                (13, reading(1, 20, t0 + 900))])
    second = run()
    assert second[0] == (20.0, 1)
    assert second[480] == (30.0, 2)
    # Windows that closed hold readings from 0 to 600 s; the one at 900 s is still open.
    assert sorted(second) == [60 * i for i in range(11)]


def test_wide_table_loads_from_csv(spark, scratch):
    from activitylake.plans import wide as wide_jobs

    # A made-up flat activity log: one id twice with equal rows, one twice with different rows.
    text = (
        "activity_id,user_id,platform,type,duration_seconds,search_term,date,details_video_id,"
        "details_title,details_post_id,details_content,details_reaction_type\n"
        "X-71,anna,YouTube,search,0,violin strings,2031-05-01T08:00:09,,,,,\n"
        "X-71,anna,YouTube,search,0,violin strings,2031-05-01T08:00:09,,,,,\n"
        "X-72,boris,YouTube,watch_time,61,,2031-06-30T23:59:01,clip-9,\"Knots, part 2\",,,\n"
        "X-90,carla,YouTube,watch_time,7,,2031-07-04T05:06:07,clip-4,Owls at night,,,\n"
        "X-90,carla,Facebook,watch_time,7,,2031-07-04T05:06:07,clip-4,Owls at night,,,\n"
    )
    folder = fresh(scratch, "flatcsv")
    with open(os.path.join(folder, "log.csv"), "w") as f:
        f.write(text)
    table, set_aside = wide_jobs.load_csv(spark, folder)
    got = {r["row_key"]: r for r in table.collect()}
    assert sorted(got) == ["X-71", "X-72"]
    assert got["X-71"]["activity"]["date"] == "2031-05-01T08:00:09"
    assert got["X-71"]["details"]["video_id"] == "nan"
    assert got["X-72"]["details"]["title"] == "Knots, part 2"
    assert [(r[0], r[1]) for r in set_aside.collect()] == [("X-90", 2)]


def test_documents_load_from_json_lines(spark, scratch):
    from activitylake.operators.documents import DuplicateKeyError
    from activitylake.plans import documents as doc_jobs

    # Made-up documents: an empty sub-document, a missing one, an extra field.
    lines = [
        '{"_id": "A1", "user_id": "U1", "type": "search", "details": {}, "duration_seconds": 0, "search_term": "x"}',
        '{"_id": "A2", "user_id": "U2", "type": "comment", "details": {"post_id": "P1", "content": "Nice"}, "extra": 1}',
        '{"_id": "A3", "user_id": "U3", "type": "watch_time", "duration_seconds": 87, "search_term": null}',
    ]
    folder = fresh(scratch, "docs")
    with open(os.path.join(folder, "docs.json"), "w") as f:
        f.write("\n".join(lines))
    docs = {r["_id"]: r for r in doc_jobs.load_json(spark, folder).collect()}
    assert docs["A1"]["details"] is not None and docs["A1"]["details"]["content"] is None
    assert docs["A2"]["details"]["content"] == "Nice" and docs["A2"]["duration_seconds"] is None
    assert docs["A3"]["details"] is None and docs["A3"]["duration_seconds"] == 87
    with open(os.path.join(folder, "more.json"), "w") as f:
        f.write(lines[0])
    with pytest.raises(DuplicateKeyError):
        doc_jobs.load_json(spark, folder)


def test_survey_reads_from_csv_and_checks_the_header(spark, scratch):
    from activitylake.plans import usage

    raw = usage.read_survey(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    folder = os.path.join(fresh(scratch, "surveycsv"), "survey")
    files.write_csv(raw, folder)
    back = usage.read_survey_csv(spark, folder)
    assert back.columns == usage.SURVEY_COLUMNS and back.count() == raw.count()
    # CSV cannot tell an empty field from a missing one; everything else survives.
    def norm(rows):
        return sorted(tuple(v if v != "" else None for v in r) for r in rows)

    assert norm(back.collect()) == norm(raw.collect())
    shuffled = os.path.join(fresh(scratch, "surveycsv"), "survey")
    files.write_csv(raw.select(*reversed(usage.SURVEY_COLUMNS)), shuffled)
    with pytest.raises(Exception):
        usage.read_survey_csv(spark, shuffled).collect()
