"""Reports over time read their table once, and give the same results for odd rows."""

from __future__ import annotations

import tempfile

from activitylake.operators.row_versions import row_versions
from activitylake.plans import activities, sensors
from activitylake.sources import files
from tests.test_extreme_values import messages


def times_in_plan(df, step: str) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count(step)


def test_health_report_decodes_each_message_once(spark, scratch):
    hour = 1_770_638_400  # a full hour; all readings are made up for the test
    shape = '{{"sensor_id": {}, "temperature": {}, "humidity": 50, "timestamp": {}}}'
    rows = [(1, 21, hour), (1, 21, hour), (1, 35, hour), (1, 21, hour + 3000), (1, 21, hour + 3700)]  # longest silence in an hour
    rows += [(2, 21, hour + 60), (2, "null", hour + 9000), (2, 21, hour + 9001)]  # and between two
    rows += [(3, 21, hour), (3, 22, hour), (4, 21, "null"), ("null", 21, hour)]
    report = sensors.sensor_health_report(spark, messages(spark, scratch, [shape.format(*r) for r in rows]))
    assert times_in_plan(report, "FileScan parquet") == 1
    found = {r.sensor_id: (r.messages, r.readings, r.out_of_range, r.longest_silence) for r in report.collect()}
    assert found == {1: (5, 4, 1, 3000), 2: (3, 3, 0, 8940), 3: (2, 2, 0, None)}


def test_sessions_shuffle_half_hours_not_activities(spark, scratch):
    # All activities are made up for the test.
    times = {
        "a": ["10:00:00", "10:00:00", "10:29:59", "10:59:59", "11:29:59.000001", "12:05:00", "12:34:00", "13:02:00"],
        "b": ["09:59:59.5", "10:29:59.5", "10:59:59.500001", "25:00:00"],
        None: ["10:00:00"],
    }
    rows = [(f"{user}{k}", user, f"2026-03-02T{t}Z") for user, own in times.items() for k, t in enumerate(own)]
    folder = tempfile.mkdtemp(prefix="sessions-", dir=scratch)
    spark.createDataFrame(rows, "_id string, user_id string, date string").write.parquet(f"{folder}/activity_docs.parquet")
    sessions = activities.user_sessions(spark, folder)
    assert times_in_plan(sessions, "FileScan parquet") == 1
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    found = sorted((r.user_id, str(r.session_start.time()), str(r.session_end.time()), r.activities) for r in sessions.collect())
    assert found == [
        ("a", "10:00:00", "10:59:59", 4),
        ("a", "11:29:59.000001", "11:29:59.000001", 1),
        ("a", "12:05:00", "13:02:00", 3),
        ("b", "09:59:59.500000", "10:29:59.500000", 2),
        ("b", "10:59:59.500001", "10:59:59.500001", 1),
    ]


def test_row_versions_read_the_table_once(spark, scratch):
    # Rows and changes are made up for the test.
    folder = tempfile.mkdtemp(prefix="versions-", dir=scratch)
    loaded = [("kept", ("1",)), ("same", ("1",)), ("put", ("1",)), ("gone", ("1",)), (None, ("1",))]
    spark.createDataFrame(loaded, "row_key string, f struct<a:string>").write.parquet(f"{folder}/table")
    changes = [(1, "put", "same", ("1",)), (2, "put", "put", ("2",)), (3, "delete", "gone", None), (4, "put", "new", ("3",)), (5, "put", "put", (None,))]
    log = spark.createDataFrame([(*c, None) for c in changes], "seq long, op string, row_key string, f struct<a:string>, logged_at timestamp")
    versions = row_versions(spark.read.parquet(f"{folder}/table"), log, {"f": ["a"]})
    assert not [root for root in files.input_roots(versions) if root.endswith(f"{folder}/table")]
    found = {(r.row_key, r.from_seq, r.until_seq, r.f.a) for r in versions.collect()}
    assert found == {
        ("kept", None, None, "1"), ("same", None, None, "1"), ("put", None, 2, "1"), ("put", 2, None, "2"),
        ("gone", None, 3, "1"), ("new", 4, None, "3"), (None, None, None, "1"),
    }
