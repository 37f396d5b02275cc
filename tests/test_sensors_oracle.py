"""Sensor-topic jobs compared with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from activitylake.plans import sensors as s
from activitylake.streaming import sensors as streams
from tests.conftest import assert_same_rows, tables

TOPIC = ["sensor_messages"]

CASES = [
    (s.sensor_decode, s.SENSOR_DECODE_SQL),
    (s.sensor_message_quarantine, s.SENSOR_MESSAGE_QUARANTINE_SQL),
    (s.sensor_window_means, s.SENSOR_WINDOW_MEANS_SQL),
    (s.sensor_late_arrivals, s.SENSOR_LATE_ARRIVALS_SQL),
    (streams.sensor_landing_stream, s.SENSOR_LANDING_STREAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, tables(scale)), sql, tables(scale), TOPIC)
