"""Jobs whose output is not fixed to one answer, checked against brute force on the real tables."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from activitylake import config
from activitylake.plans import sensors, usage
from activitylake.streaming import sensors as streams
from tests.conftest import tables

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quartiles_are_within_one_percent_of_rank(spark, scale):
    raw = usage.read_survey(spark, tables(scale)).collect()
    profile = {r["column_name"]: r for r in usage.usage_profile(spark, tables(scale)).collect()}
    assert sorted(profile) == sorted(usage.SURVEY_COLUMNS)
    for name in usage.SURVEY_COLUMNS:
        texts = [r[name] for r in raw]
        numbers = sorted(float(m.group(1)) for t in texts if t is not None and (m := NUMBER.match(t)))
        got = profile[name]
        assert got["non_null"] == sum(t is not None for t in texts)
        assert got["numeric"] == len(numbers)
        if not numbers:
            assert got["p50"] is None and got["mean"] is None
            continue
        assert got["min"] == numbers[0] and got["max"] == numbers[-1]
        assert math.isclose(got["mean"], sum(numbers) / len(numbers), rel_tol=1e-9)
        slack = 0.01 * len(numbers)
        for p, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            target = max(1, math.ceil(p * len(numbers)))
            ranks = [i + 1 for i, v in enumerate(numbers) if v == got[key]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (name, key)


def test_watermark_stream_emits_every_closed_window_once(spark):
    emitted = streams.sensor_watermark_means(spark, tables("sf0.001"))
    readings = sensors.decode(sensors.read_sensor_messages(spark, tables("sf0.001")))
    latest = readings.agg(F.max(F.unix_seconds("timestamp"))).first()[0]
    closed = sensors.window_means(readings).where(F.unix_seconds("window_end") <= latest - 600)
    assert emitted.count() == closed.count() > 0
    assert emitted.exceptAll(closed).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_messages_decode_to_the_same_readings(spark, scale):
    decoded = sensors.sensor_decode(spark, tables(scale))
    encoded = sensors.sensor_encode(spark, tables(scale))
    again = sensors.decode(encoded.select("partition", "offset", "value"))
    expected = decoded.where("timestamp IS NOT NULL")
    assert encoded.count() == expected.count()
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_clean_load_replaces_its_own_folder_but_never_its_input(spark):
    folder = f"{config.workspace_root(spark)}/usage_clean_load"
    usage.usage_clean_load(spark, tables("odd"))
    cleaned = usage.usage_clean_load(spark, tables("sf0.001"))
    profile = spark.read.parquet(f"{folder}/profile")
    with pytest.raises(ValueError, match="refusing"):
        usage.save_cleaned(spark, spark.read.schema(usage.SURVEY_SCHEMA).parquet(f"{folder}/cleaned"), folder)
    assert sorted(r["column_name"] for r in profile.collect()) == sorted(usage.SURVEY_COLUMNS)
    expected = usage.clean_survey(usage.read_survey(spark, tables("sf0.001")))
    assert cleaned.exceptAll(expected).count() == 0 and expected.exceptAll(cleaned).count() == 0


def test_landing_stream_quarantines_what_the_batch_job_lists(spark):
    from pyspark.sql import functions as F

    readings = streams.sensor_landing_stream(spark, tables("sf0.001"))
    folder = readings.inputFiles()[0].rsplit("/readings/", 1)[0]
    quarantine = spark.read.parquet(folder + "/quarantine")
    expected = sensors.sensor_message_quarantine(spark, tables("sf0.001"))
    assert quarantine.exceptAll(expected).count() == 0 and expected.exceptAll(quarantine).count() == 0
    total = readings.count() + quarantine.count()
    assert total == sensors.read_sensor_messages(spark, tables("sf0.001")).select(F.count("*")).first()[0]
