"""Sensor-topic jobs: decode, quarantine, re-encode and window the ``sensor_data`` topic.

Each message value is UTF-8 JSON with a sensor id, temperature, humidity
and an event time in whole epoch seconds. Resent copies of a message are
separate messages and are kept. Nothing is corrected: spikes and odd sensor
ids stay, so downstream users decide what to trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake import config
from activitylake.functions import json_codec
from activitylake.operators.ordered import by_hour, with_last
from activitylake.sources import files, topic

TOPIC_DUMP = "sensor_messages"
TOPIC_NAME = "sensor_data"
WINDOW = "1 minute"
NORMAL_TEMPERATURE = (20, 30)
NORMAL_HUMIDITY = (30, 70)


def read_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic dump among the tables."""
    return topic.read_messages(spark, config.table_path(tables_dir, TOPIC_DUMP))


def decode(messages: DataFrame) -> DataFrame:
    """One typed reading per message: ``partition, offset, sensor_id, temperature, humidity, timestamp``."""
    decoded = json_codec.with_reading(messages.select("partition", "offset", "value"))
    return decoded.select("partition", "offset", *json_codec.READING_FIELDS)


def triage(messages: DataFrame) -> DataFrame:
    """Decoded readings plus the raw value and ``reason`` (NULL for a usable reading)."""
    return json_codec.with_reading(messages.select("partition", "offset", "value"), problem=True)


def usable(triaged: DataFrame) -> DataFrame:
    """The usable readings of a triaged table: partition, offset and the decoded fields."""
    return triaged.where(F.col("reason").isNull()).select(
        "partition", "offset", *json_codec.READING_FIELDS
    )


def quarantined(triaged: DataFrame) -> DataFrame:
    """The messages of a triaged table that cannot give a reading, with the raw value and reason."""
    return triaged.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def encode(readings: DataFrame) -> DataFrame:
    """Readings with an event time back to JSON message bytes: ``partition, offset, value``."""
    value = json_codec.encode_reading(
        F.col("sensor_id"), F.col("temperature"), F.col("humidity"), F.col("timestamp")
    )
    return readings.where(F.col("timestamp").isNotNull()).select("partition", "offset", value.alias("value"))


def window_means(
    readings: DataFrame,
    width: str = WINDOW,
    keys: tuple[str, ...] = ("sensor_id",),
    measures: tuple[str, ...] = ("temperature", "humidity"),
    time: str = "timestamp",
) -> DataFrame:
    """Means per key in tumbling event-time windows ``[start, end)``; works on batch and streams.

    Rows without an event time fall in no window; a NULL key forms its own group.
    """
    grouped = readings.groupBy(F.window(F.col(time), width).alias("w"), *keys).agg(
        *[F.avg(m).alias(f"avg_{m}") for m in measures],
        F.count(F.lit(1)).alias("readings"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        *[f"avg_{m}" for m in measures],
        "readings",
    )


def late_arrivals(messages: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Per sensor: usable readings that reached the topic more than ``lateness_seconds``
    after their event time, and the largest such delay in seconds.

    This is the delay of each reading on its way. A stream's watermark instead follows
    the latest event time it has seen, so it may keep some of these readings. One aggregate with a map-side partial step.
    """
    triaged = json_codec.with_reading(
        messages.select("partition", "offset", F.col("timestamp").alias("arrival"), "value"), problem=True
    )
    delay = (F.unix_micros("arrival") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = triaged.where(F.col("reason").isNull()).select("sensor_id", delay.alias("delay"))
    return (
        late.where(F.col("delay") > F.lit(float(lateness_seconds)))
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("late_readings"), F.max("delay").alias("max_delay_seconds"))
    )


# --- jobs ---------------------------------------------------------------------------------------


def sensor_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into typed reading columns."""
    return decode(read_sensor_messages(spark, tables_dir))


def sensor_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot give a usable reading, with the first reason."""
    return quarantined(triage(read_sensor_messages(spark, tables_dir)))


def sensor_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings re-encoded as JSON message values, ready to publish."""
    return encode(decode(read_sensor_messages(spark, tables_dir)))


def sensor_window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and humidity per sensor per one-minute window over all readings."""
    return window_means(decode(read_sensor_messages(spark, tables_dir)))


def sensor_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, readings that arrived more than 10 minutes after their event time."""
    return late_arrivals(read_sensor_messages(spark, tables_dir))


def sensor_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every reading with an event time to a new topic folder, then read that topic back."""
    folder = files.new_location(spark, "published_readings")
    topic.write_messages(sensor_encode(spark, tables_dir), folder, TOPIC_NAME)
    published = topic.read_messages(spark, folder).select("key", "value")
    return json_codec.with_reading(published).select("key", *json_codec.READING_FIELDS)


def sensor_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: messages, distinct readings, readings out of range, and the longest silence in seconds."""
    readings = decode(read_sensor_messages(spark, tables_dir)).where("sensor_id is not null and timestamp is not null")
    distinct = readings.groupBy("sensor_id", "timestamp", "temperature", "humidity").agg(F.count("*").alias("n"))
    outside = ~F.coalesce(F.col("temperature").between(*NORMAL_TEMPERATURE), F.lit(True))
    outside |= ~F.coalesce(F.col("humidity").between(*NORMAL_HUMIDITY), F.lit(True))
    moments = distinct.groupBy("sensor_id", "timestamp").agg(
        F.sum("n").alias("n"), F.count("*").alias("readings"), F.sum(outside.cast("bigint")).alias("outside")
    )
    # Silences within each hour first, then those from one hour's last moment to the next one's first.
    in_hour = Window.partitionBy("sensor_id", "_hour").orderBy("timestamp")
    silence = F.unix_seconds("timestamp") - F.unix_seconds(F.lag("timestamp").over(in_hour))
    hours = by_hour(moments, "timestamp").withColumn("silence", silence).groupBy("sensor_id", "_hour").agg(
        *[F.sum(c).alias(c) for c in ("n", "readings", "outside")],
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max("silence").alias("silence"),
    )
    hours = with_last(hours, "sensor_id", "first_seen", F.unix_seconds("last_seen"), "before", part="sensor_id")
    return hours.groupBy("sensor_id").agg(
        F.sum("n").alias("messages"),
        F.sum("readings").alias("readings"),
        F.sum("outside").alias("out_of_range"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max(F.greatest("silence", F.unix_seconds("first_seen") - F.col("before"))).alias("longest_silence"),
    )


# --- reference SQL (DuckDB, over a view per table) -----------------------------------------------

_TEXT = "try(decode(value))"


def _number(path: str, kinds: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ({kinds}) THEN json_extract(j, '{path}') END"


_DECODED_SQL = f"""
texts AS (SELECT partition, "offset", "timestamp" AS arrival, value, {_TEXT} AS t FROM sensor_messages),
objects AS (
  SELECT *, CASE WHEN t IS NOT NULL AND try(json_type(t)) = 'OBJECT'
                  AND regexp_matches(t, '^\\s*\\{{') AND regexp_matches(t, '\\}}\\s*$')
             THEN t END AS j
  FROM texts),
decoded AS (
  SELECT partition, "offset", arrival, value, j IS NOT NULL AS is_object,
    TRY_CAST({_number('$.sensor_id', "'BIGINT', 'UBIGINT'")} AS INTEGER) AS sensor_id,
    TRY_CAST(TRY_CAST({_number('$.temperature', "'BIGINT', 'UBIGINT', 'DOUBLE'")} AS DOUBLE) AS FLOAT) AS temperature,
    TRY_CAST(TRY_CAST({_number('$.humidity', "'BIGINT', 'UBIGINT', 'DOUBLE'")} AS DOUBLE) AS FLOAT) AS humidity,
    to_timestamp(TRY_CAST({_number('$.timestamp', "'BIGINT', 'UBIGINT'")} AS BIGINT)) AS ts
  FROM objects)
"""

SENSOR_DECODE_SQL = (
    f"WITH {_DECODED_SQL} SELECT partition, \"offset\", sensor_id, temperature, humidity, ts AS timestamp FROM decoded"
)

SENSOR_MESSAGE_QUARANTINE_SQL = f"""
WITH {_DECODED_SQL}
SELECT partition, "offset", value,
       CASE WHEN NOT is_object THEN 'malformed' WHEN sensor_id IS NULL THEN 'no_sensor' ELSE 'no_time' END AS reason
FROM decoded WHERE NOT is_object OR sensor_id IS NULL OR ts IS NULL
"""

SENSOR_WINDOW_MEANS_SQL = f"""
WITH {_DECODED_SQL}
SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(ts) / 60) * 60 + 60) AS window_end,
       sensor_id, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       count(*) AS readings
FROM decoded WHERE ts IS NOT NULL GROUP BY ALL
"""

SENSOR_LANDING_STREAM_SQL = (
    f"WITH {_DECODED_SQL} SELECT partition, \"offset\", sensor_id, temperature, humidity, ts AS timestamp "
    "FROM decoded WHERE is_object AND sensor_id IS NOT NULL AND ts IS NOT NULL"
)

SENSOR_LATE_ARRIVALS_SQL = f"""
WITH {_DECODED_SQL}
SELECT sensor_id, count(*) AS late_readings, max(epoch(arrival) - epoch(ts)) AS max_delay_seconds
FROM decoded
WHERE is_object AND sensor_id IS NOT NULL AND ts IS NOT NULL AND epoch(arrival) - epoch(ts) > 600
GROUP BY sensor_id
"""

SENSOR_TOPIC_PUBLISH_SQL = (
    f"WITH {_DECODED_SQL} SELECT NULL, sensor_id, temperature, humidity, ts FROM decoded WHERE ts IS NOT NULL"
)

SENSOR_LATEST_SQL = f"""
WITH {_DECODED_SQL}
SELECT sensor_id, temperature, humidity, ts FROM decoded WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, arrival DESC, partition DESC, "offset" DESC) = 1
"""

SENSOR_SILENCE_ALERTS_SQL = f"""
WITH {_DECODED_SQL},
m AS (SELECT sensor_id, arrival, lead(arrival) OVER (PARTITION BY sensor_id ORDER BY arrival) AS back_at, max(arrival) OVER () AS latest FROM decoded)
SELECT sensor_id, arrival, back_at FROM m WHERE sensor_id IS NOT NULL AND coalesce(back_at, latest) > arrival + INTERVAL 1 HOUR
"""

SENSOR_HEALTH_REPORT_SQL = f"""
WITH {_DECODED_SQL},
r AS (SELECT sensor_id, ts, temperature, humidity, count(*) AS n FROM decoded
      WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
g AS (SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts)) AS gap FROM r)
SELECT sensor_id, sum(n)::BIGINT, count(*), count(*) FILTER (temperature NOT BETWEEN 20 AND 30 OR humidity NOT BETWEEN 30 AND 70),
  min(ts), max(ts), CAST(CASE WHEN count(DISTINCT ts) > 1 THEN max(gap) END AS BIGINT) FROM g GROUP BY sensor_id
"""
