"""Streaming jobs over the ``sensor_data`` topic.

Landing
    Messages are decoded with the fixed wire schema and split into usable
    readings and quarantined messages (with the reason). Each output is a
    Parquet file sink with its own checkpoint, so every message lands exactly
    once across restarts: the sink's commit log hides files of unfinished
    batches, and a restarted query resumes after the last committed offsets.

Window means
    One-minute event-time window means per sensor with a lateness watermark
    and append output. A window is emitted once, when the watermark passes
    its end; its state is then dropped, so state stays bounded however long
    the stream runs. Readings later than the watermark are ignored; complete
    output (every window re-emitted each batch, unbounded state) is available
    for short runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake import config
from activitylake.functions import json_codec
from activitylake.plans import sensors
from activitylake.sources import files, topic

LATENESS = "10 minutes"
TOLERANCE = "1 hour"
SILENCE = "60 minutes"
RESENT_WITHIN = "7 days"


def _start(writer, path: str | None, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def _finish(queries, available_now: bool):
    """With ``available_now``, wait until every query has processed what was available."""
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def land(
    messages: DataFrame,
    readings_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the two landing sinks for a streaming DataFrame of topic messages.

    Both sinks run at the same time. With ``available_now`` they process
    everything available and stop; otherwise they keep running. The two
    ``StreamingQuery`` handles are returned.
    """
    triaged = sensors.triage(messages)
    good = (
        sensors.usable(triaged)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir + "/readings")
        .outputMode("append")
    )
    bad = (
        sensors.quarantined(triaged)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir + "/quarantine")
        .outputMode("append")
    )
    queries = (
        _start(good, readings_path, available_now),
        _start(bad, quarantine_path, available_now),
    )
    return _finish(queries, available_now)


def watermark_means(
    messages: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    width: str = sensors.WINDOW,
    available_now: bool = True,
    ahead_path: str | None = None,
    tolerance: str = TOLERANCE,
):
    """Start the window-means sink: append mode, bounded state, late rows beyond ``lateness`` dropped.

    Readings dated more than ``tolerance`` after their arrival would move the
    watermark past everything that follows. They are kept out of the windows and
    saved in ``ahead_path`` (by default next to the output).
    """
    arrived = messages.select("partition", "offset", F.col("timestamp").alias("arrival"), "value")
    readings = json_codec.with_reading(arrived).where(F.col("timestamp").isNotNull()).drop("value")
    ahead = F.col("timestamp") > F.col("arrival") + F.expr(f"INTERVAL {tolerance}")
    set_aside = (
        readings.where(ahead)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir + "/ahead")
        .outputMode("append")
    )
    means = sensors.window_means(readings.where(~ahead).withWatermark("timestamp", lateness), width)
    writer = (
        means.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir + "/window_means")
        .outputMode("append")
    )
    queries = (
        _start(writer, output_path, available_now),
        _start(set_aside, ahead_path or output_path.rstrip("/") + "_ahead", available_now),
    )
    return _finish(queries, available_now)


def complete_means(
    messages: DataFrame,
    table: str,
    checkpoint_dir: str,
    width: str = sensors.WINDOW,
    available_now: bool = True,
):
    """Window means in complete mode: each batch re-emits every window, so late readings revise old ones.

    Each batch's whole result is saved as the newest version of catalog table
    ``table`` (a new folder, then the catalog entry is re-pointed), so readers
    always see one whole result and a replayed batch only adds a version.
    Read it with ``files.current_table``, which drops any stale cached lookup.
    State keeps every window ever seen; use ``watermark_means`` for long runs.
    """
    means = sensors.window_means(sensors.decode(messages), width)

    def save(batch: DataFrame, batch_id: int) -> None:
        files.save_table(batch.sparkSession, batch, table)

    writer = (
        means.writeStream.outputMode("complete")
        .foreachBatch(save)
        .option("checkpointLocation", checkpoint_dir + "/complete_means")
    )
    return _finish((_start(writer, None, available_now),), available_now)[0]


# --- jobs ---------------------------------------------------------------------------------------


def _landing_folders(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Output folder of a stream over one source, and its checkpoint folder inside it.

    Keeping the checkpoint with the output means a restart resumes exactly
    where the output it resumes stands; an output moved or removed takes its
    progress with it. A dump that was replaced starts a new stream.
    """
    dump = config.table_path(tables_dir, sensors.TOPIC_DUMP)
    out = topic.stream_folder(spark, dump, f"{config.workspace_root(spark)}/{name}/{config.source_tag(dump, name)}")
    return out, out + "/_checkpoints"


def sensor_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic dump into the readings table and the quarantine folder; return the readings.

    Output and checkpoints are keyed by the source, so rerunning on the same
    source resumes the same stream and lands nothing twice.
    """
    out, checkpoints = _landing_folders(spark, tables_dir, "sensor_landing")
    messages = topic.stream_messages(spark, config.table_path(tables_dir, sensors.TOPIC_DUMP))
    land(messages, out + "/readings", out + "/quarantine", checkpoints)
    return spark.read.parquet(out + "/readings")


def sensor_watermark_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream one-minute window means per sensor with a 10-minute watermark; return what was emitted."""
    out, checkpoints = _landing_folders(spark, tables_dir, "sensor_window_means")
    messages = topic.stream_messages(spark, config.table_path(tables_dir, sensors.TOPIC_DUMP))
    watermark_means(messages, out + "/means", checkpoints)
    return spark.read.parquet(out + "/means")


def latest_readings(messages: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the reading with the latest event time of every sensor, one row each.

    Every batch saves the whole table as a new ``version`` under ``table_path``, so a
    replayed batch writes the same version again. State is one row per sensor.
    """
    arrived = messages.select("partition", "offset", F.col("timestamp").alias("arrival"), "value")
    readings = json_codec.with_reading(arrived).where("sensor_id is not null and timestamp is not null")
    order = F.struct("timestamp", "arrival", "partition", "offset", "temperature", "humidity")
    latest = readings.groupBy("sensor_id").agg(F.max(order).alias("latest"))
    latest = latest.select("sensor_id", "latest.temperature", "latest.humidity", "latest.timestamp")

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    writer = latest.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    return _finish((_start(writer, None, available_now),), available_now)[0]


def sensor_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's current reading, kept by a stream that goes on where its last run stopped."""
    out, checkpoints = _landing_folders(spark, tables_dir, "sensor_latest")
    latest_readings(topic.stream_messages(spark, config.table_path(tables_dir, sensors.TOPIC_DUMP)), out + "/table", checkpoints)
    return _newest(spark, out + "/table")


def without_resent(messages: DataFrame, output_path: str, checkpoint_dir: str, within: str = RESENT_WITHIN, available_now: bool = True):
    """Start a sink of readings that leaves out copies of a message that arrived up to ``within`` before.

    Messages are compared by their bytes. What a message looked like is forgotten once
    the watermark has passed it by ``within``, so state stays bounded. A copy that comes
    later than that counts as a message of its own.
    """
    arrived = messages.select(F.col("timestamp").alias("arrival"), "value").withWatermark("arrival", within)
    once = json_codec.with_reading(arrived.dropDuplicatesWithinWatermark(["value"])).where("sensor_id is not null and timestamp is not null")
    writer = once.drop("value").writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _finish((_start(writer, output_path, available_now),), available_now)[0]


def sensor_readings_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable reading of the topic without its resent copies, landed by a stream."""
    out, checkpoints = _landing_folders(spark, tables_dir, "sensor_readings_once")
    without_resent(topic.stream_messages(spark, config.table_path(tables_dir, sensors.TOPIC_DUMP)), out + "/readings", checkpoints)
    return spark.read.parquet(out + "/readings").select(*json_codec.READING_FIELDS)


def silences(spells: DataFrame, silence: str = SILENCE) -> DataFrame:
    """(sensor_id, silent_since, back_at) of every gap between a sensor's spells (``first``, ``last``) of messages.

    After the last spell, a sensor is silent if any other message came more than
    ``silence`` later; ``back_at`` is then NULL.
    """
    latest = spells.agg(F.unix_micros(F.max("last"))).first()[0]
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
    gaps = spells.where("sensor_id is not null").select("sensor_id", F.col("last").alias("silent_since"), following.alias("back_at"))
    missed = F.unix_micros(F.col("silent_since") + F.expr(f"INTERVAL {silence}")) < F.lit(latest)
    return gaps.where(F.col("back_at").isNotNull() | missed)


@contextmanager
def _spells_merged_early(spark: SparkSession) -> Iterator[None]:
    """Streams that start within merge session windows before their shuffle, so a busy sensor is no burden to one task."""
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def silence_alerts(messages: DataFrame, folder: str, checkpoint_dir: str, silence: str = SILENCE, available_now: bool = True):
    """Keep a table of the times when sensors sent nothing for more than ``silence``.

    A sensor's state is its spells of messages that came close to each other. A message
    that is read late joins or extends spells like any other, so neither the order of
    reading nor the cut into batches matters. Every batch saves the spells and the alerts
    that follow from them as a new ``version``; a replayed batch writes the same one again.
    """
    arrived = messages.select(F.col("timestamp").alias("arrival"), "value")
    heard = json_codec.with_reading(arrived).select("sensor_id", "arrival")
    spell = F.session_window("arrival", f"{silence} 1 microsecond")  # a gap of exactly ``silence`` is none
    spells = heard.groupBy(spell, "sensor_id").agg(F.min("arrival").alias("first"), F.max("arrival").alias("last"))

    def save(batch: DataFrame, batch_id: int) -> None:
        version = f"{folder}/spells/version={batch_id}"
        batch.select("sensor_id", "first", "last").write.mode("overwrite").parquet(version)
        alerts = silences(batch.sparkSession.read.parquet(version), silence)
        alerts.write.mode("overwrite").parquet(f"{folder}/alerts/version={batch_id}")

    writer = spells.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    with _spells_merged_early(messages.sparkSession):
        query = _start(writer, None, available_now)
    return _finish((query,), available_now)[0]


def _newest(spark: SparkSession, folder: str) -> DataFrame:
    """The last of a table's saved versions."""
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def sensor_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sensor sent nothing for over an hour, kept by a stream that goes on where its last run stopped."""
    out, checkpoints = _landing_folders(spark, tables_dir, "sensor_silences")
    silence_alerts(topic.stream_messages(spark, config.table_path(tables_dir, sensors.TOPIC_DUMP)), out, checkpoints)
    return _newest(spark, out + "/alerts")


def sensor_complete_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole topic dump in complete mode and return the final window means.

    Like a consumer started without stored offsets, each run reads the topic
    from the start with a fresh checkpoint, so the result covers every reading.
    """
    tag = config.source_tag(tables_dir, "sensor_complete_means")
    checkpoints = f"{config.workspace_root(spark)}/sensor_complete_means/_checkpoints/{config.new_version()}"
    table = f"sensor_complete_means_{tag}"
    complete_means(topic.stream_messages(spark, config.table_path(tables_dir, sensors.TOPIC_DUMP)), table, checkpoints)
    return files.current_table(spark, table)
