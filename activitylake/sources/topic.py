"""Message-topic sources and sinks.

Messages have the column layout a Kafka reader returns: ``key``, ``value``
(bytes), ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``. A live topic is read with Spark's ``kafka`` format; a
dump of the topic stored as Parquet files has the same columns and serves
as a replayable file source, both in batch and as a stream. The Kafka
transport itself needs the Kafka connector on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activitylake import config

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Reader options for a live topic."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump stored as a Parquet file or a folder of them (batch)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """A topic dump as a stream, at most ``files_per_batch`` files at a time; files added later are picked up.

    A stream only takes folders or patterns, so a pattern that fits just ``path``
    is read: it serves a single file and a folder of part files alike.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_folder(spark: SparkSession, path: str, base: str) -> str:
    """The folder under ``base`` for what a stream makes of a topic dump: that of an earlier run over the same dump, or a new one.

    A dump is the same as long as any file that an earlier run saw is still there
    unchanged, however many were added or have expired since. A dump that was replaced
    as a whole gets a new folder, and so a stream that starts from its beginning.
    """
    found = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    seen_files = f"{base}/files_seen"
    seen = spark.createDataFrame([], found.schema).withColumn("run", F.lit(""))
    try:
        seen = spark.read.schema(seen.schema).parquet(seen_files)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    latest = seen.join(found, found.columns, "left_semi").agg(F.max("run")).first()[0]
    run = latest or config.new_version()
    unseen = found.join(seen.where(F.col("run") == run), found.columns, "left_anti")
    unseen.withColumn("run", F.lit(run)).write.mode("append").parquet(seen_files)
    return f"{base}/{run}"


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic as a stream (requires the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``value`` (and ``key`` when present) to a live topic in one batch write."""
    cols = [c for c in ("key", "value") if c in messages.columns]
    (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def write_messages(values: DataFrame, folder: str, topic: str) -> str:
    """Append rows holding a binary ``value`` to a topic dump folder, in the reader's layout.

    The offline counterpart of ``write_kafka``: each row becomes an unkeyed
    record of ``topic``, keeping ``partition`` and ``offset`` when ``values``
    has them, stamped with the write time. A stream over the folder picks the
    new file up.
    """
    cols = {
        "partition": F.col("partition") if "partition" in values.columns else F.lit(0),
        "offset": F.col("offset") if "offset" in values.columns else F.lit(None).cast("long"),
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(0),
        "topic": F.lit(topic),
        "key": F.lit(None).cast("binary"),
        "value": F.col("value"),
    }
    records = values.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])
    records.write.mode("append").parquet(folder)
    return folder
