"""Ordered scans per key that stay balanced when one key holds most of the records.

A running state per key (the last insert, the last write of a cell) needs the
key's records in sequence order. A window partitioned by the key alone would
put all records of a hot key into one task. Instead the records are dealt by
ranges of their sequence number that hold about equally many of them: windows run
over ``(key, range)`` groups, and the state left by earlier ranges is carried in
from per-range summaries, of which there is at most one per range and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from activitylake.functions.times import hour_number
from activitylake.sources import files


def in_seq_ranges(records: DataFrame, seq: str = "seq", bucket: str = "_bucket") -> DataFrame:
    """``records``, one per ``seq``, with a ``bucket`` column that rises with ``seq``.

    Spark samples the log to cut it into as many even ranges as there are shuffle
    partitions. The result is written once, so that every later step sees the same cuts.
    """
    spark = records.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.repartitionByRange(ranges, seq).dropDuplicates([seq])
    return files.materialize(spark, dealt.withColumn(bucket, F.spark_partition_id()), "seq_ranges")


def by_hour(rows: DataFrame, time: str, hour: str = "_hour") -> DataFrame:
    """``rows`` with the number of the hour in which ``time`` lies."""
    zoned = isinstance(rows.schema[time].dataType, T.TimestampType)
    return rows.withColumn(hour, hour_number(F.col(time), zoned))


def with_last(
    rows: DataFrame, key: str, time: str, value: Column, out: str, including: bool = False, following: bool = False, part: str | None = None
) -> DataFrame:
    """``rows`` with ``out``: the latest non-NULL ``value`` of the same key before the row's time.

    With ``including`` the row's own value counts too; with ``following`` it is the
    earliest value after the row's time instead. Times must be unique per key and not
    NULL. Rows are ordered within each hour of a key (or within each value of the column
    ``part``, which must rise with ``time``), and what other hours left behind is carried
    in, so a key with very many rows is spread over its hours. If ``part`` is the key, all its
    rows are ordered together and nothing is carried: for rows that sum up an hour or so each.
    """
    order, newest = (F.desc, F.min) if following else (F.asc, F.max)
    if part == key:
        whole = Window.partitionBy(key).orderBy(order(time)).rowsBetween(Window.unboundedPreceding, 0 if including else -1)
        return rows.where(F.col(key).isNotNull()).withColumn(out, F.last(value, ignorenulls=True).over(whole))
    hourly = (by_hour(rows, time) if part is None else rows.withColumn("_hour", F.col(part))).withColumn("_value", value)
    so_far = Window.partitionBy(key, "_hour").orderBy(order(time)).rowsBetween(Window.unboundedPreceding, 0 if including else -1)
    latest = newest(F.when(F.col("_value").isNotNull(), F.struct(F.col(time).alias("t"), F.col("_value").alias("v"))))
    hours = hourly.groupBy(key, "_hour").agg(latest.alias("_latest"))
    earlier = Window.partitionBy(key).orderBy(order("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", F.last("_latest.v", ignorenulls=True).over(earlier).alias("_carried"))
    inside = hourly.withColumn("_inside", F.last("_value", ignorenulls=True).over(so_far))
    joined = inside.join(carried, [key, "_hour"])
    return joined.withColumn(out, F.coalesce("_inside", "_carried")).drop("_hour", "_value", "_inside", "_carried")


def with_running_sum(rows: DataFrame, key: str, time: str, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the sum of ``value`` over the same key up to the row's time, spread over hours as above."""
    hourly = by_hour(rows, time)
    so_far = Window.partitionBy(key, "_hour").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    hours = hourly.groupBy(key, "_hour").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    joined = hourly.withColumn("_inside", F.sum(value).over(so_far)).join(carried, [key, "_hour"])
    return joined.withColumn(out, F.col("_inside") + F.col("_carried")).drop("_hour", "_inside", "_carried")


def with_earlier_max(rows: DataFrame, key: str, seq: str, marks: dict[str, Column], bucket: str = "_bucket") -> DataFrame:
    """``rows`` from ``in_seq_ranges`` with, for every mark, its largest non-NULL value of the same key before the row."""
    own = {f"_own_{name}": mark for name, mark in marks.items()}
    before = Window.partitionBy(key, bucket).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(key, bucket).agg(*[F.max(mark).alias(name) for name, mark in marks.items()])
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(key, bucket, *[F.max(name).over(earlier).alias(f"_carried_{name}") for name in marks])
    dealt = rows.repartition(key, bucket).withColumns(own)  # the marks are made after the shuffle, which carries the rows alone
    inside = dealt.withColumns({f"_inside_{name}": F.max(f"_own_{name}").over(before) for name in marks})
    joined = inside.join(carried, [key, bucket])
    joined = joined.withColumns({name: F.greatest(f"_inside_{name}", f"_carried_{name}") for name in marks})
    return joined.drop(*[f"_{part}_{name}" for name in marks for part in ("own", "inside", "carried")])
