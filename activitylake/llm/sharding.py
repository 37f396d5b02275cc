"""Deal rows into shards of near equal size, keeping rows of one group together.

Shards are filled by longest-processing-time scheduling: groups, largest first,
each go to the shard with the least so far, which a heap keeps at hand. Groups are
first bundled by a hash of their key into at most ``BUNDLES`` bundles, so the
schedule has a fixed size however many groups there are; with fewer groups than
that, a bundle is nearly always a single group.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake import config
from activitylake.sources import files

SHARDS = 16
BUNDLES = 1 << 16
RUNS = 1 << 10


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (key, size): largest first, each to the least-loaded shard; ties by key and shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        placed[key] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def with_shards(rows: DataFrame, group: Column, size: Column, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard without gaps.

    Rows with equal ``group`` share a shard, those with a null group too, so a shard that
    gets a dominating group or row is larger than the others. Repeated rows get a slot
    each, and an empty table gives an empty one. ``size`` is what shards are balanced by; a null size counts as 0. Existing columns named
    ``shard`` or ``slot`` are replaced. The rows are written once, with the bundle
    of each, so that a lost executor never changes a slot that was given out.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.lit(None)
    dealt = rows.select(
        row.alias("row"),
        F.pmod(F.xxhash64(group), F.lit(bundles)).cast("int").alias("bundle"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.monotonically_increasing_id().alias("place"),
    )
    dealt = files.materialize(spark, dealt, "sharding")
    loads = dealt.groupBy("bundle").agg(F.sum("size").alias("size")).collect()  # at most `bundles` rows
    placed = schedule([(r.bundle, r.size) for r in loads], shards)
    plan = pa.table({"bundle": pa.array(placed.keys(), pa.int32()), "shard": pa.array(placed.values(), pa.int32())})
    placed_rows = dealt.join(F.broadcast(spark.createDataFrame(plan)), "bundle")

    # Slots: number the rows of many even runs on their own, after the rows of the runs before.
    placed_rows = placed_rows.withColumn("run", F.pmod(F.xxhash64("place"), F.lit(RUNS)).cast("int"))
    runs = placed_rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("place")) - 1
    numbered = placed_rows.withColumn("within", within).join(F.broadcast(runs), ["shard", "run"])
    return numbered.select("row.*", "shard", (F.col("before") + F.col("within")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> str:
    """Write the output of ``with_shards`` to a new folder with one subfolder per shard."""
    return files.write_parquet(sharded, path, partition_by=["shard"])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes, equal texts together."""
    docs = files.read_parquet(spark, config.table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = with_shards(sized, F.struct("text_crc32", "size", "text_hash"), F.col("size"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
