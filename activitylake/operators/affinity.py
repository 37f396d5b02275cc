"""Items that the same users chose, with exact numbers of common users.

Pairing all items of every user costs the square of a user's items. That is cheap for
most users, but not for the few who chose a large part of everything. At most
``HEAVY_USERS`` of them are therefore kept out of the pairing. Each item notes which of
them chose it in a bit mask; two items share as many of these users as their masks have
common bits. Items with the same mask only differ in their id, so a few items per mask
are all that can reach a ranking through these users alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.sources import files

HEAVY_USERS = 8
LIGHT_ITEMS = 500  # users with no more items are always paired out


def top_partners(chosen: DataFrame, user: str, item: str, most: int, light_items: int = LIGHT_ITEMS) -> DataFrame:
    """(item, rank, other, common): for each item, the ``most`` others with the most common users.

    Ties go to the smaller id. Repeated choices count once, and NULL users and items not
    at all. Items that share no user with another are absent.
    """
    spark = chosen.sparkSession
    pairs = chosen.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct()
    pairs = files.materialize(spark, pairs, "chosen_items")
    counts = pairs.groupBy("user").count().where(F.col("count") > light_items)
    heavy = [r["user"] for r in counts.orderBy(F.desc("count"), "user").limit(HEAVY_USERS).collect()]

    bit = F.lit(0)
    for k, name in enumerate(heavy):
        bit = F.when(F.col("user") == F.lit(name), 1 << k).otherwise(bit)
    masks = pairs.withColumn("bit", bit).where("bit > 0").groupBy("item").agg(F.bit_or("bit").alias("mask"))
    light = pairs.where(~F.col("user").isin(heavy)) if heavy else pairs
    light = light.join(masks, "item", "left").select("user", "item", F.coalesce("mask", F.lit(0)).alias("mask"))
    other = light.select("user", F.col("item").alias("other"), F.col("mask").alias("other_mask"))
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))).alias("heavy")
    together = light.join(other, "user").where("item <> other").select("item", "other", F.lit(1).alias("light"), shared)

    within = Window.partitionBy("mask").orderBy("item")
    few = masks.withColumn("place", F.row_number().over(within)).where(F.col("place") <= most + 1)  # one may be the item itself
    bits = [F.when(F.col("mask").bitwiseAND(F.lit(1 << k)) > 0, F.lit(k)) for k in range(HEAVY_USERS)]
    by_user = few.select("item", "mask", F.explode(F.array_compact(F.array(*bits))).alias("k"))
    kinds = masks.select("mask").distinct().select("mask", F.explode(F.array_compact(F.array(*bits))).alias("k"))
    near = kinds.join(by_user.select(F.col("item").alias("other"), F.col("mask").alias("other_mask"), "k"), "k")
    near = near.select("mask", "other", shared).distinct()
    best = Window.partitionBy("mask").orderBy(F.desc("heavy"), "other")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most + 1)
    through_heavy = masks.join(near, "mask").where("item <> other").select("item", "other", F.lit(0).alias("light"), "heavy")

    common = together.union(through_heavy).groupBy("item", "other").agg((F.sum("light") + F.max("heavy")).alias("common"))
    ranking = Window.partitionBy("item").orderBy(F.desc("common"), "other")
    return common.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= most).select("item", "rank", "other", "common")
