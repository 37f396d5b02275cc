"""Sets of items that many users combine, grown one item at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.sources import files


def frequent_sets(chosen: DataFrame, user: str, item: str, least_share: float, largest: int = 3) -> DataFrame:
    """(items, users, share) of every set of 1 to ``largest`` items that at least ``least_share`` of all users have.

    ``items`` is an array in ascending order. Repeated choices count once, and NULL users
    and items not at all. A set can only be frequent if all sets within it are. So each
    round extends the frequent sets of every user by that user's frequent items, and
    leaves out candidates with an infrequent part before it counts them. Items that few
    users have are gone from the start, which bounds what a user with very many items adds.
    """
    spark = chosen.sparkSession
    pairs = chosen.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct()
    pairs = files.materialize(spark, pairs, "chosen_items")
    everyone = pairs.select("user").distinct().count()

    def counted(owned: DataFrame) -> DataFrame:
        counts = owned.groupBy("items").agg(F.count("*").alias("users"))
        return files.materialize(spark, counts.where(F.col("users") >= least_share * everyone), "frequent_sets")

    owned = pairs.select("user", F.array("item").alias("items"))
    frequent = found = counted(owned)
    single = owned.join(frequent, "items", "left_semi").select("user", F.col("items")[0].alias("item"))
    for size in range(2, largest + 1):
        owned = owned.join(frequent, "items", "left_semi")
        grown = owned.join(single, "user").where(F.col("item") > F.element_at("items", -1))
        grown = grown.select("user", F.concat("items", F.array("item")).alias("items"))
        for k in range(size - 1):  # without its last item it is frequent already
            rest = F.concat(F.slice("items", 1, k), F.slice("items", k + 2, size))
            grown = grown.withColumn("rest", rest).join(frequent.select(F.col("items").alias("rest")), "rest", "left_semi").drop("rest")
        owned = files.materialize(spark, grown, "owned_sets")
        frequent = counted(owned)
        found = found.union(frequent)
    return found.select("items", "users", (F.col("users") / F.lit(everyone)).alias("share"))
