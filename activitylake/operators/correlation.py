"""Rank correlations between columns of a large table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.sources import files

PAIR = ["measure_a", "measure_b"]


def mean_ranks(counts: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """``counts`` (one row per key and value) with ``rank``: the mean rank of the ``n`` equal values in their key.

    The values are dealt by ranges, written once, and numbered within each range
    after the totals of the ranges before, so no key is ordered in one task.
    """
    spark = counts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartitionByRange(ranges, *keys, value).withColumn("_range", F.spark_partition_id())
    dealt = files.materialize(spark, dealt, "value_ranges")
    smaller = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys, "_range").agg(F.sum(n).alias("_total"))
    totals = totals.select(*keys, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = dealt.withColumn("_inside", F.coalesce(F.sum(n).over(smaller), F.lit(0)))
    ranked = inside.join(totals, [*keys, "_range"])
    return ranked.select(*keys, value, (F.col("_before") + F.col("_inside") + (F.col(n) + 1) / 2).alias("rank"))


def rank_correlations(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Spearman's correlation of every pair of ``measures`` over the rows where both have a number.

    One row per pair in alphabetical order: ``pairs`` counts those rows, and
    ``correlation`` is NULL below two of them or if a measure has a single value there.
    """
    names = list(combinations(sorted(measures), 2))
    numbers = df.select(*[c.alias(m) for m, c in measures.items()])
    entries = [F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in names]
    both = numbers.select(F.inline(F.array(*entries))).dropna().groupBy(*PAIR, "a", "b").agg(F.count("*").alias("n"))
    both = files.materialize(df.sparkSession, both, "measure_pairs")

    sides = both.select(*PAIR, "n", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("x")) for s in "ab"])))
    ranks = mean_ranks(sides.groupBy(*PAIR, "side", "x").agg(F.sum("n").alias("n")), [*PAIR, "side"], "x", "n")
    for side in "ab":
        own = ranks.where(F.col("side") == side).select(*PAIR, F.col("x").alias(side), F.col("rank").alias(f"rank_{side}"))
        both = both.join(own, [*PAIR, side])
    total = lambda c: F.sum(F.col("n") * c)
    sums = both.groupBy(*PAIR).agg(
        F.sum("n").alias("pairs"),
        total(F.col("rank_a") * F.col("rank_b")).alias("ab"),
        total(F.col("rank_a") ** 2).alias("aa"),
        total(F.col("rank_b") ** 2).alias("bb"),
    )
    level = F.col("pairs") * ((F.col("pairs") + 1) / 2) ** 2  # what equal ranks would add up to
    spread = (F.col("aa") - level) * (F.col("bb") - level)
    listed = df.sparkSession.createDataFrame(names, "measure_a string, measure_b string")
    return listed.join(sums, PAIR, "left").select(
        *PAIR,
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(spread > 0, (F.col("ab") - level) / F.sqrt(spread)).alias("correlation"),
    )
