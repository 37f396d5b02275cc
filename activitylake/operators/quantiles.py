"""Exact quantiles without gathering a group's values in one place.

Spark's exact percentile aggregates keep every distinct value of a group in
one task's memory. This operator instead narrows each target down by
repeated histogram passes: every pass splits the current value range of each
unresolved target into equal-width buckets, counts values per bucket with a
distributed aggregate, and keeps only the bucket that holds the wanted rank.
A pass returns at most ``groups x probabilities x buckets`` small rows to the
driver, independent of the data size. A range that spans more than a factor of
two is split by order of magnitude, a narrower one evenly. With 2,048 buckets any
two different doubles, infinities included, are told apart within eight passes.

Use it for a bounded number of groups, such as the columns of a table.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType(), False),
        T.StructField("t", T.IntegerType(), False),
        T.StructField("lo", T.DoubleType(), False),
        T.StructField("hi", T.DoubleType(), False),
        T.StructField("first", T.DoubleType(), False),
        T.StructField("last", T.DoubleType(), False),
        T.StructField("by_magnitude", T.BooleanType(), False),
    ]
)

# ln(|x|) of a double lies between -745 and 710; infinities come last on either side.
MAGNITUDE_SHIFT, MAGNITUDE_END = 750.0, 1500.0


def magnitude(x: float) -> float:
    """A number that grows with ``x`` and has equal steps for equal ratios."""
    if x == 0:
        return 0.0
    size = MAGNITUDE_END if math.isinf(x) else math.log(abs(x)) + MAGNITUDE_SHIFT
    return math.copysign(size, x)


def magnitude_column(x: Column) -> Column:
    """``magnitude`` of a column."""
    size = F.least(F.ln(F.abs(x)) + MAGNITUDE_SHIFT, F.lit(MAGNITUDE_END))
    return F.when(x == 0, F.lit(0.0)).otherwise(F.signum(x) * size)


def target(group: str, t: int, lo: float, hi: float) -> tuple:
    """How to split the values from ``lo`` to ``hi`` into buckets."""
    near = lo * hi > 0 and not math.isinf(lo * 0.5 + hi * 0.5) and 0.5 <= lo / hi <= 2
    first, last = (lo / 2, hi / 2) if near else (magnitude(lo), magnitude(hi))
    return group, t, lo, hi, first, last, not near


def target_rank(p: float, n: int) -> int:
    """1-based rank of the smallest value with at least ``p * n`` values at or below it."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def histogram(data: DataFrame, targets: DataFrame, buckets: int) -> list[Row]:
    """One pass: count, minimum and maximum of the values in each bucket of each target."""
    x = F.col("x")
    place = F.when(F.col("by_magnitude"), magnitude_column(x)).otherwise(x / 2)
    position = (place - F.col("first")) / (F.col("last") - F.col("first")) * F.lit(buckets)
    # The smallest and the largest value always part, whatever rounding does to their positions.
    bucket = (
        F.when(x == F.col("lo"), F.lit(-1))
        .when(x == F.col("hi"), F.lit(buckets))
        .otherwise(F.least(F.greatest(F.floor(position), F.lit(0)), F.lit(buckets - 1)))
    )
    return (
        data.join(F.broadcast(targets), "g")
        .where((x >= F.col("lo")) & (x <= F.col("hi")))
        .groupBy("g", "t", bucket.alias("b"))
        .agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    )


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: list[float],
    buckets: int = 2048,
    summary: list[tuple[str, int, float, float]] | None = None,
) -> DataFrame:
    """Exact lower quantiles of ``value`` per ``group``.

    For each group and probability p the result is the smallest value v such
    that at least ``p * n`` of the group's n non-NULL, non-NaN values are at
    most v. Returns ``(group, p, quantile)``; groups without values are absent.
    ``summary`` may pass ``(group, n, min, max)`` per group when the caller
    already has them, which saves a pass.
    """
    spark = df.sparkSession
    data = df.select(F.col(group).cast("string").alias("g"), F.col(value).cast("double").alias("x"))
    data = data.where(F.col("x").isNotNull() & ~F.isnan("x"))

    if summary is None:
        summary = [
            (r["g"], r["n"], r["lo"], r["hi"])
            for r in data.groupBy("g")
            .agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect()
        ]
    summary = [(g, n, lo, hi) for g, n, lo, hi in summary if n]

    # One target per (group, probability): current bounds, values below lo, wanted rank.
    pending: dict[tuple[str, int], dict] = {}
    done: dict[tuple[str, int], float] = {}
    for g, n, lo, hi in summary:
        for t, p in enumerate(probabilities):
            key = (g, t)
            if lo == hi:
                done[key] = lo
            else:
                pending[key] = {"lo": lo, "hi": hi, "below": 0, "rank": target_rank(p, n)}

    while pending:
        targets = spark.createDataFrame(
            [target(g, t, s["lo"], s["hi"]) for (g, t), s in pending.items()], TARGET_SCHEMA
        )
        hist = histogram(data, targets, buckets)
        by_target: dict[tuple[str, int], list] = {}
        for row in hist:
            by_target.setdefault((row["g"], row["t"]), []).append(row)
        for key, rows in by_target.items():
            state = pending[key]
            below = state["below"]
            for row in sorted(rows, key=lambda r: r["b"]):
                if below + row["n"] >= state["rank"]:
                    if row["lo"] == row["hi"]:
                        done[key] = row["lo"]
                        del pending[key]
                    else:
                        state.update(lo=row["lo"], hi=row["hi"], below=below)
                    break
                below += row["n"]

    out = [(g, float(probabilities[t]), v) for (g, t), v in sorted(done.items())]
    return spark.createDataFrame(out, "g string, p double, quantile double").withColumnRenamed(
        "g", group
    )
