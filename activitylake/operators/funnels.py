"""Chains of events: which first steps are followed by the next ones within a time limit."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_steps_reached(events: DataFrame, key: str, micros: str, steps: list[Column], within: int, out: str = "reached") -> DataFrame:
    """Every event of the first step, with the number of further steps that followed it.

    A further step counts if it and those before it came one after the other, each
    strictly later than the last, at most ``within`` microseconds after the first step.
    One event may serve several first steps. ``key`` and ``micros`` must not be NULL.

    Events are dealt by stretches of time as long as the limit, later steps to their own
    stretch and to the one before, so all that a first step can reach lies in one window
    of its key, and a key with very many events is spread over time.
    """
    marked = events.select("*", *[F.coalesce(s, F.lit(False)).alias(f"_step_{k}") for k, s in enumerate(steps)])
    follows = reduce(or_, [F.col(f"_step_{k}") for k in range(1, len(steps))])
    own = F.expr(f"`{micros}` div {within}")
    places = F.array(F.struct(own.alias("_stretch"), F.lit(True).alias("_own")), F.struct((own - 1).alias("_stretch"), F.lit(False).alias("_own")))
    marked = marked.where(F.col("_step_0") | follows)
    dealt = marked.select("*", F.inline(F.when(follows, places).otherwise(F.slice(places, 1, 1))))
    after = Window.partitionBy(key, "_stretch").orderBy(F.desc(micros)).rangeBetween(Window.unboundedPreceding, -1)
    reached = F.lit(0)
    for last in range(1, len(steps)):
        done = f"_done_{last}"
        dealt = dealt.withColumn(done, F.col(micros))
        for k in range(last, 0, -1):  # the earliest end of steps k to last after each event
            dealt = dealt.withColumn(done, F.min(F.when(F.col(f"_step_{k}"), F.col(done))).over(after))
        reached = reached + F.when(F.col(done) <= F.col(micros) + within, 1).otherwise(0)
    return dealt.where("_own and _step_0").select(*events.columns, reached.alias(out))
