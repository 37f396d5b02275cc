"""Every version of the rows of a wide table, so that a row can be read as it stood at any point of its change log."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.operators.ordered import in_seq_ranges, with_earlier_max, with_last
from activitylake.operators.wide import FAMILIES, cell, cells
from activitylake.sources import files


def _families(values: dict[str, Column], families: dict[str, list[str]]) -> list[Column]:
    """One struct per family, NULL if it has no cell."""
    out = []
    for family, qualifiers in families.items():
        whole = F.struct(*[values[f"{family}.{q}"].alias(q) for q in qualifiers])
        out.append(F.when(F.coalesce(*[values[f"{family}.{q}"] for q in qualifiers]).isNotNull(), whole).alias(family))
    return out


def row_versions(table: DataFrame, changes: DataFrame, families: dict[str, list[str]] = FAMILIES) -> DataFrame:
    """(row_key, from_seq, until_seq, changed_at, families) of every version of every row.

    The loaded table gives the first versions, whose ``from_seq`` and ``changed_at`` are
    NULL. Each put or delete that leaves a row with other cells ends its version
    (``until_seq``, NULL for versions that still stand) and starts the next one, unless
    the row is gone. Changes that alter nothing leave no trace.

    Each change is compared with the row as it stood before: per cell, the last write
    since the last delete, or the loaded cell. These are running maxima over even ranges
    of ``seq``, so a key with very many changes is spread over many tasks.

    The table is computed once and stored. Only rows that the log names are shuffled again
    to meet their changes; all others are versions as they are.
    """
    spark = table.sparkSession
    names = [f"{f}.{q}" for f, q in cells(families)]
    is_put = F.col("op") == "put"
    marks = {"last_delete": F.when(F.col("op") == "delete", F.col("seq"))}
    for k, (f, q) in enumerate(cells(families)):
        marks[f"write_{k}"] = F.when(is_put & cell(f, q).isNotNull(), F.struct("seq", cell(f, q).alias("value")))
    records = in_seq_ranges(changes.where(F.col("op").isin("put", "delete")))
    in_log = records.select("row_key", F.lit(True).alias("in_log")).distinct()
    rows = table.join(in_log, "row_key", "left").select("row_key", *families, F.col("in_log").isNotNull().alias("in_log"))
    rows = files.materialize(spark, rows, "loaded_rows")
    named, untouched = rows.where("in_log"), rows.where("not in_log")

    log = with_earlier_max(records, "row_key", "seq", marks)
    never_deleted = F.col("last_delete").isNull()
    written = []
    for k in range(len(names)):
        write = F.col(f"write_{k}")
        written.append(F.when(never_deleted | (write["seq"] > F.col("last_delete")), write["value"]).alias(f"written_{k}"))
    log = log.select("row_key", "seq", "_bucket", "op", "logged_at", *families, never_deleted.alias("never_deleted"), *written)
    log = log.join(named.select("row_key", F.struct(*families).alias("loaded")), "row_key", "left")

    before, after = {}, {}
    for k, (f, q) in enumerate(cells(families)):
        before[names[k]] = F.coalesce(f"written_{k}", F.when(F.col("never_deleted"), F.col("loaded")[f][q]))
        after[names[k]] = F.when(is_put, F.coalesce(cell(f, q), before[names[k]]))
    states = [F.struct(*[state[n].alias(f"c{k}") for k, n in enumerate(names)]) for state in (before, after)]
    turns = log.where(states[0] != states[1]).select("row_key", "seq", "_bucket", "logged_at", *_families(after, families))
    turns = files.materialize(spark, turns, "row_turns")

    until = with_last(turns, "row_key", "seq", F.col("seq"), "until_seq", following=True, part="_bucket")
    alive = reduce(or_, [F.col(f).isNotNull() for f in families])
    changed = until.where(alive).select("row_key", F.col("seq").alias("from_seq"), "until_seq", F.col("logged_at").alias("changed_at"), *families)
    first = turns.groupBy("row_key").agg(F.min("seq").alias("until_seq"))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("from_seq", "bigint"), ("changed_at", "timestamp"))]
    loaded = named.join(first, "row_key", "left").unionByName(untouched.withColumn("until_seq", F.lit(None).cast("bigint")))
    return loaded.select("row_key", nothing[0], "until_seq", nothing[1], *families).unionByName(changed)


def as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The table as it stood right after change ``seq``, from its ``row_versions``."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    standing = F.col("until_seq").isNull() | (F.col("until_seq") > seq)
    return versions.where(begun & standing).drop("from_seq", "until_seq", "changed_at")


def standing_per_day(versions: DataFrame, changes: DataFrame, value: Column, name: str) -> DataFrame:
    """``(day, name, rows)``: how many rows had each ``value`` at the end of every day of the change log.

    Every version counts from its own day up to the day on which it ended. The table as
    loaded stands on the log's first day; values that no row has on a day have no row.
    """
    logged = changes.select(F.to_date("logged_at").alias("day"), F.col("seq").alias("until_seq")).distinct()
    first, last = logged.agg(F.min("day"), F.max("day")).first()
    ends = logged.withColumnRenamed("day", "until_day")
    begin = F.coalesce(F.to_date("changed_at"), F.lit(first).cast("date")).alias("from_day")
    spans = versions.select(value.alias(name), begin, "until_seq").join(ends, "until_seq", "left").where("until_day is null or from_day < until_day")
    turns = F.array(F.struct(F.col("from_day").alias("turn"), F.lit(1).alias("change")), F.struct(F.col("until_day").alias("turn"), F.lit(-1).alias("change")))
    turns = spans.select(name, F.inline(turns)).where("turn is not null").groupBy(name, "turn").agg(F.sum("change").alias("change"))

    by_day = Window.partitionBy(name).orderBy("turn")  # one row a day at most
    until = F.coalesce(F.date_sub(F.lead("turn").over(by_day), 1), F.lit(last).cast("date"))
    counted = turns.withColumns({"rows": F.sum("change").over(by_day), "until": until}).where("rows > 0")
    return counted.select(F.explode(F.sequence("turn", "until")).alias("day"), name, "rows").join(logged.select("day").distinct(), "day", "left_semi")
