"""Column profile of a raw table: counts, mean, spread, extremes and quartiles.

Every column is profiled as text: ``non_null`` counts present values and
``numeric`` counts values whose text is a decimal literal; the statistics are
taken over those numbers. This gives one typed answer per column whatever
the column's raw type, where Spark's own ``summary()`` returns strings and
skips boolean and timestamp columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.functions.numbers import parse_decimal
from activitylake.operators.cleaning import column
from activitylake.operators.quantiles import exact_quantiles
from activitylake.sources import files

QUARTILES = [0.25, 0.5, 0.75]

PROFILE_COLUMNS = [
    "column_name", "non_null", "numeric", "mean", "stddev", "min", "p25", "p50", "p75", "max",
]


def _parsed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whether each column has a value (else NULL), and its number, named ``t{i}`` and ``x{i}``."""
    cols = []
    for i, name in enumerate(columns):
        text = column(name).cast("string")
        cols.append(F.when(text.isNotNull(), F.lit(True)).alias(f"t{i}"))
        cols.append(parse_decimal(text).alias(f"x{i}"))
    return df.select(*cols)


def _stats(parsed: DataFrame, columns: list[str], approx_quartiles: bool, accuracy: int) -> DataFrame:
    """One aggregate pass over all columns, reshaped into one row per column."""
    aggs = []
    for i in range(len(columns)):
        x = F.col(f"x{i}")
        aggs += [
            F.count(f"t{i}").alias(f"nn{i}"),
            F.count(x).alias(f"nu{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if approx_quartiles:
            aggs.append(F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}"))
    wide = parsed.agg(*aggs)
    rows = []
    for i, name in enumerate(columns):
        q = F.col(f"q{i}") if approx_quartiles else F.lit(None).cast("array<double>")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"nn{i}").alias("non_null"),
                F.col(f"nu{i}").alias("numeric"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                q[0].alias("p25"),
                q[1].alias("p50"),
                q[2].alias("p75"),
                F.col(f"max{i}").alias("max"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def profile(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Profile with approximate quartiles in one pass over the table.

    Quartiles come from ``percentile_approx``: each is a value of the column
    whose rank is within ``numeric / accuracy`` of the exact rank.
    """
    columns = list(columns or df.columns)
    return _stats(_parsed(df, columns), columns, True, accuracy)


def profile_exact(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Profile with exact quartiles: the smallest v with at least p * numeric values at or below it.

    Texts are parsed once and their numbers stored. Counts, mean and spread take one
    pass over these; the quartiles take a few narrowing histogram passes (see
    ``operators.quantiles``), never a per-column sort.
    """
    with files.intermediates_removed(df.sparkSession):
        return _exact(df, list(columns or df.columns))


def _exact(df: DataFrame, columns: list[str]) -> DataFrame:
    parsed = files.materialize(df.sparkSession, _parsed(df, columns), "profiled_numbers")
    stats = _stats(parsed, columns, False, 0).drop("p25", "p50", "p75")
    # One row per column: the counts and extremes also seed the quantile search.
    rows = stats.collect()
    stats = df.sparkSession.createDataFrame(rows, stats.schema)
    summary = [(r["column_name"], r["numeric"], r["min"], r["max"]) for r in rows]
    long = parsed.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(f"x{i}").alias("x"))
                    for i, name in enumerate(columns)
                ]
            )
        )
    )
    q = exact_quantiles(long, "column_name", "x", QUARTILES, summary=summary)
    wide_q = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in zip(QUARTILES, ["p25", "p50", "p75"])]
    )
    return stats.join(wide_q, "column_name", "left").select(*PROFILE_COLUMNS)
