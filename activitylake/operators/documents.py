"""Operators over document collections: nested DataFrames keyed by ``_id``.

Filters reach into sub-documents by dotted path (``details.reaction_type``).
A NULL value or an absent sub-document never satisfies a comparison: the
predicates yield NULL there, which a filter drops. Keeping them plain
comparisons lets Spark push them into the Parquet scan.
Grouped counts treat a NULL key as one group, the way a document store
groups missing fields together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETAILS_TYPE = T.StructType(
    [
        T.StructField("video_id", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("post_id", T.StringType(), True),
        T.StructField("content", T.StringType(), True),
        T.StructField("reaction_type", T.StringType(), True),
    ]
)

ACTIVITY_DOC_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("platform", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("details", DETAILS_TYPE, True),
        T.StructField("duration_seconds", T.IntegerType(), True),
        T.StructField("search_term", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
    ]
)

DOC_COLUMNS = [f.name for f in ACTIVITY_DOC_SCHEMA.fields]


class DuplicateKeyError(ValueError):
    """A collection load found a NULL or repeated document key."""


def field(path: str) -> Column:
    """A (possibly nested) field by dotted path."""
    return F.col(path)


def equals(path: str, value) -> Column:
    """Field equals a value exactly (case and spaces matter).

    A NULL field gives NULL, which a filter drops; the plain comparison lets
    Spark push the predicate into the Parquet scan.
    """
    return field(path) == F.lit(value)


def greater_than(path: str, value) -> Column:
    """Field is strictly greater than a number; a NULL field never passes a filter."""
    return field(path) > F.lit(value)


def one_of(path: str, values: list) -> Column:
    """Field equals one of the listed values; a NULL field never passes a filter."""
    return field(path).isin(list(values))


def count_per(df: DataFrame, key_path: str, alias: str = "total") -> DataFrame:
    """Documents per value of ``key_path`` as ``(_id, alias)``; NULL or absent keys form one group."""
    return df.groupBy(field(key_path).alias("_id")).agg(F.count(F.lit(1)).alias(alias))


def overall_mean(df: DataFrame, measure_path: str, alias: str) -> DataFrame:
    """One row ``(_id NULL, alias)`` with the mean of the non-NULL measure; no row for no input.

    Grouping by a constant keeps the document-store rule that an empty input
    gives no group at all, where a global aggregate would return a NULL row.
    """
    return df.groupBy(F.lit(None).cast("string").alias("_id")).agg(
        F.avg(field(measure_path)).cast("double").alias(alias)
    )


def check_keys(df: DataFrame, key: str = "_id") -> None:
    """Raise ``DuplicateKeyError`` when any key is NULL or appears more than once.

    One aggregate over the key column; only a single offending key, if any,
    reaches the driver.
    """
    bad = (
        df.groupBy(F.col(key).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("k").isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise DuplicateKeyError(f"key {key!r} is NULL or repeated: {bad[0]['k']!r} x{bad[0]['n']}")
