"""Grouped counts and means, ordered reports and top-k.

Ties never leave the order open: groups with equal measures are ordered by
their key, ascending, so a top-1 report always names the same group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.operators.cleaning import column


def count_by(df: DataFrame, keys: list[str], counted: str | None = None, alias: str = "count") -> DataFrame:
    """Rows per group, or non-NULL values of ``counted`` per group. NULL keys form one group."""
    measure = F.count(column(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*[column(k) for k in keys]).agg(measure.alias(alias))


def mean_by(df: DataFrame, keys: list[str], measured: str, alias: str = "mean") -> DataFrame:
    """Mean of the non-NULL values of ``measured`` per group (NULL when a group has none)."""
    return df.groupBy(*[column(k) for k in keys]).agg(F.avg(column(measured)).alias(alias))


def sort_desc(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Largest measure first; ties by key ascending."""
    return df.orderBy(F.desc_nulls_last(column(measure)), *[F.asc(column(k)) for k in keys])


def top_k(df: DataFrame, measure: str, keys: list[str], k: int) -> DataFrame:
    """The ``k`` groups with the largest measure, ties by key ascending.

    Planned as a bounded top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return sort_desc(df, measure, keys).limit(k)
