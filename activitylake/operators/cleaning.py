"""Cleaning of raw tabular data: whole-row dedup, incomplete-row removal, retyping.

The order matters and is kept: dedup, then null drop, then retype. A retype
can turn two different texts into equal values or a text into NULL; those new
repeats and NULLs stay, since there is no second cleaning pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.functions.flags import flag_to_boolean, flag_to_double
from activitylake.functions.numbers import parse_decimal


def column(name: str) -> Column:
    """A top-level column by name, even when the name holds spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column (NULL equals NULL).

    Runs as one hash aggregate on all columns with a map-side partial step,
    so a group of many copies is collapsed before the shuffle.
    """
    return df.distinct()


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL (or a floating NaN) in any of ``columns`` (default: all).

    Empty or blank text is a value and is kept. No shuffle.
    """
    return df.dropna(how="any", subset=columns)


def retype(
    df: DataFrame,
    flags: list[str] = (),
    flag_numbers: list[str] = (),
    numbers: list[str] = (),
) -> DataFrame:
    """Retype columns in place, keeping the column order.

    ``flags`` become booleans (``TRUE`` ignoring case, else false); ``flag_numbers``
    become doubles (``TRUE`` 1.0, ``FALSE`` 0.0, else the text's number);
    ``numbers`` become doubles (NULL unless the text is a decimal literal).
    """
    changes: dict[str, Column] = {}
    for name in flags:
        changes[name] = flag_to_boolean(column(name))
    for name in flag_numbers:
        changes[name] = flag_to_double(column(name))
    for name in numbers:
        changes[name] = parse_decimal(column(name).cast("string"))
    return df.select(
        *[changes[c].alias(c) if c in changes else column(c) for c in df.columns]
    )


def preview_clean_rows(df: DataFrame, rows: int = 20) -> DataFrame:
    """Any ``rows`` distinct rows without NULLs, or all of them if there are fewer."""
    return dedup_rows(drop_null_rows(df)).limit(rows)
