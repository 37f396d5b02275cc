"""Flag columns: text such as ``TRUE``/``FALSE`` turned into booleans or numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from activitylake.functions.numbers import parse_decimal


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_boolean(c: Column | str) -> Column:
    """True when the text equals ``TRUE`` ignoring case; anything else, NULL included, is false.

    Works on boolean columns too, since a boolean renders as ``true``/``false``.
    """
    return F.upper(_col(c).cast("string")).eqNullSafe(F.lit("TRUE"))


def flag_to_double(c: Column | str) -> Column:
    """1.0 for ``TRUE``, 0.0 for ``FALSE`` (ignoring case), otherwise the text's number or NULL."""
    text = _col(c).cast("string")
    upper = F.upper(text)
    return (
        F.when(upper == F.lit("TRUE"), F.lit(1.0))
        .when(upper == F.lit("FALSE"), F.lit(0.0))
        .otherwise(parse_decimal(text))
    )
