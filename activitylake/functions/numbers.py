"""Strict parsing of numbers held as text.

Spark's own casts are looser than these jobs want: they accept
``NaN``, ``Infinity`` and, under some settings, raise instead of yielding
NULL. These helpers first check the text against a literal pattern and only
cast text that matches, so junk becomes NULL whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent; white space around it is ignored.
DECIMAL_LITERAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A whole number: optional sign and digits; white space around it is ignored.
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: Column | str) -> Column:
    """True when the text is a decimal literal, false for other text, NULL for NULL."""
    return _col(c).rlike(DECIMAL_LITERAL)


def parse_decimal(c: Column | str) -> Column:
    """The text's value as a double, or NULL when it is not a decimal literal.

    One regular-expression pass: the extracted literal is empty exactly when
    the text does not match.
    """
    literal = F.regexp_extract(_col(c), DECIMAL_LITERAL, 1)
    return F.when(literal != F.lit(""), literal.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """The text's value as a double when it is a whole number, else NULL.

    A double keeps the comparison right for whole numbers of any length,
    where a 64-bit integer cast would overflow to NULL.
    """
    literal = F.regexp_extract(_col(c), WHOLE_NUMBER, 1)
    return F.when(literal != F.lit(""), literal.try_cast("double"))
