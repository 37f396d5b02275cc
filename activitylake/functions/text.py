"""Text predicates shared by the document filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """Unanchored regular-expression match (Java syntax); NULL text never matches.

    ``ignore_case`` folds case for all Unicode letters, not only ASCII.
    """
    flags = "(?iu)" if ignore_case else ""
    return F.coalesce(_col(c).rlike(flags + pattern), F.lit(False))


def contains_text(c: Column | str, needle: str, ignore_case: bool = False) -> Column:
    """True when the text holds ``needle`` literally; NULL text never matches."""
    return matches(c, quote(needle), ignore_case)


def quote(literal: str) -> str:
    """A Java regular expression matching ``literal`` exactly."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"
