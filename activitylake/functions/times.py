"""Event times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)Z?\z"


def parse_local_time(text: Column) -> Column:
    """``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS`` and an optional fraction and ``Z``, without zone shift.

    Other text and impossible times give NULL.
    """
    plain = F.when(text.rlike(LOCAL_TIME), F.regexp_replace(text, LOCAL_TIME, "$1 $2"))
    return plain.try_cast("timestamp_ntz")


def local_micros(moment: Column) -> Column:
    """Microseconds from 1970 to a time without zone."""
    days = F.datediff(moment, F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = days * 1440 + F.hour(moment) * 60 + F.minute(moment)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("bigint")


def hour_number(moment: Column, zoned: bool) -> Column:
    """Whole hours from 1970 to a time with or without zone; rises with the time in any year."""
    if zoned:
        return F.floor(F.unix_seconds(moment) / 3600)
    return F.datediff(moment, F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(moment)
