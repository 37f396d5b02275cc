"""JSON codec for sensor readings carried as topic message bytes.

A message value is UTF-8 JSON such as
``{"sensor_id": 3, "temperature": 21.4, "humidity": 48.1, "timestamp": 1772409647}``
with the event time in whole epoch seconds. Decoding is lenient per field:
a field that is absent, null, or of another JSON kind becomes NULL while the
other fields are kept. A value that is not valid UTF-8 or not a JSON object
decodes to all NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The wire schema of a reading. The event time is read as a whole number so a
# fractional or textual time becomes NULL instead of being coerced.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType(), True),
        T.StructField("temperature", T.FloatType(), True),
        T.StructField("humidity", T.FloatType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

READING_FIELDS = ["sensor_id", "temperature", "humidity", "timestamp"]


# The largest epoch second a Spark timestamp can hold (microseconds in a long).
MAX_EPOCH_SECONDS = 9223372036854
BEYOND_FLOAT = 1e60  # more than a 32-bit float can hold


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Whole epoch seconds as a timestamp; NULL outside the range a timestamp can hold.

    Guarding the range keeps an absurd value from failing the query under ANSI mode.
    """
    return F.when(F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str) -> Column:
    """Message bytes as text, or NULL when the bytes are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


# Standard JSON only: no single-quoted strings, no NaN or Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The text is put into an array and into an object and both are parsed. Only one
# whole value fits in both places, so text after the object, such as a second
# object or a stray brace, breaks one of them. No field of the text is converted.
_CHECK_SCHEMA = "list array<string>, object struct<last:int>, last int, _corrupt string"


def object_probe(text: Column) -> Column:
    """A strict parse of the text that only records whether it is one well-formed JSON value."""
    framed = F.concat(
        F.lit('{"list":['), text, F.lit(',1],"object":{"value":'), text, F.lit(',"last":1},"last":1}')
    )
    return F.from_json(framed, _CHECK_SCHEMA, {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})


def probe_is_object(probe: Column, text: Column) -> Column:
    """Whether a probed text is exactly one JSON object, outer white space aside."""
    whole = (F.size(probe["list"]) == 2) & (probe["object"]["last"] == 1) & (probe["last"] == 1)
    return F.coalesce(probe["_corrupt"].isNull() & whole & text.rlike(r"^\s*\{"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one well-formed JSON object (outer white space allowed)."""
    return probe_is_object(object_probe(text), text)


_PARSED_SCHEMA = T.StructType([*WIRE_SCHEMA.fields, T.StructField("_corrupt", T.StringType(), True)])


def _is_flat(text: Column) -> Column:
    """Whether the text's only closing brace is its last character, with no array or escape before it.

    A parse that begins at the first character and meets no error has then read the whole text.
    """
    closed = F.instr(text, "}") == F.length(text)
    return text.startswith("{") & closed & ~text.contains("[") & ~text.contains("\\")


def with_reading(df: DataFrame, value: str = "value", problem: bool = False) -> DataFrame:
    """Add the decoded reading columns (and, with ``problem``, a ``reason`` column) to ``df``.

    Decoding runs in stages: bytes to text, then the JSON parse, then the fields. The
    parse of a flat message also shows that it is one JSON object; only other messages, and
    those with a field of another kind, are parsed again to check that.
    Filters on the decoded columns stay above the parses.
    """
    keep = [F.col(c) for c in df.columns]
    text = F.col("_text")
    staged = df.select(*keep, value_text(F.col(value)).alias("_text"))
    parsed = F.from_json(text, _PARSED_SCHEMA, {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})

    def checked(p: Column) -> Column:
        sound = p.isNotNull() & p["_corrupt"].isNull() & _is_flat(text)
        return F.struct(p.alias("_parsed"), F.when(~F.coalesce(sound, F.lit(False)), object_probe(text)).alias("_probe"))

    # The parses are emitted by a one-row generator: each runs once per message
    # at most, and a filter on decoded fields cannot be pushed beneath them.
    staged = staged.select(*keep, "_text", F.inline(F.transform(F.array(parsed), checked)))
    is_object = text.isNotNull() & (F.col("_probe").isNull() | probe_is_object(F.col("_probe"), text))
    staged = staged.select(*keep, "_parsed", is_object.alias("_object"))
    fields = [
        F.when(F.col("_object"), F.col("_parsed")[c]).alias(c)
        for c in ("sensor_id", "temperature", "humidity")
    ]
    event_time = epoch_seconds_to_time(F.when(F.col("_object"), F.col("_parsed")["timestamp"]))
    out = staged.select(*keep, *fields, event_time.alias("timestamp"), F.col("_object"))
    if problem:
        reason = (
            F.when(~F.col("_object"), F.lit("malformed"))
            .when(F.col("sensor_id").isNull(), F.lit("no_sensor"))
            .when(F.col("timestamp").isNull(), F.lit("no_time"))
        )
        out = out.withColumn("reason", reason)
    return out.drop("_object")


def _json_number(value: Column) -> Column:
    """A 32-bit float as a double that is written alike; infinities, which JSON lacks, as a number that overflows again."""
    beyond = F.signum(value) * BEYOND_FLOAT
    return F.when(F.abs(value) == float("inf"), beyond).otherwise(value.cast("string").cast("double"))


def encode_reading(
    sensor_id: Column, temperature: Column, humidity: Column, event_time: Column
) -> Column:
    """UTF-8 JSON bytes of a reading, with the time as whole epoch seconds; NULL fields are left out."""
    payload = F.struct(
        sensor_id.alias("sensor_id"),
        _json_number(temperature).alias("temperature"),
        _json_number(humidity).alias("humidity"),
        F.unix_seconds(event_time).alias("timestamp"),
    )
    return F.to_json(payload, {"ignoreNullFields": "true"}).cast("binary")
