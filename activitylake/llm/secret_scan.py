"""Find credentials in texts, also inside encoded and compressed parts.

Each text is scanned for assigned secrets, access keys and long hexadecimal
strings. Parts that look URL-encoded, Unicode-escaped or base64-encoded, the latter
also if wrapped into lines or glued to other characters, are then decoded, unpacked if they are compressed, and scanned again, and so on until no
new layer turns up; a layer that was already seen at the same place is not followed
twice. What is found in a layer is reported at the characters of the text that encode it.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.sources import files

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6

URL_PART = re.compile(r"%[0-9A-Fa-f]{2}")
UNICODE_PART = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64_PART = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]++)*+={0,2}")  # may be wrapped into lines
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
STANDARD = str.maketrans("-_", "+/")
PACKED_START = re.compile(r"H4s|e(?:A[E-H]|F[4-7]|J[w-z]|N[o-r])|Qlpo|/Td6WFoA")  # gzip, zlib, bzip2 and xz data in base64
PRINTED = re.compile(rb"[\x20-\x7E]{12}")  # no secret, encoded or not, is shorter
TEXT = re.compile(rb"[\x80-\xBF]{0,3}(?:[\x09\x0A\x0D\x20-\x7E]|[\xC2-\xF4][\x80-\xBF]{1,3})*+(?:[\xC2-\xF4][\x80-\xBF]{0,2})?")  # UTF-8, perhaps cut at its ends
OWN_SECRET = re.compile(rb"[\"']?(?:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16})", re.IGNORECASE)
LARGEST_LAYER = 64 << 20  # a compressed part that unpacks to more bytes is left as it is

SPANS = "array<struct<kind:string,begin:int,start:int,end:int,plain:boolean>>"
MASK = "[secret]"


def matches(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(begin, start, end, kind) of the secrets that are readable in ``text``; ``begin`` takes in the name of an assigned one."""
    folded = text.lower()
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= SHORTEST_ASSIGNED:
                yield m.start(), m.start(2), m.end(2), 0
    if "AKIA" in text:
        yield from ((m.start(), m.start(), m.end(), 1) for m in ACCESS.finditer(text))
    yield from ((m.start(), m.start(), m.end(), 2) for m in HEX.finditer(text))


class Layer:
    """A text and, for each of its characters, the characters of the whole text that encode it.

    ``starts`` and ``ends`` have one place for every character, or a single one for all
    characters of an unpacked text.
    """

    def __init__(self, text: str, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> None:
        self.text, self.starts, self.ends = text, starts, ends

    def outer(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        if len(self.starts) == 1:
            return int(self.starts[0]), int(self.ends[0])
        return int(self.starts[start]), int(self.ends[end - 1])

    def unpacked(self, text: str, start: int, end: int) -> Layer:
        """A text that the characters from ``start`` to ``end`` stand for as a whole."""
        first, last = self.outer(start, end)
        return Layer(text, np.array([first]), np.array([last]))

    def inner(self, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        """A decoded text whose characters come from the spans ``starts`` to ``ends`` of this one."""
        if self.starts is None:
            return Layer(text, starts, ends)
        if len(self.starts) == 1:
            return Layer(text, self.starts, self.ends)
        return Layer(text, self.starts[starts], self.ends[ends - 1])

    def replaced(self, pattern: re.Pattern, decoded) -> Layer | None:
        """This layer with every match replaced by the character that it stands for."""
        parts, starts, ends, at = [], [], [], 0
        one_place = self.starts is not None and len(self.starts) == 1
        for m in pattern.finditer(self.text):
            char = decoded(m)
            if char is not None:
                parts += [self.text[at : m.start()], char]
                if not one_place:
                    starts += [np.arange(at, m.start()), [m.start()]]
                    ends += [np.arange(at, m.start()) + 1, [m.end()]]
                at = m.end()
        if not parts:
            return None
        text = "".join(parts) + self.text[at:]
        if one_place:
            return Layer(text, self.starts, self.ends)
        rest = np.arange(at, len(self.text))
        return self.inner(text, np.concatenate([*starts, rest]).astype(np.int64), np.concatenate([*ends, rest + 1]).astype(np.int64))


def _url_character(m: re.Match) -> str:
    return chr(int(m[0][1:], 16))


def _unicode_character(m: re.Match) -> str | None:
    digits = m[1] or m[2] or m[3]
    code = int(digits, 16) if digits else int(m[4])
    return chr(code) if code < 0x110000 else None


def _unpacked(data: bytes) -> tuple[bytes, int] | None:
    """The content of gzip, zlib, bzip2 or xz data and the number of bytes that hold it; None for other data."""
    try:
        if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0):
            unpacker = zlib.decompressobj(47)
        elif data[:3] == b"BZh":
            unpacker = bz2.BZ2Decompressor()
        elif data[:6] == b"\xfd7zXZ\x00":
            unpacker = lzma.LZMADecompressor(memlimit=LARGEST_LAYER * 2)
        else:
            return None
        content = unpacker.decompress(data, LARGEST_LAYER + 1)
    except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
        return None
    return (content, len(data) - len(unpacker.unused_data)) if len(content) <= LARGEST_LAYER else None


def _bytes_of(run: str) -> bytes:
    """What base64 text without padding stands for; a single character left over is ignored."""
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _unpacked_parts(run: str) -> Iterator[tuple[bytes, int, int]]:
    """(content, start, end) of the compressed parts of a base64 run, wherever they start in it."""
    at = 0
    while m := PACKED_START.search(run, at):
        at = m.start() + 1
        if len(run) - m.start() > 4096 and _unpacked(_bytes_of(run[m.start() : m.start() + 4096])) is None:
            continue  # a chance match: its first bytes show that without decoding the rest
        if (unpacked := _unpacked(_bytes_of(run[m.start() :]))) is None:
            continue
        content, used = unpacked
        while (unpacked := _unpacked(content)) is not None and unpacked[0] != content:
            content = unpacked[0]
        if PRINTED.search(content):
            at = min(m.start() + (used * 8 + 5) // 6, len(run))
            yield content, m.start(), at


def _readable_parts(run: str, lines: list[int]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """(bytes, starts, ends) of the readable parts of a base64 run, whichever of its first four characters it begins at.

    ``lines`` are the places in the run where a new line begins. A line that does not
    go on with readable text, or that begins with a secret of its own, begins a new part.
    """
    for shift in range(4):
        data = _bytes_of(run[shift:])
        if not PRINTED.search(data):
            continue
        begin, parts = 0, []
        for line, following in zip(lines, [*lines[1:], len(run)]):
            before, after = max(line - shift, 0) * 3 // 4, (max(line - shift, 0) * 3 + 3) // 4
            if not TEXT.fullmatch(data, after, max(following - shift, 0) * 3 // 4) or OWN_SECRET.match(data, after):
                parts.append((begin, before))
                begin = after
        for begin, end in [*parts, (begin, len(data))]:
            if PRINTED.search(data, begin, end):
                place = np.arange(begin, end) * 8  # a byte is spread over two characters of six bits
                yield data[begin:end], shift + place // 6, shift + (place + 7) // 6


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers directly below this one."""
    text = layer.text
    if "%" in text and (below := layer.replaced(URL_PART, _url_character)):
        yield below
    if ("\\" in text or "&#" in text) and (below := layer.replaced(UNICODE_PART, _unicode_character)):
        yield below
    for m in BASE64_PART.finditer(text):
        pieces = [(p.start(), p.end()) for p in BASE64_LINE.finditer(text, m.start(), m.end())]
        run = "".join(text[start:end] for start, end in pieces).translate(STANDARD)
        lines = np.cumsum([end - start for start, end in pieces])[:-1].tolist()
        places = None
        for data, start, end in _unpacked_parts(run):
            places = np.concatenate([np.arange(*p) for p in pieces]) if places is None else places
            last = m.end() if end == len(run) else places[end - 1] + 1  # padding belongs to the part before it
            yield layer.unpacked(data.decode("latin-1"), int(places[start]), int(last))
        for data, starts, ends in _readable_parts(run, lines):
            places = np.concatenate([np.arange(*p) for p in pieces]) if places is None else places
            yield layer.inner(data.decode("latin-1"), places[starts], places[ends] + 1)


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def find_secrets(text: str | None) -> list[dict]:
    """Every secret of a text by begin, kind and end; ``plain`` ones are readable in the text itself.

    ``start`` to ``end`` is the secret alone. ``begin`` to ``end`` also holds the name that
    it is assigned to, such as ``password=``; other kinds have none and begin at their start.
    """
    if not text:
        return []
    plain = set(matches(text))
    found, open_layers, seen = set(plain), [_decoded(Layer(text))], {(_digest(text), 0, len(text))}
    while open_layers:  # from each layer down to the last below it, so that few are held at once
        below = next(open_layers[-1], None)
        if below is None:
            open_layers.pop()
            continue
        place = (_digest(below.text), *below.outer(0, len(below.text)))
        if place not in seen:
            seen.add(place)
            found |= {(below.outer(begin, end)[0], *below.outer(start, end), kind) for begin, start, end, kind in matches(below.text)}
            open_layers.append(_decoded(below))
    ordered = sorted(found, key=lambda s: (s[0], s[3], s[2], s[1]))
    return [{"kind": KINDS[s[3]], "begin": s[0], "start": s[1], "end": s[2], "plain": s in plain} for s in ordered]


def secret_spans(text: Column) -> Column:
    """Spans of the secrets in each text, in characters, end exclusive; none for a null or empty text."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        places = [(name, pa.int32()) for name in ("begin", "start", "end")]
        span = pa.struct([("kind", pa.string()), *places, ("plain", pa.bool_())])
        return pa.array((find_secrets(t.as_py()) for t in texts), pa.list_(span))

    return scan(text)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every secret replaced by ``[secret]``; overlapping spans are replaced together."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    whole = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))),
        start,
        lambda a, s: F.when(
            s["start"] >= a["at"],
            F.struct(
                F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(MASK)).alias("done"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at"))),
        lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    """Each span as kind:begin:end, so that an assigned secret is listed with its name."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind are readable as they stand, and where all of them are."""
    docs = files.read_parquet(spark, config.table_path(tables_dir, "documents"))
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    found = found.withColumn("plain", F.filter("found", lambda s: s["plain"]))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size("plain") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
