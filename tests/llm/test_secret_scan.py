"""Secrets in plain and encoded texts. All credentials are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import subprocess
import sys
import zlib
from urllib.parse import quote

import pytest

from activitylake.llm import secret_scan

KEY = "AKIA" + "ABCDEFGH12345678"
HIDDEN = f"password={'x9' * 5} and {KEY}"
PACKED = base64.b64encode(gzip.compress(HIDDEN.encode())).decode()


def plain(text: str, named: bool = False) -> list[tuple]:
    """Spans of the readable secrets; with ``named``, those of assigned ones begin at the name."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.ASCII | re.IGNORECASE):
        found += [(m.start(0 if named else 2), 0, m.end(2))] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secret_scan.KINDS[k], s, e) for s, k, e in sorted(found)]


TEXTS = [
    "", "no secrets", "é token = \"" + "0a" * 20 + "\" é", "token: token: abcdef", "secret=token=abcdefgh", "API_KEY:'short' apikey = longer1",
    "paſſword=abcdef toKen=abcdef", KEY + "x" + KEY[:19], "f" * 23 + " " + "f" * 24, "日本 passwd=%41bcdefg", "ab" * 4000 + "password=" + "q" * 9000,
]


@pytest.mark.parametrize("text", TEXTS)
def test_plain_secrets_stay_as_they_are(text):
    found = secret_scan.find_secrets(text)
    assert [(s["kind"], s["start"], s["end"]) for s in found if s["plain"]] == plain(text)


@pytest.mark.parametrize(
    "encoded",
    [
        quote(HIDDEN, safe="").replace("A", "%41"),
        "".join(f"\\u{ord(c):04x}" for c in HIDDEN),
        base64.b64encode(HIDDEN.encode()).decode(),
        base64.b64encode(base64.b64encode(HIDDEN.encode())).decode(),
        PACKED,
        quote(base64.b64encode(quote(PACKED, safe="").encode()).decode(), safe=""),
    ],
)
def test_encoded_secrets_are_mapped_to_the_text(encoded):
    text = f"é before {encoded} after"
    found = [s for s in secret_scan.find_secrets(text) if not s["plain"]]
    assert {s["kind"] for s in found} >= {"assign", "access"}
    assert all(9 <= s["start"] < s["end"] <= 9 + len(encoded) for s in found)


def test_spans_of_decoded_secrets_are_narrow():
    text = "x" * 5 + " " + base64.b64encode(b"some words, then token=abcdefgh and more words").decode()
    (span,) = secret_scan.find_secrets(text)
    part = text[span["start"] : span["end"]]
    assert len(part) <= 13 and text.index(part) > 20


@pytest.mark.parametrize("encoded", [PACKED, base64.b64encode(HIDDEN.encode()).decode()])
def test_every_copy_of_an_encoded_secret_is_found(encoded):
    text = f"one {encoded} two {encoded} three {encoded}"
    starts = [m.start() for m in re.finditer(re.escape(encoded), text)]
    found = secret_scan.find_secrets(text)
    for start in starts:
        assert {s["kind"] for s in found if start <= s["start"] < s["end"] <= start + len(encoded)} >= {"assign", "access"}


def wrapped(encoded: str, width: int, end: str = "\n") -> str:
    return end.join(encoded[i : i + width] for i in range(0, len(encoded), width))


@pytest.mark.parametrize("width,end", [(76, "\n"), (64, "\r\n"), (20, "\n  ")])
@pytest.mark.parametrize("packed", [False, True])
def test_secrets_in_wrapped_base64_are_whole(width, end, packed):
    value = "".join(hashlib.sha256(bytes([i])).hexdigest().upper() for i in range(4))
    content = f"some words first, password={value} and {KEY} last".encode()
    encoded = wrapped(base64.b64encode(gzip.compress(content) if packed else content).decode(), width, end)
    text = f"before\n{encoded}\n\nafter"
    found = secret_scan.find_secrets(text)
    assert [s["kind"] for s in found] == ["assign", "access"]
    if packed:
        assert {text[s["start"] : s["end"]] for s in found} == {encoded}
    else:
        hidden = "".join(text[found[0]["start"] : found[0]["end"]].split())
        assert len(value) * 4 / 3 <= len(hidden) <= len(value) * 4 / 3 + 2


@pytest.mark.parametrize("before", ["k_", "key", "key_", "path/", "/a/long/path/to/", "x" * 33])
@pytest.mark.parametrize("encoded", [PACKED, base64.b64encode(HIDDEN.encode()).decode()])
def test_base64_behind_characters_of_its_alphabet(before, encoded):
    found = secret_scan.find_secrets(f"see {before}{encoded} there")
    start = 4 + len(before)
    assert {s["kind"] for s in found} == {"assign", "access"}
    assert all(start <= s["start"] < s["end"] <= start + len(encoded) for s in found)


def test_lines_after_base64_stay_apart():
    lines = [base64.b64encode(f"token={c * 12}".encode()).decode() for c in "pqr"]
    text = "\n".join([*lines, "Regards", "Someone"])
    spans = [text[s["start"] : s["end"]] for s in secret_scan.find_secrets(text)]
    assert spans == [line[8:] for line in lines]


def test_layers_that_repeat_end():
    text = "%2525252541" * 50 + " " + base64.b64encode(b"A" * 300).decode()
    assert secret_scan.find_secrets(text) == []


def test_job_and_masks(spark, tmp_path):
    texts = [None, *TEXTS, f"a {PACKED} b password=abcdefgh c"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in secret_scan.document_secrets(spark, str(tmp_path)).collect():
        expected = [f"{k}:{s}:{e}" for k, s, e in plain(texts[r.doc_id] or "", named=True)]
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x.startswith(k) for x in expected) for k in secret_scan.KINDS]
        assert set(expected) <= set(r.spans.split(","))
    spans = secret_scan.secret_spans(docs.text)
    cleaned = {r.doc_id: r.text for r in docs.select("doc_id", secret_scan.masked(docs.text, spans).alias("text")).collect()}
    assert cleaned[len(texts) - 1] == "a [secret] b password=[secret] c"
    assert cleaned[0] is None and cleaned[2] == "no secrets" and cleaned[3] == 'é token = "[secret]" é'
    assert secret_scan.document_secrets(spark, str(tmp_path)).limit(0).count() == 0


def test_assigned_secrets_are_listed_with_their_names(spark, tmp_path):
    readable, encoded = 'Api_Key" : "madeup-1234', "password%3Dmadeup-5678"
    text = f"日本 {readable}\" and {encoded} end"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    spans = [f"assign:{text.index(part)}:{text.index(part) + len(part)}" for part in (readable, encoded)]
    assert row.base_sha256 == hashlib.sha256(spans[0].encode()).hexdigest()
    assert row.spans == ",".join(spans)
    assert [text[s["start"] : s["end"]] for s in secret_scan.find_secrets(text)] == ["madeup-1234", "madeup-5678"]


def test_large_layers_are_unpacked_one_after_the_other():
    # Made-up credentials behind megabytes of filler, packed and encoded.
    parts = []
    for k in range(4):
        packed = zlib.compress(b"filler " * 8_000_000 + f"password=madeup{k}xyz".encode())
        parts.append(base64.b64encode(packed).decode())
    text = " and ".join(parts)
    code = "import resource, sys; from activitylake.llm import secret_scan as s; t = sys.stdin.read(); n = len(s.find_secrets(t));"
    code += "print(n, resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)"
    out = subprocess.run([sys.executable, "-c", code], input=text, capture_output=True, text=True, check=True).stdout.split()
    assert int(out[-2]) == 4 and int(out[-1]) < 1000
