"""Phrases of each language against plain counting, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from activitylake.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int, most: int, longest: int = 3) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            spans = [q for q in found if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * found[q] >= 50 * a for q in spans):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def sentences(rng: random.Random, count: int) -> list[tuple[str | None, str | None]]:
    words = ["the", "The", "é", "日本", "of", "x-1", "(a", "b)", "new", "york", "city", "\u00a0", "\U0001f600", "\uffff"]
    docs: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("en", " .\t"), ("de", "one"), ("xx", None)]
    for _ in range(count):
        text = ""
        for _ in range(rng.randrange(60)):
            text += rng.choice(["New York City", "new york", "kind of", rng.choice(words), rng.choice(words)])
            text += rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " ! "])
        docs.append((rng.choice(["en", "en", "de", None, "und"]), text))
    return docs


def test_phrases_match_plain_counting(spark):
    docs = sentences(random.Random(5), 400)
    docs += docs[-20:]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, count int, phrase string").repartition(5)
    for longest, least, most in ((3, 10, 2000), (3, 3, 7), (2, 5, 9), (4, 4, 50)):
        got = collocations.collocations(frame, longest=longest, least_count=least, most=most)
        assert got.columns == COLUMNS
        expected = plain_collocations(docs, least, most, longest)
        assert sorted(tuple(r) for r in got.collect()) == expected
        assert len(expected) > 20


def test_long_texts_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    for text in ("a b, c\n" * 100, "word" * 100 + " end", "x" * 49 + " y  z . "):
        words = [w for part in collocations.word_parts(text) for w in part]
        assert words == [w.encode() for w in text.replace(",", " \n ").replace(".", " \n ").replace("c\n", "c \n ").split(" ") if w]
    text = "so it goes " * 400_000
    got = collocations.collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert {r.phrase: r.a for r in got} == {"so it goes": 400_000, "it goes so": 399_999, "goes so it": 399_999}


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
