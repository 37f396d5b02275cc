"""Benchmark matches against a word-by-word search over small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from activitylake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(folded)


def expected(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def cases() -> tuple[list, list]:
    rng = random.Random(5)
    vocabulary = ["ab", "Cd", "éf", "9", "Über", "no", "x1", "日本", "the", "the"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.choice([13, 14, 30, 60]))) for i in range(12)]
    items += [(12, "Just three words"), (13, ""), (14, None), (15, "..."), (None, some(20)), (16, items[0][1]), (17, "the " * 40)]
    docs = [None, "", "...", "just, THREE; words!", "three words", "the " * 12, "the " * 500, some(4000)]
    for _ in range(60):
        source = words_of(rng.choice(items)[1])
        at, size = rng.randrange(len(source) + 1), rng.choice([11, 12, 13, 14, 25])
        docs.append(some(rng.choice([0, 1, 30])) + ", " + "\n".join(source[at : at + size]).upper() + "! " + some(rng.choice([0, 20])))
    docs += docs[10:13]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_matches_equal_a_search_of_every_window(spark, block_bytes):
    docs, items = cases()
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(docs)], "doc_id long, text string, items string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.with_benchmark_matches(frame, bench, block_bytes=block_bytes)
    got = {
        r.doc_id: (r.matches.n_words, r.hit, list(r.matches["items"]))
        for r in marked.withColumn("hit", decontamination.words_hit(marked.matches)).collect()
    }
    assert got == {i: expected(t, items) for i, t in enumerate(docs)}


def test_job_reports_one_row_per_document(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d e f g h i j k l m n"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "A-B-C d e f g h i j k l m"), (9, "n")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].n_items, rows[1].contaminated) == (14, 14, 2, True)
    assert rows[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert (rows[2].n_words, rows[2].n_hit, rows[2].n_items, rows[2].contaminated) == (0, 0, 0, False)
    assert rows[2].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.with_benchmark_matches(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontamination.with_benchmark_matches(one, bench).collect()[0].matches["items"] == []
