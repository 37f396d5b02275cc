"""Groups of documents with similar n-gram sets against a comparison of all pairs, over texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from activitylake.llm import ngram_join


def plain_set(text: str | None) -> set[tuple[str, ...]]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(texts: dict[int, str | None], percent: int = 90) -> dict[int, int]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted([group[a], group[b]])
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(words: list[str], changes: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
    return " ".join(words)


@pytest.mark.parametrize("percent,part_documents", [(90, 1024), (90, 7), (80, 1024)])
def test_groups_match_all_pairs(spark, percent, part_documents):
    rng = random.Random(percent + part_documents)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "two one", "a b c", "A  b\nc", "a b c d", "x y z"]
    for length in (5, 9, 12, 20, 35, 60, 150, 400):
        for _ in range(3):
            base = [rng.choice(["The", "é", "日本", "and", "x."]) + str(rng.randrange(90)) for _ in range(length)]
            texts += [" ".join(base), "\n".join(base).lower()]
            texts += [edited(base, rng.randrange(1, 2 + length // 60), rng) for _ in range(5)]
    rng.shuffle(texts)
    docs = dict(enumerate(texts, 50))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, place int").repartition(4)
    got = ngram_join.similar_document_groups(frame, least_percent=percent, part_documents=part_documents).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(plain_set(t)) for i, t in docs.items()}
    expected = plain_groups(docs, percent)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert 30 < len(set(expected.values())) < len(docs) - 50


def test_similar_sets_always_share_a_signature():
    rng = np.random.RandomState(4)
    for _ in range(3000):
        size = int(10 ** rng.uniform(1, 3.3))
        pool = np.unique(rng.randint(0, 1 << 62, 2 * size, dtype=np.int64).astype(np.uint64) << np.uint64(2))
        rng.shuffle(pool)
        union, changed = pool[:size], size // 10
        cut = rng.randint(0, changed + 1)
        a, b = np.sort(union[cut:]), np.sort(np.concatenate([union[:cut], union[changed:]]))
        if not np.array_equal(a, b):
            assert np.intersect1d(ngram_join.fragment_signatures(a), ngram_join.fragment_signatures(b)).size


def test_rows_without_id_very_long_texts_and_empty_tables(spark):
    long_text = " ".join(f"w{k * k % 7919}" for k in range(300_000))
    rows = [(None, "same words here"), (7, "same words here"), (7, "Same words  here"), (None, "nothing like it"), (3, long_text), (2, long_text + " end"), (9, None), (9, "")]
    got = ngram_join.similar_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("2", "2"), ("3", "2"), ("7", "7"), ("7", "7"), ("9", "9"), ("9", "9"), ("None", "7"), ("None", "None")
    ]
    assert ngram_join.similar_document_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
