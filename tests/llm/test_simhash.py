"""SimHash groups against a comparison of all pairs, over texts and fingerprints made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from activitylake.llm import simhash
from activitylake.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: list[int], linked) -> dict[int, int]:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_groups_and_fingerprints(spark):
    rng = random.Random(3)
    words = ["a", "The", "é", "über", "x.", "日本", "no break", "and"]
    texts = [None, "", "   ", "one", "one two", "ONE  two", "a b c"]
    for _ in range(8):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(250)]
        texts += [" ".join(base), "\n".join(base).upper().lower()]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(250)] = "changed"
            texts.append("\t ".join(copy))
    docs = list(enumerate(texts, 100))
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, print string").repartition(5)
    prints = {i: plain_fingerprint(t) for i, t in docs}
    expected = plain_groups([i for i, _ in docs], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicate_groups(frame).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(got) == len(docs) and len(set(expected.values())) < len(docs) - 20


@pytest.mark.parametrize("pieces,shard_limit", [(4, 1 << 14), (5, 1 << 14), (4, 40)])
def test_links_connect_what_all_pairs_connect(spark, pieces, shard_limit):
    rng = random.Random(pieces)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for seed in list(prints)[:3]:  # dense groups that fill some shards, and chains that lead away
        for _ in range(150):
            seed ^= (1 << rng.randrange(64)) if rng.random() < 0.3 else 0
            prints.add(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), pieces=pieces, shard_limit=shard_limit)
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    expected = plain_groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {p: got.get(p, p) for p in signed} == expected


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "same words here"), (7, "same words here"), (7, "same words here"), (None, "nothing like it")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(5, 5), (None, 3), (100, 99), (99, 100)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}


def test_very_long_texts_count_whole():
    words = [f"w{k * k % 977}" for k in range(200_000)]
    assert simhash.fingerprint(" ".join(words)) % (1 << 64) == plain_fingerprint(" ".join(words))
    assert simhash.fingerprint("x" * 3_000_000) % (1 << 64) == plain_fingerprint("x" * 3_000_000)


def test_more_fingerprints_get_more_pieces():
    assert [simhash.piece_count(n) for n in (0, 10**8, 10**9, 10**11, 10**13)] == [4, 4, 5, 5, 6]
