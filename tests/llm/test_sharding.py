"""Shards of rows made up for the test."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from activitylake.llm import sharding


def test_schedule_puts_large_groups_first():
    placed = sharding.schedule([(1, 5), (2, 9), (3, 5), (4, 1), (5, 4)], 2)
    loads = defaultdict(int)
    for key, size in [(1, 5), (2, 9), (3, 5), (4, 1), (5, 4)]:
        loads[placed[key]] += size
    assert placed[2] == 0 and placed[1] == placed[3] == 1 and sorted(loads.values()) == [11, 13]


def test_document_shards(spark, tmp_path):
    texts = ["same " * 40] * 500 + ["long " * 20_000, None, "", None, "é" * 30] + [f"text {i} " * (i % 90) for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        own = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(own) + 1, zlib.crc32(own), "bytes", None)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
        homes[own].add(r.shard)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    others = sorted(loads.values())[:-2]  # one shard holds the large group, another the very long text
    assert max(others) - min(others) < 0.01 * max(others)


def test_null_groups_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(None, 3, "a"), (None, None, "a"), (1, 2, "b"), (1, 2, "b")], "g long, n long, slot string")
    got = sharding.with_shards(rows, F.col("g"), F.col("n"), shards=2)
    found = got.collect()
    assert got.columns == ["g", "n", "shard", "slot"] and len(found) == 4
    assert len({r.shard for r in found if r.g is None}) == 1 and len({(r.shard, r.slot) for r in found}) == 4
    assert sharding.with_shards(rows.limit(0), F.col("g"), F.col("n")).count() == 0
    path = sharding.write_shards(got, f"{tmp_path}/shards")
    assert spark.read.parquet(path).count() == 4
