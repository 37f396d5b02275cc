"""Hard negatives against brute force in whole numbers, over vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from activitylake.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label string, score int, block int"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = []
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        scores = {i: sum(a * b for a, b in zip(v, vector, strict=True)) for i, (v, _) in whole.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != anchor and whole[i][1] == label][:5]:
            fits = [i for i in order if whole[i][1] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size,block_vectors,bucket", [(1.0, 1 << 15, 64), (1.0, 100, 16), (1e6, 300, 64)])
def test_negatives_match_brute_force(spark, monkeypatch, size, block_vectors, bucket):
    rng = np.random.RandomState(block_vectors % 1000)
    monkeypatch.setattr(hard_negatives, "BUCKET_VECTORS", bucket)
    centres = rng.standard_normal((6, 8))
    rows = []
    for i in range(900):
        vector = (centres[i % 6] + 0.4 * rng.standard_normal(8)) * rng.choice([0.2, 1, 3]) * size
        rows.append((i, vector.tolist(), "abc"[rng.randint(3)]))
    rows += [(1000 + i, rows[7][1], "ab"[i % 2]) for i in range(60)] + [(1100, [0.0] * 8, "a"), (1150, [0.0] * 8, "b"), (1200, [1.0] * 8, "alone")]
    odd = [None, [float("nan")] * 8, [1.0] * 7 + [float("-inf")], [1.0, None] * 4, [9.0] * 3, []]
    extra = [(2000 + 50 * i, v, "a") for i, v in enumerate(odd)] + [(None, [9.0] * 8, "a"), (3000, [9.0] * 8, None)]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows + extra + rows[:40]], COLUMNS).repartition(5)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0, block_vectors=block_vectors)
    expected = plain_negatives(rows, 50)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert len(expected) > 100


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
