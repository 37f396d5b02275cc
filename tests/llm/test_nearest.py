"""Recall of the neighbour search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from activitylake.llm import nearest
from tests.conftest import tables


def recall(rows, ids: np.ndarray, vectors: np.ndarray, most: int = 20) -> float:
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append(r)
    hits = total = 0
    for query, found in got.items():
        scores = vectors @ vectors[ids == query][0]
        order = [k for k in np.lexsort([ids, -scores]) if ids[k] != query][:most]
        assert [r.rank for r in found] == list(range(1, len(order) + 1))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        assert all(abs(r.score - scores[ids == r.vec_id][0]) < 1e-9 for r in found)
        last = scores[order[-1]] - 1e-12
        hits += sum(r.score >= last for r in found)
        total += len(order)
    return hits / total


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_the_embedding_table(spark, scale):
    rows = nearest.embedding_neighbours(spark, tables(scale)).collect()
    table = spark.read.parquet(f"{tables(scale)}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in table]), np.array([r.embedding for r in table], float)
    assert {r.query_id for r in rows} == {i for i in ids.tolist() if i % 20 == 0}
    assert recall(rows, ids, vectors) >= 0.95


def test_odd_vectors_ties_and_lengths(spark):
    rng = np.random.RandomState(2)
    vectors = [(rng.standard_normal(6) * rng.choice([0.1, 1, 9])).tolist() for _ in range(900)] + [[1.0, 2, 3, 4, 5, 6]] * 400
    odd = [None, [0.0] * 6, [1.0, float("nan"), 0, 0, 0, 0], [float("inf")] * 6, [1.0, None, 1, 1, 1, 1], [5.0] * 3, []]
    rows = [(i, v and [x if x is None else float(x) for x in v], "x") for i, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows + [(None, [1.0] * 6, "x")], "vec_id long, embedding array<double>, score string")
    rows = nearest.nearest(frame.repartition(3), F.col("vec_id") % 100 == 0).collect()
    assert recall(rows, np.arange(1300), np.array(vectors)) >= 0.95
    tied = sorted((r.rank, r.vec_id) for r in rows if r.query_id == 900)
    best = [v for _, v in tied if v >= 900]
    assert best == sorted(best) and 900 not in best
    few = nearest.nearest(frame.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()
    assert sorted(r.rank for r in few) == [1, 2]
    assert nearest.nearest(frame.limit(0), F.lit(True)).count() == 0
