"""Accuracy on held-out labels, and scores of odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from activitylake.llm import toxicity
from tests.conftest import tables


def test_held_out_labels_are_ranked_right(spark):
    folder = tables("sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)
    own = [r for r in rows if r.held_out]
    bad, good = (np.array([r.score for r in own if r.toxic == label]) for label in (1, 0))
    ranked = (bad[:, None] > good).mean() + 0.5 * (bad[:, None] == good).mean()
    assert ranked > 0.98 and np.mean([r.predicted == r.toxic for r in own]) > 0.97


def test_odd_rows(spark):
    # Texts and labels made up for the test.
    texts = [f"plain word{i % 7}" if i % 2 else f"nasty word{i % 7}" for i in range(400)] + [None, "", "nasty " * 50_000, "!?"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "nasty", "x"), (0, "nasty", "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (401, None), (402, 7)], "doc_id long, toxic int")
    rows = toxicity.with_toxicity(docs, labels).collect()
    assert len(rows) == len(texts) + 2
    score = {r.doc_id: r.toxicity for r in rows}
    assert score[2] > 0.5 > score[1] and score[402] > 0.5 and score[None] > 0.5
    assert score[400] == score[401] == score[403]
    nothing = toxicity.with_toxicity(docs, labels.limit(0)).collect()
    assert {r.toxicity for r in nothing} == {0.5}
    assert toxicity.with_toxicity(docs.limit(0), labels).count() == 0
