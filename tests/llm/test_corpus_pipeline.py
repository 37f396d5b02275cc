"""The corpus pipeline on documents made up for the test, credentials included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from activitylake.llm import packing
from tests.conftest import tables


@pytest.fixture
def folder(spark, tmp_path):
    plain = lambda i: " ".join(f"w{i * 37 + k * k % 91}" for k in range(60))
    item = " ".join(f"question{k}" for k in range(20))
    rows = [(i, plain(i) + (" nasty" if i % 4 == 0 else "")) for i in range(400)]
    rows += [
        (500, "same words " + plain(900)), (501, "same words " + plain(900)), (501, "same words " + plain(900)), (None, "alone " + plain(901)),
        (502, "intro " + item), (503, "password=abcdefgh " + plain(902)), (504, None), (505, ""), (506, " "), (507, plain(903) + " " + "long " * 60_000),
    ]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], "doc_id long, text string, n_chars int, matches string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{k}")
        docs = spark.read.parquet(f"{folder}/stage{k}")
        assert docs.columns == ["doc_id", "text", "n_chars", "matches"]
        left.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert not {i for i in left[0] if i is not None and i < 400 and i % 4 == 0}
    assert {i for i in range(400) if i % 4} | {500, 501, 502, 503, 504, 505, 506, 507, None} == set(left[0])
    assert left[1].count(500) == 1 and 501 not in left[1] and {504, 505, 506} & set(left[1]) == {504} and None in left[1]
    assert sorted(map(str, left[2])) == sorted(str(i) for i in left[1] if i != 502) and left[3] == left[2]
    masked = docs.where("doc_id = 503").first()
    assert masked.text.startswith("password=[secret] w") and masked.n_chars == len(masked.text)


def test_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.columns == packing.pack(spark.createDataFrame([], "doc_id long, text string")).columns
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert all(r.n == r["all"] for r in whole) and 502 not in {r.doc_id for r in whole} and 507 in {r.doc_id for r in whole}


def test_odd_and_empty_tables(spark, folder):


    odd = tables("odd")
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
