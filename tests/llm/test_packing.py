"""Packed sequences give back every document, id by id."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from activitylake.llm import packing
from tests.conftest import tables


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_round_trip(rows, expected: dict) -> None:
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        docs[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in docs.items()} == expected
    for places in sequences.values():
        at = 0
        for offset in sorted(places):
            assert offset == at
            at += places[offset]
        assert at <= 2048


def test_very_long_white_space(spark, tokenizer):
    texts = [c * 2_000_000 for c in " \t\n"] + ["a" + " " * 1_500_000 + "b\t", "\u3000" * 200_000 + "x" + "\n " * 60_000 + "<|endoftext|> y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    check_round_trip(packing.pack(docs).collect(), expected)


def test_every_id_lies_in_one_piece(spark, tokenizer):
    texts = [None, "", "a", "word " * 9000, "é日本 \n\n x" * 700, "<|endoftext|> in a text<|endoftext|>", " " * 5000, "ab" * 9000, "it's  100%"]
    texts += [f"text {i} " * (i * 7 % 400) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = packing.pack(docs, group_tokens=50_000).collect()
    check_round_trip(rows, {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)})


def test_ids_of_the_document_table(spark, tokenizer):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = packing.pack(docs).collect()
    check_round_trip(rows, {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()})
    used, opened = sum(r.length for r in rows), len({r.sequence_id for r in rows})
    assert opened * 2048 - used < 2048 * docs.rdd.getNumPartitions()


def test_costs_are_balanced():
    lengths = np.random.RandomState(1).randint(1, 1500, 3000)
    cost, tokens = defaultdict(float), defaultdict(int)
    for _, _, length, sequence, _ in packing.assign(lengths, 2048):
        cost[sequence] += length + length**2 / 2048
        tokens[sequence] += length
    assert len(tokens) == -(-lengths.sum() // 2048)
    assert np.std(list(cost.values())) < 0.1 * np.mean(list(cost.values()))


def test_empty_table_and_repeated_rows(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = packing.pack(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id string, text string")).collect()
    assert [(r.doc_id, r.start, r.length) for r in rows] == [(None, 0, 3)] * 2
