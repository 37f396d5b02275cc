"""Score texts for toxicity with a sparse logistic regression trained here.

Features are hashed words, pairs of neighbouring words and pairs with one word
between them, each counted once per text. FTRL-proximal learning gives every
feature its own learning rate, and its L1 penalty leaves nearly all weights at
zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.llm.byte_words import WordBlock, scramble, word_blocks
from activitylake.sources import files

BITS = 20
TRAINING_TEXTS = 20_000
TRAINING_FEATURES = 1 << 26  # of all texts that are learned from, at four bytes each
PASSES = 5
TOXIC_WEIGHT = 3  # how much more a toxic text counts in learning, as such texts are rare
RATE, SMOOTHING = 1.0, 1.0
L1, L2 = 8.0, 0.0
BIAS = 0  # every text has feature 0


def features(block: WordBlock, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature number) of the distinct features of each row, ordered; feature 0 is in every row.

    ``useful``, if given, tells for each feature number whether it is wanted.
    """
    rows, words = block.row_of_word(), block.hashes
    keys, owners = [words], [rows]
    for gap in (1, 2):
        if len(words) > gap:
            pair = scramble(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
            same = rows[gap:] == rows[:-gap]
            keys.append(pair[same])
            owners.append(rows[gap:][same])
    numbers = (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64)
    places = (np.concatenate(owners) << BITS) | numbers
    if useful is not None:
        places = places[useful[numbers]]
    found = np.sort(np.concatenate([places, np.arange(block.rows) << BITS]))
    found = found[np.diff(found, prepend=-1) != 0]
    return found >> BITS, found & ((1 << BITS) - 1)


def probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


class Ftrl:
    """Logistic regression with a learning rate for each weight and an L1 penalty."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.n[at])) / RATE + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (probability(w.sum()) - label) * (TOXIC_WEIGHT if label else 1)
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / RATE * w
        self.n[at] = n + slope**2


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights learned from at most ``most`` labelled texts, picked by a hash of their id.

    If these have more than ``TRAINING_FEATURES`` features in all, the last ones are left
    out, so the task that learns needs no more memory however long the texts are. The
    picked labels are joined to the documents where these lie; only the picked
    texts reach the one task that learns. Labels other than 0 and 1 are ignored.
    Without labelled texts all weights are 0.
    """
    picked = labels.select(F.col(doc_id).alias("picked"), F.col(label).cast("int").alias("label"))
    picked = picked.where("picked is not null and label in (0, 1)").orderBy(F.xxhash64("picked"), "label").limit(most)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = rows.join(F.broadcast(picked), F.col("id") == F.col("picked")).select("id", "label", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[tuple[np.ndarray, int]] = []
        room = TRAINING_FEATURES
        for batch in batches:
            label = iter(batch.column(0).to_pylist())
            for block in word_blocks(batch.column(1)):
                row, number = features(block)
                room -= len(number)
                if room < 0:
                    break
                cuts = np.searchsorted(row, np.arange(1, block.rows))
                examples += zip(np.split(number.astype(np.int32), cuts), label, strict=False)
            if room < 0:
                break
        model = Ftrl()
        for _ in range(PASSES):
            for at, y in examples:
                model.learn(at, y)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], names=["feature", "weight"])

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "label", "text").select("label", "text")
    learned = ordered.mapInArrow(learn, "feature int, weight double").toPandas()
    weights = np.zeros(1 << BITS)
    weights[learned["feature"].to_numpy(np.int64)] = learned["weight"].to_numpy(float)
    return weights


def scores(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """How likely each text is toxic, from 0 to 1; null and empty texts get the score of no words."""
    used = np.flatnonzero(weights)
    model = spark.sparkContext.broadcast((used, weights[used]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << BITS)
        dense[model.value[0]] = model.value[1]
        margins = [np.zeros(0)]
        for block in word_blocks(texts):
            row, number = features(block, dense != 0)
            margins.append(np.bincount(row, dense[number], block.rows))
        return pa.array(probability(np.concatenate(margins)), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_toxicity(docs: DataFrame, labels: DataFrame, out: str = "toxicity") -> DataFrame:
    """``docs`` with a score in column ``out``, learned from the labels outside the held-out fifth."""
    weights = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn(out, scores(F.col("text"), weights, docs.sparkSession))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document and whether that makes it toxic."""
    docs = files.read_parquet(spark, config.table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = files.read_parquet(spark, config.table_path(tables_dir, "labels"))
    return with_toxicity(docs, labels, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
