"""Hard negatives for contrastive training: vectors of another label that score close to a positive.

A vector's components are scaled to whole numbers, so all scores are exact. Vectors
are dealt into blocks, and within a block into buckets of similar length that hold, for
every coordinate, the vectors in order of that coordinate. An anchor that needs some
score reaches it only with vectors whose largest coordinates lie in known ranges. It
reads these ranges off the sorted lists for a few focus coordinates, those in which it
is largest itself, and verifies only vectors that lie in all of them. The score that
is needed rises as better partners turn up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.llm.vector_blocks import block_count, matrix, meet_in_blocks
from activitylake.sources import files

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # a negative's score, of the positive's
SCALE = 256
FOCUS = 3
BUCKET_VECTORS = 1 << 11
BLOCK_VECTORS = 1 << 15
EXACT = float(1 << 53)  # whole numbers up to here are exact as floating-point numbers
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

Best = list[tuple[int, int]]  # (-score, id), best first


class Block:
    """Vectors of whole numbers in buckets of falling length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.labels, self.vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
        self.longest = float(lengths[0])
        self.floats = self.vectors.astype(float)
        self.buckets = []
        for start in range(0, len(ids), BUCKET_VECTORS):
            part = slice(start, start + BUCKET_VECTORS)
            unit = self.floats[part] / np.maximum(lengths[part], 1e-300)[:, None]
            by_coordinate = np.argsort(unit, axis=0)
            self.buckets.append((part, float(lengths[start]), by_coordinate, np.take_along_axis(unit, by_coordinate, axis=0)))

    def partners(self, anchor: np.ndarray, needed: Callable[[], int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and scores of all vectors that score at least ``needed()``, and of some others, bucket by bucket."""
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS].tolist()
        table = self.floats if length * self.longest < EXACT else self.vectors
        anchor = anchor.astype(table.dtype)
        for part, longest, by_coordinate, values in self.buckets:
            least = needed()
            if least > 0:
                cosine = least / max(length * longest, 1e-300) * (1 - 1e-12)
                if cosine > 1:
                    return  # all that follow are no longer
                hits = np.zeros(len(by_coordinate), np.int8)
                spread = np.arccos(cosine)  # the widest angle that a partner may have to the anchor
                for f in focus:
                    angle = np.arccos(np.clip(unit[f], -1, 1))
                    reach = np.cos([min(np.pi, angle + spread), max(0.0, angle - spread)]) + [-1e-9, 1e-9]
                    first, last = np.searchsorted(values[:, f], reach)
                    hits[by_coordinate[first:last, f]] += 1
                found = np.flatnonzero(hits == len(focus)) + part.start
            else:
                found = np.arange(part.start, part.start + len(by_coordinate))
            if len(found):
                yield found, (table[found] @ anchor).astype(np.int64)


def _merge(best: Best, scores: np.ndarray, ids: np.ndarray, most: int) -> Best:
    """The ``most`` best of those held and of some new ones, ties to the smaller id."""
    if len(scores) > most:
        last = np.partition(scores, -most)[-most]
        scores, ids = scores[scores >= last], ids[scores >= last]
    return sorted(best + [(-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True)])[:most]


def _positives(block: Block, name: int, label: int, anchor: np.ndarray, most: int) -> Best:
    best: Best = []
    for at, scores in block.partners(anchor, lambda: -best[-1][0] if len(best) == most else LOWEST):
        fits = (block.labels[at] == label) & (block.ids[at] != name)
        best = _merge(best, scores[fits], block.ids[at][fits], most)
    return best


def _negatives(block: Block, label: int, anchor: np.ndarray, ranges: list[tuple[int, int]], most: int) -> list[Best]:
    """The best vectors of other labels whose score lies in each of some ranges."""
    best: list[Best] = [[] for _ in ranges]

    def needed(k: int) -> int:
        return max(ranges[k][0], -best[k][-1][0]) if len(best[k]) == most else ranges[k][0]

    for at, scores in block.partners(anchor, lambda: min(map(needed, range(len(ranges))))):
        other = block.labels[at] != label
        scores, ids = scores[other], block.ids[at][other]
        for k, (_, high) in enumerate(ranges):
            fits = (scores >= needed(k)) & (scores <= high)
            if fits.any():
                best[k] = _merge(best[k], scores[fits], ids[fits], most)
    return best


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor's hard negatives.

    ``anchors`` picks the rows to search for. Scores are inner products of components
    times ``scale``, rounded down. An anchor's positives are the ``positives`` other rows
    of its label that score highest. For each of them, the ``negatives`` highest rows of
    other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` percent of the positive's. Ties go to the smaller id.

    Rows without an id or label, and vectors that are null, hold null or non-finite
    components or are not of the table's most common length take no part. Of rows with
    the same id only one counts, the smallest by label and vector. Fewer partners give
    fewer rows, an empty table none. Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    plain = F.col(vector).cast("array<double>")
    rows = vectors.select(
        F.col(vec_id).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), plain.alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asked"), F.col(label).isNull().alias("unlabelled"),
    )
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & ~F.col("unlabelled") & (F.size("vector") > 0) & finite)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("bigint")).alias("vector")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", whole, "asked")).alias("row")).select("id", "row.*")
    rows = files.materialize(spark, rows, "whole_number_vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0))

    blocks = block_count(common["count"] if common else 0, block_vectors, int(spark.conf.get("spark.sql.shuffle.partitions")))
    none = F.array().cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    columns = ["id", "label", "vector", "positives"]

    def build(part: pa.Table) -> Block:
        return Block(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]))

    def searched(asking: DataFrame, answer: Callable[..., list[tuple[int, ...]]], names: list[str]) -> DataFrame:
        def answers(block: Block, asked: pa.RecordBatch) -> pa.RecordBatch:
            rows = zip(asked["id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"]), asked["positives"].to_pylist(), strict=True)
            found = np.array([hit for row in rows for hit in answer(block, *row)], np.int64).reshape(-1, len(names))
            return pa.RecordBatch.from_arrays([pa.array(column) for column in found.T], names)

        members = rows.select("id", "label", "vector", none)
        return meet_in_blocks(members, asking.select(columns), blocks, build, answers, ", ".join(f"{n} bigint" for n in names))

    def near(block: Block, name: int, own: int, anchor: np.ndarray, _: list) -> list[tuple[int, ...]]:
        return [(name, i, -score) for score, i in _positives(block, name, own, anchor, positives)]

    def hard(block: Block, name: int, own: int, anchor: np.ndarray, known: list) -> list[tuple[int, ...]]:
        ranges = [(-(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in known]
        ranges = [(low if low <= high else HIGHEST, high) for low, high in ranges]
        found = _negatives(block, own, anchor, ranges, negatives)
        return [(name, p["id"], i, p["score"], -score) for p, best in zip(known, found, strict=True) for score, i in best]

    asking = rows.where("asked")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    partners = searched(asking.select("*", none), near, ["anchor_id", "id", "score"])
    partners = partners.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    partners = partners.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    partners = files.materialize(spark, asking.join(partners, "id"), "anchor_positives")

    found = searched(partners, hard, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
