"""Approximate nearest neighbours by inner product, with a checked chance to miss one.

Vectors get one more component that makes all equally long, so that the largest
inner product becomes the smallest distance. Each block of vectors is projected to
a few dimensions with Gaussian (2-stable) weights and indexed by a kd-tree over the
projections. A query verifies the true distances of the tree's leaves in order of
their projected distance. The squared ratio of projected to true distance follows a
chi-square law, so the search can stop once a vector nearer than the current last
neighbour would, with probability ``confidence``, have turned up already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake import config
from activitylake.llm.vector_blocks import block_count, matrix, meet_in_blocks
from activitylake.sources import files

PROJECTED = 8  # even, so that the chi-square distribution has a closed form
CONFIDENCE = 0.97
LEAF = 128
FIRST_LEAVES = 8
BLOCK_NUMBERS = 1 << 21  # components of all vectors of a block
QUERIES_AT_ONCE = 1 << 8


def chi_square(x: np.ndarray, degrees: int = PROJECTED) -> np.ndarray:
    """Cumulative chi-square distribution for an even number of degrees."""
    half = np.minimum(x, 1e3) / 2
    return 1 - np.exp(-half) * sum(half**k / factorial(k) for k in range(degrees // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: positions of up to ``LEAF`` points that lie together."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        part = todo.pop()
        if len(part) <= LEAF:
            out.append(part)
            continue
        axis = int(np.argmax(np.ptp(points[part], axis=0)))
        half = len(part) // 2
        order = part[np.argpartition(points[part, axis], half)]
        todo += [order[half:], order[:half]]
    return out


class Block:
    """An index of some vectors; equal vectors are one point with all their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int) -> None:
        order = np.lexsort([ids, *vectors.T])
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        starts = np.flatnonzero(new)
        self.ids = [part[: most + 1] for part in np.split(ids, starts[1:])]  # one may be the query itself
        self.vectors = vectors[starts]
        squares = (self.vectors**2).sum(axis=1)
        self.reach = float(np.sqrt(squares.max()))
        self.axes = np.random.RandomState(11).standard_normal((vectors.shape[1] + 1, PROJECTED))
        last = np.sqrt(np.maximum(self.reach**2 - squares, 0))
        points = np.column_stack([self.vectors, last]) @ self.axes
        parts = leaves(points)
        order = np.concatenate(parts)  # a leaf's vectors lie next to each other
        self.vectors, self.ids = self.vectors[order], [self.ids[k] for k in order]
        self.ends = np.cumsum([len(part) for part in parts])
        self.starts = self.ends - [len(part) for part in parts]
        self.low = np.array([points[part].min(axis=0) for part in parts])
        self.high = np.array([points[part].max(axis=0) for part in parts])

    def search(self, own: np.ndarray, queries: np.ndarray, most: int, confidence: float) -> Iterator[tuple[int, int, float]]:
        """(query, id, inner product) of the best for each query, without the query's ``own`` id."""
        scale = self.reach / np.sqrt((queries**2).sum(axis=1))  # the order of inner products stays
        target = (queries * scale[:, None]) @ self.axes[:-1]
        gap = np.maximum(np.maximum(self.low - target[:, None], target[:, None] - self.high), 0)
        ahead = (gap**2).sum(axis=2)  # squared projected distance that a leaf has at least
        order = np.argsort(ahead, axis=1)
        scores = np.full((len(queries), len(self.vectors)), -np.inf)
        limit = np.full(len(queries), -np.inf)
        active, at, step = np.arange(len(queries)), 0, FIRST_LEAVES
        while at < len(self.ends) and len(active):
            wanted = np.zeros((len(queries), len(self.ends)), bool)
            wanted[active[:, None], order[active, at : at + step]] = True
            for leaf in np.flatnonzero(wanted.any(axis=0)):  # all queries that verify a leaf now, together
                asking = np.flatnonzero(wanted[:, leaf])
                part = slice(self.starts[leaf], self.ends[leaf])
                scores[asking, part] = queries[asking] @ self.vectors[part].T
            at, step = at + step, step * 3
            if len(self.vectors) > most:  # one of the best may be the query itself
                limit[active] = np.partition(scores[active], -most - 1, axis=1)[:, -most - 1]
                if at < len(self.ends):
                    far = 2 * (self.reach**2 - limit[active] * scale[active])  # squared distance of the last neighbour
                    ratio = ahead[active, order[active, at]] / np.maximum(far, 1e-300)
                    active = active[chi_square(ratio) < confidence]
        for query, row, least, name in zip(queries, scores, limit, own.tolist(), strict=True):
            places = np.flatnonzero((row >= least) & (row > -np.inf))
            exact = (self.vectors[places] * query).sum(axis=1).tolist()
            found = [(-score, int(i)) for p, score in zip(places, exact, strict=True) for i in self.ids[p] if i != name]
            yield from ((name, i, -score) for score, i in sorted(found)[:most])


def usable(vector: Column, dimensions: int) -> Column:
    """True for vectors of that many components, all finite and not all zero."""
    plain = vector.cast("array<double>")
    sound = F.forall(plain, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(plain) == dimensions) & sound & F.exists(plain, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    queries: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    most: int = 20,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``most`` largest inner products of each query.

    ``queries`` picks the rows to search for; every other row is a candidate. Ranks
    start at 1, ties go to the smaller id, and fewer candidates give fewer rows.
    Rows without an id, and vectors that are null, zero, not finite or not of the
    table's most common length take no part. All vectors are indexed, in blocks of about
    ``BLOCK_NUMBERS`` components, and every query is sent to all blocks.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumn("asked", F.coalesce(queries, F.lit(False)))
    rows = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), "asked")
    rows = rows.where("id is not null and vector is not null")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(usable(F.col("vector"), common["size"] if common else 0))
    rows = files.materialize(spark, rows, "usable_vectors")
    count, size = (common["count"], common["size"]) if common else (0, 1)
    blocks = block_count(count, max(1, BLOCK_NUMBERS // max(1, size)), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def build(part: pa.Table) -> Block:
        return Block(part["id"].to_numpy(), matrix(part["vector"]), most)

    def answer(block: Block, asked: pa.RecordBatch) -> pa.RecordBatch:
        own, asking = asked["id"].to_numpy(), matrix(asked["vector"])
        parts = [slice(k, k + QUERIES_AT_ONCE) for k in range(0, len(own), QUERIES_AT_ONCE)]
        hits = [hit for p in parts for hit in block.search(own[p], asking[p], most, confidence)]
        query, near, score = zip(*hits, strict=True) if hits else ([], [], [])
        columns = [pa.array(query, pa.int64()), pa.array(near, pa.int64()), pa.array(score, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    members, asking = rows.select("id", "vector"), rows.where("asked").select("id", "vector")
    answered = meet_in_blocks(members, asking, blocks, build, answer, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = files.read_parquet(spark, config.table_path(tables_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
