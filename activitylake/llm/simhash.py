"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked documents form groups.

If two fingerprints differ in few bits, some of a few fixed pieces of them are
equal. Fingerprints are therefore sharded by their pieces, and only each shard is
searched, through a BK-tree: a node's children are keyed by their Hamming distance
to it, and a search follows only the edges within the radius. A shard that grows
beyond ``shard_limit`` is split, and each part's tree is sent to every part.
Shards report one link per fingerprint to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.llm.components import components
from activitylake.sources import files

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_LIMIT = 16384
LEAF = 32
SHINGLES_AT_ONCE = 1 << 16
TREE, QUERIES, BOTH = 0, 1, 2  # what a fingerprint is for in its part of a shard


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles of lower-cased words, repeats included; 0 without words."""
    if not text:
        return 0
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[s:e], 42) for s, e in part], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text, as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def distance(values: np.ndarray, other: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits of signed 64-bit fingerprints."""
    return np.bitwise_count((values ^ other).view(np.uint64)).astype(np.int64)


def tree_links(tree: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each node of ``tree``, the positions of the ``queries`` within ``radius`` of it.

    The tree is built while it is searched: its first fingerprint is the root, the
    others fall to the child of their distance to it, and queries follow a child
    only if its distance is within ``radius`` of theirs. Small nodes are leaves.
    """
    todo = [(np.arange(len(tree)), np.arange(len(queries)))]
    while todo:
        members, asking = todo.pop()
        if not len(members) or not len(asking):
            continue
        if len(members) <= LEAF:
            for m in members.tolist():
                yield m, asking[distance(queries[asking], tree[m]) <= radius]
            continue
        root, members = int(members[0]), members[1:]
        query_far = distance(queries[asking], tree[root])
        yield root, asking[query_far <= radius]
        far = distance(tree[members], tree[root])
        for edge in np.unique(far).tolist():
            todo.append((members[far == edge], asking[np.abs(query_far - edge) <= radius]))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[nodes], nodes):
        nodes = up
    return nodes


def shard_groups(values: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """(fingerprint, smallest linked fingerprint of the shard) for all that are linked to another."""
    everyone = np.unique(np.concatenate([values, queries]))
    parent = np.arange(len(everyone))
    tree_at, query_at = np.searchsorted(everyone, values), np.searchsorted(everyone, queries)
    for node, hits in tree_links(values, queries, radius):
        if len(hits):
            linked = np.append(query_at[hits], tree_at[node])
            roots = _roots(parent, linked)
            parent[roots] = parent[linked] = roots.min()
    parent = _roots(parent, parent)
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return np.stack([everyone[linked], everyone[parent[linked]]], axis=1)


def _small_shards(shards: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Links inside shards of at most ``LEAF`` fingerprints, all compared at once by their distance apart."""
    out = [np.zeros((0, 2), np.int64)]
    for step in range(1, min(LEAF, len(shards))):
        hit = (shards[step:] == shards[:-step]) & (distance(values[step:], values[:-step]) <= radius)
        out.append(np.stack([values[step:][hit], values[:-step][hit]], axis=1))
    return np.concatenate(out)


def _search(radius: int):
    """Search rows (shard, part, fingerprint) that come sorted by shard."""

    def found(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
        sizes = np.diff(np.concatenate([[0], cuts, [len(rows)]]))
        few = np.repeat(sizes <= LEAF, sizes)
        out = [_small_shards(rows[few, 0], rows[few, 2], radius)]
        ends = np.cumsum(sizes)
        for k in np.flatnonzero(sizes > LEAF):
            _, part, prints = rows[ends[k] - sizes[k] : ends[k]].T
            out.append(shard_groups(prints[part != QUERIES], prints[part != TREE], radius))
        pairs = np.concatenate(out)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)  # of the last shard, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
                whole = rows[:, 0] != rows[-1, 0]
                if whole.any():
                    yield found(rows[whole])
                held = rows[~whole]
        if len(held):
            yield found(held)

    return links


def near_links(prints: DataFrame, radius: int = MAX_BITS, pieces: int | None = None, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct 64-bit fingerprints. They are cut into
    ``pieces``, of which at least ``pieces - radius`` are equal in any linked pair.
    """
    pieces = pieces or radius + 1
    if pieces <= radius:
        raise ValueError("pieces must exceed radius")
    value = F.col(prints.columns[0])
    edges = [64 * k // pieces for k in range(pieces + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = []
    for k, kept in enumerate(combinations(masks, pieces - radius)):
        mask = sum(kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(k), value.bitwiseAND(F.lit(signed))))
    sharded = prints.select(value.alias("print"), F.explode(F.array(*keys)).alias("shard"))
    large = sharded.groupBy("shard").count().where(F.col("count") > shard_limit)
    parts = F.coalesce(F.ceil(F.col("count") / shard_limit), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(F.col("print"), F.lit(1)), F.col("parts")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda p: F.struct(
            F.xxhash64("shard", F.least(p, F.col("own")), F.greatest(p, F.col("own"))).alias("shard"),
            F.when(p == F.col("own"), BOTH).when(F.col("own") < p, TREE).otherwise(QUERIES).cast("bigint").alias("part"),
        ),
    )
    whole = F.array(F.struct("shard", F.lit(BOTH).cast("bigint").alias("part")))
    dealt = (
        sharded.join(large, "shard", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("print", F.inline(F.when(F.col("parts") > 1, others).otherwise(whole)))
        .select("shard", "part", "print")
    )
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search(radius), "a bigint, b bigint")


def piece_count(prints: int, radius: int = MAX_BITS, shard_limit: int = SHARD_LIMIT) -> int:
    """Pieces to cut that many fingerprints into: the fewest, up to two spare ones, with which most shards stay small."""
    pieces = radius + 1
    while pieces < radius + 3 and prints >> (64 * (pieces - radius) // pieces) > shard_limit // 4:
        pieces += 1
    return pieces


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row of ``docs``: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest document id that can be reached over links
    between fingerprints that differ in at most ``max_bits`` bits; texts without
    words share fingerprint 0 and link like any other. Equal texts always share a
    group, whatever their number or length. A row with a null id gets the group of its text,
    which is null only if no row of the group has an id.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("print"))
    marked = files.materialize(spark, marked, "fingerprints")
    firsts = files.materialize(spark, marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = components(near_links(firsts.select("print"), max_bits, piece_count(firsts.count(), max_bits)), "a", "b")
    rooted = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("print", "component_id")
    return marked.join(groups, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest document id.

    Rows are numbered and written once, so that repeated rows and rows without an
    id count on their own; of a group without any id, one row stays as well.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    numbered = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("place"))
    numbered = files.materialize(spark, numbered, "numbered_documents")
    name = F.col("row")[doc_id]
    order = F.struct(name.isNull().alias("unnamed"), name.alias("name"), F.col("place").alias("place"))
    groups = near_duplicate_groups(numbered.select(order.alias("doc_id"), F.col("row")[text].alias("text")))
    kept = groups.where(F.col("doc_id.place") == F.col("component_id.place")).select("doc_id.place")
    return numbered.join(kept, "place", "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = files.read_parquet(spark, config.table_path(tables_dir, "documents"))
    groups = near_duplicate_groups(docs)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
