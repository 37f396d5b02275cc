"""Documents whose sets of word n-grams overlap strongly, by vertical partitioning.

All n-grams share one global order, that of their hashes. It is cut into fragments,
and with it every document's set. Two sets that are similar enough differ in fewer
n-grams than there are fragments, so one fragment is equal in both. Documents that
share a fragment form families; a document outside of every family has no partner.

Inside a family, overlaps are counted fragment by fragment and summed for each pair
of documents, which gives the exact similarity. Equal sets are one member. A large
family is cut into parts that meet two at a time, and only links that connect its
members leave a task, never all pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.llm.byte_words import scramble
from activitylake.llm.components import components
from activitylake.sources import files

SHINGLE_WORDS = 3
LEAST_PERCENT = 90
PART_DOCUMENTS = 1 << 10
PART_NGRAMS = 1 << 21
FRAGMENT_COLUMNS = 1 << 12
LONGEST_SET = 1 << 40

_U64 = np.uint64
_STEP = _U64(0x9E3779B97F4A7C15)
_OTHER = _U64(0xD6E8FEB86659FD93)


def ngram_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams; a shorter text has one, a text without words none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, _U64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), _U64, len(found))
    length = min(words, len(found))
    total = np.full(len(found) - length + 1, length, _U64)
    for k in range(length):
        total = scramble(total * _STEP + hashes[k : k + len(total)])
    return np.unique(total)


@lru_cache(8)
def size_classes(least_percent: int) -> list[int]:
    """Smallest set size of each class; similar sets lie in the same class or in neighbouring ones."""
    firsts = [1, 2]
    while firsts[-1] < LONGEST_SET:
        firsts.append(max(firsts[-1] + 1, (firsts[-1] - 1) * 100 // least_percent + 1))
    return firsts


def fragment_signatures(ngrams: np.ndarray, least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """Hashes of a set's fragments; two similar sets that are not equal have one in common.

    A set is cut for its own size class and for the next one. In a class whose sets
    may differ in ``most`` n-grams, more than ``most`` fragments are cut. Empty
    fragments say little, so a few spare fragments are cut and empty ones left out,
    unless a set has more of these than there are spare ones.
    """
    if not len(ngrams):
        return ngrams
    firsts = size_classes(least_percent)
    own = bisect_right(firsts, len(ngrams)) - 1
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(scramble(ngrams ^ _OTHER))])
    out = [np.zeros(0, _U64)]
    for size_class in (own, own + 1):
        most = (100 - least_percent) * 2 * (firsts[size_class + 1] - 1) // (100 + least_percent)
        if not most:
            continue  # similar sets of this size are equal
        spare = (most + 95) // 100
        numbers = np.arange(most + 1 + spare, dtype=_U64)
        names = (numbers + _U64(size_class << 32)) * _STEP
        cuts = np.searchsorted(ngrams, numbers * _U64((1 << 64) // len(numbers)))
        cuts = np.append(cuts, len(ngrams))
        filled = np.diff(cuts) > 0
        if len(filled) - filled.sum() > spare:
            filled[:] = True
        signature = sums[cuts[1:]] - sums[cuts[:-1]] + names
        out.append(scramble(signature[filled]))
    return np.concatenate(out)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _marks(words: int, least_percent: int):
    """For texts: the size of the n-gram set, two hashes of the whole set, and its fragments' signatures."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), words) for t in batch.column(2)]
            signatures = [fragment_signatures(s, least_percent) for s in sets]
            ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
            whole = [np.array([scramble(s ^ code).sum(dtype=_U64) for s in sets], _U64) for code in (_STEP, _OTHER)]
            flat = np.concatenate([np.zeros(0, _U64), *signatures])
            columns = [pa.array([len(s) for s in sets], pa.int64()), *map(_signed, whole), pa.ListArray.from_arrays(pa.array(ends), _signed(flat))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *batch.columns[3:], *columns], names)

    names = ["place", "doc_id", "text_a", "text_b", "n_shingles", "set_a", "set_b", "signatures"]
    return of


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (signature, node) come sorted; each signature's first node is linked to its others."""
    last, centre = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, node = (c.to_numpy() for c in batch.columns)
        new = np.ones(len(node), bool)
        new[1:] = signature[1:] != signature[:-1]
        new[0] = last is None or signature[0] != last
        first = np.maximum.accumulate(np.where(new, np.arange(len(node)), -1))
        centres = np.where(first >= 0, node[first], centre)
        last, centre = signature[-1], centres[-1]
        yield pa.RecordBatch.from_arrays([pa.array(centres[~new]), pa.array(node[~new])], ["a", "b"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every two sets, counted in fragments of the global order and summed."""
    total = np.zeros((len(sets), len(sets)), np.int64)
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    owner, ngrams = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order], ngrams[order]
    new = np.append(True, ngrams[1:] != ngrams[:-1])
    alone = new & np.append(new[1:], True)
    owner, column = owner[~alone], np.cumsum(new[~alone])
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + FRAGMENT_COLUMNS))
        held = np.zeros((len(sets), int(column[end - 1] - column[at]) + 1), np.float32)
        held[owner[at:end], column[at:end] - column[at]] = 1
        total += (held @ held.T).astype(np.int64)
        at = end
    return total


def set_links(nodes: np.ndarray, sets: list[np.ndarray], least_percent: int) -> list[tuple[int, int]]:
    """Links that connect all of ``nodes`` whose sets are similar, one fewer than each connected group has nodes."""
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    similar = 100 * common >= least_percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, False)
    links, waiting = [], similar.any(axis=1)
    for start in np.flatnonzero(waiting).tolist():
        if not waiting[start]:
            continue
        waiting[start] = False
        edge = np.array([start])
        while len(edge):
            edge = np.flatnonzero(similar[edge].any(axis=0) & waiting)
            waiting[edge] = False
            links += [(int(nodes[start]), int(nodes[k])) for k in edge.tolist()]
    return links


def _compare(words: int, least_percent: int):
    """Rows (part pair, node, text) come sorted by part pair; each pair of parts is compared as a whole."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nodes, sets = None, [], []

        def found() -> pa.RecordBatch:
            a, b = zip(*pairs, strict=True) if (pairs := set_links(np.array(nodes), sets, least_percent)) else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for group, node, text in zip(*(c for c in batch.columns), strict=True):
                if group.as_py() != held:
                    if len(nodes) > 1:
                        yield found()
                    held, nodes, sets = group.as_py(), [], []
                nodes.append(node.as_py())
                sets.append(ngram_set(text.as_py(), words))
        if len(nodes) > 1:
            yield found()

    return links


def similar_document_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
    part_documents: int = PART_DOCUMENTS,
) -> DataFrame:
    """Per row of ``docs``: (doc_id, n_shingles, component_id).

    Words are what ASCII white space separates, with A-Z lower-cased. Two rows link
    when their sets of ``shingle_words``-word n-grams have at least ``least_percent``
    percent of their union in common. ``component_id`` is the smallest document id
    that can be reached over links. A text of fewer words is one n-gram; null texts
    and texts without words have none and link with nothing. Repeated rows count each
    on their own. A row with a null id gets the smallest id of its group, which is
    null only if no row of the group has one. Texts may have any length; an empty
    table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    text_key = [F.xxhash64(F.lit(k), F.col("text")).alias(name) for k, name in enumerate(["text_a", "text_b"])]
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"place bigint, doc_id {kind}, text_a bigint, text_b bigint, n_shingles bigint, set_a bigint, set_b bigint, signatures array<bigint>"
    marked = rows.select("*", *text_key).mapInArrow(_marks(shingle_words, least_percent), columns)
    marked = files.materialize(spark, marked, "ngram_sets")

    worded = marked.where("n_shingles > 0")
    nodes = worded.groupBy("set_a", "set_b").agg(F.min("place").alias("node"), F.min("doc_id").alias("first_id"))
    nodes = files.materialize(spark, nodes, "distinct_ngram_sets")
    members = worded.join(nodes.select(F.col("node").alias("place")), "place", "left_semi")
    signed = members.select(F.explode("signatures").alias("signature"), F.col("place").alias("node"))
    stars = signed.repartition("signature").sortWithinPartitions("signature").mapInArrow(_stars, "a bigint, b bigint")
    families = components(stars, "a", "b").select(F.col("node").alias("place"), F.col("root").alias("family"))

    members = members.select("place", "text_a", "text_b", "n_shingles").join(families, "place")
    parts = F.ceil(F.greatest(F.count("*") / part_documents, F.sum("n_shingles") / PART_NGRAMS)).cast("int")
    members = members.join(members.groupBy("family").agg(parts.alias("parts")), "family")
    own = F.pmod(F.xxhash64("place"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("own"))
    pairs = F.transform(others, lambda p: F.xxhash64("family", F.least(p, F.col("own")), F.greatest(p, F.col("own"))))
    members = members.withColumn("own", own).withColumn("pairs", F.when(F.col("parts") > 1, pairs).otherwise(F.array("family")))
    texts = rows.select(*text_key, "text").groupBy("text_a", "text_b").agg(F.first("text").alias("text"))
    dealt = members.join(texts, ["text_a", "text_b"]).select(F.explode("pairs").alias("pair"), "place", "text")
    links = dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(_compare(shingle_words, least_percent), "a bigint, b bigint")

    roots = components(links, "a", "b")
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("set_a", "set_b", "component_id")
    grouped = worded.join(groups, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    return grouped.union(marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the shingle set and group of similar documents, for every document."""
    return similar_document_groups(files.read_parquet(spark, config.table_path(tables_dir, "documents")))
