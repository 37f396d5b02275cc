"""Find the parts of a corpus that repeat a benchmark, by winnowed fingerprints.

Documents and benchmark items are cut into words. Of every ``window - k + 1``
consecutive hashes of ``k`` words, the smallest is kept as a fingerprint, so any
``window`` words that a document shares with an item carry a fingerprint that
both sides keep. Documents are matched against the item fingerprints in one pass
without a shuffle, and each match is extended to the item windows around it,
which are then compared word for word.

The item side is shipped to the tasks in blocks of at most ``block_bytes`` of
item text. One block holds any usual benchmark suite; a larger one is matched
block by block, each pass adding its spans to the stored result of the last.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.llm.byte_words import WordBlock, phrase_hashes, word_blocks
from activitylake.sources import files

WINDOW = 13
FINGERPRINT_WORDS = 5
BLOCK_BYTES = 32 << 20
MATCHES = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"

_NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)


def _running(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``width`` neighbours; ties are all kept."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = _running(np.minimum, hashes, width)
    padded = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    padded[width - 1 : width - 1 + len(least)] = least
    return np.flatnonzero((_running(np.maximum, padded, width) == hashes) & (hashes != _NOTHING))


class ItemIndex:
    """Fingerprints and windows of some benchmark items, for lookup by hash.

    The items' words are kept once, as one text. A window is its hash, its place in that
    text and its item: 28 bytes, however long its words are.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int, words: int) -> None:
        self.window, self.words = window, words
        self.items = [item for item, _ in items]
        found: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)  # by length of the window
        prints, texts, size = [np.zeros(0, np.uint64)], [], 0
        for number, (_, text) in enumerate(items):
            for block in word_blocks(pa.array([text], pa.string())):
                n = len(block.hashes)
                length = min(n, window)
                if not n:
                    continue
                texts.append(block.phrase(0, n) + b" ")
                ends = size + np.cumsum(block.ends - block.starts + 1) - 1
                starts = ends - (block.ends - block.starts)
                size += len(texts[-1])
                places = starts[: n - length + 1], ends[length - 1 :]
                found[length].append((phrase_hashes(block.hashes, length), *places, np.full(n - length + 1, number, np.int32)))
                if n >= window:
                    grams = phrase_hashes(block.hashes, words)
                    prints.append(grams[winnow(grams, window - words + 1)])
        self.text = b"".join(texts)
        self.prints = np.unique(np.concatenate(prints))
        self.windows: dict[int, tuple[np.ndarray, ...]] = {}  # by length: hashes in order, starts, ends and items
        while found:
            length, parts = found.popitem()
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            order = np.argsort(columns[0])
            self.windows[length] = tuple(column[order] for column in columns)

    def holders(self, length: int, h: int, phrase: bytes) -> set[int]:
        """Numbers of the items that hold a window of exactly these words."""
        hashes, starts, ends, items = self.windows[length]
        first, last = (int(np.searchsorted(hashes, np.uint64(h), side)) for side in ("left", "right"))
        places = zip(starts[first:last].tolist(), ends[first:last].tolist(), items[first:last].tolist(), strict=True)
        return {item for start, end, item in places if self.text[start:end] == phrase}

    @staticmethod
    def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.zeros(len(values), bool)
        return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values

    def matches(self, block: WordBlock) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, length, numbers of the items) of every item window in the block's rows."""
        last = np.repeat(block.row_ends, block.counts())  # end of the row that a word is in
        for length, (known, *_) in self.windows.items():
            if len(block.hashes) < length:
                continue
            if length == self.window:
                at = self._near_fingerprints(block, last)
                spread = block.hashes[at[:, None] + np.arange(length)]
                hashes = phrase_hashes(spread.T, length)[0] if len(at) else np.zeros(0, np.uint64)
            else:
                hashes = phrase_hashes(block.hashes, length)
                at = np.arange(len(hashes))
            hit = self._among(hashes, known) & (at + length <= last[at])
            for word, h in zip(at[hit].tolist(), hashes[hit].tolist(), strict=True):
                if holders := self.holders(length, h, block.phrase(word, length)):
                    yield word, length, holders

    def _near_fingerprints(self, block: WordBlock, last: np.ndarray) -> np.ndarray:
        """Every place where a window could start that holds a shared fingerprint."""
        grams = phrase_hashes(block.hashes, self.words)
        grams[np.arange(len(grams)) + self.words > last[: len(grams)]] = _NOTHING
        width = self.window - self.words + 1
        kept = winnow(grams, width)
        kept = kept[self._among(grams[kept], self.prints)]
        starts = np.unique(kept[:, None] - np.arange(width))
        return starts[(starts >= 0) & (starts + self.window <= len(block.hashes))]


def _merged(places: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(places):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _matcher(index) -> Column:
    """A function of a text column; ``index`` is a broadcast ``ItemIndex``."""

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        spans, items, counts = [], [], []
        for block in word_blocks(texts):
            places: list[list] = [[] for _ in range(block.rows)]
            owners: list[set] = [set() for _ in range(block.rows)]
            firsts = block.row_ends - block.counts()
            for word, length, holders in index.value.matches(block):
                row = int(np.searchsorted(block.row_ends, word, "right"))
                start = word - int(firsts[row])
                places[row].append((start, start + length))
                owners[row] |= holders
            spans += map(_merged, places)
            items += [sorted({index.value.items[k] for k in held} - {None}) for held in owners]
            counts.append(block.counts())
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                pa.array(spans, pa.list_(span)),
                pa.array(items, pa.list_(pa.string())),
            ],
            names=["n_words", "spans", "items"],
        )

    return match


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list]:
    """The benchmark's rows in lists of bounded size, the first one even if there are none."""
    block, size = [], 0
    for item, words in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if block and size + len(words or "") > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words or "")
    yield block


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    out: str = "matches",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    fingerprint_words: int = FINGERPRINT_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a column ``out`` of what each text shares with the benchmark.

    ``out`` holds ``n_words``, the ``spans`` of words (end exclusive) that lie in
    an occurrence of ``window`` consecutive item words, and the ids of those
    ``items``. An item of fewer words counts as one window. A null or empty text
    has no words; an item without words matches nothing; one without an id marks
    words but is not listed. Rows are never merged, so repeated or null document
    ids don't matter. ``out`` replaces a column of that name.
    """
    if not 0 < fingerprint_words <= window:
        raise ValueError("fingerprint_words must lie between 1 and window")
    spark, so_far = docs.sparkSession, None
    for items in _item_blocks(benchmark, item_id, item_text, block_bytes):
        if so_far is not None:  # keep one block of items in the tasks at a time
            docs = files.materialize(spark, docs, "benchmark_matches")
        index = spark.sparkContext.broadcast(ItemIndex(items, window, fingerprint_words))
        found = _matcher(index)(F.col(text))
        docs = docs.withColumn(out, found if so_far is None else _joined(found, F.col(out)))
        so_far = index
    return docs


def _joined(a: Column, b: Column) -> Column:
    return F.struct(
        a["n_words"].alias("n_words"),
        F.array_sort(F.concat(a["spans"], b["spans"])).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(a["items"], b["items"]))).alias("items"),
    )


def words_hit(matches: Column) -> Column:
    """Number of words inside the spans of ``matches``, overlaps counted once."""
    start = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).alias("reach"))
    return F.aggregate(
        matches["spans"],
        start,
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("hit"),
            F.greatest(a["reach"], s["end"]).alias("reach"),
        ),
        lambda a: a["hit"],
    )


def contaminated(matches: Column) -> Column:
    """True if at least a twentieth of the words, and at least one, repeat the benchmark."""
    hit = words_hit(matches)
    return (hit > 0) & (20 * hit >= matches["n_words"])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items and whether that contaminates it."""
    docs = files.read_parquet(spark, config.table_path(tables_dir, "documents")).select("doc_id", "text")
    benchmark = files.read_parquet(spark, config.table_path(tables_dir, "benchmark"))
    m = F.col("matches")
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        m["n_words"].alias("n_words"),
        words_hit(m).alias("n_hit"),
        F.size(m["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(m["items"]), ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(m).alias("contaminated"),
        m["spans"].alias("spans"),
    )
