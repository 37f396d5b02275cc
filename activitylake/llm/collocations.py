"""Phrases whose words stand together far more often than chance has it, per language.

Only one kind of n-gram is counted: the longest window that starts at each word,
padded where a piece of text ends. A rollup over the window's words then sums these
counts into those of all shorter phrases, down to single words and whole languages.
Before the rollup, windows and pairs too rare for any phrase of interest are pooled
under the same padding, which leaves every count of a frequent phrase exact.

Words travel as 64-bit hashes; only the phrases of the result get their text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake import config
from activitylake.llm.byte_words import scramble
from activitylake.sources import files

LEAST_COUNT = 10
ABSORBED_PERCENT = 50
MOST = 2000
SCALE = 1_000_000
UNKNOWN = "und"
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLOCK_BYTES = 1 << 22
PAD = 0  # stands where a window has no word
RANKING_PARTS = 32

_U64 = np.uint64
_STEP = _U64(0x9E3779B97F4A7C15)
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_FOLDED = bytes.maketrans(_UPPER + b"\t" + PIECE_ENDS, _UPPER.lower() + b" " + b"\n" * len(PIECE_ENDS))


def word_parts(text: str | None) -> Iterator[list[bytes]]:
    """A text's lower-cased words in order, ``\\n`` where a piece ends, a few million bytes at a time."""
    folded = (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED)
    at = 0
    while at < len(folded):
        end = folded.find(b" ", at + BLOCK_BYTES)
        end = len(folded) if end < 0 else end
        yield [w for w in folded[at:end].replace(b"\n", b" \n ").split(b" ") if w]
        at = end


def word_codes(text: str | None) -> np.ndarray:
    """The hash of each word of a text in order, ``PAD`` where a piece ends and at the end."""
    parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), _U64, len(words)) for words in word_parts(text)]
    codes = np.concatenate([*parts, np.zeros(1, _U64)])
    codes[codes == _U64(xxhash.xxh64_intdigest(b"\n"))] = PAD
    return codes


def windows(codes: np.ndarray, length: int) -> list[np.ndarray]:
    """Columns of the ``length`` words from each word on; after the end of a piece they hold ``PAD``."""
    padded = np.concatenate([codes, np.full(length, PAD, _U64)])
    columns = [codes]
    for k in range(1, length):
        columns.append(np.where(columns[-1] == PAD, _U64(PAD), padded[k : k + len(codes)]))
    return columns


def _counted(langs: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of distinct windows, in the order of their first words, and how often each occurs."""
    rest = langs.astype(_U64)
    for column in columns[1:]:
        rest = scramble(rest * _STEP + column)
    order = np.argsort((columns[0] & _U64(0xFFFFFFFF00000000)) | (rest >> _U64(32)), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in [langs, *columns]], axis=0)
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(order)))


def _window_counts(length: int):
    """Rows (lang, text) to rows (lang, word_1, .., count), combined within a few million words."""
    names = ["lang", *[f"word_{k + 1}" for k in range(length)], "count"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, rows, size = [], [], 0
            for row, text in enumerate(batch.column(1)):
                held.append(word_codes(text.as_py()))
                rows.append(row)
                size += len(held[-1])
                if size < BLOCK_BYTES // 2 and row + 1 < batch.num_rows:
                    continue
                langs = batch.column(0).take(pa.array(rows)).dictionary_encode()
                of_word = np.repeat(langs.indices.to_numpy(), [len(h) for h in held])
                columns = windows(np.concatenate(held), length)
                inside = columns[0] != PAD
                of_word, columns = of_word[inside], [c[inside] for c in columns]
                first, count = _counted(of_word, columns)
                named = langs.dictionary.take(pa.array(of_word[first]))
                yield pa.RecordBatch.from_arrays([named, *[pa.array(c[first].view(np.int64)) for c in columns], pa.array(count)], names)
                held, rows, size = [], [], 0

    return of


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and spelling of every word, each once for a batch of texts."""
    for batch in batches:
        words: set[bytes] = set()
        for text in batch.column(0):
            for part in word_parts(text.as_py()):
                words.update(part)
        codes = np.fromiter(map(xxhash.xxh64_intdigest, words), _U64, len(words)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array([w.decode("utf-8", "replace") for w in words], pa.string())], ["code", "word"])


def phrase_counts(docs: DataFrame, lang: Column, text: Column, longest: int, least: int) -> DataFrame:
    """(lang, phrase, count) of every phrase of up to ``longest`` words with ``least`` occurrences.

    ``phrase`` is an array of word hashes. The empty phrase counts all words of a language.
    """
    names = [f"word_{k + 1}" for k in range(longest)]
    columns = "lang string, " + "".join(f"{n} bigint, " for n in names) + "count bigint"
    found = docs.select(lang.alias("lang"), text.alias("text")).mapInArrow(_window_counts(longest), columns)
    total = F.sum("count").alias("count")

    def pooled(rows: DataFrame, name: str, often: Column) -> DataFrame:
        return rows.withColumn(name, F.when(often, F.col(name)).otherwise(PAD)).groupBy("lang", *names).agg(total)

    dealt = found.repartition("lang", *names[:-1]).groupBy("lang", *names).agg(total)
    dealt = pooled(dealt, names[-1], F.col("count") >= least)
    dealt = pooled(dealt, names[-2], F.sum("count").over(Window.partitionBy("lang", *names[:-1])) >= least)
    summed = dealt.rollup("lang", *names).agg(total)
    words = F.filter(F.array(*names), lambda w: w.isNotNull())
    kept = summed.select("lang", words.alias("phrase"), "count").where(F.col("lang").isNotNull() & ~F.array_contains("phrase", F.lit(PAD).cast("bigint")))
    return kept.where((F.size("phrase") == 0) | (F.col("count") >= least))


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 3,
    least_count: int = LEAST_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    most: int = MOST,
) -> DataFrame:
    """The ``most`` strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Phrases have 2 to ``longest`` words and at least ``least_count`` occurrences ``a``
    inside pieces of text, which punctuation and line breaks divide. Cut in two, a
    phrase scores ``a * a / (l * r)`` millionths, where ``l`` and ``r`` count its parts;
    its weakest cut decides, the first of equals. ``n`` counts all words of the language.
    Phrases that mostly occur within one longer phrase (``absorbed_percent``) are left
    out. Ranks go by score, then by ``a``, then by the phrase in byte order.

    A null language is ``und``; null, empty and wordless texts add nothing, repeated
    rows count each, and an empty table gives an empty result. Counts are exact up to
    10**15 occurrences.
    """
    spark = docs.sparkSession
    named = F.coalesce(F.col(lang), F.lit(UNKNOWN))
    counts = files.materialize(spark, phrase_counts(docs, named, F.col(text), longest, least_count), "phrase_counts")
    totals = counts.where(F.size("phrase") == 0).select("lang", F.col("count").alias("n"))
    phrases = counts.where(F.size("phrase") > 1).select("lang", "phrase", F.col("count").alias("a"))

    size = F.size("phrase")
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("phrase", at, k)))
    )
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size)})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    exact = cuts.select("lang", "phrase", "a", "k", "l", "r", (wide["a"] * wide["a"]).alias("aa"), (wide["l"] * wide["r"]).alias("lr"))
    scored = exact.withColumn("score", F.expr(f"cast({SCALE} as decimal(7,0)) * aa div lr"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("place", F.rank().over(part)).where(F.col("place") <= most).drop("place")
    best = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))))
    best = files.materialize(spark, best.where(F.col("place") <= most).drop("place"), "best_phrases")  # with all that tie for the last place

    wanted = best.select(F.explode("phrase").alias("code")).distinct()
    spelled = docs.select(F.col(text).alias("text")).mapInArrow(_spellings, "code bigint, word string")
    spelled = spelled.join(wanted, "code").groupBy("code").agg(F.min("word").alias("word"))
    at = best.select("lang", "phrase", F.posexplode("phrase").alias("at", "code")).join(spelled, "code")
    written = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    texts = at.groupBy("lang", "phrase").agg(written.alias("written"))
    ranked = best.join(texts, ["lang", "phrase"]).join(totals, "lang").drop("phrase").withColumnRenamed("written", "phrase")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(files.read_parquet(spark, config.table_path(tables_dir, "documents")))
