"""Turn a table of documents into packed training sequences, in five stages.

Toxic documents go first, then all but one of each group of near duplicates, then
documents that repeat a benchmark. Secrets in what is left are masked, and the texts
are tokenized and packed. Each stage is written before the next one reads it, so a
failed stage is repeated without those before it.

Every stage reads whole texts of any length, and gives an empty table for an empty one.
Repeated rows are judged one by one; the near-duplicate stage keeps one of them. Null
texts count as empty, and rows with null ids are kept like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.llm import decontamination, packing, secret_scan, simhash, toxicity
from activitylake.sources import files

FOUND = "found by the pipeline"  # a column name that no table is likely to have


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic; those without words stay."""
    labels = files.read_parquet(spark, config.table_path(sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs, labels, FOUND)
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
    return scored.where(wordless | (F.col(FOUND) < 0.5)).drop(FOUND)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    benchmark = files.read_parquet(spark, config.table_path(sf_dir, "benchmark"))
    marked = decontamination.with_benchmark_matches(docs, benchmark, FOUND)
    return marked.where(~decontamination.contaminated(F.col(FOUND))).drop(FOUND)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced; ``n_chars`` follows where a text changed."""
    spans = docs.withColumn(FOUND, secret_scan.secret_spans(F.col("text")))
    text = secret_scan.masked(F.col("text"), F.col(FOUND))
    cleaned = {"text": text}
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.when(F.size(FOUND) > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return spans.withColumns(cleaned).drop(FOUND)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and their place in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces.

    The result of each stage is kept in a new folder under the workspace root. What a
    stage wrote on its way there is removed.
    """
    docs = files.read_parquet(spark, config.table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with files.intermediates_removed(spark):
            path = files.write_parquet(stage(spark, docs, sf_dir), files.new_location(spark, "corpus_" + name.replace(" ", "_")))
        docs = files.read_parquet(spark, path)
    return docs
