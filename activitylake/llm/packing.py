"""Pack tokenized documents into fixed-length training sequences of near equal cost.

A sequence's cost is estimated as the tokens it holds plus the attention inside
each document piece, which grows with the square of the piece. Full-length pieces
of long documents fill sequences of their own. The remaining pieces, longest
first, each go to the cheapest sequence that still has room. Only as many
sequences are opened as the tokens fill, and a piece that fits in none is cut.

Every task packs its own documents in groups of about ``GROUP_TOKENS`` tokens, so
nothing is shuffled and less than one sequence per group is padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.sources import files

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 22
ATTENTION_SHARE = 1 / 2048  # cost of one token attending to another, in costs of a token
END_OF_TEXT = "<|endoftext|>"
DOCUMENT_END = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
LONG_RUN = 100_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoder from the contents of a rank file."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a text and the id that ends a document.

    The encoder's pattern fails on very long runs of white space. They are encoded as
    the one piece that the pattern would make of them, all but the last character,
    which it leaves to the word that follows.
    """
    text, parts, at = text or "", [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
        last = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        parts.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end])))
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate([*parts, [DOCUMENT_END]]).astype("<u4")


def assign(lengths: np.ndarray, capacity: int, attention: float = ATTENTION_SHARE) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of documents of these lengths."""
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    rest.sort(key=lambda p: (-p[0], p[1]))
    opened = -(-sum(p[0] for p in rest) // capacity)
    cost, filled = np.zeros(opened), np.zeros(opened, np.int64)
    while rest:
        cut = []
        for length, doc, start in rest:
            at = int(np.argmin(np.where(filled + length <= capacity, cost, np.inf)))
            if filled[at] + length > capacity:  # it fits nowhere: fill the emptiest sequence and place what is left
                at = int(np.argmin(filled))
                room = capacity - int(filled[at])
                cut.append((length - room, doc, start + room))
                length = room
            pieces.append((doc, start, length, sequence + at, int(filled[at])))
            filled[at] += length
            cost[at] += length + attention * length * length
        rest = sorted(cut, key=lambda p: (-p[0], p[1]))
    return pieces


def pack(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Every piece of every document, with its ids and its place in a sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` (ids of the whole document), ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text is a document of one id, the one that ends it. ``vocabulary`` is the path
    of a rank file, by default that in the folder ``TOKENIZER_DIR`` names; it is read
    here and sent to the tasks.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as ranks:
        shared = docs.sparkSession.sparkContext.broadcast(ranks.read())
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sequence = encoder(shared.value), TaskContext.get().partitionId() << 40
        names: list = []
        tokens: list[np.ndarray] = []

        def full() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(t) for t in tokens])
            pieces = assign(lengths, sequence_tokens)
            doc, start, length, at, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            ids = [tokens[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
            columns = [pa.concat_arrays(names).take(pa.array(doc)), *map(pa.array, (start, length, lengths[doc], at + sequence, offset, ids))]
            sequence += int(at.max()) + 1
            names.clear(), tokens.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        held = 0
        for batch in batches:
            for row, words in enumerate(batch.column(1)):
                tokens.append(encode(encoding, words.as_py()))
                names.append(batch.column(0).slice(row, 1))
                held += len(tokens[-1])
                if held >= group_tokens:
                    yield full()
                    held = 0
        if tokens:
            yield full()

    columns = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return docs.mapInArrow(packed, columns)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every part of every document lies in training sequences, with a checksum of its ids."""
    docs = files.read_parquet(spark, config.table_path(tables_dir, "documents"))
    return pack(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
