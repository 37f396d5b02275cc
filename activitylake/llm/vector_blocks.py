"""Searches in which some rows must meet all rows of a table, without gathering or broadcasting either."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEWEST_VECTORS = 1 << 11  # smaller blocks are not worth a task of their own


def block_count(members: int, block_rows: int, parallel: int) -> int:
    """Blocks for that many members: of ``block_rows`` at most, and enough for ``parallel`` tasks if they stay large."""
    return max(1, -(-members // block_rows), min(parallel, members // FEWEST_VECTORS))


def meet_in_blocks(
    members: DataFrame,
    asking: DataFrame,
    blocks: int,
    build: Callable[[pa.Table], Any],
    answer: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Every row of ``asking`` is answered by every block of ``members``.

    Both tables have the same columns. ``members`` are dealt into ``blocks`` by the hash
    of their rows, and ``asking`` is sent to all of these. A task holds one block, as
    ``build`` makes it, and reads the rows that ask one batch after the other.
    """
    columns = [F.col(c) for c in members.columns]
    own = F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int").alias("_block")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")
    both = members.select(own, F.lit(False).alias("_asks"), *columns).union(asking.select(every, F.lit(True).alias("_asks"), *columns))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, index = [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            block, asks = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            cuts = (np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                rows = batch.slice(start, end - start).drop_columns(["_block", "_asks"])
                if not asks[start]:
                    if block[start] != current:
                        held, current, index = [], block[start], None
                    held.append(rows)
                elif block[start] == current:
                    if index is None:
                        index, held = build(pa.Table.from_batches(held).combine_chunks()), []
                    yield answer(index, rows)

    return both.repartition("_block").sortWithinPartitions("_block", "_asks").mapInArrow(found, schema)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    flat = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
