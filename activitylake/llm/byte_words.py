"""Words of many texts at once, straight from the UTF-8 bytes of an Arrow column.

A word is a longest run of ASCII letters (lower-cased), ASCII digits and
characters outside ASCII. Every step works on whole arrays, a few million bytes
at a time, so memory stays bounded however many or long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _folded_bytes() -> np.ndarray:
    """For each byte its lower-case form if it belongs to a word, else 0."""
    table = np.zeros(256, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for first, last in ((b"0", b"9"), (b"a", b"z")):
        table[first[0] : last[0] + 1] = np.arange(first[0], last[0] + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


FOLDED = _folded_bytes()
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).astype(_U64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@dataclass
class WordBlock:
    """The words of a few neighbouring rows."""

    first_row: int
    rows: int
    folded: np.ndarray  # bytes of all rows, lower-cased, 0 between words
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past its last byte
    row_ends: np.ndarray  # number of words up to the end of each row
    hashes: np.ndarray  # 64-bit hash of each word

    def counts(self) -> np.ndarray:
        return np.diff(self.row_ends, prepend=0)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def phrase(self, word: int, length: int) -> bytes:
        """``length`` words from ``word`` on, joined by single spaces."""
        span = self.folded[self.starts[word] : self.ends[word + length - 1]].tobytes()
        return b" ".join(w for w in span.split(b"\0") if w)


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            factors = np.full(size, _BASE, _U64)
            factors[0] = 1
            self.up = np.cumprod(factors)
            factors[1:] = _BASE_INVERSE
            self.down = np.cumprod(factors)
        return self.up, self.down


_powers = _Powers()


def byte_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text ends; a null text is empty."""
    column = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """The words of every row, in blocks of whole rows of about ``block_bytes`` bytes."""
    if not len(texts):
        return
    data, offsets = byte_rows(texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield _block(row, data[offsets[row] : offsets[last]], offsets[row + 1 : last + 1] - offsets[row])
        row = last


def _block(row: int, raw: np.ndarray, row_ends: np.ndarray) -> WordBlock:
    folded = FOLDED[raw]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    cuts = row_ends[:-1]
    starting = inside[1:-1] & ~inside[:-2]
    ending = inside[1:-1] & ~inside[2:]
    inner = cuts[(cuts > 0) & (cuts < len(folded))]
    starting[inner] = inside[1:-1][inner]  # a word never runs on into the next row
    ending[inner - 1] = inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    up, down = _powers.upto(len(folded) + 1)
    sums = np.zeros(len(folded) + 1, _U64)
    np.cumsum(_BYTE_CODES[folded] * up[: len(folded)], out=sums[1:])
    hashes = scramble((sums[ends] - sums[starts]) * down[starts])
    return WordBlock(row, len(row_ends), folded, starts, ends, np.searchsorted(starts, row_ends), hashes)


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words; position ``i`` covers words ``i`` to ``i + length - 1``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total = np.zeros(n, _U64)
    for k in range(length):
        total = (total + words[k : k + n]) * _BASE
    return scramble(total)
