"""Words of whole Arrow text columns as NumPy arrays: byte positions and 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space characters.  The
helpers work on the column's UTF-8 buffer, a bounded piece at a time, so that
memory follows the number of words and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 1 << 18
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_NGRAM_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_WORD_VALUES = np.where(IS_SPACE, np.uint64(0), _BYTE_VALUES)


def powers(base: int, n: int, _tables: dict = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables are kept and grow by doubling."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = max(PIECE_BYTES, 1 << (n - 1).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table)
    return table[:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Texts(NamedTuple):
    """UTF-8 bytes of some rows and where each row begins in them (one more entry than rows)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order; row r owns the words first[r] up to first[r + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a text column; a null row is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(batch: pa.RecordBatch | pa.Table, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into slices of about ``size`` bytes of text; a longer row is a slice of its own."""
    offsets = texts_of(batch.column(text)).offsets
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _cuts(texts: Texts) -> Iterator[tuple[int, int]]:
    """Byte ranges of at least PIECE_BYTES that end between words."""
    data, lo = texts.data, 0
    while lo < len(data):
        hi = min(lo + PIECE_BYTES, len(data))
        while hi < len(data) and not IS_SPACE[data[hi]]:
            step = np.flatnonzero(IS_SPACE[data[hi : hi + 4096]])
            hi = hi + int(step[0]) if len(step) else min(hi + 4096, len(data))
        yield lo, hi
        lo = hi


def words_of(texts: Texts) -> Words:
    """Positions and hashes of all words; equal words have equal hashes wherever they stand."""
    starts, ends, hashes = [], [], []
    for lo, hi in _cuts(texts):
        data = texts.data[lo:hi]
        solid = ~IS_SPACE[data]
        rows = texts.offsets[np.searchsorted(texts.offsets, lo) : np.searchsorted(texts.offsets, hi)] - lo
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[rows] = solid[rows]
        start = np.flatnonzero(begins)
        if not len(start):
            continue
        stops = solid.copy()
        stops[:-1] &= ~solid[1:]
        before = rows[rows > 0] - 1
        stops[before] = solid[before]
        sums = np.add.reduceat(_WORD_VALUES[data] * powers(_BASE, len(data)), start)
        hashes.append(mix(sums * powers(_inverse(_BASE), len(data))[start]))
        starts.append(start + lo)
        ends.append(np.flatnonzero(stops) + 1 + lo)
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(texts.offsets), np.int64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, texts.offsets))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of n words inside one row."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    room = np.repeat(words.first[1:], np.diff(words.first))[:count]
    at = np.flatnonzero(np.arange(count) + n <= room)
    total = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(words.hash * powers(_NGRAM_BASE, len(words.hash)), out=total[1:])
    sums = (total[at + n] - total[at]) * powers(_inverse(_NGRAM_BASE), len(words.hash))[at]
    return at, mix(sums)


def line_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, end and hash of every line (parts between line feeds, which they exclude)."""
    feeds = np.flatnonzero(texts.data == 10)
    start = np.concatenate([texts.offsets[:-1], feeds + 1])
    row = np.concatenate([np.arange(len(texts.offsets) - 1), np.searchsorted(texts.offsets, feeds, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    last = np.flatnonzero(np.diff(row, append=len(texts.offsets)))
    end[last] = texts.offsets[row[last] + 1]
    hashes = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):  # a bounded number of bytes at a time
        to = max(at + 1, int(np.searchsorted(start, start[at] + PIECE_BYTES)))
        lo, hi = start[at], end[to - 1]
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[texts.data[lo:hi]] * powers(_BASE, hi - lo), out=total[1:])
        sums = total[end[at:to] - lo] - total[start[at:to] - lo]
        hashes[at:to] = mix(sums * powers(_inverse(_BASE), hi - lo + 1)[start[at:to] - lo])
        at = to
    return row, start, end, hashes


def row_hashes(words: Words) -> np.ndarray:
    """One hash per row of all its words in order; rows without a word share a value."""
    total = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(words.hash * powers(_NGRAM_BASE, len(words.hash)), out=total[1:])
    sums = total[words.first[1:]] - total[words.first[:-1]]
    return mix(sums * powers(_inverse(_NGRAM_BASE), len(words.hash) + 1)[words.first[:-1]])
