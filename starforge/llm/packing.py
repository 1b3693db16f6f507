"""Pack tokenized documents into sequences of fixed length: linear grouping, then best fit.

Large pieces are sorted by length into groups of equal cardinality and rounded
up to their group's greatest length.  With so few sizes left, whole
configurations of a sequence can be chosen, the fullest first.  Then the
pieces' true lengths take the places of the rounded ones, and small pieces go
where they leave the least room.

All of this depends only on how many pieces there are of each length, so the
plan is made from that histogram, whose size is bounded by the sequence length,
for any number of documents.  A plan entry covers many equal places at once.
Pieces are numbered in order of length, and the number tells a piece its place.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.frames import map_texts, read, row_key, saved
from starforge.llm.words import Texts, words_of
from starforge.operators.keys import surrogate_key

TOKENS = 4096
END = 1
GROUPS = 64
#: Pieces longer than this share of a sequence are large.
LARGE = 1 / 8
#: Words whose tokens a task keeps at a time.
MOST_KNOWN = 1 << 20
#: Words given to the tokenizer at once; what it allocates grows with them.
ENCODED = 4096
PIECES = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"

_ALNUM = np.zeros(256, bool)
_ALNUM[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = ~_ALNUM[33:127]


class Places(NamedTuple):
    """Places for the pieces ``first`` and on, of one length: ``each`` in a row in every sequence of a batch."""

    first: int
    length: int
    each: int
    offset: int


class Batch(NamedTuple):
    """Equal sequences with ``room`` tokens left."""

    count: int
    room: int
    places: tuple[Places, ...]

    def split(self, count: int) -> tuple[Batch, Batch]:
        rest = tuple(p._replace(first=p.first + count * p.each) for p in self.places)
        return self._replace(count=count), Batch(self.count - count, self.room, rest)

    def add(self, first: int, length: int, each: int, size: int) -> Batch:
        return Batch(self.count, self.room - length * each, (*self.places, Places(first, length, each, size - self.room)))


def configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Fill sequences with pieces of few sizes: how many sequences, and the number of pieces of each size in them.

    Each step takes a piece of the largest size left, which is the hardest to
    place later, and the fullest configuration around it that the remaining
    pieces allow, as often as it goes.
    """
    left = list(counts)
    while any(left):
        largest = max((g for g in range(len(sizes)) if left[g]), key=lambda g: sizes[g])
        left[largest] -= 1
        room = capacity - sizes[largest]
        take: list[tuple[int, int, int] | None] = [None] * (room + 1)  # size, its number, total before it
        take[0] = (-1, 0, 0)
        reached = [0]
        for g in sorted((g for g in range(len(sizes)) if left[g]), key=lambda g: -sizes[g]):
            for total in list(reached):
                for n in range(1, min(left[g], (room - total) // sizes[g]) + 1):
                    if take[total + n * sizes[g]] is None:
                        take[total + n * sizes[g]] = (g, n, total)
                        reached.append(total + n * sizes[g])
        chosen, total = [0] * len(sizes), max(reached)
        while total:
            g, n, total = take[total]
            chosen[g] += n
        left[largest] += 1
        chosen[largest] += 1
        times = min(left[g] // n for g, n in enumerate(chosen) if n)
        for g, n in enumerate(chosen):
            left[g] -= n * times
        yield times, chosen


def plan(lengths: dict[int, int], capacity: int = TOKENS, groups: int = GROUPS) -> list[Batch]:
    """Places for all pieces, given how many there are of each length; pieces are numbered by length from 0."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    ends = np.cumsum(counts)
    small = int(capacity * LARGE)
    low, high = int(ends[small]), int(ends[-1])
    length_at = lambda number: int(np.searchsorted(ends, number, "right"))
    cuts = sorted({low + (high - low) * g // groups for g in range(groups + 1)})
    spans = list(zip(cuts, cuts[1:]))
    sizes = [length_at(end - 1) for _, end in spans]
    following = [start for start, _ in spans]
    batches: dict[int, list[Batch]] = defaultdict(list)
    for times, chosen in configurations(sizes, [b - a for a, b in spans], capacity):
        todo = [Batch(times, capacity, ())]
        for g, n in enumerate(chosen):
            for _ in range(n):  # a place for one piece of the group in every sequence
                placed = []
                for batch in todo:
                    while batch.count:
                        length = length_at(following[g])
                        part, batch = batch.split(min(batch.count, int(ends[length]) - following[g]))
                        placed.append(part.add(following[g], length, 1, capacity))
                        following[g] += part.count
                todo = placed
        for batch in todo:
            batches[batch.room].append(batch)
    rooms = np.array([bool(batches.get(r)) for r in range(capacity + 1)])
    for length in range(small, 0, -1):
        number, left = int(ends[length - 1]), int(counts[length])
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = int(fitting[0]) + length
                batch = batches[room].pop()
                rooms[room] = bool(batches[room])
            else:
                batch = Batch(-(-left // (capacity // length)), capacity, ())
            each = min(batch.room // length, left)
            batch, rest = batch.split(min(batch.count, left // each))
            if rest.count:
                batches[rest.room].append(rest)
                rooms[rest.room] = True
            batch = batch.add(number, length, each, capacity)
            batches[batch.room].append(batch)
            rooms[batch.room] = True
            number, left = number + batch.count * each, left - batch.count * each
    return [b for same in batches.values() for b in same]


def load_tokenizer(file: bytes) -> Tokenizer:
    """A tokenizer that ignores case and white space and parts letters from punctuation; others are refused."""
    tokenizer = Tokenizer.from_buffer(file)
    whole, *parts = (tokenizer.encode(x, add_special_tokens=False).ids for x in ("Word, (A", "word", ",", "(", "a"))
    if whole != sum(parts, []):
        raise ValueError("the tokenizer must ignore case and white space and part letters from punctuation")
    return tokenizer


def plainer(texts: Texts) -> Texts:
    """Texts with the same tokens but fewer different words.

    A-Z become lower case, unless a combining mark may follow, and a space
    parts letters and digits from ASCII punctuation beside them.  An apostrophe
    stays with the letters after it, as in contractions.
    """
    data = texts.data
    if not len(data):
        return texts
    before, after = data[:-1], data[1:]
    latin = np.zeros(len(before), bool)  # ends a letter from U+00C0 to U+00FF
    latin[1:] = (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    cuts = 1 + np.flatnonzero((_ALNUM[before] | latin) & _MARK[after] | _MARK[before] & (before != 39) & _ALNUM[after])
    lower = data.copy()
    lower[:-1][(before >= 65) & (before <= 90) & (after < 0xC4)] += 32
    return Texts(np.insert(lower, cuts, 32), texts.offsets + np.searchsorted(cuts, texts.offsets))


class KnownWords:
    """Token ids of the words seen so far, found by the words' hashes; it starts anew beyond ``MOST_KNOWN`` words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = {token.content.encode(): i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray, data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the tokens of each word begin, and how many they are; ``hashes`` are sorted and differ."""
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + np.count_nonzero(new) > MOST_KNOWN:
            self._clear()
            new[:] = True
        if new.any():
            words = [data[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
            found = [x.ids for at in range(0, len(words), ENCODED)
                     for x in self.tokenizer.encode_batch_fast(words[at : at + ENCODED], add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes = np.insert(self.hashes, at, hashes[new])
            self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
            self.size = np.insert(self.size, at, size)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        return self.begin[at], self.size[at]


def _special(texts: Texts, tokens: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """Start, end and id of the special tokens that stand in the texts."""
    data = texts.data.tobytes()
    if not any(token in data for token in tokens):
        return []
    found = [(*m.span(), tokens[m[0]]) for m in re.finditer(b"|".join(map(re.escape, tokens)), data)]
    row = lambda at: int(np.searchsorted(texts.offsets, at, "right"))
    return [x for x in found if row(x[0]) == row(x[1] - 1)]


def token_ids(texts: Texts, known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each followed by END, and where each text begins.

    Special tokens in a text part it, and their ids take the place of the END between its parts.
    """
    special = _special(texts, known.special)
    if not special:
        return _token_ids(texts, known)
    start, end, token = np.array(special).T
    kept = np.ones(len(texts.data), bool)
    for a, b in zip(start.tolist(), end.tolist()):
        kept[a:b] = False
    stops = np.concatenate([texts.offsets[1:], start])
    ids = np.concatenate([np.full(len(texts.offsets) - 1, END), token])
    order = np.argsort(stops, kind="stable")  # a text ends before the next one's first special token
    left = np.concatenate([[0], np.cumsum(kept)])
    out, begin = _token_ids(Texts(texts.data[kept], np.concatenate([[0], left[stops[order]]])), known)
    out[begin[1:] - 1] = ids[order]
    return out, begin[np.concatenate([[0], 1 + np.flatnonzero(order < len(texts.offsets) - 1)])]


def _token_ids(texts: Texts, known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    """As token_ids, for texts without special tokens.

    No token spans white space, so each different word is tokenized once.
    """
    texts = plainer(texts)
    words = words_of(texts)
    hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    begin, size = known.find(hashes, texts.data.tobytes(), words.start[first], words.end[first])
    per_word = size[which]
    after = np.concatenate([[0], np.cumsum(per_word)])
    out = np.full(int(after[-1]) + len(texts.offsets) - 1, END, np.uint32)
    at = np.arange(int(after[-1]))
    out[at + np.repeat(words.row, per_word)] = known.ids[at + np.repeat(begin[which] - after[:-1], per_word)]
    return out, after[words.first] + np.arange(len(texts.offsets))


def pieces(docs: DataFrame, tokenizer_file: bytes, capacity: int = TOKENS) -> DataFrame:
    """Tokenized documents, cut into pieces only where they are longer than a sequence."""
    kept: list[KnownWords] = []

    def cut(batch: pa.RecordBatch, texts: Texts) -> dict:
        if not kept:
            # a task has one core; threads of the tokenizer's own would each keep memory in the worker
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            kept.append(KnownWords(load_tokenizer(tokenizer_file)))
        ids, begin = token_ids(texts, kept[0])
        number = -(-np.diff(begin) // capacity)
        row = np.repeat(np.arange(len(number)), number)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        length = np.minimum(capacity, np.diff(begin)[row] - piece * capacity)
        at = begin[row] + piece * capacity
        crc = [zlib.crc32(ids[a : a + n].astype("<u4").data) for a, n in zip(at.tolist(), length.tolist())]
        return {"doc_id": batch.column("doc_id").take(pa.array(row)), "row": batch.column("row").take(pa.array(row)),
                "piece": piece.astype(np.int32), "start": piece * capacity, "length": length, "ids_crc32": np.array(crc, np.int64)}

    return map_texts(docs.select(F.col("doc_id").cast("long"), row_key()["hash"].alias("row"), "text"), cut, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = TOKENS) -> DataFrame:
    """The place of every piece of every document: sequence_id, and offset in the sequence.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty
    text is a piece of one end token.  Repeated rows are packed as often as
    they occur.  No documents give no pieces.  The tokenizer's file is read on
    the driver and travels with the tasks.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    cut = saved(pieces(docs, tokenizer, capacity))
    lengths = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``capacity`` rows
    batches = plan(lengths, capacity)
    places = np.array([(*p, b.count, i) for i, b in enumerate(batches) for p in b.places], np.int64).reshape(-1, 6)
    first, _, each, offset, _, batch = places[np.argsort(places[:, 0])].T
    sequences = np.cumsum([0, *[b.count for b in batches]])
    numbered = surrogate_key(cut, ["length", "doc_id", "row", "piece"], "number", start=0)

    def locate(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in rows:
            number, length = found.column("number").to_numpy(), found.column("length").to_numpy()
            at = np.searchsorted(first, number, "right") - 1
            sequence, inside = np.divmod(number - first[at], each[at])
            out = {n: found.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            out["sequence_id"] = pa.array(sequences[batch[at]] + sequence)
            out["offset"] = pa.array(offset[at] + inside * length)
            yield pa.RecordBatch.from_pydict(out)

    return numbered.mapInArrow(
        locate, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences, with the tokenizer in the folder TOKENIZER_DIR."""
    return pack(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
