"""Near-duplicate documents: an n-gram Jaccard join by MinHash LSH banding.

Each document gets a MinHash signature of its word n-grams for each of several
tries.  Documents that share a prefix of a signature in a trie may be similar.
All prefixes have one length, the longest at which a pair just at the threshold
shares one with the wanted probability; longer prefixes would lose pairs,
shorter ones only add work.  Documents connected by shared prefixes are
then compared exactly, all with all, by their n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.frames import map_texts, read, row_key, saved
from starforge.llm.links import Pairs, blocks, classes, compared, components
from starforge.llm.words import Texts, Words, chunks, mix, row_hashes, ngrams, texts_of, words_of

WORDS = 5
JACCARD = 0.8
TRIES = 32
DEPTH = 16
RECALL = 0.995
#: N-grams whose owners are compared at once; bounds the memory of a comparison.
COLUMNS = 1024


def prefix_length(threshold: float, tries: int = TRIES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest prefix that a pair at the threshold shares in some trie with at least the wanted probability."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** tries < recall:
        length -= 1
    return length


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word n-gram; a text of fewer than n words is one n-gram of all its words."""
    at, grams = ngrams(words, n)
    rows, hashes = [words.row[at]], [grams]
    count = np.diff(words.first)
    for few in range(1, n):
        if (count == few).any():
            at, grams = ngrams(words, few)
            short = count[words.row[at]] == few
            rows.append(words.row[at][short])
            hashes.append(grams[short])
    row, found = np.concatenate(rows), np.concatenate(hashes)
    if len(rows) > 1:
        order = np.argsort(row, kind="stable")
        row, found = row[order], found[order]
    return row, found


def _prefixes(hashes: np.ndarray, first: np.ndarray, tries: int, length: int) -> np.ndarray:
    """Per text and trie, a hash of the first MinHash values."""
    random = np.random.default_rng(42)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(first), tries), np.uint64)
    for trie in range(tries):
        total = np.full(len(first), trie, np.uint64)
        for _ in range(length):
            flip, times = random.integers(0, 1 << 32, 2, np.uint32)
            least = np.minimum.reduceat((low ^ flip) * (times | np.uint32(1)), first)
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + least)
        out[:, trie] = total
    return out


def _similar(threshold: float):
    """Compares sets of n-gram hashes; returns all pairs whose Jaccard similarity reaches the threshold."""

    def similar(data: pa.Array, other: pa.Array | None) -> Pairs:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for part in (data, other) if part is not None for x in part]
        size = np.array([len(s) for s in sets])
        split = len(data) if other is not None else 0
        if len(sets) == 2:
            shared = np.array([[len(np.intersect1d(*sets, assume_unique=True))]])
            i, j = np.array([0]), np.array([1 if not split else 0])
            fits = shared[0] >= threshold * (size.sum() - shared[0]) - 1e-9
            return i[fits], j[fits]
        values = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), size)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        new = np.append(True, values[1:] != values[:-1])
        column = np.cumsum(new) - 1
        often = np.bincount(column) > 1
        column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
        left = len(data)
        shared = np.zeros((left, len(sets) - split), np.float32)
        for lo in range(0, int(often.sum()), COLUMNS):
            here = slice(*np.searchsorted(column, [lo, lo + COLUMNS]))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owner[here], column[here] - lo] = 1
            shared += has[:left] @ has[split:].T
        i, j = np.nonzero(shared >= threshold * (size[:left, None] + size[None, split:] - shared) - 1e-6)
        return (i, j) if split else (i[i < j], j[i < j])

    return similar


def near_duplicates(docs: DataFrame, threshold: float = JACCARD, n: int = WORDS) -> DataFrame:
    """Links and class of every document.

    ``docs`` has doc_id and text; other columns are ignored.  Null texts and
    texts without a word link with nothing; a text of fewer than ``n`` words is
    similar only to texts of the same words.  Repeated rows and exact copies
    link with each other.  Returns id, row (the document's row key), key,
    n_links and component_id.
    """
    length = prefix_length(threshold)

    def sign(batch: pa.RecordBatch, texts: Texts) -> dict:
        words = words_of(texts)
        row, hashes = shingles(words, n)
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
        key = np.ma.masked_equal(np.zeros(batch.num_rows, np.int64), 0)
        prefixes = [None] * batch.num_rows
        if len(first):
            key[row[first]] = row_hashes(words)[row[first]].view(np.int64)
            for r, found in zip(row[first].tolist(), _prefixes(hashes, first, TRIES, length).view(np.int64)):
                prefixes[r] = found
        return {"id": batch.column("doc_id"), "row": batch.column("row"),
                "key": pa.array(key.data, mask=np.ma.getmaskarray(key)), "prefixes": prefixes}

    keyed = docs.select(F.col("doc_id").cast("long"), row_key()["hash"].alias("row"), "text")
    signed = saved(map_texts(keyed, sign, "id long, row long, key long, prefixes array<long>"))
    single = signed.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"), F.first("prefixes").alias("prefixes"))
    leaves = single.select("key", F.explode("prefixes").alias("prefix"))
    shared = leaves.groupBy("prefix").agg(F.min("key").alias("root"), F.max("key").alias("last")).where("root < last")
    groups = components(leaves.join(shared, "prefix").select("key", "root"))
    chosen = saved(groups.join(single.select("key", "copies", "row"), "key"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                row, hashes = shingles(words_of(texts_of(rows.column("text"))), n)
                parts = np.split(hashes, np.searchsorted(row, np.arange(1, rows.num_rows)))
                sets = [np.unique(x) for x in parts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("group"), pa.array([[float(np.log(max(len(s), 1)))] for s in sets]), rows.column("key"),
                     rows.column("copies"), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["cell", "at", "key", "copies", "data"])

    texts = keyed.select("row", "text").join(chosen, "row").dropDuplicates(["row"])
    sets = texts.mapInArrow(gather, "cell long, at array<double>, key long, copies long, data binary")
    found = compared(blocks(sets, ["at"]), float(-np.log(threshold)), _similar(threshold))
    members = signed.select(F.struct("id", "row").alias("id"), "key")
    return classes(members, found).select("id.id", "id.row", "key", "n_links", F.col("component_id.id").alias("component_id"),
                                          (F.col("id") == F.col("component_id")).alias("kept"))


def one_of_each(docs: DataFrame, threshold: float = JACCARD, n: int = WORDS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document with the least doc_id stays."""
    kept = near_duplicates(docs, threshold, n).where("kept").select(F.col("row").alias("__row")).distinct()
    return (
        docs.withColumn("__row", row_key()["hash"]).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, its number of links, and whether it stands for its class."""
    return near_duplicates(read(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "n_links", "component_id", "kept")
