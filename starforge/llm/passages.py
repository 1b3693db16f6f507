"""Remove passages that an earlier document has too: seed and extend on winnowed anchors.

In every window of ``length`` consecutive words, the run of a third as many
words with the least hash is an anchor; equal passages have equal anchors.
Anchors that several documents share are seeds.  A seed is extended both ways, first at once
over all the windows that it stands for, then, where these differ between
documents, window by window.  Windows found in a document with a smaller id are
repeats, and overlapping ones join into the longest repeated passage.

Equal anchors and windows are counted together before they are shuffled, so a
passage that very many documents share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.frames import map_texts, read, row_key, saved
from starforge.llm.words import Texts, Words, chunks, mix, ngrams, texts_of, words_of

LENGTH = 50
SEEDS = "doc_id long, row long, anchor long, around long, first long, last long"


def anchor_words(length: int) -> int:
    """Words of an anchor: fewer make anchors rarer, but more of them stand in different passages."""
    return max(1, length // 3)


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words inside one text: its first word, and its anchor's."""
    run = anchor_words(length)
    starts, _ = ngrams(words, length)
    if not len(starts):
        return starts, starts
    at, grams = ngrams(words, run)
    least = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    least[at] = grams
    where = np.arange(len(least))
    span = length - run + 1  # runs in a window
    width = 1
    while width < span:  # minima over twice the width, as far as the span goes
        step = min(width, span - width)
        lower = least[step:] <= least[:-step]  # of equal ones the last
        where = np.append(np.where(lower, where[step:], where[:-step]), where[-step:])
        least = np.append(np.where(lower, least[step:], least[:-step]), least[-step:])
        width += step
    return starts, where[starts]


def _runs(starts: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of windows with one anchor."""
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(starts)) - 1


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("id"), row_key()["hash"].alias("row"), "text")


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeated windows as rows of row (a document's row key), first and last: windows starting at these words, and between."""

    def seed(batch: pa.RecordBatch, texts: Texts) -> dict:
        words = words_of(texts)
        starts, anchor = anchors(words, length)
        if not len(starts):
            return {n: [] for n in ("doc_id", "row", "anchor", "around", "first", "last")}
        first, last = _runs(starts, anchor)
        runs = np.zeros(len(words.hash), np.uint64)
        at, grams = ngrams(words, anchor_words(length))
        runs[at] = grams
        _, windows = ngrams(words, length)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(windows * mix((anchor - starts + 1).astype(np.uint64)))])
        row, begin = words.row[starts[first]], words.first[words.row[starts[first]]]
        return {"doc_id": batch.column("id").take(pa.array(row)), "row": batch.column("row").take(pa.array(row)),
                "anchor": runs[anchor[first]].view(np.int64), "around": (total[last + 1] - total[first]).view(np.int64),
                "first": starts[first] - begin, "last": starts[last] - begin}

    keyed = _keyed(docs)
    seeds = map_texts(keyed.where("id is not null"), seed, SEEDS)  # computed twice, which takes less than to store them
    around = seeds.groupBy("anchor", "around").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    shared = (
        around.groupBy("anchor")
        .agg(F.min("earliest").alias("low"), F.max("latest").alias("high"), (F.count(F.lit(1)) > 1).alias("differs"))
        .where("low < high").select("anchor", "differs"))
    matched = saved(around.join(shared, "anchor").where("earliest < latest or differs").select("around", "earliest", "differs"))
    extended = saved(
        seeds.join(matched, "around").where("doc_id > earliest or differs")
        .select("row", "first", "last", (F.col("doc_id") > F.col("earliest")).alias("repeated")))
    whole = extended.where("repeated").select("row", "first", "last")
    open_ends = (
        extended.where("not repeated").groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("open")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                words = words_of(texts_of(rows.column("text")))
                at, windows = ngrams(words, length)
                hashes = np.zeros(len(words.hash) + 1, np.uint64)
                hashes[at] = windows
                wanted = rows.column("open")
                row = np.repeat(np.arange(rows.num_rows), np.diff(wanted.offsets.to_numpy()))
                first, last = (wanted.flatten().field(n).to_numpy() for n in ("first", "last"))
                size = last - first + 1
                start = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
                row = np.repeat(row, size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(row)), rows.column("row").take(pa.array(row)), pa.array(start),
                     pa.array(hashes[words.first[row] + start].view(np.int64))], ["doc_id", "row", "first", "window"])

    windows = keyed.join(open_ends, "row").select("id", "row", "text", "open").mapInArrow(
        extend, "doc_id long, row long, first long, window long")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    single = windows.join(earliest, "window").where("doc_id > earliest").select("row", "first", F.col("first").alias("last"))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's words that stay: doc_id, n_words, n_removed, and the kept words joined by one space.

    ``docs`` has doc_id and text; other columns are ignored.  A null text has
    no words.  Passages of at least ``length`` words that a document with a
    smaller doc_id has too are removed, whether or not they stay there.  Rows
    that share a doc_id are not compared with each other, and a null doc_id is
    never matched.

    The texts are joined twice by the same key, so Spark shuffles them once.
    """
    spans = repeats(docs, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                texts = texts_of(rows.column("text"))
                words = words_of(texts)
                found = rows.column("spans")
                each = found.value_lengths().fill_null(0).to_numpy()
                row = np.repeat(np.arange(rows.num_rows), each)
                values = found.flatten()
                first, last = (words.first[row] + values.field(n).to_numpy() + more for n, more in (("first", 0), ("last", length)))
                steps = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(steps, first, 1)
                np.add.at(steps, last, -1)
                kept = np.cumsum(steps)[:-1] == 0
                data = texts.data.tobytes()
                start, end = words.start.tolist(), words.end.tolist()
                out, removed = [], []
                for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    stay = np.flatnonzero(kept[lo:hi]) + lo
                    out.append(b" ".join([data[start[i] : end[i]] for i in stay.tolist()]))
                    removed.append(hi - lo - len(stay))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                     pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (
        _keyed(docs).join(spans, "row", "left").select("id", "row", "text", "spans")
        .mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string"))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the words that stay."""
    kept = without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
