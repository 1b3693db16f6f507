"""A quality classifier: logistic regression on hashed word n-grams.

A text becomes a sparse vector of the hashes of its word unigrams and bigrams.
Words also enter by their form (which kinds of characters they have, and
whether they repeat the word before), in n-grams of up to three, so that unseen
words tell something too.  Weights are learned with follow-the-regularised-
leader updates, one document at a time, and a text's score is a sparse dot
product through the logistic function.

Learning takes at most about ``TRAINING_ROWS`` labelled documents, drawn
evenly, so the fit has a fixed cost; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.frames import map_texts, read
from starforge.llm.words import Texts, Words, chunks, mix, texts_of, words_of

BITS = 18
TRAINING_ROWS = 10_000
PASSES = 5
ACCEPTED = 0.3
FOLDS = 5

_FORMS = np.zeros(256, np.uint8)
for _bit, _characters in enumerate((
    bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&<>", b"|", b"!?", b".,;:",
)):
    _FORMS[list(_characters)] = 1 << _bit
_REPEATS = np.uint64(1 << 7)


def vectors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: where each text begins, the hashed n-grams, and their values (unit length per text)."""
    words: Words = words_of(texts)
    rows = len(texts.offsets) - 1
    if not len(words.hash):
        return np.zeros(rows + 1, np.int64), np.zeros(0, np.int64), np.zeros(0)
    row = words.row
    form = np.bitwise_or.reduceat(_FORMS[texts.data], words.start).astype(np.uint64)
    form[1:] |= np.where((words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1]), _REPEATS, np.uint64(0))
    keys, owners = [], []
    for salt, (values, longest) in enumerate(((words.hash, 2), (form, 3)), 1):
        gram = np.zeros(len(values), np.uint64)
        for n in range(longest):
            gram = mix(gram[: len(values) - n] + values[n:] + np.uint64(salt * 16 + n + 1))
            inside = row[: len(gram)] == row[n:]
            keys.append(gram[inside])
            owners.append(row[: len(gram)][inside])
    slot = np.concatenate(keys) >> np.uint64(64 - BITS)
    cell, count = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(BITS)) | slot, return_counts=True)
    first = np.searchsorted(cell, np.arange(rows + 1, dtype=np.uint64) << np.uint64(BITS))
    value = np.sqrt(count)
    length = np.sqrt(np.add.reduceat(np.append(value**2, 0), np.minimum(first[:-1], len(value))))
    value /= np.repeat(np.maximum(length, 1e-9), np.diff(first))
    return first, (cell & np.uint64((1 << BITS) - 1)).astype(np.int64), value


class Ftrl:
    """Logistic regression with per-coordinate follow-the-regularised-leader updates."""

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.z, self.n, self.bias = np.zeros(size), np.zeros(size), np.zeros(2)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w @ value + self.bias[0], -30, 30))) - label
        g = error * value
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g
        self.bias[1] += error * error
        self.bias[0] -= 0.3 * error / (1 + np.sqrt(self.bias[1]))


def train(labelled: DataFrame, passes: int = PASSES) -> np.ndarray:
    """Weights learned from rows of text and quality (0 or 1), the bias last.

    One task learns, and keeps the sparse vectors of its rows for further passes.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Ftrl(1 << BITS), []
        for batch in batches:
            for rows in chunks(batch, "text"):
                first, slot, value = vectors(texts_of(rows.column("text")))
                seen.append((first, slot.astype(np.int32), value.astype(np.float32), rows.column("quality").to_pylist()))
        for _ in range(passes):
            for first, slot, value, labels in seen:
                for i, label in enumerate(labels):
                    at = slice(first[i], first[i + 1])
                    model.learn(slot[at], value[at], label)
        weights = np.append(model.weights(), model.bias[0]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    ordered = labelled.select("text", "quality", F.xxhash64("text").alias("order")).repartition(1).sortWithinPartitions("order")
    fitted = ordered.mapInArrow(fit, "weights binary").first()  # none if there are no rows
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Probability that each document is of good quality.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; other columns
    are ignored.  Only labelled documents outside the held-out fold teach.  An
    empty or null text gets the score of the bias alone, equal texts get equal
    scores, and without labels every score is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = rows / max(known.count(), 1)
    # about ``rows`` ids at most, whatever the input's size
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    weights = train(docs.select("doc_id", "text").join(chosen, "doc_id"))

    def predict(batch: pa.RecordBatch, texts: Texts) -> dict:
        first, slot, value = vectors(texts)
        total = np.concatenate([[0], np.cumsum(weights[slot] * value)])
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "score": 1 / (1 + np.exp(-np.clip(total[first[1:]] - total[first[:-1]] + weights[-1], -30, 30)))}

    rows_in = docs.select(F.col("doc_id").cast("long"), "text", held_out().alias("held_out"))
    return map_texts(rows_in, predict, "doc_id long, held_out boolean, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    scored = score(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
