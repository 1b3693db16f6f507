"""Quality rules for documents, with an isolation forest over the rules' statistics.

Fixed limits catch documents that are too short or mostly repeat themselves.
For the rest, each statistic has a usual range, which nearly all documents
labelled good keep to, and an isolation forest looks at how far a document is
outside these ranges: random splits separate an unusual document from the
others after few steps, so a short average path means an anomaly.  Labelled
documents also set the score from which a document counts as anomalous.

Each tree is grown from a random sample of ``TREE_ROWS`` documents, as the
method has it; every document is scored.  The splits themselves come from the
unusual values of all documents, so that a tree also isolates documents whose
like is in no sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starforge.llm.frames import map_texts, read, row_key, saved
from starforge.llm.words import Texts, line_hashes, ngrams, words_of

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
TREES = 100
TREE_ROWS = 128
#: Share of the documents labelled good that the forest may reject.
GOOD_LOST = 0.005
#: Share of the documents labelled good beyond either end of a statistic's usual range.
UNUSUAL = 0.002
BINS = 2000
#: Per statistic, splits are drawn from so many quantiles of its unusual values and as many evenly spaced ones.
SPLITS = 256

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
_CLASSES = {"n_symbols": b"#*$%&|<>", "n_capitals": bytes(range(65, 91)), "n_marks": b"!?"}


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _again(row: np.ndarray, hashes: np.ndarray, first_too: bool) -> np.ndarray:
    """Which (row, hash) pairs occurred before; with ``first_too``, which occur more than once."""
    order = np.lexsort((hashes, row))
    same = (np.diff(row[order]) == 0) & (np.diff(hashes[order]) == 0)
    repeated = np.concatenate([[False], same]) if len(order) else np.zeros(0, bool)
    if first_too:
        repeated[:-1] |= same
    out = np.zeros(len(order), bool)
    out[order] = repeated
    return out


def count_texts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts in COUNTS for each text."""
    words = words_of(texts)
    out = {"n_words": np.diff(words.first)}
    begins = (texts.data & 0xC0) != 0x80
    points = np.concatenate([[0], np.cumsum(begins)])
    out["word_chars"] = _sums(points[words.end] - points[words.start], words.first)
    for name, characters in _CLASSES.items():
        wanted = np.zeros(256, bool)
        wanted[list(characters)] = True
        out[name] = _sums(wanted[texts.data], texts.offsets)
    row, start, end, hashes = line_hashes(texts)
    wordy = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    repeated = _again(row[wordy], hashes[wordy], first_too=False)
    out["n_dup_lines"] = np.bincount(row[wordy][repeated], minlength=len(texts.offsets) - 1)
    at, grams = ngrams(words, REPEAT_WINDOW)
    at = at[_again(words.row[at], grams, first_too=True)]
    steps = np.zeros(len(words.hash) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = _sums(np.cumsum(steps)[: len(words.hash)] > 0, words.first)
    return out


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every row of ``docs``; a null text counts as empty."""

    def count(rows: pa.RecordBatch, texts: Texts) -> dict:
        return {"doc_id": rows.column("doc_id"), "key": rows.column("key")} | count_texts(texts)

    keyed = docs.select(F.col("doc_id").cast("long"), row_key()["hash"].alias("key"), "text")
    return map_texts(keyed, count, "doc_id long, key long, " + ", ".join(f"{c} long" for c in COUNTS))


def shares() -> list[Column]:
    """The rule statistics that the forest looks at: shares, and the mean word length."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.col("n_symbols") / words,
        F.col("n_capitals") / letters,
        F.col("n_marks") / words,
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / words,
        letters / words,
    ]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow(rows: np.ndarray, splits: list[np.ndarray], random: np.random.Generator, depth: int) -> tuple:
    """A tree as nested (column, split, below, from it on), ending in path lengths.

    ``splits`` has the values, in order, at which each column can be split.
    """
    open_ = [i for i, values in enumerate(splits) if len(values)] if len(rows) > 1 else []
    if depth == 0 or not open_:
        return (_usual_path(len(rows)),)
    column = int(random.choice(open_))
    at = int(random.integers(len(splits[column])))
    split = splits[column][at]
    below = rows[:, column] < split
    left, right = ([*splits[:column], part, *splits[column + 1 :]] for part in (splits[column][:at], splits[column][at + 1 :]))
    return column, split, grow(rows[below], left, random, depth - 1), grow(rows[~below], right, random, depth - 1)


def _paths(tree: tuple, rows: np.ndarray, at: np.ndarray, depth: int, out: np.ndarray) -> None:
    if len(tree) == 1:
        out[at] += depth + tree[0]
    elif len(at):
        below = rows[at, tree[0]] < tree[1]
        _paths(tree[2], rows, at[below], depth + 1, out)
        _paths(tree[3], rows, at[~below], depth + 1, out)


def isolation_forest(
    sample: np.ndarray, splits: list[np.ndarray], trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 5
) -> Callable:
    """Fit on sampled rows and each column's possible splits.

    Returns a function that scores rows from 0 (usual) to 1 (isolated at once).
    """
    random = np.random.default_rng(seed)
    size = min(tree_rows, len(sample))
    if size < 2:
        return lambda rows: np.zeros(len(rows))
    depth = int(np.ceil(np.log2(size)))
    grown = [grow(sample[random.choice(len(sample), size, replace=False)], splits, random, depth) for _ in range(trees)]

    def score(rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in grown:
            _paths(tree, rows, np.arange(len(rows)), 0, total)
        return 2.0 ** (-total / len(grown) / _usual_path(size))

    return score


def _usual_ranges(counted: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest usual value of each share, from documents labelled good or, without any, from all."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    ends = [
        F.percentile_approx(F.col("shares")[i], [UNUSUAL, 1 - UNUSUAL], 100_000).alias(str(i)) for i in range(len(shares()))
    ]
    usual = counted.where("not base_failed")
    for rows in (usual.join(good, "doc_id", "left_semi"), usual):
        found = rows.agg(*ends).first()
        if found[0] is not None:
            low, high = np.array([list(x) for x in found]).T
            return low, high
    return np.zeros(len(ends)), np.zeros(len(ends))


def _splits(measured: DataFrame, columns: int) -> list[np.ndarray]:
    """For each statistic, distances from its usual range at which to split, from the least to the greatest of all documents.

    Quantiles tell moderately unusual documents apart even if a single one is
    extreme; evenly spaced values set the extreme ones apart from the rest.
    """
    distance = [F.col("outside")[i] for i in range(columns)]
    ranks = [i / (SPLITS - 1) for i in range(SPLITS)]
    found = measured.where("not base_failed").agg(
        *[F.percentile_approx(F.when(d > 0, d), ranks, 10_000).alias(str(i)) for i, d in enumerate(distance)]
    ).first()
    return [np.union1d(v, np.linspace(v[0], v[-1], SPLITS)) if v else np.zeros(0) for v in found]


def _threshold(scored: DataFrame, labels: DataFrame, good_lost: float) -> float:
    """The least score above which at most ``good_lost`` of the documents labelled good lie."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    bins = (
        scored.where("not base_failed").join(good, "doc_id", "left_semi")
        .groupBy(F.ceil(F.col("score") * BINS).alias("bin")).count().orderBy(F.desc("bin")).collect()
    )
    allowed, above = good_lost * sum(b["count"] for b in bins), 0
    for b in bins:
        above += b["count"]
        if above > allowed:
            return b["bin"] / BINS
    return 1.0


def judge(docs: DataFrame, labels: DataFrame, good_lost: float = GOOD_LOST) -> DataFrame:
    """Statistics, verdict and anomaly score of every document.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good);
    other columns are ignored.  Null and empty texts have no words and fail the
    fixed limits.  Repeated rows get equal verdicts.  Without documents
    labelled good, only the fixed limits reject.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = saved(statistics(docs).withColumn("base_failed", failed).withColumn("shares", F.array(*shares())))
    low, high = _usual_ranges(counted, labels)

    distance = [
        F.greatest(F.col("shares")[i] - F.lit(float(b)), F.lit(float(a)) - F.col("shares")[i], F.lit(0.0))
        for i, (a, b) in enumerate(zip(low, high))
    ]
    measured = counted.withColumn("outside", F.array(*distance)).drop("shares")

    share = min(1.0, TREES * TREE_ROWS / max(counted.count(), 1))
    sample = measured.where(F.rand(3) < share).select("outside").toArrow()
    forest = isolation_forest(_matrix(sample.column("outside"), len(low)), _splits(measured, len(low)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("score", pa.array(forest(_matrix(b.column("outside"), len(low)))))

    schema = StructType(measured.schema.fields + [StructField("score", DoubleType())])
    scored = saved(measured.mapInArrow(score, schema).drop("outside"))
    limit = _threshold(scored, labels, good_lost)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") <= limit))


def passing(docs: DataFrame, labels: DataFrame, good_lost: float = GOOD_LOST) -> DataFrame:
    """The rows of ``docs`` that the rules and the forest keep."""
    rejected = judge(docs, labels, good_lost).where("not kept").select(F.coalesce("doc_id", F.lit(0)).alias("id"), "key").distinct()
    key = row_key()
    return docs.join(rejected, (key["id"] == rejected["id"]) & (key["hash"] == rejected["key"]), "left_anti")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules keep it."""
    judged = judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
