"""Rank all documents for many queries at once, sharing the work on common terms.

Queries of one set have many terms in common.  Terms that the same queries use
form one node; then the two nodes that most queries use together become a
node of their own, again and again, until no two nodes share two queries.  The
result is a graph in which every query is the sum of few nodes.  For each
document, the score of a node is computed once, from the nodes below it, and
all queries above it use it.

The graph of a block of queries is small and goes to all tasks; the documents
are read once per block to count terms, and once to be scored.  Each task
passes on its best documents for each query only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.frames import map_texts, read, saved
from starforge.llm.words import Texts, chunks, texts_of, words_of

TOP = 50
#: Different terms in a block of queries, about; bounds what goes to the tasks.
BLOCK_TERMS = 100_000
#: Documents that are scored together.
TOGETHER = 256

#: ASCII characters other than letters and digits separate terms; A-Z become a-z.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]


class Graph(NamedTuple):
    """Queries as sums of shared nodes.

    ``node`` gives each term's node.  ``levels`` holds pairs of nodes (a, b)
    whose sums are the next nodes, level by level.  Query q is the sum of
    ``parts[first[q]:first[q + 1]]``.
    """

    terms: np.ndarray
    node: np.ndarray
    nodes: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    first: np.ndarray


def _terms(texts: Texts):
    return words_of(Texts(_PLAIN[texts.data], texts.offsets))


def share(query: np.ndarray, term: np.ndarray, queries: int) -> Graph:
    """The graph of queries given as different pairs of (query, hash of a term)."""
    order = np.lexsort((query, term))
    query, term = query[order], term[order]
    terms, begin = np.unique(term, return_index=True)
    users = {}
    node = np.array([users.setdefault(x.tobytes(), len(users)) for x in np.split(query, begin[1:])] if len(terms) else [], np.int64)
    uses = np.zeros((len(users), queries), np.float32)
    uses[node[np.searchsorted(terms, term)], query] = 1
    levels, nodes = [], len(users)
    while True:
        several = np.flatnonzero(uses.sum(1) > 1)
        together = np.triu(uses[several] @ uses[several].T, 1)
        a, b = np.nonzero(together > 1)
        taken, pairs = set(), []
        for i in np.argsort(-together[a, b], kind="stable").tolist():
            pair = int(several[a[i]]), int(several[b[i]])
            if taken.isdisjoint(pair):
                taken.update(pair)
                pairs.append(pair)
        if not pairs:
            break
        left, right = np.array(pairs).T
        both = uses[left] * uses[right]
        uses[left] -= both
        uses[right] -= both
        uses = np.vstack([uses, both])
        levels.append((left, right))
    q, parts = np.nonzero(uses.T)
    return Graph(terms, node, nodes, levels, parts, np.searchsorted(q, np.arange(queries + 1)))


def scores(graph: Graph, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
    """Scores of some documents for all queries, from the impact of each (document, term) with both present."""
    # sums of impacts stay below 2**53, so doubles hold them exactly
    held = np.bincount(graph.node[term] * docs + doc, impact, graph.nodes * docs).astype(np.int64).reshape(graph.nodes, docs)
    for left, right in graph.levels:
        held = np.vstack([held, held[left] + held[right]])
    total = np.zeros((len(graph.first) - 1, docs), np.int64)
    some = np.flatnonzero(np.diff(graph.first))
    if len(some):
        total[some] = np.add.reduceat(held[graph.parts], graph.first[some], axis=0)
    return total


def _counted(graph: Graph, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text with repeats, and the texts, query terms and occurrences found together."""
    words = _terms(texts)
    at = np.minimum(np.searchsorted(graph.terms, words.hash), len(graph.terms) - 1)
    known = graph.terms[at] == words.hash
    found, times = np.unique(words.row[known] * len(graph.terms) + at[known], return_counts=True)
    return np.diff(words.first), found // len(graph.terms), found % len(graph.terms), times


def _statistics(docs: DataFrame, graph: Graph) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms with repeats, and the documents that hold each query term."""
    count = len(graph.terms)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count + 2, np.int64)
        for batch in batches:
            for rows in chunks(batch, "text"):
                length, _, term, _ = _counted(graph, texts_of(rows.column("text")))
                total[:count] += np.bincount(term, minlength=count)
                total[count:] += (length > 0).sum(), length.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    total = np.zeros(count + 2, np.int64)
    for at, n in docs.select("text").mapInArrow(tally, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    return int(total[count]), int(total[count + 1]), total[:count]


class _Best:
    """The best documents of each query so far; equal scores by ascending document."""

    def __init__(self, queries: int, top: int) -> None:
        self.top, self.limit = top, 4 * top * queries + (1 << 16)
        self.least = np.ones(queries, np.int64)
        self.held = [np.zeros((3, 0), np.int64)]
        self.size = 0

    def add(self, total: np.ndarray, docs: np.ndarray) -> None:
        query, at = np.nonzero(total >= self.least[:, None])
        self.held.append(np.stack([query, total[query, at], docs[at]]))
        self.size += len(query)
        if self.size > self.limit:
            self.cut()

    def cut(self) -> np.ndarray:
        query, score, doc = np.concatenate(self.held, axis=1)
        order = np.lexsort((doc, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        last = order[place == self.top - 1]
        self.least[query[last]] = score[last]
        kept = np.stack([query, score, doc])[:, order[place < self.top]]
        self.held, self.size = [kept], kept.shape[1]
        return kept


def _ranked(docs: DataFrame, graph: Graph, ids: pa.Array, top: int) -> DataFrame:
    """Each task's best documents for each query of a block."""
    documents, length, holding = _statistics(docs, graph)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), top)
        for batch in batches:
            for rows in (part for wide in chunks(batch, "text") for part in
                         (wide.slice(at, TOGETHER) for at in range(0, wide.num_rows, TOGETHER))):
                n, doc, term, times = _counted(graph, texts_of(rows.column("text")))
                size = 50 + 50 * n * documents // max(length, 1)
                impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * size[doc]))
                best.add(scores(graph, doc, term, impact, rows.num_rows), rows.column("doc_id").to_numpy())
        query, score, doc = best.cut()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents for each item by the weight of its terms in them: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text, with whole numbers
    as ids; other columns are ignored.  Rows of ``items`` with one id are one item with the terms of
    all of them, also those without an id.  Null and empty texts have no terms: such items return
    nothing, and such documents are not found.  Repeated rows of ``docs`` are ranked
    each; those without a doc_id count in the statistics, but are not returned.
    Equal scores are ranked by doc_id.
    """

    def split(batch: pa.RecordBatch, texts: Texts) -> dict:
        words = _terms(texts)
        return {"item": batch.column("item_id").take(pa.array(words.row)), "term": words.hash.view(np.int64)}

    asked = saved(map_texts(items.select(F.col("item_id").cast("long"), "text"), split, "item long, term long").distinct())
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = max(1, math.ceil(asked.count() / block_terms))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if not part.num_rows:
            continue
        listed = part.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
        listed = listed.combine_chunks() if isinstance(listed, pa.ChunkedArray) else listed
        graph = share(listed.indices.to_numpy().astype(np.int64), part.column("term").to_numpy().view(np.uint64), len(listed.dictionary))
        ranked = _ranked(texts, graph, listed.dictionary, top)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = texts.select(F.col("doc_id").alias("item_id"), "doc_id", F.lit(0).cast("long").alias("score")).where("false")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
