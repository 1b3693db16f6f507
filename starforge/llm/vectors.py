"""Near-duplicate vectors: an epsilon grid order join on leading principal directions.

Two unit vectors with a cosine of at least ``threshold`` are at most
sqrt(2 - 2 * threshold) apart, also along any direction.  Vectors are sorted by
the grid cells of that width which they fall into along the directions of most
variance.  The sorted sequence is joined interval by interval: a pair of
intervals whose bounds are too far apart is skipped, other pairs are halved
until they are small enough to compare all their vectors.

The directions come from a sample of ``SAMPLE`` vectors.  They decide how much
is skipped, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.frames import read, saved
from starforge.llm.links import Pairs, blocks, classes, compared

COSINE = 0.93
SAMPLE = 10_000
DIRECTIONS = 8
LEAF = 128


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions(vectors: DataFrame, count: int = DIRECTIONS) -> dict[int, np.ndarray]:
    """Leading principal directions of the sampled unit vectors, by vector length."""
    share = SAMPLE / max(vectors.count(), 1)
    sample = vectors.where(F.rand(1) < share).select("embedding").toArrow().column("embedding").to_pylist()
    found = {}
    for size in {len(x) for x in sample}:
        rows = _unit(np.array([x for x in sample if len(x) == size], float))
        _, axes = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(size, size))
        found[size] = axes[:, ::-1][:, :count]
    return found


def _close(a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray, threshold: float, same: bool) -> Pairs:
    """Positions of all pairs of rows with at least the threshold's cosine."""
    reach = np.sqrt(2 - 2 * threshold) * (1 + 1e-9)
    a_norm, b_norm = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        x, y = a_at[a0:a1], b_at[b0:b1]
        gap = np.maximum(np.maximum(y.min(0) - x.max(0), x.min(0) - y.max(0)), 0)
        if gap @ gap > reach * reach or (same and a0 >= b1):
            continue
        if max(a1 - a0, b1 - b0) > LEAF:
            halves = lambda lo, hi: [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > LEAF else [(lo, hi)]
            todo += [(*p, *q) for p in halves(a0, a1) for q in halves(b0, b1)]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T / np.outer(a_norm[a0:a1], b_norm[b0:b1]) >= threshold)
        i, j = i + a0, j + b0
        found.append((i[i < j], j[i < j]) if same else (i, j))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_duplicates(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Links and class of every vector; only vectors of one label are compared.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Vectors that are null, empty, zero, or hold a null or non-finite component,
    and those without a label, link with nothing.  So do vectors of different
    length.  Repeated rows are vectors of their own and link with each other.
    Returns id, key, n_links and component_id.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", values.alias("embedding")).withColumn(
        "key", F.when(usable, F.xxhash64("label", F.size("embedding"), "embedding")))
    distinct = saved(
        rows.where("key is not null").groupBy("key")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("label").cast("long").alias("label"), F.first("embedding").alias("embedding"))
    )
    axes = directions(distinct)
    reach = float(np.sqrt(2 - 2 * threshold))

    def place(data: np.ndarray) -> np.ndarray:
        found = axes.get(data.shape[1])
        at = np.zeros((len(data), DIRECTIONS))
        if found is not None:
            at[:, : found.shape[1]] = _unit(data) @ found
        return at

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embedding = batch.column("embedding")
            sizes = np.diff(embedding.offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                data = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                at = place(data)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array(np.full(len(data), size, np.int64)), pa.array(list(np.floor(at / reach).astype(np.int64))),
                     pa.array(list(at)), part.column("key"), part.column("copies"), pa.array([x.tobytes() for x in data])],
                    ["label", "size", "grid", "at", "key", "copies", "data"])

    def similar(data: pa.Array, other: pa.Array | None) -> Pairs:
        a = np.stack([np.frombuffer(x.as_buffer()) for x in data])
        b = a if other is None else np.stack([np.frombuffer(x.as_buffer()) for x in other])
        a_at = place(a)
        return _close(a, b, a_at, a_at if other is None else place(b), threshold, other is None)

    schema = "label long, size long, grid array<long>, at array<double>, key long, copies long, data binary"
    placed = distinct.mapInArrow(project, schema).withColumn("cell", F.xxhash64("label", "size"))
    found = compared(blocks(placed, ["grid"]), reach, similar)
    return classes(rows.select(F.col("vec_id").alias("id"), "key"), found)


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every vector, and whether it stands for its class."""
    found = near_duplicates(read(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
