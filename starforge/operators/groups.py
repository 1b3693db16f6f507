"""Connected groups of a graph given as a table of links.

Each pass first joins the links within every task: a task needs only its own
links to tie all their ends to one of them.  Ends that several tasks have tied
to different ones become links between these for the next pass, so only such
representatives stay in the graph, and chains of any length shrink by a
constant factor a pass.  The number of tasks follows from the number of links:
once these fit one task, that pass is the last.

No pass gathers the links of one end, however many it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import checkpoint_dir

#: Links that one task ties together.
TASK_LINKS = 1 << 18


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of ``size`` rows is connected with by the pairs (a, b)."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _spread(ids: np.ndarray) -> np.ndarray:
    """A different number for each id, in an order that has nothing to do with theirs."""
    h = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every end of a task's links with the end that stands for its group there."""
    found = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if not found:
        return
    a, b = (np.concatenate(x) for x in zip(*found))
    ends = np.unique(np.concatenate([a, b]))
    ends = ends[np.argsort(_spread(ends))]
    order = np.argsort(ends)
    at = lambda x: order[np.searchsorted(ends, x, sorter=order)]
    root = ends[roots(len(ends), at(a), at(b))]
    yield pa.RecordBatch.from_arrays([pa.array(ends), pa.array(root)], ["id", "root"])


def connected(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """The group of every id that occurs in ``links``: rows of id and group, an id of the group.

    ``links`` has two columns of whole numbers, whatever their names.  Links
    with a null are ignored; an id linked with itself only is a group of its own.  Intermediate
    tables are kept in the session's checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").select(F.col("a").cast("long"), F.col("b").cast("long")).dropna().checkpoint()
    passes = []
    while True:
        tasks = max(1, -(-links.count() // task_links))
        spread = links.coalesce(1) if tasks == 1 else links.repartition(tasks)
        tied = spread.mapInArrow(_tied, "id long, root long")
        if tasks == 1:
            passes.append(tied.withColumnRenamed("root", "group").checkpoint())
            break
        tied = tied.checkpoint()
        moved = tied.groupBy("id").agg(F.min_by("root", F.xxhash64("root")).alias("group")).checkpoint()
        passes.append(moved)
        links = tied.join(moved, "id").where(F.col("root") != F.col("group")).select(
            F.col("root").alias("a"), F.col("group").alias("b")).distinct().checkpoint()
    groups = passes.pop()
    while passes:
        nearer = passes.pop()
        farther = groups.select(F.col("id").alias("group"), F.col("group").alias("last"))
        groups = nearer.join(farther, "group", "left").select("id", F.coalesce("last", "group").alias("group"))
    return groups
