"""Links between similar rows: joins of row blocks, connected groups, and copies.

A similarity join first brings rows that may be similar into one ``cell`` and
sorts each cell by coordinates.  Runs of consecutive rows become blocks of
bounded size.  Two blocks of a cell are compared only if their coordinates come
within reach of each other, and each comparison reports, per row, its number of
links and one row it is connected with.  So a crowded cell is spread over many
tasks, and the result grows with the rows, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import saved
from starforge.operators.groups import connected, roots

BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20
FOUND = "key long, links long, root long"

Pairs = tuple[np.ndarray, np.ndarray]


def blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Blocks of consecutive rows of one cell, with the bounds of their coordinates.

    ``rows`` has cell (long), at (array of double), key, copies and data
    (binary).  A block never spans cells.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            at = np.stack(batch.column("at").to_numpy(zero_copy_only=False))
            length = np.array([len(x.as_buffer()) for x in batch.column("data")])
            new = np.append(True, cell[1:] != cell[:-1])
            run = np.flatnonzero(new)[np.cumsum(new) - 1]
            before = np.cumsum(length) - length
            part = np.maximum((np.arange(len(cell)) - run) // BLOCK_ROWS, (before - before[run]) // BLOCK_BYTES)
            new[1:] |= part[1:] != part[:-1]
            first = np.flatnonzero(new)
            packed = pa.StructArray.from_arrays([batch.column(c) for c in ("key", "copies", "data")], ["key", "copies", "data"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cell[first]),
                    pa.array(list(np.minimum.reduceat(at, first))),
                    pa.array(list(np.maximum.reduceat(at, first))),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(cell)), pa.int32()), packed),
                ],
                ["cell", "low", "high", "rows"],
            )

    schema = "cell long, low array<double>, high array<double>, rows array<struct<key: long, copies: long, data: binary>>"
    ordered = rows.repartitionByRange("cell", *order, "key").sortWithinPartitions("cell", *order, "key")
    found = ordered.select("cell", "at", "key", "copies", "data").mapInArrow(cut, schema)
    return saved(found.withColumn("block", F.monotonically_increasing_id()))


def _close_blocks(cut: DataFrame, reach: float) -> DataFrame:
    """Pairs of different blocks of a cell whose bounds are at most ``reach`` apart."""
    step = lambda column: F.floor(F.col(column)[0] / reach)
    bounds = cut.select("cell", "block", "low", "high")
    left = bounds.select("cell", F.col("block").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"),
                         F.explode(F.sequence(step("low") - 1, step("high") + 1)).alias("step"))
    right = bounds.select("cell", F.col("block").alias("b"), "low", "high",
                          F.explode(F.sequence(step("low"), step("high"))).alias("step"))
    gaps = F.transform(
        F.arrays_zip("a_low", "a_high", "low", "high"),
        lambda x: F.greatest(x["low"] - x["a_high"], x["a_low"] - x["high"], F.lit(0.0)),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return (
        left.join(right, ["cell", "step"])
        .where((F.col("a") < F.col("b")) & (apart <= reach * reach * (1 + 1e-9)))
        .select("a", "b").distinct()
    )


def compared(cut: DataFrame, reach: float, similar: Callable[[list, list | None], Pairs]) -> DataFrame:
    """Rows of key, links and root, for every row with links; a row may occur several times.

    ``similar(data, other)`` returns the positions of linked rows of two
    blocks, or of one block if ``other`` is None (each pair once).
    """

    def report(left: pa.Array, right: pa.Array | None) -> pa.RecordBatch:
        a, b = similar(left.field("data"), None if right is None else right.field("data"))
        both = left if right is None else pa.concat_arrays([left, right])
        b = b if right is None else b + len(left)
        key, copies = both.field("key").to_numpy(), both.field("copies").to_numpy()
        count = np.bincount(a, copies[b], len(key)) + np.bincount(b, copies[a], len(key))
        root, linked = key[roots(len(key), a, b)], count > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(key[linked]), pa.array(count[linked].astype(np.int64)), pa.array(root[linked])], ["key", "links", "root"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = batch.column("other") if "other" in batch.schema.names else None
            for i in range(batch.num_rows):
                yield report(batch.column("rows")[i].values, right[i].values if right is not None else None)

    one = cut.where(F.size("rows") > 1).select("rows").mapInArrow(compare, FOUND)
    two = (
        _close_blocks(cut, reach)
        .join(cut.select(F.col("block").alias("a"), "rows"), "a")
        .join(cut.select(F.col("block").alias("b"), F.col("rows").alias("other")), "b")
        .select("rows", "other")
        .mapInArrow(compare, FOUND)
    )
    return saved(one.unionByName(two))


def components(edges: DataFrame) -> DataFrame:
    """The connected group of every key in ``edges`` (key, root): rows of key and group, a key of the group."""
    return connected(edges.where("key <> root").select("key", "root").distinct()).withColumnRenamed("id", "key")


def classes(members: DataFrame, found: DataFrame) -> DataFrame:
    """Links and class of every member.

    ``members`` has id and key; equal keys are copies, linked with each other,
    and a null key links with nothing.  ``found`` has the links of different
    keys.  Returns id, key, n_links and component_id, the least id of the class.
    """
    copies = members.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"))
    keys = (
        copies.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(components(found.select("key", "root")), "key", "left")
        .select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "low",
                F.coalesce("group", "key").alias("group"))
        .where("n_links > 0")
    )
    keys = saved(keys)
    lowest = keys.groupBy("group").agg(F.min("low").alias("component_id"))
    named = keys.join(lowest, "group").select("key", "n_links", "component_id")
    return members.join(named, "key", "left").select(
        "id", "key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
