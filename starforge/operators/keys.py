"""Gapless surrogate keys over a total order, distributed.

A global ``row_number()`` window pulls every row into one task.  Instead the
rows are range-partitioned on the sort key (so a hot leading value spreads over
partitions through the following columns), sorted inside each partition,
tagged with their partition and position, and materialised once with a
reliable checkpoint: range bounds are sampled, so two evaluations of the same
plan could split the rows differently.  The per-partition row counts form a
table with one row per partition; their running sum is each partition's
offset, and the key is ``start + offset + position``.

A table that is a fixed list of codes by its role (channels, provinces) can be
numbered by one ordered window instead; the caller says so, no size is guessed.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PID = "__sk_partition"
_POS = "__sk_position"
_TIE = "__sk_tie"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or one already set on the context).  Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before building keys")
        configured = tempfile.mkdtemp(prefix="starforge-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def surrogate_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sk_name: str,
    start: int = 1,
    num_partitions: int | None = None,
    code_list: bool = False,
) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps in ``order_by`` order.

    String columns compare by code point (binary collation), ascending with
    nulls last unless a Column with its own ordering is given.  Rows are not
    deduplicated: repeated rows each get a key.  The key column comes first.
    Rows that tie on every ordering column are identical in those columns, so
    any order among them gives the same result up to the tie; a random
    tiebreaker spreads such a hot tie over several partitions.

    ``code_list`` says that the table is a fixed list of codes, which one task
    numbers.  All other tables are range-partitioned into ``num_partitions``
    parts, by default the session's ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    cols = df.columns
    order = _order_columns(order_by)
    if code_list:
        sk = (F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1)).cast("long")
        return df.select(sk.alias(sk_name), *[F.col(c) for c in cols])
    checkpoint_dir(spark)
    n = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn(_TIE, F.rand(seed=17))
        .repartitionByRange(max(n, 1), *order, F.col(_TIE))
        .sortWithinPartitions(*order, F.col(_TIE))
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * F.lit(1 << 33)))
        .drop(_TIE)
    ).checkpoint(eager=True)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    # one row per partition: small by construction
    keyed = ranged.join(F.broadcast(offsets), _PID, "left")
    sk = (F.lit(start) + F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_POS)).cast("long")
    return keyed.select(sk.alias(sk_name), *[F.col(c) for c in cols])
