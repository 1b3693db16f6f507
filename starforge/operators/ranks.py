"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import checkpoint_dir


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """For each different value, the number of rows with a smaller one; NULL is below all values.

    The table is first reduced to its values.  These are range-partitioned,
    counted up within each partition, and offset by the partitions before.
    """
    checkpoint_dir(df.sparkSession)
    order = F.col(column).asc_nulls_first()
    ranged = (
        df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(order)
        .withColumn("part", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n"))  # one row per partition
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before(Window.orderBy("part")).alias("offset"))
    inside = ranged.select(column, "part", before(Window.partitionBy("part").orderBy(order)).alias("inside"))
    return inside.join(offsets, "part").select(column, (F.col("offset") + F.col("inside")).alias("below"))
