"""Merge deliveries of rows into a stored table, by key.

The table is an ordinary Parquet table, partitioned by ranges of its key.  A
delivery rewrites only the partitions that its keys fall into.  Their new rows
are first written to a folder of the delivery's own, and then replace the
partitions.  A delivery that stopped midway can be repeated: with that folder
complete, the same rows are put in place again, without reading the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starforge.sources.io import exists

#: Keys per partition.
SPAN = 10_000_000


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    with_part = StructType([*schema, StructField("part", LongType())])
    return spark.read.schema(with_part).parquet(path) if exists(spark, path) else spark.createDataFrame([], with_part)


def stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of a merged table; none before its first delivery."""
    return _read(spark, path, StructType.fromDDL(schema) if isinstance(schema, str) else schema).drop("part")


def merge(delivery: DataFrame, path: str, staging: str, key: str, span: int = SPAN, newest: Column | None = None,
          combine: Mapping[str, Column] | None = None) -> DataFrame:
    """Merge ``delivery`` into the table at ``path`` and return how many keys it added and how many it met again.

    Of the stored and delivered rows with one key, which is a whole number, one
    stays: the one with the greatest ``newest``, by default a delivered one.
    With ``combine``, each other column is instead an aggregate over these rows.
    ``staging`` is the delivery's own folder, a new one for each delivery and
    the same one when a delivery is repeated.  It is kept, and may be removed once
    the next delivery has been merged.  Only the last delivery can be repeated.
    """
    spark, columns = delivery.sparkSession, delivery.columns
    part = F.floor(F.col(key) / span).cast("long")
    if not exists(spark, f"{staging}/_SUCCESS"):
        touched = delivery.select(part.alias("part")).distinct()
        before = _read(spark, path, delivery.schema).join(touched, "part", "left_semi")
        both = before.select(*columns, F.lit(0).alias("delivered")).unionByName(delivery.withColumn("delivered", F.lit(1)))
        order = F.col("delivered") if newest is None else F.struct(newest, "delivered")
        rest = [c for c in columns if c != key]
        one = F.struct(*[combine[c].alias(c) for c in rest]) if combine else F.max_by(F.struct(*rest), order)
        kept = both.groupBy(key).agg(one.alias("row"), F.min("delivered").alias("first"), F.max("delivered").alias("last"))
        change = F.when(F.col("last") == 0, "kept").when(F.col("first") == 1, "added").otherwise("replaced")
        rows = kept.select(key, "row.*", change.alias("change"), part.alias("part"))
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(staging)
    rows = _read(spark, staging, StructType([*delivery.schema, StructField("change", StringType())]))
    rows.drop("change").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    count = lambda kind: F.count_if(F.col("change") == kind).alias(kind)
    return rows.agg(count("added"), count("replaced"))
