"""Keep every version of a table's rows from full exports.

Each export is compared with the versions that are open at its date.  What it
changes becomes one partition of an ordinary Parquet table: rows that are new
or differ, and keys that are gone.  A version ends where the next change of its
key begins, so stored rows never change, and an export that stopped midway or
comes again replaces its own partition with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from starforge.sources.io import exists


def _changes(spark: SparkSession, path: str, key: str, row: StructType) -> DataFrame:
    """All stored changes; ``row`` is null where the key is gone."""
    schema = StructType([StructField("id", row[key].dataType), StructField("row", row), StructField("closes", BooleanType()),
                         StructField("valid_from", DateType())])
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def record(export: DataFrame, path: str, date: str, key: str) -> DataFrame:
    """Add the full export of an ISO ``date`` to the history at ``path``; how many versions it opened and closed.

    ``key`` names a column without repeated values; rows without a key are
    ignored.  Nulls equal each other.  Exports are added in the order of their
    dates; the latest one can be repeated.
    """
    spark = export.sparkSession
    earlier = _changes(spark, path, key, export.schema).where(F.col("valid_from") < F.lit(date).cast("date"))
    current = earlier.groupBy("id").agg(F.max_by("row", "valid_from").alias("was")).where("was is not null")
    rows = export.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.struct(*export.columns).alias("row"))
    changed = rows.join(current, "id", "full").where(~F.col("row").eqNullSafe(F.col("was")))
    changed.select("id", "row", F.col("was").isNotNull().alias("closes")).write.mode("overwrite").parquet(f"{path}/valid_from={date}")
    stored = _changes(spark, path, key, export.schema).where(F.col("valid_from") == F.lit(date).cast("date"))
    return stored.agg(F.count("row").alias("opened"), F.count_if("closes").alias("closed"))


def versions(spark: SparkSession, path: str, key: str, schema: StructType) -> DataFrame:
    """Every version of every row, with the dates valid_from and valid_to (exclusive; null: still valid)."""
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    changes = _changes(spark, path, key, schema).withColumn("valid_to", until)
    return changes.where("row is not null").select("row.*", "valid_from", "valid_to")
