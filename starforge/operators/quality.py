"""Generic data-quality operators.

Each check is a handful of aggregates over the table (one pass, partial
aggregation before any shuffle) and returns a small report DataFrame; none
collects data to the driver.  Reports of several tables are stacked with
``unionByName``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.timestamps import local_timestamp


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unfold(one: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into several report rows (each a struct) without re-reading it."""
    return one.select(F.inline(F.array(*rows)))


def expected_columns(spark: SparkSession, tables: Mapping[str, DataFrame], schemas: Mapping[str, StructType],
                     optional: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Rows ``(table, column, problem)`` for declared columns that are missing and present ones undeclared.

    This compares schemas only, which the driver already holds; no data is read.
    """
    optional = optional or {}
    rows = []
    for name, df in tables.items():
        declared = [f.name for f in schemas[name].fields]
        present = df.columns
        skip = set(optional.get(name, ()))
        rows += [(name, c, "missing") for c in declared if c not in present and c not in skip]
        rows += [(name, c, "unexpected") for c in present if c not in declared and c not in skip]
    return spark.createDataFrame(rows, "table string, column string, problem string")


def bad_timestamp_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per text column: non-null values and those that are not a valid ISO 8601 date-time."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.count_if(F.col(c).isNotNull() & local_timestamp(c).isNull()).alias(f"b__{c}")]
    return _unfold(df.agg(*aggs), [
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(f"n__{c}").alias("n_values"),
                 F.col(f"b__{c}").alias("n_bad"))
        for c in columns
    ])


def type_conversion_failures(df: DataFrame, table: str, types: Mapping[str, str]) -> DataFrame:
    """Per column: non-null values and those that do not convert to the given Spark type."""
    aggs = []
    for c, t in types.items():
        aggs += [F.count(c).alias(f"n__{c}"), F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(f"b__{c}")]
    return _unfold(df.agg(*aggs), [
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(f"n__{c}").alias("n_values"),
                 F.col(f"b__{c}").alias("n_bad"))
        for c in types
    ])


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per key value found in more than one row: row count and distinct whole rows.

    Repeated keys are found first from a per-key count (partial aggregation,
    one small row per key and task); only the rows of those keys are then
    grouped as whole rows, so a table with few repeats is not shuffled whole.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    rows = df.join(repeated.select(key), key, "left_semi")
    copies = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = copies.groupBy(key).agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    return per_key.select(
        F.lit(table).alias("table"), F.col(key).cast("bigint").alias("key_value"),
        F.col("n_rows").cast("bigint"), F.col("n_distinct_rows").cast("bigint"),
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per column: the table's row count and that column's NULL count."""
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"z__{c}") for c in columns])
    return _unfold(one, [
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col("__rows").alias("n_rows"),
                 F.col(f"z__{c}").alias("n_null"))
        for c in columns
    ])


def orphan_counts(child: DataFrame, child_name: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null foreign key values of the child and those with no parent row (repeats counted).

    The parent side is reduced to its distinct keys first; the anti-join then
    finds the orphans.  Children are counted per key value before the join, so
    a hot foreign key travels as one row.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(F.col(parent_key).alias("__k")).distinct().withColumn("__found", F.lit(True))
    j = keys.join(parents, "__k", "left")
    return j.agg(
        F.lit(f"{child_name}.{fk}").alias("child"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("__found").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("n_orphans"),
    )


def value_rule(df: DataFrame, table: str, column: str, rule: str, violation: Column) -> DataFrame:
    """Non-null values of a column and those breaking a rule (``violation`` is true for them)."""
    c = F.col(column)
    return df.agg(
        F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit(rule).alias("rule"),
        F.count(c).alias("n_checked"), F.count_if(c.isNotNull() & violation).alias("n_violations"),
    ).withColumn("passed", F.col("n_violations") == 0)


def not_empty(df: DataFrame, table: str) -> DataFrame:
    """Check row ``('not_empty', table, rows, rows > 0)``."""
    return df.agg(
        F.lit("not_empty").alias("check"), F.lit(table).alias("table"), F.count(F.lit(1)).alias("observed")
    ).withColumn("passed", F.col("observed") > 0)


def count_check(df: DataFrame, check: str, table: str, condition: Column, pass_when_zero: bool) -> DataFrame:
    """Check row counting the rows meeting ``condition``; passes on zero or on more than zero."""
    out = df.agg(F.lit(check).alias("check"), F.lit(table).alias("table"), F.count_if(condition).alias("observed"))
    return out.withColumn("passed", (F.col("observed") == 0) if pass_when_zero else (F.col("observed") > 0))
