"""Dimension lookups: left equi-joins that resolve source ids to keys and attributes.

Every lookup keeps all rows of its left side: an unmatched row gets NULLs and a
key present twice in the dimension multiplies rows (report those with
``dq_unique_key``).  No broadcast is hinted: with adaptive execution on, Spark
broadcasts a side only once its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a sort-merge join,
splitting skewed partitions.

Rows without a key match nothing, yet a join would send them all to one task: a
shop's orders, for instance, have no shipping address.  A second join key, 0 for
all other rows, spreads them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_attributes(
    df: DataFrame,
    dim: DataFrame,
    fk: str,
    dim_key: str,
    columns: Mapping[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Copy dimension columns onto ``df`` (``columns`` maps dimension column -> new name).

    NULL keys never match unless ``null_safe`` is set.  Rows without a key are
    spread by the first column of ``df``, which should tell them apart.
    """
    right = dim.select(F.col(dim_key).alias("__lk_key"), *[F.col(s).alias(t) for s, t in columns.items()])
    if null_safe:
        return df.join(right, F.col(fk).eqNullSafe(F.col("__lk_key")), "left").drop("__lk_key")
    # always 0, but no literal: the optimizer would take that out of the join's keys
    right = right.withColumn("__lk_spread", F.pmod(F.xxhash64("__lk_key"), F.lit(1)))
    spread = F.when(F.col(fk).isNull(), F.xxhash64(df.columns[0])).otherwise(F.lit(0))
    return df.join(right, (F.col(fk) == F.col("__lk_key")) & (spread == F.col("__lk_spread")), "left").drop("__lk_key", "__lk_spread")


def lookup_surrogate_key(
    df: DataFrame, dim: DataFrame, fk: str, natural_key: str, sk: str, out: str | None = None
) -> DataFrame:
    """Resolve a source id to the dimension's surrogate key (NULL when missing or unknown)."""
    return lookup_attributes(df, dim, fk, natural_key, {sk: out or sk})


def lookup_through_path(df: DataFrame, hops: Sequence[tuple[DataFrame, str, str, Mapping[str, str]]]) -> DataFrame:
    """Follow a chain of lookups, each hop ``(dim, fk, dim_key, columns)`` using columns of the previous."""
    out = df
    for dim, fk, dim_key, columns in hops:
        out = lookup_attributes(out, dim, fk, dim_key, columns)
    return out


def lookup_role_playing(
    df: DataFrame, dim: DataFrame, dim_key: str, roles: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Resolve one dimension in several roles: ``roles`` maps each foreign key to its column renames."""
    out = df
    for fk, columns in roles.items():
        out = lookup_attributes(out, dim, fk, dim_key, columns)
    return out


def default_member_key(dim: DataFrame, code_col: str, code: str, sk: str, what: str = "member") -> Column:
    """Scalar column: the smallest key whose upper-cased code equals ``code``; the query fails if none.

    Evaluated once as a scalar subquery (a global aggregate, so exactly one row)
    and used as a literal in the outer plan.
    """
    one_row = dim.where(F.upper(F.col(code_col)) == F.lit(code)).agg(F.min(sk).alias(sk))
    value = one_row.scalar()
    return F.when(value.isNull(), F.raise_error(F.lit(f"no {what} with code {code}"))).otherwise(value)


def key_crosswalk(dim: DataFrame, src_col: str, sk_col: str) -> DataFrame:
    """One row per non-null source id with its largest surrogate key (the last duplicate wins)."""
    return dim.where(F.col(src_col).isNotNull()).groupBy(src_col).agg(F.max(sk_col).alias(sk_col))
