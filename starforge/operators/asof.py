"""As-of join: for each row of one table, the latest earlier row of another.

Both tables are sorted together once, per key and day, and a running "last
value" finds the match.  Rows without a match on their own day take the last
value of an earlier day, found over one row per key and day.  So a key with
very many rows is spread over its days, and no two tables are joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, key: str, at: str, value: str, within_days: int | None = None) -> DataFrame:
    """Add ``value`` of the latest row of ``right`` with the same key, at or before each row's time.

    ``right`` has the columns ``key``, ``at`` and ``value`` and at most one row
    per key and time; so the caller decides between rows of the same instant.
    ``at`` is a timestamp in both tables.  Adds ``value`` and ``matched`` to ``left``; both are NULL
    and false for rows without a match, without a key or time, or with a match
    more than ``within_days`` times 24 hours ago.
    """
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    found = F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
    own = F.struct(*left.columns)
    day = F.to_date(F.col("__at")).alias("__day")
    rows = left.where(usable).select(F.col(key).alias("__key"), F.col(at).alias("__at"), own.alias("__row"))
    values = right.where(usable).select(F.col(key).alias("__key"), F.col(at).alias("__at"), found.alias("__found"))
    both = values.unionByName(rows, allowMissingColumns=True).select("*", day)

    by_time = Window.partitionBy("__key", "__day").orderBy("__at", F.col("__row").isNotNull())
    same_day = both.withColumn("__found", F.last("__found", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    days = both.groupBy("__key", "__day").agg(F.max("__found").alias("__last"))  # structs compare by time first
    before = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("__key", "__day", F.last("__last", ignorenulls=True).over(before).alias("__earlier"))

    best = F.coalesce("__found", "__earlier")
    joined = same_day.where("__row is not null").join(earlier, ["__key", "__day"]).select("__row", best.alias("__best"))
    matched = F.col("__best").isNotNull()
    if within_days is not None:
        matched = matched & (F.timestamp_diff("MICROSECOND", F.col("__best.at"), F.col(f"__row.{at}")) <= within_days * 86_400_000_000)
    with_key = joined.select("__row.*", F.when(matched, F.col("__best.value")).alias(value), matched.alias("matched"))
    none = F.lit(None).cast(right.schema[value].dataType)
    return with_key.unionByName(left.where(~usable).select("*", none.alias(value), F.lit(False).alias("matched")))
