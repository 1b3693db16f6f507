"""Evaluate web captures against URL lists as they stood when a page was fetched.

A list changes over time: dated rows add and remove entries.  They become
intervals in which an entry is active, and each capture is joined with the
entries that cover its address and were active at its time.  An entry is a
domain, which covers its subdomains, or a host with the beginning of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the visits under one entry are dealt over, as a third of all pages may share a host and most a top-level domain.
PARTS = 16
MATCH = "array<struct<list: string, entry: string, since: timestamp>>"


def _clean(address: Column) -> Column:
    """An address without scheme, user, port, query, fragment and closing slashes; the host in lower case."""
    rest = F.regexp_replace(F.trim(address), r"^[A-Za-z][A-Za-z0-9+.-]*:(?=//)|[?#].*$", "")
    host = F.lower(F.regexp_extract(rest, r"^(?://)?(?:[^/@]*@)?([^/:]*)", 1))
    path = F.regexp_extract(rest, r"^(?://)?[^/]*(/.*)$", 1)
    return F.concat(F.regexp_replace(host, r"\.+$", ""), F.regexp_replace(path, "/+$", ""))


def active_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which entries are active: list, entry, since, until (exclusive; null: still active).

    ``changes`` has list, entry, action ('add' or 'remove') and dated.  Rows
    without an entry, a date or a known action are ignored, repeated ones
    change nothing, and of an addition and a removal at one time the removal
    holds.
    """
    cleaned = changes.select("list", _clean(F.col("entry")).alias("entry"), "action", F.col("dated").cast("timestamp").alias("since"))
    states = (
        cleaned.where("entry <> '' and since is not null and action in ('add', 'remove')")
        .groupBy("list", "entry", "since").agg(F.min(F.col("action") == "add").alias("on"))
    )
    in_order = Window.partitionBy("list", "entry").orderBy("since")
    changed = states.withColumn("was", F.lag("on", 1, False).over(in_order)).where(F.col("on") != F.col("was"))
    return changed.withColumn("until", F.lead("since").over(in_order)).where("on").select("list", "entry", "since", "until")


def covering(url: str) -> Column:
    """Every entry that would cover an address: its domain and those above, and its host with each beginning of its path."""
    address = _clean(F.col(url))
    parts = F.split(address, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def listed(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``matches``: the entries that covered each url at its fetched_at, by list and entry.

    All rows and columns of ``captures`` stay; a column named matches is
    replaced.  A null url or time matches nothing.
    """
    visits = captures.where("url is not null and fetched_at is not null").select("url", F.col("fetched_at").cast("timestamp").alias("at")).distinct()
    found = (
        visits.withColumn("entry", F.explode(covering("url"))).withColumn("part", F.pmod(F.xxhash64("url", "at"), F.lit(PARTS)))
        .join(active_intervals(changes).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["entry", "part"])
        .where((F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
        .groupBy(F.col("url").alias("__url"), F.col("at").alias("__at"))
        .agg(F.sort_array(F.collect_list(F.struct("list", "entry", "since"))).alias("__matches"))
    )
    joined = captures.join(found, (F.col("url") == F.col("__url")) & (F.col("fetched_at").cast("timestamp") == F.col("__at")), "left")
    return joined.withColumn("matches", F.coalesce("__matches", F.array().cast(MATCH))).drop("__url", "__at", "__matches")
