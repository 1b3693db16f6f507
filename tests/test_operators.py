"""Generic operators on small built inputs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import dates, keys, lookups, quality


@pytest.mark.parametrize("forced", [None, 3])
def test_surrogate_key_code_point_order(spark, forced):
    df = spark.createDataFrame([(1, "Zeta"), (2, "alfa"), (3, "Ámbar"), (4, None)], "id long, name string")
    out = keys.surrogate_key(df, ["name", "id"], "sk", num_partitions=forced)
    assert [(r["sk"], r["id"]) for r in out.orderBy("sk").collect()] == [(1, 1), (2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_distributed_key_equals_global_row_number(spark, parts):
    # ties on the leading column, exact repeats and nulls
    base = spark.range(5000).selectExpr("CASE WHEN id % 11 = 0 THEN NULL ELSE id % 7 END AS a",
                                        "CAST(id % 50 AS string) AS b", "id % 1000 AS c")
    out = keys.surrogate_key(base, ["a", "b", "c"], "sk", start=100, num_partitions=parts)
    expected = base.withColumn(
        "sk", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_last(), "b", "c")) + 99
    )
    def order(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    got = sorted((tuple(r) for r in out.select("a", "b", "c", "sk").collect()), key=order)
    want = sorted((tuple(r) for r in expected.select("a", "b", "c", "sk").collect()), key=order)
    assert got == want


def test_lookup_keeps_unmatched_and_multiplies_duplicates(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, fk int")
    dim = spark.createDataFrame([(10, "a"), (20, "b"), (20, "c"), (None, "n")], "k int, v string")
    out = lookups.lookup_attributes(facts, dim, "fk", "k", {"v": "v"})
    got = sorted((r["id"], r["v"]) for r in out.collect())
    assert got == [(1, "a"), (2, "b"), (2, "c"), (3, None)]
    safe = lookups.lookup_attributes(facts, dim, "fk", "k", {"v": "v"}, null_safe=True)
    assert sorted((r["id"], r["v"]) for r in safe.collect())[-1] == (3, "n")


def test_default_member_fails_without_match(spark):
    rows = spark.createDataFrame([(1,)], "x int")
    dim = spark.createDataFrame([(1, "offline")], "channel_sk long, code string")
    with pytest.raises(Exception):
        rows.select(lookups.default_member_key(dim, "code", "ONLINE", "channel_sk")).collect()
    dim2 = spark.createDataFrame([(2, "online"), (1, "OFFLINE"), (3, "ONLINE")], "channel_sk long, code string")
    assert rows.select(lookups.default_member_key(dim2, "code", "ONLINE", "channel_sk")).collect()[0][0] == 2


def test_calendar_spine_and_attributes(spark):
    b = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2025, 10, 12))], "lo date, hi date")
    cal = dates.calendar_attributes(dates.date_spine(b))
    assert cal.count() == 651
    assert cal.where("is_month_end").count() == 21
    r = {x["date_sk"]: x for x in cal.where("date_sk in (20240228, 20240229)").collect()}
    assert r[20240229]["is_month_end"] and not r[20240228]["is_month_end"]
    assert r[20240229]["month_name"] == "February"
    empty = spark.createDataFrame([(None, None)], "lo date, hi date")
    assert dates.date_spine(empty).count() == 0
    one = spark.createDataFrame([(dt.date(2024, 5, 5), dt.date(2024, 5, 5))], "lo date, hi date")
    assert dates.date_spine(one).count() == 1


def test_week_attributes(spark):
    d = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 5),)], "date date")
    got = [tuple(r) for r in dates.week_attributes(d).select("week", "day_of_week", "weekday_name", "is_weekend").collect()]
    assert got == [(1, 0, "Monday", False), (1, 6, "Sunday", True)]


def test_quality_checks_find_faults(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None)], "id long, v string")
    dup = {r["key_value"]: (r["n_rows"], r["n_distinct_rows"]) for r in quality.duplicate_keys(df, "t", "id").collect()}
    assert dup == {1: (2, 1), 2: (2, 2)}
    nulls = quality.null_counts(df, "t", ["v"]).collect()[0]
    assert (nulls["n_rows"], nulls["n_null"]) == (5, 1)
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    o = quality.orphan_counts(df, "t", "id", parent, "id").collect()[0]
    assert (o["n_checked"], o["n_orphans"]) == (5, 1)
    empty = spark.createDataFrame([], "id long")
    assert not quality.not_empty(empty, "t").collect()[0]["passed"]
    assert quality.not_empty(df, "t").collect()[0]["passed"]


def test_rows_without_a_key_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    orders = spark.range(4000).select(F.col("id").alias("order_id"), F.when(F.col("id") < 1000, F.col("id") % 50).alias("address_id"))
    addresses = spark.range(40).select(F.col("id").alias("address"), (F.col("id") * 2).alias("province"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = lookups.lookup_attributes(orders, addresses, "address_id", "address", {"province": "province"})
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {i: 2 * (i % 50) if i < 1000 and i % 50 < 40 else None for i in range(4000)}
    assert len(rows) == 4000 and {r["order_id"]: r["province"] for r in rows} == expected
    assert max(Counter(r["task"] for r in rows if r["address_id"] is None).values()) < 1000
