"""Merging deliveries into a stored table."""

import os

from pyspark.sql import functions as F

from starforge.operators.merge import merge, stored

SCHEMA = "id bigint, text string, version int"


def modified(path):
    return {d: max(os.stat(f"{path}/{d}/{f}").st_mtime_ns for f in os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("part=")}


def test_deliveries_touch_only_their_partitions_and_can_be_repeated(spark, tmp_path):
    table, rows = f"{tmp_path}/table", lambda data: spark.createDataFrame(data, SCHEMA)
    first = rows([(n, "a", 1) for n in range(50)])
    second = rows([(3, "b", 2), (3, "b", 2), (4, None, 0), (12, "b", 2), (70, "b", 2)])
    assert tuple(merge(first, table, f"{tmp_path}/1", "id", span=10).first()) == (50, 0)
    before = modified(table)
    want = {n: ("a", 1) for n in range(50)} | {3: ("b", 2), 4: (None, 0), 12: ("b", 2), 70: ("b", 2)}
    for staging in ("2", "2", "3"):  # merged, repeated, and delivered again
        counts = tuple(merge(second, table, f"{tmp_path}/{staging}", "id", span=10).first())
        assert counts == ((1, 3) if staging == "2" else (0, 4))
        found = stored(spark, table, SCHEMA).collect()
        assert len(found) == 51 and {r["id"]: tuple(r)[1:] for r in found} == want
    after = modified(table)
    assert {d for d in after if after[d] != before.get(d)} == {"part=0", "part=1", "part=7"}


def test_a_delivery_that_stopped_while_replacing_partitions_is_completed(spark, tmp_path):
    table, rows = f"{tmp_path}/table", lambda data: spark.createDataFrame(data, SCHEMA)
    merge(rows([(1, "a", 1), (2, "a", 1)]), table, f"{tmp_path}/1", "id")
    merge(rows([(2, "b", 2)]), table, f"{tmp_path}/2", "id")
    os.rename(f"{table}/part=0", f"{tmp_path}/lost")  # as if it had stopped between removing and replacing
    merge(rows([(2, "b", 2)]), table, f"{tmp_path}/2", "id")
    assert sorted(map(tuple, stored(spark, table, SCHEMA).collect())) == [(1, "a", 1), (2, "b", 2)]


def test_the_newest_row_stays_whatever_the_order_of_deliveries(spark, tmp_path):
    table, rows = f"{tmp_path}/table", lambda data: spark.createDataFrame(data, SCHEMA)
    for number, data in enumerate([[(1, "late", 9), (2, "x", 1)], [(1, "early", 3), (3, "y", 1)]]):
        merge(rows(data), table, f"{tmp_path}/{number}", "id", newest=F.col("version"))
    assert sorted(map(tuple, stored(spark, table, SCHEMA).collect())) == [(1, "late", 9), (2, "x", 1), (3, "y", 1)]
    assert stored(spark, f"{tmp_path}/none", SCHEMA).count() == 0
