"""The history of a table from full exports."""

import datetime as dt
import os

from starforge.operators.history import record, versions

SCHEMA = "id bigint, name string, price int"


def test_versions_follow_the_exports_and_repeating_the_last_changes_nothing(spark, tmp_path):
    path, rows = f"{tmp_path}/history", lambda data: spark.createDataFrame(data, SCHEMA)
    day = lambda month: dt.date(2024, month, 1)
    exports = [
        ("2024-01-01", [(1, "a", 1), (2, None, 2), (3, "c", None), (None, "no key", 1)], (3, 0)),
        ("2024-02-01", [(1, "a", 1), (2, None, 3), (4, "d", 4)], (2, 2)),  # 2 differs, 3 is gone, 4 is new
        ("2024-03-01", [(1, "A", 1), (2, None, 3), (3, "c", None)], (2, 2)),  # 1 differs, 3 returns, 4 is gone
    ]
    want = [(1, "A", 1, day(3), None), (1, "a", 1, day(1), day(3)), (2, None, 2, day(1), day(2)), (2, None, 3, day(2), None),
            (3, "c", None, day(1), day(2)), (3, "c", None, day(3), None), (4, "d", 4, day(2), day(3))]
    found = lambda: sorted(map(tuple, versions(spark, path, "id", rows([]).schema).collect()), key=str)
    for date, data, counts in exports:
        assert tuple(record(rows(data), path, date, "id").first()) == counts
    assert found() == sorted(want, key=str)
    os.rename(f"{path}/valid_from=2024-03-01", f"{tmp_path}/lost")  # as if the last export had stopped midway
    for _ in range(2):
        assert tuple(record(rows(exports[2][1]), path, "2024-03-01", "id").first()) == (2, 2)
        assert found() == sorted(want, key=str)
