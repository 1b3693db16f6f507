"""Connected groups, against a plain search."""

import random

import pytest
from pyspark.sql import functions as F

from starforge.operators import groups


def same_groups(found, links):
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    by_group = {}
    for i, group in found:
        by_group.setdefault(group, []).append(i)
    assert sorted(sorted(x) for x in by_group.values()) == sorted(
        sorted(i for i in least if least[i] == low) for low in set(least.values()))
    assert all(group in ids for group, ids in by_group.items())


@pytest.mark.parametrize("task_links", [40, 1 << 18])
def test_groups_of_chains_stars_and_pairs(spark, task_links):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(1, 200)]
    pairs = [(2000 + rng.randrange(150), 2000 + rng.randrange(150)) for _ in range(90)]
    links = [*chain, *star, *pairs, (-5, -5), (-7, 1000), (5, 4)]
    rng.shuffle(links)
    table = spark.createDataFrame([*links, (None, 1), (77777, None)], "x long, y long")
    found = groups.connected(table, task_links)
    assert found.columns == ["id", "group"]
    same_groups([tuple(r) for r in found.collect()], links)


def test_no_links_no_groups(spark):
    assert groups.connected(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0
