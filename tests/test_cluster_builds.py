"""On a cluster, jobs that write tables need no setting but the session's SQL warehouse or checkpoint folder."""

import pytest

from starforge import jobs
from starforge.operators.keys import checkpoint_dir
from starforge.sources.io import exists

WRITING = [
    "build_dimensions",
    "build_warehouse",
    "build_facts",
    "dq_suite",
    "nps_latest_answer",
    "online_activity_stream",
    "row_count_audit",
    "publish_star",
    "validate_sources",
]


@pytest.mark.parametrize("name", WRITING)
def test_tables_go_to_the_sql_warehouse(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert getattr(jobs, name)(spark, sf0001).count() > 0
    assert exists(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/starforge-warehouse")


@pytest.mark.parametrize("started_in", ["/", "/home/user"])
def test_tables_lie_beside_the_checkpoints_without_a_sql_warehouse(spark, monkeypatch, started_in):
    system = spark.sparkContext._jvm.java.lang.System
    before = system.getProperty("user.dir")
    unset = f"file:{started_in.rstrip('/')}/spark-warehouse"
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: {"spark.sql.warehouse.dir": unset}.get(key, default))
    system.setProperty("user.dir", started_in)
    try:
        assert jobs.warehouse_root(spark) == f"{checkpoint_dir(spark)}/starforge-warehouse"
    finally:
        system.setProperty("user.dir", before)
