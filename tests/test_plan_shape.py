"""Physical plans: batch queries stay in the JVM, period reads prune partitions, scans read few columns."""

import os

import pytest

from starforge import jobs
from starforge.plans import metrics, warehouse
from starforge.sources.io import read_sources

BATCH_QUERIES = ("fact_sales_order_item", "sales_by_province_channel", "monthly_product_ranking", "kpi_scorecard",
                 "order_payment_balance", "shipping_by_zone", "online_activity", "conform_domain",
                 "category_hierarchy", "session_order_conversion", "dq_unique_key")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.kpi_active_customers(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "customer_id" in scan and "subtotal" not in scan and "currency_code" not in scan


def test_sales_status_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.kpi_active_customers(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "sales_order.parquet" in line][0]
    assert "In(status, [FULFILLED,PAID])" in scan


def test_period_read_prunes_month_partitions(spark, sf0001, tmp_path):
    run = warehouse.build_warehouse(spark, sf0001, str(tmp_path / "wh"))
    df = warehouse.read_fact_period(spark, run, "fact_sales_order", 20240301, 20240331)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "month_key" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert df.where("date_sk < 20240301 or date_sk > 20240331").count() == 0
    whole = warehouse.read_table(spark, run, "fact_sales_order")
    assert df.count() == whole.where("date_sk between 20240301 and 20240331").count()


def test_grouped_kpis_add_up(spark, sf0001):
    src = read_sources(spark, sf0001, ["sales_order", "sales_order_item"])
    total = metrics.kpi_total_sales(src).collect()[0]
    by_channel = metrics.kpi_total_sales(src, by=["channel_id"]).collect()
    assert sum(r["net_sales"] for r in by_channel if r["net_sales"] is not None) == total["net_sales"]
    by_month = metrics.kpi_total_sales(src, by=["month_key"]).collect()
    assert sum(r["units"] for r in by_month if r["units"] is not None) == total["units"]
    march = metrics.kpi_average_ticket(src, period=("2024-03-01", "2024-03-31")).collect()[0]
    months = {r["month_key"]: r for r in metrics.kpi_average_ticket(src, by=["month_key"]).collect()}
    assert march["n_orders"] == months[202403]["n_orders"]
