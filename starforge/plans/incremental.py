"""Keep orders, lines and payments as stored tables, and bring them up to date delivery by delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import is_included_sale, net_line_amount
from starforge.functions.timestamps import month_key
from starforge.operators.merge import SPAN, merge, stored
from starforge.plans.metrics import SUM_MONEY, approved_payment_ids
from starforge.rules import DEFAULT_RULES, Rules
from starforge.sources.schemas import source_schema

TABLES = {"sales_order": "order_id", "sales_order_item": "order_item_id", "payment": "payment_id"}


def refresh(spark: SparkSession, delivery: Mapping[str, DataFrame], root: str, name: str, span: int = SPAN) -> DataFrame:
    """Merge a delivery of some of the tables into those under ``root``; rows added and replaced per table.

    ``name`` is new for each delivery; one that stopped midway is repeated under its name.
    """
    report = None
    for table, rows in delivery.items():
        counts = merge(rows, f"{root}/{table}", f"{root}/deliveries/{name}/{table}", TABLES[table], span)
        row = counts.select(F.lit(name).alias("delivery"), F.lit(table).alias("table"), "added", "replaced")
        report = row if report is None else report.unionByName(row)
    return report


def tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored tables under ``root``."""
    return {t: stored(spark, f"{root}/{t}", source_schema(t)) for t in TABLES}


def monthly_totals(src: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders, net sales of those that count as sales, and approved payments, by the month of the order."""
    lines = src["sales_order_item"].groupBy("order_id").agg(F.sum(net_line_amount()).alias("net"))
    payments = approved_payment_ids(src, rules).groupBy("order_id").agg(F.sum("amount").alias("approved"))
    orders = src["sales_order"].select("order_id", month_key("order_date").alias("month_key"), is_included_sale("status", rules).alias("sale"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)
    return orders.join(lines, "order_id", "left").join(payments, "order_id", "left").groupBy("month_key").agg(
        F.count(F.lit(1)).alias("n_orders"), total(F.when(F.col("sale"), F.col("net"))).alias("net_sales"), total("approved").alias("approved_amount"))
