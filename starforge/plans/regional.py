"""KPIs by the place where customers live."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.metrics import (
    SUM_MONEY, Period, approved_payment_ids, identified_sessions, in_period, included_orders, order_line_totals)
from starforge.rules import DEFAULT_RULES, Rules

Sources = Mapping[str, DataFrame]


def home_provinces(src: Sources) -> DataFrame:
    """The province name of each customer's first address (the one with the least id)."""
    homes = src["shopper"].groupBy("customer_id").agg(F.min("address_id").alias("address_id"))
    places = src["address"].select("address_id", "province_id").join(src["province"].select("province_id", F.col("name").alias("province")), "province_id")
    return homes.join(places, "address_id").select("customer_id", "province")


def kpi_by_province(src: Sources, period: Period = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The seven KPIs of a period of (first, last) ISO dates, by the province where the customer lives.

    Payments and shipments belong to the customer of their order.  Each event
    counts on its own date.  All events are first added up by customer, so the
    customers' homes are looked up once and only for those with events.  Rows
    without a customer, address or province form the null province.
    """
    customer = src["sales_order"].select("order_id", "customer_id")
    totals = order_line_totals(src["sales_order_item"]).select("order_id", "net_sales", "n_lines")
    score, count = F.col("score"), F.count(F.lit(1))
    events = [
        included_orders(src, rules, period).select("order_id", "customer_id").join(totals, "order_id", "left").groupBy("customer_id").agg(
            F.sum("net_sales").alias("net"), F.count("n_lines").alias("tickets"), F.max(F.when(F.col("customer_id").isNotNull(), 1)).alias("active")),
        approved_payment_ids(src, rules).where(in_period("paid_at", period)).join(customer, "order_id", "left").groupBy("customer_id").agg(
            count.alias("approved")),
        src["shipment"].where(in_period("shipped_at", period)).join(customer, "order_id", "left").groupBy("customer_id").agg(F.sum("cost").alias("cost")),
        src["nps_response"].where(score.isNotNull() & in_period("responded_at", period)).groupBy("customer_id").agg(
            count.alias("answers"), (F.count_if(score >= rules.promoter_min) - F.count_if(score <= rules.detractor_max)).alias("balance")),
        identified_sessions(src).where(in_period("started_at", period)).groupBy("customer_id").agg(
            count.alias("sessions"), F.sum("duration_seconds").alias("seconds")),
    ]
    stacked = events[0]
    for part in events[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = [c for c in stacked.columns if c != "customer_id"]
    by_customer = stacked.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in sums])
    placed = by_customer.join(home_provinces(src), "customer_id", "left").groupBy("province").agg(*[F.sum(c).alias(c) for c in sums])
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return placed.select(
        "province", F.col("net").cast(SUM_MONEY).alias("net_sales"), whole("active").alias("active_customers"), ratio("net", "tickets").alias("avg_ticket"),
        whole("approved").alias("approved_payments"), F.col("cost").cast(SUM_MONEY).alias("shipping_cost"),
        (F.lit(100.0) * ratio("balance", "answers")).alias("nps"), ratio("seconds", "sessions").alias("avg_session_duration"))
