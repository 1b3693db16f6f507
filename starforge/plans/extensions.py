"""Documented extensions of the star: wider views that leave the core schemas unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import gross_line_amount, is_approved_payment, nps_class
from starforge.operators.dates import week_attributes
from starforge.operators.lookups import key_crosswalk as crosswalk
from starforge.operators.lookups import lookup_attributes
from starforge.plans import dimensions as dims
from starforge.plans import facts
from starforge.rules import DEFAULT_RULES, Rules

Sources = Mapping[str, DataFrame]
SUM_MONEY = "decimal(28,2)"


def calendar_extended(src: Sources, calendar: DataFrame | None = None) -> DataFrame:
    """Calendar days with ISO week, weekday (Monday = 0), weekday name and weekend flag."""
    cal = calendar if calendar is not None else dims.dim_calendar(src)
    return week_attributes(cal.select("date"))


def province_region(src: Sources) -> DataFrame:
    """Province dimension with the region of each province."""
    p = dims.dim_province(src)
    return lookup_attributes(p, src["province"], "province_id_src", "province_id", {"region": "region"}).select(
        "province_sk", "province_id_src", "name", "region"
    )


def product_brand(src: Sources) -> DataFrame:
    """Product dimension with the brand of each product."""
    p = dims.dim_product(src)
    return lookup_attributes(p, src["product"], "product_id_src", "product_id", {"brand": "brand"}).select(
        "product_sk", "product_id_src", "brand"
    )


def full_name(first: str = "first_name", last: str = "last_name"):
    """Trimmed first and last name joined by one space, empty parts left out; NULL when both are."""
    parts = [F.nullif(F.trim(F.col(c)), F.lit("")) for c in (first, last)]
    joined = F.concat_ws(" ", *parts)
    return F.nullif(joined, F.lit(""))


def customer_profile(src: Sources) -> DataFrame:
    """Each customer row with code, full name, main address and that address's province key.

    The customer key is numbered over the same shopper rows with the same
    ordering as ``dim_customer``, so keys agree with it.
    """
    keyed = dims.surrogate_key(src["shopper"], list(dims.CUSTOMER_ORDER), "customer_sk")
    address = dims.dim_address(src)
    prof = lookup_attributes(keyed, address, "address_id", "address_id_src", {"province_sk": "province_sk"})
    return prof.select(
        "customer_sk", F.col("customer_id").alias("customer_id_src"), "customer_code",
        full_name().alias("full_name"), "address_id", "province_sk",
    )


def key_crosswalk(src: Sources) -> DataFrame:
    """Each source customer id with one surrogate key, the last duplicate winning."""
    return crosswalk(dims.dim_customer(src), "customer_id_src", "customer_sk")


def sales_line_detail(src: Sources) -> DataFrame:
    """Order lines with the order's store, customer, status, currency, province and gross amount."""
    lines = facts.lines_with_order(src, with_province=True)
    return lines.select(
        *facts.LINE_COLUMNS, gross_line_amount().alias("amount"), "store_id_src", "customer_id", "status",
        "currency_code", "province_sk",
    )


def shipment_detail(src: Sources) -> DataFrame:
    """Shipments with the order's customer and store and the shipment's own cost."""
    s = facts._shipment_measures(facts.shipments_with_province(src))
    return s.select(*facts.SHIPMENT_COLUMNS, "customer_id", "store_id_src", "cost")


def session_detail(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions of identified customers: the session fact's columns plus the reported duration."""
    w = src["web_session"].where(F.col("customer_id").isNotNull())
    return w.select(
        "session_id", facts.date_key("started_at").alias("date_sk"), "customer_id", "source", "device",
        facts.online_channel_key(src, None, rules).alias("channel_sk"), "duration_seconds",
    )


def nps_classification(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each survey response with one promoter, passive or detractor label."""
    return src["nps_response"].select("nps_id", "score", nps_class("score", rules).alias("nps_class"))


def payment_detail(src: Sources) -> DataFrame:
    """Payments with the customer of their order."""
    p = facts.fact_payment(src)
    return lookup_attributes(p, src["sales_order"], "order_id", "order_id", {"customer_id": "customer_id"})


def order_payment_balance(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per order: distinct payments, approved amount and the balance still owed.

    Copies of a payment share its order, so payments are dealt out by order
    once: for one row per payment id, one row per order, and the join.
    """
    per_payment = src["payment"].repartition("order_id").groupBy("order_id", "payment_id").agg(
        F.max(is_approved_payment("status", rules)).alias("approved"),
        F.first("amount", ignorenulls=True).alias("amount"),
    )
    per_order = per_payment.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(F.when(F.col("approved"), F.col("amount"))).alias("approved_amount"),
    )
    o = src["sales_order"].select("order_id", "total_amount")
    j = o.join(per_order, "order_id", "left")
    approved = F.coalesce(F.col("approved_amount"), F.lit(0)).cast(SUM_MONEY)
    return j.select(
        "order_id", "total_amount", F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
        approved.alias("approved_amount"), (F.col("total_amount") - approved).cast(SUM_MONEY).alias("balance"),
    )
