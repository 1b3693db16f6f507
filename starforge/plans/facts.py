"""Fact builders of the retail star.

No builder filters rows: cancelled orders, failed payments and undelivered
shipments all stay.  Date keys are computed from the text as written, so no
fact joins the calendar.  Builders take the raw sources and the dimensions
they need, so that a build can pass dimensions it has already written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import net_line_amount, nps_flags
from starforge.functions.timestamps import date_key, lead_time_days
from starforge.operators.lookups import default_member_key, lookup_attributes, lookup_surrogate_key
from starforge.plans import dimensions as dims
from starforge.rules import DEFAULT_RULES, Rules

Sources = Mapping[str, DataFrame]

ORDER_AMOUNTS = ("subtotal", "tax_amount", "shipping_fee", "total_amount")


def _dim(given: Mapping[str, DataFrame] | None, name: str, src: Sources) -> DataFrame:
    if given is not None and name in given:
        return given[name]
    builder = dims.dimension_builders()[name]
    if name == "dim_address":
        return builder(src, _dim(given, "dim_province", src))
    return builder(src)


def orders_with_keys(src: Sources, dimensions: Mapping[str, DataFrame] | None = None,
                     with_province: bool = True) -> DataFrame:
    """Orders with date key, channel key and, when asked, shipping-province key (one row per order).

    The address lookup is a join with a large dimension that Spark cannot drop
    when its columns go unused (it cannot prove the key unique), so callers
    that do not need the province leave it out.
    """
    o = src["sales_order"]
    o = lookup_surrogate_key(o, _dim(dimensions, "dim_channel", src), "channel_id", "channel_id_src", "channel_sk")
    if with_province:
        o = lookup_attributes(o, _dim(dimensions, "dim_address", src), "shipping_address_id", "address_id_src",
                              {"province_sk": "province_sk"})
    return o.withColumn("date_sk", date_key("order_date"))


def _product_keys(dimensions: Mapping[str, DataFrame] | None, src: Sources) -> DataFrame:
    if dimensions is not None and "dim_product" in dimensions:
        return dimensions["dim_product"]
    return dims.product_keys(src)


def fact_sales_order(src: Sources, dimensions: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per order and matching customer row, amounts unchanged."""
    o = orders_with_keys(src, dimensions)
    o = lookup_surrogate_key(o, _dim(dimensions, "dim_customer", src), "customer_id", "customer_id_src", "customer_sk")
    return o.select(
        "order_id", "date_sk", "channel_sk", "customer_sk", F.col("store_id").alias("store_id_src"),
        "province_sk", *ORDER_AMOUNTS, "status", "currency_code",
    )


def lines_with_order(src: Sources, dimensions: Mapping[str, DataFrame] | None = None,
                     with_province: bool = False) -> DataFrame:
    """Order lines left-joined to their order's keyed header, plus product key and line amounts.

    The one large-to-large join of the line facts: lines and orders shuffle on
    ``order_id``; the smaller dimensions are joined after it.
    """
    header = orders_with_keys(src, dimensions, with_province)
    province = [F.col("province_sk")] if with_province else []
    header = header.select(
        F.col("order_id").alias("__order_id"), "date_sk", "channel_sk", *province,
        F.col("store_id").alias("store_id_src"), F.col("customer_id"), F.col("status"), F.col("currency_code"),
    )
    items = src["sales_order_item"]
    joined = items.join(header, items["order_id"] == header["__order_id"], "left").drop("__order_id")
    joined = lookup_surrogate_key(joined, _product_keys(dimensions, src), "product_id", "product_id_src", "product_sk")
    return joined.withColumn("line_total", net_line_amount())


LINE_COLUMNS = ("order_item_id", "order_id", "date_sk", "channel_sk", "product_sk", "quantity", "unit_price",
                "discount_amount", "line_total")


def fact_sales_order_item(src: Sources, dimensions: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per order line with the order's date and channel and the net line amount."""
    return lines_with_order(src, dimensions).select(*LINE_COLUMNS)


def fact_payment(src: Sources) -> DataFrame:
    """One row per payment, dated by its payment time as written."""
    p = src["payment"]
    return p.select("payment_id", "order_id", date_key("paid_at").alias("date_sk"), "method", "status", "amount")


def shipments_with_province(src: Sources, dimensions: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Shipments with their order's customer, store and shipping-province key."""
    s = src["shipment"]
    orders = src["sales_order"].select(
        F.col("order_id").alias("__order_id"), "shipping_address_id", "customer_id",
        F.col("store_id").alias("store_id_src"),
    )
    s = s.join(orders, s["order_id"] == orders["__order_id"], "left").drop("__order_id")
    return lookup_attributes(s, _dim(dimensions, "dim_address", src), "shipping_address_id", "address_id_src",
                             {"province_sk": "province_sk"})


SHIPMENT_COLUMNS = ("shipment_id", "order_id", "shipped_date_sk", "delivered_date_sk", "carrier", "status",
                    "lead_time_days", "province_sk")


def _shipment_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "shipped_date_sk": date_key("shipped_at"),
        "delivered_date_sk": date_key("delivered_at"),
        "lead_time_days": lead_time_days("shipped_at", "delivered_at"),
    })


def fact_shipment(src: Sources, dimensions: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Ship and delivery date keys, fractional lead time in days, destination province."""
    return _shipment_measures(shipments_with_province(src, dimensions)).select(*SHIPMENT_COLUMNS)


def online_channel_key(src: Sources, dimensions: Mapping[str, DataFrame] | None = None,
                       rules: Rules = DEFAULT_RULES):
    """Scalar column holding the online channel's key; the query fails if there is none."""
    return default_member_key(_dim(dimensions, "dim_channel", src), "code", rules.online_channel_code,
                              "channel_sk", "channel")


def fact_web_session(src: Sources, dimensions: Mapping[str, DataFrame] | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per session, dated by its start, in the online channel."""
    w = src["web_session"]
    return w.select(
        "session_id", date_key("started_at").alias("date_sk"), "customer_id", "source", "device",
        online_channel_key(src, dimensions, rules).alias("channel_sk"),
    )


def fact_nps_response(src: Sources, dimensions: Mapping[str, DataFrame] | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per survey response with date and channel keys and 0/1 NPS flags."""
    n = lookup_surrogate_key(src["nps_response"], _dim(dimensions, "dim_channel", src), "channel_id",
                             "channel_id_src", "channel_sk")
    return n.select(
        "nps_id", date_key("responded_at").alias("date_sk"), "channel_sk", "customer_id", "score",
        *nps_flags("score", rules), "comment",
    )


def fact_builders() -> dict[str, object]:
    """The six facts, each a function of (sources, dimensions)."""
    return {
        "fact_sales_order": fact_sales_order,
        "fact_sales_order_item": fact_sales_order_item,
        "fact_payment": lambda src, dimensions=None: fact_payment(src),
        "fact_shipment": fact_shipment,
        "fact_web_session": fact_web_session,
        "fact_nps_response": fact_nps_response,
    }
