"""Further sales, customer, shipping and web analytics over the retail sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.cleaning import domain_form
from starforge.functions.columns import net_line_amount
from starforge.functions.timestamps import date_key, lead_time_days, local_timestamp, month_key
from starforge.operators.lookups import lookup_attributes
from starforge.plans import dimensions as dims
from starforge.plans.cleaning import category_hierarchy
from starforge.plans.extensions import order_payment_balance
from starforge.plans.metrics import SUM_MONEY, _ratio, included_orders, order_line_totals
from starforge.rules import DEFAULT_RULES, Rules

Sources = Mapping[str, DataFrame]


def active_customers_approx(src: Sources, rules: Rules = DEFAULT_RULES, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers with sales per month, from mergeable HLL sketches.

    Each task builds a sketch of its customer ids per month and only the
    sketches are shuffled, so a month with billions of orders costs a few
    kilobytes per task.  With ``lg_k = 14`` the relative standard error is
    about 0.8%, and small counts are held exactly in the sketch's list mode.
    """
    o = included_orders(src, rules).where(F.col("customer_id").isNotNull())
    o = o.select(month_key("order_date").alias("month_key"), "customer_id").where(F.col("month_key").isNotNull())
    return o.groupBy("month_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_customers")
    )


def session_duration_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of session duration per device, with exact counts."""
    w = src["web_session"].where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    g = w.groupBy("device").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return g.select("device", "n", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"))


def customer_sales_summary(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer with sales: orders, net sales and first and last order dates."""
    o = included_orders(src, rules).where(F.col("customer_id").isNotNull())
    totals = order_line_totals(src["sales_order_item"]).select("order_id", "net_sales")
    j = o.select("order_id", "customer_id", F.to_date(local_timestamp("order_date")).alias("d")).join(
        totals, "order_id", "left"
    )
    return j.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("net_sales").cast(SUM_MONEY).alias("net_sales"),
        F.min("d").alias("first_order_date"),
        F.max("d").alias("last_order_date"),
    )


def sales_by_root_category(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net sales and units by the root of each product's category tree."""
    roots = category_hierarchy(src).select("category_id", "root_id")
    names = src["product_category"].select(F.col("category_id").alias("__rid"), F.col("name").alias("root_name"))
    product_root = lookup_attributes(src["product"].select("product_id", "category_id"), roots, "category_id",
                                     "category_id", {"root_id": "root_id"}).select("product_id", "root_id")
    sold = src["sales_order_item"].join(included_orders(src, rules).select("order_id"), "order_id", "left_semi")
    lines = sold.groupBy("product_id").agg(F.sum(net_line_amount()).alias("net"), F.sum("quantity").alias("qty"))
    lines = lookup_attributes(lines, product_root, "product_id", "product_id", {"root_id": "root_id"})
    per_root = lines.groupBy("root_id").agg(
        F.sum("net").cast(SUM_MONEY).alias("net_sales"), F.sum("qty").cast("bigint").alias("units")
    )
    return lookup_attributes(per_root, names, "root_id", "__rid", {"root_name": "root_name"}).select(
        "root_id", "root_name", "net_sales", "units"
    )


def unpaid_sales_orders(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders counting as sales whose approved payments fall short of their total."""
    sales = included_orders(src, rules).where(F.col("total_amount").isNotNull())
    balances = order_payment_balance({**src, "sales_order": sales}, rules)
    return balances.where(F.col("approved_amount") < F.col("total_amount")).select(
        "order_id", "total_amount", "approved_amount", "balance"
    )


def carrier_performance(src: Sources) -> DataFrame:
    """Shipments, deliveries and lead times per canonical carrier spelling.

    Shipments are first reduced to one row per raw carrier spelling (counts
    and sums, partial-aggregated before the shuffle).  The canonical spelling
    of each variant is the most frequent raw value of its ``domain_form``,
    ties to the smallest, found by a window over those few rows, which are
    then summed per canonical spelling: the table is read once and never
    joined back.
    """
    lead = lead_time_days("shipped_at", "delivered_at")
    per_raw = src["shipment"].groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(local_timestamp("delivered_at")).alias("n_delivered"),
        F.sum(lead).alias("lead_sum"),
        F.count(lead).alias("lead_n"),
        F.count_if(lead < 0).alias("n_negative"),
    )
    # a NULL carrier stays in a window of its own, so it never becomes a canonical spelling
    w = Window.partitionBy(domain_form("carrier"), F.col("carrier").isNull()).orderBy(
        F.col("n").desc(), F.col("carrier").asc()
    )
    canonical = per_raw.withColumn("canonical", F.first("carrier").over(w))
    return canonical.groupBy(F.col("canonical").alias("carrier")).agg(
        F.sum("n").cast("bigint").alias("n_shipments"),
        F.sum("n_delivered").cast("bigint").alias("n_delivered"),
        _ratio(F.sum("lead_sum"), F.sum("lead_n")).alias("avg_lead_time_days"),
        F.sum("n_negative").cast("bigint").alias("n_negative"),
    )


def daily_sales_calendar(src: Sources, rules: Rules = DEFAULT_RULES, calendar: DataFrame | None = None) -> DataFrame:
    """Orders counting as sales and their net sales for every calendar day, zero on days without."""
    cal = calendar if calendar is not None else dims.dim_calendar(src)
    totals = order_line_totals(src["sales_order_item"]).select("order_id", "net_sales")
    o = included_orders(src, rules).select("order_id", date_key("order_date").alias("date_sk"))
    o = o.where(F.col("date_sk").isNotNull()).join(totals, "order_id", "left")
    daily = o.groupBy("date_sk").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("net_sales").alias("net_sales"))
    return cal.select("date_sk").join(daily, "date_sk", "left").select(
        "date_sk", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("net_sales", F.lit(0)).cast(SUM_MONEY).alias("net_sales"),
    )


def repeat_purchase_rate(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of customers with sales who placed two or more distinct orders."""
    o = included_orders(src, rules).where(F.col("customer_id").isNotNull())
    per_customer = o.groupBy("customer_id").agg((F.min("order_id") < F.max("order_id")).alias("again"))
    agg = per_customer.agg(
        F.count(F.lit(1)).alias("active_customers"), F.count_if("again").alias("repeat_customers")
    )
    return agg.select("active_customers", "repeat_customers",
                      _ratio(F.col("repeat_customers"), F.col("active_customers")).alias("repeat_rate"))


def session_order_conversion(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per day: identified visitors, those who bought the same day, and the conversion share.

    Visits and purchases are each reduced to distinct (day, customer) pairs
    before they are joined, so a customer with many sessions or orders is one
    row per day.
    """
    visits = src["web_session"].where(F.col("customer_id").isNotNull()).select(
        date_key("started_at").alias("date_sk"), "customer_id"
    ).where(F.col("date_sk").isNotNull()).distinct()
    buys = included_orders(src, rules).where(F.col("customer_id").isNotNull()).select(
        date_key("order_date").alias("date_sk"), "customer_id"
    ).where(F.col("date_sk").isNotNull()).distinct().withColumn("__bought", F.lit(1))
    j = visits.join(buys, ["date_sk", "customer_id"], "left")
    g = j.groupBy("date_sk").agg(F.count(F.lit(1)).alias("visitors"), F.count("__bought").alias("buyers"))
    return g.select("date_sk", "visitors", "buyers", _ratio(F.col("buyers"), F.col("visitors")).alias("conversion"))


def customer_cohort_retention(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active customers per first-purchase month (cohort) and months since that first purchase.

    Over orders counting as sales with a customer and a valid order date.  A
    customer's cohort is the month of its first such order; ``months_since``
    is 0 for that month, 1 for the next, and so on.  ``cohort_size`` repeats
    the cohort's customer count and ``retention`` is the share still active.
    Orders are reduced to distinct (customer, month) pairs before anything
    else, so a busy customer is one row per month.
    """
    o = included_orders(src, rules).where(F.col("customer_id").isNotNull())
    active = o.select("customer_id", month_key("order_date").alias("month_key")).where(
        F.col("month_key").isNotNull()
    ).distinct()
    # at most one row per customer and month, so the per-customer window stays small for any customer
    first = active.withColumn("cohort", F.min("month_key").over(Window.partitionBy("customer_id")))

    def months(k):
        return (k / 100).cast("int") * 12 + k % 100

    counts = first.groupBy("cohort", (months(F.col("month_key")) - months(F.col("cohort"))).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # one row per cohort and month since: the window over a cohort is bounded by the calendar
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    out = counts.withColumn("cohort_size", size)
    return out.select(
        F.col("cohort").alias("cohort_month"), F.col("months_since").cast("int"), "active_customers", "cohort_size",
        _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def store_sales(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Offline orders counting as sales, and their net sales, per store; 0 for stores without any.

    A store that only orders name has no name and province.  Orders are
    reduced to one row per store before the store's attributes are joined.
    """
    offline = src["sales_channel"].where(F.upper("code") == "OFFLINE").select("channel_id")
    orders = included_orders(src, rules).join(offline, "channel_id", "left_semi").select("order_id", "store_id")
    totals = order_line_totals(src["sales_order_item"]).select("order_id", "net_sales")
    sales = orders.join(totals, "order_id", "left").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("net_sales").alias("net_sales")
    )
    provinces = src["province"].select("province_id", F.col("name").alias("province"))
    stores = (
        src["store"].join(src["address"].select("address_id", "province_id"), "address_id", "left")
        .join(provinces, "province_id", "left").select("store_id", "name", "province")
    )
    return stores.join(sales, "store_id", "full").select(
        "store_id", "name", "province", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("net_sales", F.lit(0)).cast("decimal(38,2)").alias("net_sales"),
    )
