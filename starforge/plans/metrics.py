"""KPIs and dashboard views over the retail sources.

Sales metrics pre-aggregate order lines per order (a partial, map-side
aggregate) before they meet the order headers, so the one large join of the
sales model shuffles one row per order instead of one per line.  Ratios and
distinct counts are recomputed at each grain, never added up across grains.
Money sums are exact decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import (
    filter_included_sales,
    gross_line_amount,
    is_approved_payment,
    net_line_amount,
    nps_class,
    with_line_total,
)
from starforge.functions.timestamps import date_key, lead_time_days, local_timestamp, month_key
from starforge.operators.lookups import lookup_attributes
from starforge.plans.facts import online_channel_key
from starforge.rules import DEFAULT_RULES, Rules

Sources = Mapping[str, DataFrame]
SUM_MONEY = "decimal(38,2)"


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------- order grain

def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order id: net and gross amounts of its complete lines, units and line count."""
    return items.groupBy("order_id").agg(
        F.sum(net_line_amount()).alias("net_sales"),
        F.sum(gross_line_amount()).alias("gross_sales"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )


Period = tuple[str, str] | None


def in_period(text: Column | str, period: Period) -> Column:
    """The date as written lies in ``period`` = (first, last) ISO dates, both included; no period keeps all."""
    if period is None:
        return F.lit(True)
    d = F.to_date(local_timestamp(text))
    return F.coalesce(d.between(F.lit(period[0]).cast("date"), F.lit(period[1]).cast("date")), F.lit(False))


def included_orders(src: Sources, rules: Rules = DEFAULT_RULES, period: Period = None) -> DataFrame:
    """Orders whose status counts as sales, optionally dated within a period."""
    o = filter_included_sales(src["sales_order"], "status", rules)
    return o if period is None else o.where(in_period("order_date", period))


def included_order_totals(src: Sources, rules: Rules = DEFAULT_RULES, period: Period = None) -> DataFrame:
    """Included orders that have lines, with their line totals and header attributes."""
    totals = order_line_totals(src["sales_order_item"])
    return included_orders(src, rules, period).join(totals, "order_id", "inner")


def _grouped(df: DataFrame, by: Sequence[str], dated: str = "order_date"):
    """Group by columns of a table (``month_key`` is derived from the column ``dated``); no columns is one row."""
    cols = [month_key(dated).alias("month_key") if c == "month_key" else F.col(c) for c in by]
    return df.groupBy(*cols)


# ---------------------------------------------------------------------- KPIs

def kpi_total_sales(src: Sources, rules: Rules = DEFAULT_RULES, by: Sequence[str] = (),
                    period: Period = None) -> DataFrame:
    """Net sales, gross sales and units over lines of orders that count as sales.

    ``by`` names order-header columns (or ``month_key``) to group on and
    ``period`` limits orders to an inclusive date range; by default one row
    over everything.
    """
    t = included_order_totals(src, rules, period)
    return _grouped(t, by).agg(
        F.sum("net_sales").cast(SUM_MONEY).alias("net_sales"),
        F.sum("gross_sales").cast(SUM_MONEY).alias("gross_sales"),
        F.sum("units").cast("bigint").alias("units"),
    )


def kpi_active_customers(src: Sources, rules: Rules = DEFAULT_RULES, by: Sequence[str] = (),
                         period: Period = None) -> DataFrame:
    """Distinct non-null customers with an order that counts as sales (grouping and period as in kpi_total_sales)."""
    return _grouped(included_orders(src, rules, period), by).agg(F.count_distinct("customer_id").alias("active_customers"))


def kpi_average_ticket(src: Sources, rules: Rules = DEFAULT_RULES, by: Sequence[str] = (),
                       period: Period = None) -> DataFrame:
    """Net sales per counting order that has lines (grouping and period as in kpi_total_sales)."""
    t = included_order_totals(src, rules, period)
    keys = list(by)
    agg = _grouped(t, by).agg(F.sum("net_sales").cast(SUM_MONEY).alias("net_sales"), F.count(F.lit(1)).alias("n_orders"))
    return agg.select(*keys, "net_sales", "n_orders", _ratio(F.col("net_sales"), F.col("n_orders")).alias("avg_ticket"))


def approved_payment_ids(src: Sources, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per approved payment id (repeated rows are copies), with amount, order, payment time and ``keep``."""
    p = src["payment"].where(is_approved_payment("status", rules))
    columns = dict.fromkeys(["amount", "order_id", "paid_at", *keep])
    return p.groupBy("payment_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def kpi_approved_payments(src: Sources, rules: Rules = DEFAULT_RULES, by: Sequence[str] = (),
                          period: Period = None) -> DataFrame:
    """Number and total amount of approved payments, each payment id once.

    ``by`` names payment columns (or ``month_key``) to group on; ``period``
    limits the payment date.
    """
    a = approved_payment_ids(src, rules, [c for c in by if c != "month_key"]).where(in_period("paid_at", period))
    return _grouped(a, by, "paid_at").agg(
        F.count(F.lit(1)).alias("approved_payments"),
        F.sum("amount").cast(SUM_MONEY).alias("approved_amount"),
    )


def kpi_shipping_cost(src: Sources, by: Sequence[str] = (), period: Period = None) -> DataFrame:
    """Shipment count and total cost (the order's shipping fee is a charge, not a cost).

    ``by`` names shipment columns (or ``month_key``) to group on; ``period``
    limits the date of shipping.
    """
    return _grouped(src["shipment"].where(in_period("shipped_at", period)), by, "shipped_at").agg(
        F.count(F.lit(1)).alias("n_shipments"), F.sum("cost").cast(SUM_MONEY).alias("shipping_cost")
    )


def _nps_measures(rules: Rules) -> list[Column]:
    s = F.col("score")
    n = F.count(s)
    pro = F.count_if(s >= rules.promoter_min)
    det = F.count_if(s <= rules.detractor_max)
    return [n.alias("n_responses"), pro.alias("promoters"), det.alias("detractors")]


def kpi_nps(src: Sources, rules: Rules = DEFAULT_RULES, by: Sequence[str] = (), period: Period = None) -> DataFrame:
    """Net Promoter Score: 100 x (promoters - detractors) / scored responses.

    ``by`` names response columns (or ``month_key``) to group on; ``period``
    limits the date of the response.
    """
    agg = _grouped(src["nps_response"].where(in_period("responded_at", period)), by, "responded_at").agg(*_nps_measures(rules))
    return agg.select(
        *by, "n_responses", "promoters", "detractors",
        (F.lit(100.0) * _ratio(F.col("promoters") - F.col("detractors"), F.col("n_responses"))).alias("nps"),
    )


def identified_sessions(src: Sources) -> DataFrame:
    """Sessions of identified customers that report a duration (0 and negative kept)."""
    return src["web_session"].where(F.col("customer_id").isNotNull() & F.col("duration_seconds").isNotNull())


def kpi_average_session_duration(src: Sources, by: Sequence[str] = (), period: Period = None) -> DataFrame:
    """Mean session duration of identified customers, in seconds.

    ``by`` names session columns (or ``month_key``) to group on; ``period``
    limits the date on which sessions started.
    """
    return _grouped(identified_sessions(src).where(in_period("started_at", period)), by, "started_at").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration_seconds")
    )


# --------------------------------------------------------------------- views

def sales_by_province_channel(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net sales, units and orders by shipping province name and channel code.

    Order totals are first reduced to one row per (shipping address, channel),
    so the join with the address table carries one row per address used
    rather than one per order; provinces and channels are small lookups.
    """
    t = included_order_totals(src, rules)
    per_address = t.groupBy("shipping_address_id", "channel_id").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("n_orders")
    )
    t = lookup_attributes(per_address, src["address"], "shipping_address_id", "address_id",
                          {"province_id": "__province_id"})
    t = lookup_attributes(t, src["province"], "__province_id", "province_id", {"name": "province"})
    t = lookup_attributes(t, src["sales_channel"], "channel_id", "channel_id", {"code": "channel_code"})
    return t.groupBy("province", "channel_code").agg(
        F.sum("net_sales").cast(SUM_MONEY).alias("net_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("n_orders").cast("bigint").alias("n_orders"),
    )


def monthly_product_ranking(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top products by net sales per month of order date; ties share a rank, so a month may list more."""
    orders = included_orders(src, rules).select("order_id", month_key("order_date").alias("month_key"))
    orders = orders.where(F.col("month_key").isNotNull())
    items = src["sales_order_item"].select("order_id", "product_id", net_line_amount().alias("net"))
    items = items.where(F.col("net").isNotNull())
    per_product = (
        items.join(orders, "order_id", "inner")
        .groupBy("month_key", "product_id")
        .agg(F.sum("net").cast(SUM_MONEY).alias("net_sales"))
    )
    w = Window.partitionBy("month_key").orderBy(F.col("net_sales").desc())
    ranked = per_product.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= rules.top_n)
    ranked = lookup_attributes(ranked, src["product"], "product_id", "product_id", {"sku": "sku"})
    return ranked.select("month_key", "product_id", "sku", "net_sales", F.col("rank").cast("int"))


def _month_start(k: Column) -> Column:
    """First day of the month of a ``month_key`` (yyyyMM)."""
    return F.make_date((k / 100).cast("int"), (k % 100).cast("int"), F.lit(1))


def month_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One ``month_key`` (yyyyMM) per month from ``lo`` to ``hi`` month keys, both included."""
    months = F.sequence(_month_start(F.col(lo)), _month_start(F.col(hi)), F.expr("INTERVAL 1 MONTH"))
    return bounds.where(F.col(lo).isNotNull()).select(F.explode(months).alias("m")).select(
        (F.year("m") * 100 + F.month("m")).cast("int").alias("month_key")
    )


def ticket_and_volume_trend(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly orders, units, net sales and average ticket, with the change in net sales."""
    t = included_order_totals(src, rules).withColumn("month_key", month_key("order_date"))
    monthly = t.where(F.col("month_key").isNotNull()).groupBy("month_key").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net_sales").cast(SUM_MONEY).alias("net_sales"),
    )
    # one row per month, so both ordered windows run over a few hundred rows at most.  Each month
    # expands to itself and the empty months before the next month present, which fills the gaps
    # between the first and last month without evaluating the aggregate a second time.
    w = Window.orderBy("month_key")
    step = F.expr("INTERVAL 1 MONTH")
    own = _month_start(F.col("month_key"))
    until = F.coalesce(F.add_months(_month_start(F.lead("month_key").over(w)), -1), own)
    expanded = monthly.withColumn("__until", until).select(
        "*", F.explode(F.sequence(own, F.col("__until"), step)).alias("__m")
    )
    is_own = (F.year("__m") * 100 + F.month("__m")) == F.col("month_key")
    full = expanded.select(
        (F.year("__m") * 100 + F.month("__m")).cast("int").alias("month_key"),
        *[F.when(is_own, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast(t).alias(c)
          for c, t in (("n_orders", "bigint"), ("units", "bigint"), ("net_sales", SUM_MONEY))],
    )
    return full.select(
        "month_key", "n_orders", "units", "net_sales",
        _ratio(F.col("net_sales"), F.col("n_orders")).alias("avg_ticket"),
        (F.col("net_sales") - F.lag("net_sales").over(w)).cast(SUM_MONEY).alias("net_sales_change"),
    )


def shipping_by_zone(src: Sources) -> DataFrame:
    """Shipments, mean lead time and total cost by region and province, with subtotals and a total.

    Shipments meet their orders on ``order_id``, are then reduced to one row
    per shipping address (counts and sums, so the mean can be rebuilt), and
    only those rows are joined to addresses and provinces before the rollup.
    """
    s = src["shipment"].select("order_id", "cost", lead_time_days("shipped_at", "delivered_at").alias("lead"))
    s = lookup_attributes(s, src["sales_order"], "order_id", "order_id", {"shipping_address_id": "__addr"})
    per_address = s.groupBy("__addr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lead").alias("lead_sum"), F.count("lead").alias("lead_n"),
        F.sum("cost").alias("cost"),
    )
    s = lookup_attributes(per_address, src["address"], "__addr", "address_id", {"province_id": "__province_id"})
    s = lookup_attributes(s, src["province"], "__province_id", "province_id", {"name": "province", "region": "region"})
    g = s.rollup("region", "province").agg(
        F.grouping_id().alias("__gid"),
        F.sum("n").cast("bigint").alias("n_shipments"),
        (F.sum("lead_sum") / F.sum("lead_n")).alias("avg_lead_time_days"),
        F.sum("cost").cast(SUM_MONEY).alias("total_cost"),
    )
    level = F.when(F.col("__gid") == 0, "province").when(F.col("__gid") == 1, "region").otherwise("total")
    return g.select(level.alias("level"), "region", "province", "n_shipments", "avg_lead_time_days", "total_cost")


def online_activity(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions, distinct identified users and mean duration by day, channel, source and device."""
    w = src["web_session"].select(
        date_key("started_at").alias("date_sk"),
        online_channel_key(src, None, rules).alias("channel_sk"),
        "source", "device", "customer_id", "duration_seconds",
    )
    return w.groupBy("date_sk", "channel_sk", "source", "device").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("customer_id").alias("n_users"),
        F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration_seconds"),
    )


def nps_distribution(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count and share of each NPS class per survey channel code."""
    n = src["nps_response"].where(F.col("score").isNotNull())
    n = lookup_attributes(n, src["sales_channel"], "channel_id", "channel_id", {"code": "channel_code"})
    counts = n.groupBy("channel_code", nps_class("score", rules).alias("nps_class")).agg(
        F.count(F.lit(1)).alias("n_responses")
    )
    # the window runs over the aggregate: at most three rows per channel
    w = Window.partitionBy("channel_code")
    return counts.withColumn("share", F.col("n_responses") / F.sum("n_responses").over(w))


def payments_by_method_status(src: Sources) -> DataFrame:
    """Payment rows and amount by method and status exactly as stored."""
    return src["payment"].groupBy("method", "status").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").cast(SUM_MONEY).alias("amount")
    )


SCORECARD_MEASURES = ("net_sales", "active_customers", "avg_ticket", "approved_payments", "shipping_cost", "nps",
                      "avg_session_duration")


def kpi_scorecard(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The seven KPIs side by side per month, each fact dated by its own event.

    Each fact is aggregated to one row per month on its own, the small results
    are stacked, and one grouping puts them side by side; rows with an invalid
    date form the NULL month.
    """
    def part(df: DataFrame, **measures: Column) -> DataFrame:
        cols = [F.col("month_key")]
        for m in SCORECARD_MEASURES:
            cols.append(measures[m].alias(m) if m in measures else F.lit(None).alias(m))
        return df.select(*cols)

    # one scan of the orders serves both: sales and tickets count orders that have lines,
    # active customers count every included order
    orders = included_orders(src, rules).select("order_id", "customer_id", month_key("order_date").alias("month_key"))
    with_lines = orders.join(order_line_totals(src["sales_order_item"]), "order_id", "left")
    sales = with_lines.groupBy("month_key").agg(
        F.sum("net_sales").cast(SUM_MONEY).alias("net"), F.count("n_lines").alias("n"),
        F.count_distinct("customer_id").alias("active"),
    )
    pays = approved_payment_ids(src, rules).groupBy(month_key("paid_at").alias("month_key")).agg(
        F.count(F.lit(1)).alias("approved")
    )
    ships = src["shipment"].groupBy(month_key("shipped_at").alias("month_key")).agg(F.sum("cost").alias("cost"))
    nps = src["nps_response"].where(F.col("score").isNotNull()).groupBy(
        month_key("responded_at").alias("month_key")).agg(*_nps_measures(rules))
    sess = identified_sessions(src).groupBy(month_key("started_at").alias("month_key")).agg(
        F.avg(F.col("duration_seconds").cast("double")).alias("dur")
    )
    stacked = (
        part(sales, net_sales=F.col("net"), avg_ticket=_ratio(F.col("net"), F.col("n")),
             active_customers=F.col("active"))
        .unionByName(part(pays, approved_payments=F.col("approved")))
        .unionByName(part(ships, shipping_cost=F.col("cost")))
        .unionByName(part(nps, nps=F.lit(100.0) * _ratio(F.col("promoters") - F.col("detractors"), F.col("n_responses"))))
        .unionByName(part(sess, avg_session_duration=F.col("dur")))
    )
    out = stacked.groupBy("month_key").agg(*[F.max(m).alias(m) for m in SCORECARD_MEASURES])
    return out.select(
        "month_key",
        F.col("net_sales").cast(SUM_MONEY).alias("net_sales"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.col("avg_ticket").cast("double").alias("avg_ticket"),
        F.coalesce("approved_payments", F.lit(0)).cast("bigint").alias("approved_payments"),
        F.col("shipping_cost").cast(SUM_MONEY).alias("shipping_cost"),
        F.col("nps").cast("double").alias("nps"),
        F.col("avg_session_duration").cast("double").alias("avg_session_duration"),
    )


CUBE_LEVELS = ("quarter_channel", "quarter", "channel", "total")


def _quarter_key(text: str) -> Column:
    day = local_timestamp(text)
    return (F.year(day) * 10 + F.quarter(day)).cast("int").alias("quarter_key")


def kpi_cube(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The seven KPIs by quarter and sales channel, with subtotals of each and a grand total.

    Each fact is aggregated over all four levels in one pass, so distinct
    counts, means and ratios come from the rows of their own group.  The
    results, a few rows per quarter and channel, are then put side by side.
    ``level`` tells a group without a date or channel from a subtotal.
    """
    def cube(df: DataFrame, **measures: Column) -> DataFrame:
        return df.cube("quarter_key", "channel_code").agg(F.grouping_id().alias("level"), *[c.alias(m) for m, c in measures.items()])

    channels = src["sales_channel"].select("channel_id", F.col("code").alias("channel_code"))
    codes = lambda df: df.join(channels, "channel_id", "left")
    orders = codes(src["sales_order"].select("order_id", "order_date", "customer_id", "status", "channel_id"))
    of_order = orders.select("order_id", "channel_code")
    totals = order_line_totals(src["sales_order_item"]).select("order_id", "net_sales", "n_lines")
    sales = filter_included_sales(orders, "status", rules).join(totals, "order_id", "left")
    net = F.sum("net_sales").cast(SUM_MONEY)
    online = src["sales_channel"].where(F.upper("code") == rules.online_channel_code.upper()).agg(F.min_by("code", "channel_id")).scalar()
    scored = src["nps_response"].where("score is not null")
    balance = F.count_if(F.col("score") >= rules.promoter_min) - F.count_if(F.col("score") <= rules.detractor_max)
    parts = [
        cube(sales.select(_quarter_key("order_date"), "channel_code", "customer_id", "net_sales", "n_lines"),
             net_sales=net, active_customers=F.count_distinct("customer_id"), avg_ticket=_ratio(net, F.count("n_lines"))),
        cube(approved_payment_ids(src, rules).join(of_order, "order_id", "left").select(_quarter_key("paid_at"), "channel_code"),
             approved_payments=F.count(F.lit(1))),
        cube(src["shipment"].join(of_order, "order_id", "left").select(_quarter_key("shipped_at"), "channel_code", "cost"),
             shipping_cost=F.sum("cost").cast(SUM_MONEY)),
        cube(codes(scored).select(_quarter_key("responded_at"), "channel_code", "score"),
             nps=F.lit(100.0) * _ratio(balance, F.count(F.lit(1)))),
        cube(identified_sessions(src).select(_quarter_key("started_at"), online.alias("channel_code"), "duration_seconds"),
             avg_session_duration=F.avg(F.col("duration_seconds").cast("double"))),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    level = F.element_at(F.lit(list(CUBE_LEVELS)), (F.col("level") + 1).cast("int")).alias("level")
    counts = ("active_customers", "approved_payments")
    measures = [F.coalesce(F.max(m), F.lit(0)).alias(m) if m in counts else F.max(m).alias(m) for m in SCORECARD_MEASURES]
    groups = stacked.groupBy("level", "quarter_key", "channel_code").agg(*measures)
    # an empty table has a grand total of its own, without any rows behind it
    held = F.col("active_customers") + F.col("approved_payments") > 0
    some = F.coalesce(*[F.col(m).cast("string") for m in SCORECARD_MEASURES if m not in counts]).isNotNull()
    return groups.where((F.col("level") < 3) | held | some).select(level, "quarter_key", "channel_code", *SCORECARD_MEASURES)


def monthly_sales_and_classes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month: net sales and survey responses by class, under the given rules.

    A ``line_total`` that the order lines bring along is taken as it is, empty
    ones included.  ``unclassified`` counts responses without a score or with
    one in no band.
    """
    lines = with_line_total(src["sales_order_item"]).groupBy("order_id").agg(F.sum("line_total").alias("net"))
    sales = included_orders(src, rules).join(lines, "order_id").groupBy(month_key("order_date").alias("month_key")).agg(
        F.sum("net").cast(SUM_MONEY).alias("net_sales"))
    kinds = {"detractors": "detractor", "passives": "passive", "promoters": "promoter"}
    classes = src["nps_response"].select(month_key("responded_at").alias("month_key"), nps_class("score", rules).alias("kind"))
    answers = classes.groupBy("month_key").agg(
        *[F.count_if(F.col("kind") == k).alias(n) for n, k in kinds.items()], F.count_if(F.col("kind").isNull()).alias("unclassified"))
    counts = [*kinds, "unclassified"]
    return sales.unionByName(answers, allowMissingColumns=True).groupBy("month_key").agg(
        F.max("net_sales").alias("net_sales"), *[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in counts])
