"""Questions about customers and their orders: who they are, what led them to buy, how orders went."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import is_approved_payment
from starforge.functions.timestamps import lead_time_days, utc_timestamp
from starforge.operators.asof import join_latest
from starforge.operators.groups import connected
from starforge.operators.keys import checkpoint_dir
from starforge.operators.ranks import rows_below
from starforge.plans.analytics import customer_sales_summary
from starforge.plans.metrics import SUM_MONEY, included_orders, order_line_totals
from starforge.rules import DEFAULT_RULES, Rules
from starforge.streaming.answers import answers_from_responses, latest_answers

Sources = Mapping[str, DataFrame]


def sales_attribution(src: Sources, rules: Rules = DEFAULT_RULES, days: int = 30) -> DataFrame:
    """Orders and net sales by the traffic source of the customer's last web session before each order.

    A session counts up to ``days`` times 24 hours.  Sources are compared
    without outer spaces and case.  Orders without a session form a row of
    their own, so the rows add up to all sales.
    """
    orders = included_orders(src, rules).select("order_id", "customer_id", utc_timestamp("order_date").alias("at"))
    sessions = (
        src["web_session"].where("customer_id is not null")
        .groupBy("customer_id", utc_timestamp("started_at").alias("at"))
        .agg(F.min(F.lower(F.trim("source"))).alias("source")))
    totals = order_line_totals(src["sales_order_item"]).select("order_id", "net_sales")
    return (
        join_latest(orders, sessions, "customer_id", "at", "source", days)
        .join(totals, "order_id", "left")
        .groupBy(F.col("matched").alias("attributed"), "source")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("net_sales"), F.lit(0)).cast(SUM_MONEY).alias("net_sales")))


def satisfaction_by_delivery(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net Promoter Score by the whole days that the customer's last delivery before the answer took.

    Each survey id counts once, with its latest answer, if that has a score.
    """
    answers = latest_answers(answers_from_responses(src["nps_response"])).where("score is not null")
    deliveries = (
        src["shipment"].select("order_id", utc_timestamp("delivered_at").alias("responded_at"), lead_time_days("shipped_at", "delivered_at").alias("lead"))
        .where("lead is not null")
        .join(src["sales_order"].where("customer_id is not null").select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "responded_at").agg(F.max("lead").alias("lead")))
    answered = join_latest(answers.select("customer_id", "responded_at", "score"), deliveries, "customer_id", "responded_at", "lead")
    n, promoters, detractors = F.count(F.lit(1)), F.count_if(F.col("score") >= rules.promoter_min), F.count_if(F.col("score") <= rules.detractor_max)
    return answered.groupBy(F.floor("lead").cast("int").alias("delivery_days")).agg(
        n.alias("n_responses"), (F.lit(100.0) * (promoters - detractors) / n).alias("nps"))


def customer_identity(src: Sources) -> DataFrame:
    """The person behind every customer id: ids that share an email or phone, directly or through others, are one.

    ``person_id`` is the smallest id of the person, ``n_ids`` the number of
    ids.  Emails are compared without outer spaces and case, phones by their
    digits.  All ids with one email or phone are linked with the smallest of
    them, so a value that very many ids share costs one link for each.
    """
    checkpoint_dir(src["shopper"].sparkSession)
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contacts = (
        src["shopper"].select("customer_id", F.explode(F.array(F.struct(F.lit("e").alias("kind"), email.alias("value")),
                                                               F.struct(F.lit("p").alias("kind"), phone.alias("value")))).alias("c"))
        .select("customer_id", "c.*").where("value <> ''").distinct())
    shared = (
        contacts.groupBy("kind", "value").agg(F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"))
    links = contacts.join(shared, ["kind", "value"]).where("customer_id <> first_id").select("customer_id", "first_id").distinct()
    groups = connected(links).checkpoint()
    persons = groups.groupBy("group").agg(F.min("id").alias("person_id"), F.count(F.lit(1)).alias("n_ids"))
    known = groups.join(persons, "group").select(F.col("id").alias("customer_id"), "person_id", "n_ids")
    return src["shopper"].select("customer_id").distinct().join(known, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("n_ids", F.lit(1)).cast("bigint").alias("n_ids"))


def customer_rfm_scores(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    A score is the fifth of all customers that the customer stands in, by the
    number of customers who are strictly worse, so equal values get equal scores.
    """
    checkpoint_dir(src["sales_order"].sparkSession)
    customers = customer_sales_summary(src, rules).select("customer_id", "n_orders", "net_sales", "last_order_date").checkpoint()
    total = customers.agg(F.max("last_order_date").alias("latest"), F.count(F.lit(1)).alias("n")).select(F.struct("latest", "n")).scalar()
    scored = customers
    for column, score in (("last_order_date", "recency_score"), ("n_orders", "frequency_score"), ("net_sales", "monetary_score")):
        below = rows_below(customers, column).select(F.col(column).alias("__value"), F.col("below").alias(score))
        scored = scored.join(below, F.col(column).eqNullSafe(F.col("__value"))).drop("__value")
    fifth = lambda worse: (1 + F.floor(5 * F.col(worse) / F.col("total.n"))).cast("int").alias(worse)
    return scored.withColumn("total", total).select(
        "customer_id", F.date_diff(F.col("total.latest"), F.col("last_order_date")).alias("recency_days"), "n_orders", "net_sales",
        fifth("recency_score"), fifth("frequency_score"), fifth("monetary_score"))


def products_bought_together(src: Sources, rules: Rules = DEFAULT_RULES, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders contain, and how much more often than by chance.

    ``share_of_a`` and ``share_of_b`` are the shares of each product's orders
    that contain the other; a ``lift`` of 1 means no more often than by chance.
    Products in fewer orders are left out before pairs are formed.
    """
    checkpoint_dir(src["sales_order_item"].sparkSession)
    baskets = (
        src["sales_order_item"].where("product_id is not null").select("order_id", "product_id").distinct()
        .join(included_orders(src, rules).select("order_id"), "order_id", "left_semi").checkpoint())
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    often = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = baskets.join(often, "product_id")
    side = lambda s: kept.select("order_id", F.col("product_id").alias(f"product_{s}"), F.col("n").alias(f"n_{s}"))
    pairs = (
        side("a").join(side("b"), "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_orders))
    n = F.col("n_orders").cast("double")
    return pairs.select("product_a", "product_b", "n_orders", (n / F.col("n_a")).alias("share_of_a"), (n / F.col("n_b")).alias("share_of_b"),
                        (n * orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / F.lit(3600e6)


def order_lifecycle(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each order was placed, fully paid, shipped and delivered, and the hours between.

    An order is paid when its approved payments first add up to its total.
    Copies of a payment share its order, so one shuffle by order serves both
    the removal of copies and the running sum.
    """
    payments = (
        src["payment"].where(is_approved_payment("status", rules)).select("order_id", "payment_id", "amount", utc_timestamp("paid_at").alias("at"))
        .repartition("order_id")
        .groupBy("order_id", "payment_id").agg(F.first("amount", ignorenulls=True).alias("amount"), F.min("at").alias("at"))
        .where("at is not null"))
    by_time = Window.partitionBy("order_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    paid = (
        payments.withColumn("paid", F.sum(F.coalesce("amount", F.lit(0))).over(by_time))
        .join(src["sales_order"].select("order_id", "total_amount"), "order_id")
        .where("paid >= total_amount").groupBy("order_id").agg(F.min("at").alias("paid_at")))
    shipments = src["shipment"].select("order_id", utc_timestamp("shipped_at").alias("shipped"), utc_timestamp("delivered_at").alias("delivered"))
    shipped = shipments.groupBy("order_id").agg(
        F.min("shipped").alias("shipped_at"), F.when(F.count("delivered") == F.count(F.lit(1)), F.max("delivered")).alias("delivered_at"))
    return (
        src["sales_order"].select("order_id", utc_timestamp("order_date").alias("ordered_at"))
        .join(paid, "order_id", "left").join(shipped, "order_id", "left")
        .select("order_id", "ordered_at", "paid_at", "shipped_at", "delivered_at",
                _hours("ordered_at", "paid_at").alias("hours_to_pay"), _hours("ordered_at", "shipped_at").alias("hours_to_ship"),
                _hours("shipped_at", "delivered_at").alias("hours_to_deliver"),
                F.when(F.col("delivered_at").isNotNull(), "delivered").when(F.col("shipped_at").isNotNull(), "shipped")
                .when(F.col("paid_at").isNotNull(), "paid").otherwise("ordered").alias("stage")))
