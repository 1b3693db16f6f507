"""Sales of each channel against its targets, and sales under each version of a product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.timestamps import local_timestamp, month_key
from starforge.plans.metrics import SUM_MONEY, included_orders, order_line_totals
from starforge.rules import DEFAULT_RULES, Rules

Sources = Mapping[str, DataFrame]
TARGET = "decimal(38,3)"


def monthly_channel_sales(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net sales by month and channel code; orders without a valid date are left out."""
    totals = order_line_totals(src["sales_order_item"]).where("net_sales is not null").select("order_id", "net_sales")
    orders = included_orders(src, rules).select("order_id", "channel_id", month_key("order_date").alias("month_key"))
    monthly = orders.where("month_key is not null").join(totals, "order_id").groupBy("month_key", "channel_id").agg(F.sum("net_sales").alias("net_sales"))
    codes = src["sales_channel"].select("channel_id", F.col("code").alias("channel_code"))
    return monthly.join(codes, "channel_id", "left").groupBy("month_key", "channel_code").agg(F.sum("net_sales").cast(SUM_MONEY).alias("net_sales"))


def sales_against_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """How far each channel has met its targets, by month and from January on.

    ``sales`` has month_key, channel_code and net_sales; ``targets`` has target
    in place of the last.  Months with only one of the two have a row, too.
    ``attainment`` is null before the year's first target.
    """
    both = sales.unionByName(targets, allowMissingColumns=True).groupBy("month_key", "channel_code").agg(
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast(SUM_MONEY).alias("net_sales"), F.sum("target").cast(TARGET).alias("target"))
    year = Window.partitionBy("channel_code", F.floor(F.col("month_key") / 100)).orderBy("month_key")  # twelve rows at most
    to_date = both.withColumns({"sales_to_date": F.sum("net_sales").over(year).cast(SUM_MONEY), "target_to_date": F.sum("target").over(year).cast(TARGET)})
    return to_date.withColumn("attainment", F.try_divide(F.col("sales_to_date").cast("double"), F.col("target_to_date").cast("double")))


def lines_by_version(versions: DataFrame, src: Sources) -> DataFrame:
    """Every version of a product with its price, status and number of order lines from its time.

    Lines are first counted by product and day, so a product that is in very
    many orders meets its versions with one row a day.
    """
    days = src["sales_order"].select("order_id", F.to_date(local_timestamp("order_date")).alias("day")).where("day is not null")
    sold = src["sales_order_item"].select("order_id", "product_id").join(days, "order_id").groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n"))
    v, s = versions.alias("v"), sold.alias("s")
    within = (F.col("s.day") >= F.col("v.valid_from")) & (F.col("v.valid_to").isNull() | (F.col("s.day") < F.col("v.valid_to")))
    return (
        v.join(s, (F.col("v.product_id") == F.col("s.product_id")) & within, "left")
        .groupBy("v.product_id", "valid_from", "valid_to", "list_price", "status")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines")))
