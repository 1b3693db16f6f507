"""Opt-in cleaning of the retail sources; the default star keeps values as delivered."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.cleaning import blank_to_null, domain_form, normalize_text, rescale_score
from starforge.functions.timestamps import utc_timestamp
from starforge.operators.lookups import lookup_attributes
from starforge.plans import dimensions as dims

Sources = Mapping[str, DataFrame]

# Coded columns whose spelling variants are conformed: (table, column).
CODED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("shipment", "carrier"),
    ("web_session", "source"),
    ("web_session", "device"),
    ("payment", "method"),
    ("sales_order", "status"),
    ("sales_order", "currency_code"),
)


def normalized_customers(src: Sources) -> DataFrame:
    """Shopper names upper-cased and emails lower-cased, trimmed and single-spaced; empty becomes NULL."""
    s = src["shopper"]
    return s.select(
        "customer_id",
        normalize_text("email", "lower").alias("email"),
        normalize_text("first_name", "upper").alias("first_name"),
        normalize_text("last_name", "upper").alias("last_name"),
    )


def domain_mapping(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-null raw value with its row count and canonical spelling.

    Values with the same ``domain_form`` are variants; the canonical spelling
    is the most frequent raw value of the form, ties to the smallest.  The
    column is reduced to its distinct values (partial aggregation) before the
    window, which then runs over one row per distinct value.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy(domain_form("raw_value")).orderBy(F.col("n_rows").desc(), F.col("raw_value").asc())
    return counts.select("raw_value", F.first("raw_value").over(w).alias("canonical"), "n_rows")


def conform_domain(src: Sources, columns: Sequence[tuple[str, str]] = CODED_COLUMNS) -> DataFrame:
    """Canonical spelling of every raw value of the coded columns."""
    parts = [
        domain_mapping(src[t], c).select(F.lit(t).alias("table"), F.lit(c).alias("column"), "raw_value", "canonical", "n_rows")
        for t, c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_column(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace a coded column by its canonical spelling (NULL stays NULL)."""
    mapping = domain_mapping(df, column).select(F.col("raw_value").alias("__raw"), F.col("canonical").alias("__canon"))
    joined = df.join(mapping, df[column] == mapping["__raw"], "left")
    return joined.withColumn(out or column, F.col("__canon")).drop("__raw", "__canon")


def coerce_types(src: Sources) -> DataFrame:
    """Order headers with a UTC order timestamp, blank codes as NULL and a missing shipping fee as 0."""
    o = src["sales_order"]
    return o.select(
        "order_id", utc_timestamp("order_date").alias("order_ts"), "channel_id", "customer_id", "store_id",
        "shipping_address_id", "subtotal", "tax_amount",
        F.coalesce("shipping_fee", F.lit(0).cast("decimal(18,2)")).alias("shipping_fee"), "total_amount",
        blank_to_null("status").alias("status"), blank_to_null("currency_code").alias("currency_code"),
    )


def fill_missing_province(src: Sources, address: DataFrame | None = None) -> DataFrame:
    """Every order's province: the shipping address's, else the smallest among its customer's addresses.

    The customer fallback is reduced to one row per customer before it meets
    the orders.
    """
    address = address if address is not None else dims.dim_address(src)
    addr = address.select("address_id_src", "province_sk")
    by_customer = (
        lookup_attributes(src["shopper"].select("customer_id", "address_id"), addr, "address_id", "address_id_src",
                          {"province_sk": "province_sk"})
        .groupBy("customer_id").agg(F.min("province_sk").alias("customer_province_sk"))
    )
    o = src["sales_order"].select("order_id", "customer_id", "shipping_address_id")
    o = lookup_attributes(o, addr, "shipping_address_id", "address_id_src", {"province_sk": "ship_province_sk"})
    o = lookup_attributes(o, by_customer, "customer_id", "customer_id", {"customer_province_sk": "customer_province_sk"})
    source = (
        F.when(F.col("ship_province_sk").isNotNull(), "shipping")
        .when(F.col("customer_province_sk").isNotNull(), "customer")
    )
    return o.select(
        "order_id", F.coalesce("ship_province_sk", "customer_province_sk").alias("province_sk"),
        source.alias("province_source"),
    )


def map_source_to_channel(src: Sources, mapping: Mapping[str, str] | None = None, default: str = "ONLINE",
                          channel: DataFrame | None = None) -> DataFrame:
    """Each session's channel key from its traffic source through ``mapping`` (source -> channel code).

    Sources compare trimmed and lower-cased; NULL or unmapped sources take the
    default code.  A code resolves to the smallest key whose upper-cased code
    matches.  The mapping is a parameter, so its size is known on the driver.
    """
    spark = src["web_session"].sparkSession
    channel = channel if channel is not None else dims.dim_channel(src)
    keys = channel.groupBy(F.upper("code").alias("__code")).agg(F.min("channel_sk").alias("channel_sk"))
    w = src["web_session"].select("session_id", "source")
    if mapping:
        m = spark.createDataFrame(
            [(k.strip().lower(), v.upper()) for k, v in mapping.items()], "__src string, __mapped string"
        )
        w = w.join(m, F.lower(F.trim(F.col("source"))) == m["__src"], "left")
        code = F.coalesce(F.col("__mapped"), F.lit(default.upper()))
    else:
        code = F.lit(default.upper())
    w = w.withColumn("__want", code)
    out = w.join(keys, w["__want"] == keys["__code"], "left")
    return out.select("session_id", "source", "channel_sk")


def category_hierarchy(src: Sources, max_depth: int = 10) -> DataFrame:
    """Each category's root, depth, name path from the root, and whether a parent link is broken.

    The walk climbs one parent per step as a join with the category table, at
    most ``max_depth`` steps; a walk still climbing after that (a cycle) has
    NULL root and path and counts as broken.
    """
    cats = src["product_category"].select("category_id", "name", "parent_id")
    parents = cats.select(F.col("category_id").alias("__pid"), F.col("name").alias("__pname"),
                          F.col("parent_id").alias("__pparent"))
    state = cats.select(
        "category_id", F.col("category_id").alias("cur"), F.col("parent_id").alias("up"),
        F.lit(0).alias("depth"), F.col("name").alias("path"), F.lit(None).cast("boolean").alias("broken"),
    )
    for _ in range(max_depth):
        j = state.join(parents, state["up"] == parents["__pid"], "left")
        done = F.col("broken").isNotNull()
        at_root = F.col("up").isNull()
        missing = F.col("up").isNotNull() & F.col("__pid").isNull()
        climb = ~done & ~at_root & ~missing
        state = j.select(
            "category_id",
            F.when(climb, F.col("__pid")).otherwise(F.col("cur")).alias("cur"),
            F.when(climb, F.col("__pparent")).otherwise(F.col("up")).alias("up"),
            F.when(climb, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(climb, F.concat_ws(" > ", F.col("__pname"), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(done, F.col("broken")).when(at_root, F.lit(False)).when(missing, F.lit(True)).alias("broken"),
        )
    # one more look at the parent decides walks that reached the step limit
    j = state.join(parents, state["up"] == parents["__pid"], "left")
    settled = F.col("broken").isNotNull()
    at_root = F.col("up").isNull()
    missing = F.col("up").isNotNull() & F.col("__pid").isNull()
    finished = settled | at_root | missing
    return j.select(
        "category_id",
        F.when(finished, F.col("cur")).cast("bigint").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.when(finished, F.col("path")).alias("path"),
        F.when(settled, F.col("broken")).when(at_root, F.lit(False)).otherwise(F.lit(True)).alias("broken"),
    )


def normalize_score(src: Sources, lo: int = 0, hi: int = 10) -> DataFrame:
    """Survey scores rescaled from ``[lo, hi]`` to 0-10, rounded half up; NULL outside the bounds."""
    return src["nps_response"].select("nps_id", "score", rescale_score("score", lo, hi).alias("score_10"))
