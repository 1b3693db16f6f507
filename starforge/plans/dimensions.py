"""Dimension builders of the retail star.

Each takes the mapping of raw sources (``starforge.sources.io.read_sources``)
and returns a lazy DataFrame with exactly the dimension's columns.  Keys that
must be gapless are numbered by ``surrogate_key``, which range-partitions the
rows instead of pulling them into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timestamps import date_key, utc_timestamp
from starforge.operators.dates import calendar_attributes, date_bounds, date_spine, union_event_dates
from starforge.operators.keys import surrogate_key
from starforge.operators.lookups import lookup_attributes

Sources = Mapping[str, DataFrame]

# Text timestamp columns whose dates span the calendar; creation times do not count.
EVENT_DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_order": ("order_date",),
    "payment": ("paid_at",),
    "shipment": ("shipped_at", "delivered_at"),
    "web_session": ("started_at",),
    "nps_response": ("responded_at",),
}


def dim_calendar(src: Sources) -> DataFrame:
    """One row per day from the earliest to the latest valid event date, as written."""
    bounds = date_bounds(union_event_dates(src, EVENT_DATE_COLUMNS))
    return calendar_attributes(date_spine(bounds))


def dim_channel(src: Sources) -> DataFrame:
    """Channels keyed 1, 2, ... in code order (code point order, nulls last, ties by id)."""
    keyed = surrogate_key(src["sales_channel"], ["code", "channel_id"], "channel_sk", code_list=True)
    return keyed.select("channel_sk", F.col("channel_id").alias("channel_id_src"), "code", "name")


def dim_province(src: Sources) -> DataFrame:
    """Provinces keyed 1, 2, ... in name order (code point order, nulls last, ties by id)."""
    keyed = surrogate_key(src["province"], ["name", "province_id"], "province_sk", code_list=True)
    return keyed.select("province_sk", F.col("province_id").alias("province_id_src"), "name", "code")


def dim_address(src: Sources, province: DataFrame | None = None) -> DataFrame:
    """Addresses keyed by source id, with the province surrogate key of their province id."""
    province = province if province is not None else dim_province(src)
    a = src["address"]
    joined = lookup_attributes(a, province, "province_id", "province_id_src", {"province_sk": "province_sk"})
    return joined.select(
        F.col("address_id").alias("address_id_src"),
        "line1", "line2", "city", "postal_code", "country_code", "province_id", "province_sk",
    )


def dim_store(src: Sources, address: DataFrame | None = None) -> DataFrame:
    """Stores with the province key of their own address, NULL if the address or its province is unknown."""
    address = address if address is not None else dim_address(src)
    stores = lookup_attributes(src["store"], address, "address_id", "address_id_src", {"province_sk": "province_sk"})
    return stores.select(F.col("store_id").alias("store_id_src"), "name", "address_id", "province_sk")


def product_keys(src: Sources) -> DataFrame:
    """``product_sk`` and ``product_id_src`` only, numbered exactly as in ``dim_product``."""
    keyed = surrogate_key(src["product"].select("product_id", "sku"), ["sku", "product_id"], "product_sk")
    return keyed.select("product_sk", F.col("product_id").alias("product_id_src"))


def dim_product(src: Sources) -> DataFrame:
    """Products keyed 1, 2, ... in sku order, with their direct category's name."""
    keyed = surrogate_key(src["product"], ["sku", "product_id"], "product_sk")
    keyed = lookup_attributes(keyed, src["product_category"], "category_id", "category_id", {"name": "category_name"})
    return keyed.select(
        "product_sk", F.col("product_id").alias("product_id_src"), "sku", "name", "category_id",
        "category_name", "list_price", "status", "created_at",
    )


CUSTOMER_ORDER = ("customer_id", "email", "first_name", "last_name", "phone", "status", "created_at",
                  "customer_code", "address_id")


def dim_customer(src: Sources) -> DataFrame:
    """Every shopper row keyed 1, 2, ... in id order, repeats kept; creation time in UTC."""
    keyed = surrogate_key(src["shopper"], list(CUSTOMER_ORDER), "customer_sk")
    return keyed.select(
        "customer_sk", F.col("customer_id").alias("customer_id_src"), "email", "first_name", "last_name",
        "phone", "status", utc_timestamp("created_at").alias("created_at"),
    )


def dimension_builders() -> dict[str, object]:
    """The six dimensions buildable from the delivered sources, in build order."""
    return {
        "dim_calendar": dim_calendar,
        "dim_channel": dim_channel,
        "dim_province": dim_province,
        "dim_address": dim_address,
        "dim_product": dim_product,
        "dim_customer": dim_customer,
    }
