"""Declared schemas of the raw retail sources.

Timestamps stay text until a function parses them, because the calendar needs
the date as written and durations need the UTC instant.  Money is
``decimal(18,2)`` so that sums do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL: dict[str, str] = {
    "sales_channel": "channel_id bigint, code string, name string",
    "province": "province_id bigint, name string, code string, region string",
    "product_category": "category_id bigint, name string, parent_id bigint",
    "product": (
        "product_id bigint, sku string, name string, category_id bigint, list_price decimal(18,2), "
        "status string, created_at string, brand string"
    ),
    "shopper": (
        "customer_id bigint, customer_code string, email string, first_name string, last_name string, "
        "phone string, status string, created_at string, address_id bigint"
    ),
    "address": (
        "address_id bigint, line1 string, line2 string, city string, postal_code string, "
        "country_code string, province_id bigint"
    ),
    "sales_order": (
        "order_id bigint, order_date string, channel_id bigint, customer_id bigint, store_id bigint, "
        "shipping_address_id bigint, subtotal decimal(18,2), tax_amount decimal(18,2), "
        "shipping_fee decimal(18,2), total_amount decimal(18,2), status string, currency_code string"
    ),
    "sales_order_item": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(18,2), discount_amount decimal(18,2)"
    ),
    "payment": (
        "payment_id bigint, order_id bigint, paid_at string, method string, status string, amount decimal(18,2)"
    ),
    "shipment": (
        "shipment_id bigint, order_id bigint, shipped_at string, delivered_at string, carrier string, "
        "status string, cost decimal(18,2)"
    ),
    "web_session": (
        "session_id bigint, started_at string, customer_id bigint, source string, device string, "
        "duration_seconds int"
    ),
    "nps_response": (
        "nps_id bigint, responded_at string, channel_id bigint, customer_id bigint, score int, comment string"
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_DDL)

# The store master, which only a full build and queries about stores read.
SOURCE_DDL["store"] = "store_id bigint, name string, address_id bigint"
ALL_SOURCES: tuple[str, ...] = tuple(SOURCE_DDL)

# Text columns holding event times, which must parse as ISO 8601.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "product": ("created_at",),
    "shopper": ("created_at",),
    "sales_order": ("order_date",),
    "payment": ("paid_at",),
    "shipment": ("shipped_at", "delivered_at"),
    "web_session": ("started_at",),
    "nps_response": ("responded_at",),
}


def source_schema(name: str) -> StructType:
    """The declared ``StructType`` of a raw source."""
    return StructType.fromDDL(SOURCE_DDL[name])
