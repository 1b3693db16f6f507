"""Quality checks of the retail sources and of the built star."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import is_included_sale, row_sum
from starforge.functions.timestamps import local_timestamp
from starforge.operators import quality as q
from starforge.sources.schemas import TIMESTAMP_COLUMNS, source_schema

Sources = Mapping[str, DataFrame]

# Sources whose first column is checked for repeats.
UNIQUE_KEY_TABLES = ("shopper", "sales_order_item", "payment", "web_session", "nps_response", "sales_order",
                     "product", "address", "shipment")
NOT_NULL_TABLES = ("sales_order", "sales_order_item", "payment", "shipment", "web_session", "nps_response",
                   "shopper", "product", "address")
NOT_NULL_EXTRA = ("status", "amount", "total_amount", "quantity", "unit_price", "score")

# (child table, foreign key, parent table, parent key) checked for orphans.
INTEGRITY_RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("sales_order", "channel_id", "sales_channel", "channel_id"),
    ("nps_response", "channel_id", "sales_channel", "channel_id"),
    ("sales_order", "customer_id", "shopper", "customer_id"),
    ("web_session", "customer_id", "shopper", "customer_id"),
    ("nps_response", "customer_id", "shopper", "customer_id"),
    ("sales_order", "shipping_address_id", "address", "address_id"),
    ("shopper", "address_id", "address", "address_id"),
    ("address", "province_id", "province", "province_id"),
    ("product", "category_id", "product_category", "category_id"),
    ("product_category", "parent_id", "product_category", "category_id"),
    ("sales_order_item", "product_id", "product", "product_id"),
    ("sales_order_item", "order_id", "sales_order", "order_id"),
    ("payment", "order_id", "sales_order", "order_id"),
    ("shipment", "order_id", "sales_order", "order_id"),
)

# (table, column, rule as written, violation predicate on the column)
VALUE_RULES = (
    ("nps_response", "score", "between 0 and 10", lambda c: ~c.between(0, 10)),
    ("sales_order_item", "quantity", "> 0", lambda c: c <= 0),
    ("sales_order_item", "unit_price", ">= 0", lambda c: c < 0),
    ("payment", "amount", ">= 0", lambda c: c < 0),
    ("shipment", "cost", ">= 0", lambda c: c < 0),
)

OUTPUT_TABLES = ("dim_calendar", "dim_channel", "dim_province", "dim_address", "dim_store", "dim_product",
                 "dim_customer", "fact_sales_order", "fact_sales_order_item", "fact_payment", "fact_shipment", "fact_web_session",
                 "fact_nps_response")


class QualityGateError(RuntimeError):
    """Raised after reporting when a quality check fails."""


def dq_expected_columns(spark: SparkSession, src: Sources) -> DataFrame:
    """Declared columns missing from each source and present columns not declared."""
    return q.expected_columns(
        spark, src, {n: source_schema(n) for n in src}, optional={"sales_order_item": ("line_total",)}
    )


def dq_types(src: Sources) -> DataFrame:
    """Non-null timestamp text values that are not valid ISO 8601 date-times."""
    return q._stack([q.bad_timestamp_counts(src[t], t, cols) for t, cols in TIMESTAMP_COLUMNS.items() if t in src])


def dq_unique_key(src: Sources) -> DataFrame:
    """Key values of each source's first column that occur in more than one row."""
    return q._stack([q.duplicate_keys(src[t], t, src[t].columns[0]) for t in UNIQUE_KEY_TABLES if t in src])


def critical_columns(df: DataFrame) -> list[str]:
    """Columns whose name ends in ``_id`` plus the status, amount, quantity, price and score columns present."""
    return [c for c in df.columns if c.endswith("_id") or c in NOT_NULL_EXTRA]


def dq_not_null(src: Sources) -> DataFrame:
    """NULL counts in the critical columns of each source."""
    return q._stack([q.null_counts(src[t], t, critical_columns(src[t])) for t in NOT_NULL_TABLES if t in src])


def dq_referential_integrity(src: Sources) -> DataFrame:
    """Non-null foreign keys and those without a parent row, per relation."""
    return q._stack([q.orphan_counts(src[c], c, fk, src[p], pk) for c, fk, p, pk in INTEGRITY_RELATIONS])


def dq_value_domain(src: Sources) -> DataFrame:
    """Controlled ranges: survey score 0-10, positive quantity, non-negative money."""
    return q._stack([q.value_rule(src[t], t, c, rule, fn(F.col(c))) for t, c, rule, fn in VALUE_RULES])


# -------------------------------------------------------------- validation

VALIDATION_DUPLICATE_TABLES = ("sales_order", "sales_order_item", "payment", "shipment", "web_session",
                               "nps_response", "shopper")


def _bad_row_predicates(src: Sources) -> dict[str, list[tuple[str, str, object]]]:
    """Per table, the (check, column, predicate) that set a row aside."""
    out: dict[str, list[tuple[str, str, object]]] = {}
    for t, cols in TIMESTAMP_COLUMNS.items():
        if t in src and t in VALIDATION_DUPLICATE_TABLES:
            out.setdefault(t, []).extend(
                ("bad_timestamp", c, F.col(c).isNotNull() & local_timestamp(c).isNull()) for c in cols
            )
    out.setdefault("nps_response", []).append(("score_range", "score", ~F.col("score").between(0, 10)))
    return out


def validate_sources(src: Sources) -> DataFrame:
    """Per (table, check, column): duplicate first-column keys, NULL foreign ids, bad timestamps, score range.

    ``null`` rows are informational and always pass; the others pass when
    nothing is observed.
    """
    parts = []
    # per table, every row-level count (NULL foreign ids, bad rows) goes into one aggregate: one pass
    counted: dict[str, list] = {}
    for t in VALIDATION_DUPLICATE_TABLES:
        df = src[t]
        key = df.columns[0]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.lit(t).alias("table"), F.lit("duplicate_key").alias("check"), F.lit(key).alias("column"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("observed"),
        ))
        counted.setdefault(t, []).extend(("null", c, F.col(c).isNull()) for c in df.columns[1:] if c.endswith("_id"))
    for t, preds in _bad_row_predicates(src).items():
        counted.setdefault(t, []).extend(preds)
    for t, preds in counted.items():
        if not preds:
            continue
        parts.append(q._unfold(src[t].agg(*[F.count_if(p).alias(f"{chk}__{c}") for chk, c, p in preds]), [
            F.struct(F.lit(t).alias("table"), F.lit(chk).alias("check"), F.lit(c).alias("column"),
                     F.col(f"{chk}__{c}").cast("bigint").alias("observed"))
            for chk, c, p in preds
        ]))
    report = q._stack(parts)
    return report.withColumn("passed", (F.col("check") == "null") | (F.col("observed") == 0))


def quarantine_rows(src: Sources) -> DataFrame:
    """Rows failing a bad_timestamp or score_range check, as JSON text with table and check name.

    A row failing several checks appears once per failed check.
    """
    parts = []
    for t, preds in _bad_row_predicates(src).items():
        df = src[t]
        for chk, c, p in preds:
            parts.append(df.where(p).select(
                F.lit(t).alias("table"), F.lit(chk).alias("check"), F.lit(c).alias("column"),
                F.to_json(F.struct(*df.columns)).alias("row_json"),
            ))
    return q._stack(parts)


# ------------------------------------------------------------ post-build gate

def dq_suite(built: Mapping[str, DataFrame]) -> DataFrame:
    """Every output table has rows, some orders count as sales, each response has exactly one NPS flag."""
    parts = [q.not_empty(built[t], t) for t in OUTPUT_TABLES]
    parts.append(q.count_check(built["fact_sales_order"], "has_included_sales", "fact_sales_order",
                               is_included_sale("status"), pass_when_zero=False))
    flags = row_sum(["is_detractor", "is_passive", "is_promoter"])
    parts.append(q.count_check(built["fact_nps_response"], "flags_exclusive", "fact_nps_response",
                               flags != 1, pass_when_zero=True))
    return q._stack(parts)


def failed_checks(report: DataFrame, accepted: Collection[str] = ()) -> list[str]:
    """The failed checks of a (small) report as text, without those accepted by name."""
    failed = report.where(~F.col("passed") & ~F.col("check").isin(*accepted)).collect()
    return [f"{r['check']}:{r['table']}={r['observed']}" for r in failed]


def enforce(report: DataFrame, accepted: Collection[str] = ()) -> None:
    """Raise ``QualityGateError`` if a check failed that is not accepted."""
    if failed := failed_checks(report, accepted):
        raise QualityGateError(f"quality checks failed: {', '.join(failed)}")
