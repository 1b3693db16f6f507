"""Column expressions for amounts, flags and projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.rules import DEFAULT_RULES, Rules

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming per ``renames`` (source -> output); a missing one is an error."""
    renames = renames or {}
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def net_line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                    discount: Column | str = "discount_amount") -> Column:
    """quantity x unit_price - discount, exact to the cent; NULL when any part is NULL."""
    return (_col(quantity) * _col(unit_price) - _col(discount)).cast(MONEY)


def gross_line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity x unit_price; NULL when either is NULL."""
    return (_col(quantity) * _col(unit_price)).cast(MONEY)


def with_line_total(items: DataFrame, out: str = "line_total") -> DataFrame:
    """Add the net line amount unless the input already carries it (existing NULLs stay)."""
    if out in items.columns:
        return items
    if "discount_amount" not in items.columns:
        items = items.withColumn("discount_amount", F.lit(0).cast(MONEY))
    return items.withColumn(out, net_line_amount())


def is_passive(score: Column | str = "score", rules: Rules = DEFAULT_RULES) -> Column:
    """The score lies in the passive band: between detractors and promoters, unless the rules narrow it."""
    s = _col(score)
    inside = (s > rules.detractor_max) & (s < rules.promoter_min)
    if rules.passive_min is not None:
        inside = inside & (s >= rules.passive_min)
    return inside if rules.passive_max is None else inside & (s <= rules.passive_max)


def nps_flags(score: Column | str = "score", rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Independent 0/1 detractor, passive and promoter flags; a NULL score gives 0, 0, 0."""
    s = _col(score)
    det = F.when(s <= rules.detractor_max, 1).otherwise(0).alias("is_detractor")
    pas = F.when(is_passive(s, rules), 1).otherwise(0).alias("is_passive")
    pro = F.when(s >= rules.promoter_min, 1).otherwise(0).alias("is_promoter")
    return [det, pas, pro]


def nps_class(score: Column | str = "score", rules: Rules = DEFAULT_RULES) -> Column:
    """'detractor', 'passive' or 'promoter'; NULL for a NULL score and for one in no band."""
    s = _col(score)
    return (
        F.when(s <= rules.detractor_max, "detractor")
        .when(s >= rules.promoter_min, "promoter")
        .when(is_passive(s, rules), "passive")
    )


def row_sum(columns: Sequence[Column | str]) -> Column:
    """Sum across columns, counting NULL as 0."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def is_included_sale(status: Column | str = "status", rules: Rules = DEFAULT_RULES) -> Column:
    """Order status counts as sales: exact match, NULL never counts."""
    return F.coalesce(_col(status).isin(*rules.included_statuses), F.lit(False))


def filter_included_sales(df: DataFrame, status: str = "status", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose status counts as sales.

    A plain ``IN`` predicate (a NULL status drops out on its own), so the
    Parquet scan receives it as a pushed filter and can skip row groups.
    """
    return df.where(F.col(status).isin(*rules.included_statuses))


def is_approved_payment(status: Column | str = "status", rules: Rules = DEFAULT_RULES) -> Column:
    """Payment approved: trimmed, upper-cased status in the approved spellings."""
    return F.coalesce(F.upper(F.trim(_col(status))).isin(*rules.approved_statuses), F.lit(False))


def filter_code_ignore_case(df: DataFrame, col: str, code: str) -> DataFrame:
    """Rows whose code, upper-cased without trimming, equals ``code`` upper-cased."""
    return df.where(F.upper(F.col(col)) == F.lit(code.upper()))
