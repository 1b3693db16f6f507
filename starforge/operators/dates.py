"""Calendar operators: event-date union, bounds, day spine and calendar attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.timestamps import date_key_of, local_timestamp


def union_event_dates(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Stack the dates (as written) of the given text timestamp columns into one ``d`` column.

    Tables or columns that are absent are skipped; invalid values are dropped.
    Duplicates are kept: only the bounds matter downstream.
    """
    parts = []
    for table, cols in columns.items():
        df = tables.get(table)
        if df is None:
            continue
        for c in cols:
            if c in df.columns:
                parts.append(df.select(F.to_date(local_timestamp(c)).alias("d")))
    if not parts:
        raise ValueError("no event date columns found")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("d").isNotNull())


def date_bounds(dates: DataFrame, col: str = "d") -> DataFrame:
    """One row with the earliest (``lo``) and latest (``hi``) value; both NULL when there is none."""
    return dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def date_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi", out: str = "date") -> DataFrame:
    """One row per day from ``lo`` to ``hi``, both included; no rows when either is NULL.

    Reversed bounds are an error rather than a backwards sequence.
    """
    lo_c, hi_c = F.col(lo), F.col(hi)
    checked = F.when(lo_c > hi_c, F.raise_error(F.lit("date_spine: lower bound after upper bound")))
    return (
        bounds.where(lo_c.isNotNull() & hi_c.isNotNull())
        .select(F.explode(F.sequence(lo_c, F.coalesce(checked.cast("date"), hi_c), F.expr("INTERVAL 1 DAY"))).alias(out))
    )


def calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar columns: key, date, year, quarter, month, day, full English month name, month end."""
    d = F.col(date_col)
    return df.select(
        date_key_of(d).alias("date_sk"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "MMMM").alias("month_name"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def week_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    """ISO week number, day of week (Monday = 0), full English weekday name and weekend flag."""
    d: Column = F.col(date_col)
    return df.select(
        date_key_of(d).alias("date_sk"),
        d.alias("date"),
        F.weekofyear(d).alias("week"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )
