"""Timestamp text handling.

Operational exports deliver event times as text: mostly ``yyyy-MM-dd HH:mm:ss``,
some ISO 8601 with a ``T``, a fraction, ``Z`` or a ``+-HH:MM`` offset, and some
junk.  Two readings are needed:

- the *local* date-time as written, offset ignored, which dates a row for the
  calendar and its ``yyyyMMdd`` key;
- the *UTC instant*, offset applied, used for durations and stored instants.

Everything here is a JVM-side column expression and independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, space or T, HH:mm:ss with an optional fraction,
# optional Z or +-HH:MM of at most 18 hours.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?$"
)
_OFFSET_PATTERN = r"([+-])(\d{2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(text: Column | str) -> Column:
    """True when the text has ISO 8601 date-time shape (the calendar date is not checked)."""
    return F.coalesce(_col(text).rlike(ISO_DATETIME_PATTERN), F.lit(False))


def local_timestamp(text: Column | str) -> Column:
    """The date-time as written, offset dropped, as TIMESTAMP_NTZ.

    NULL for anything that is not an ISO 8601 date-time with a real calendar
    date (``2025-02-30``, ``0000-00-00``, ``31/12/2024 18:45``, ``''``).
    """
    t = _col(text)
    body = F.regexp_replace(F.regexp_replace(t, r"(Z|[+-]\d{2}:\d{2})$", ""), "T", " ")
    return F.when(is_iso_datetime(t), body.try_cast("timestamp_ntz"))


def offset_minutes(text: Column | str) -> Column:
    """Signed zone offset written in the text, in minutes (0 for ``Z`` or none)."""
    t = _col(text)
    sign = F.when(F.regexp_extract(t, _OFFSET_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(t, _OFFSET_PATTERN, 2)
    minutes = F.regexp_extract(t, _OFFSET_PATTERN, 3)
    return F.when(
        t.rlike(_OFFSET_PATTERN),
        sign * (hours.cast("int") * 60 + minutes.cast("int")),
    ).otherwise(F.lit(0))


def utc_timestamp(text: Column | str) -> Column:
    """The instant in UTC, without zone: no offset means UTC, ``-03:00`` adds three hours."""
    t = _col(text)
    return F.timestamp_add("MINUTE", -offset_minutes(t), local_timestamp(t))


def date_key_of(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp column."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key(text: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of the date as written, NULL when the text is not valid."""
    return date_key_of(local_timestamp(text))


def month_key(text: Column | str) -> Column:
    """Integer ``yyyyMM`` of the date as written, NULL when the text is not valid."""
    c = local_timestamp(text)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def lead_time_days(start_text: Column | str, end_text: Column | str) -> Column:
    """Elapsed fractional days between two UTC instants; negative allowed, NULL if either is missing."""
    micros = F.timestamp_diff("MICROSECOND", utc_timestamp(start_text), utc_timestamp(end_text))
    return micros.cast("double") / F.lit(86400e6)


def drop_invalid_dates(df, col: str):
    """Rows whose text timestamp column is a valid ISO 8601 date-time (missing and malformed ones dropped)."""
    return df.where(local_timestamp(col).isNotNull())
