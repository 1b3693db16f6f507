"""Column functions on small built inputs, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import cleaning, columns, timestamps


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_local_and_utc_timestamps(spark):
    values = ["2024-03-31T23:30:00-03:00", "2024-01-01 10:00:00", "2024-01-02T13:13:39Z", "2024-01-01 22:39:40.345",
              "2025-02-30 10:00:00", "0000-00-00 00:00:00", "31/12/2024 18:45", "", "N/A", None, "junk",
              "2024-01-01 10:00", "2024-05-06T07:08:09+05:30"]
    rows = _one_col(spark, values).select(
        "s", timestamps.local_timestamp("s").alias("l"), timestamps.utc_timestamp("s").alias("u"),
        timestamps.date_key("s").alias("k"),
    ).collect()
    got = {r["s"]: (r["l"], r["u"], r["k"]) for r in rows}
    assert got["2024-03-31T23:30:00-03:00"] == (dt.datetime(2024, 3, 31, 23, 30), dt.datetime(2024, 4, 1, 2, 30), 20240331)
    assert got["2024-01-01 10:00:00"][2] == 20240101
    assert got["2024-01-02T13:13:39Z"][1] == dt.datetime(2024, 1, 2, 13, 13, 39)
    assert got["2024-01-01 22:39:40.345"][0] == dt.datetime(2024, 1, 1, 22, 39, 40, 345000)
    assert got["2024-05-06T07:08:09+05:30"][1] == dt.datetime(2024, 5, 6, 1, 38, 9)
    for bad in ["2025-02-30 10:00:00", "0000-00-00 00:00:00", "31/12/2024 18:45", "", "N/A", None, "junk",
                "2024-01-01 10:00"]:
        assert got[bad] == (None, None, None), bad


def test_lead_time_days(spark):
    df = spark.createDataFrame(
        [("2024-01-01 00:00:00", "2024-01-02 12:00:00"), ("2024-01-01 00:00:00", None),
         ("2024-01-02 00:00:00", "2024-01-01 12:00:00"), ("2024-01-01 00:00:00-03:00", "2024-01-01 03:00:00Z")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(timestamps.lead_time_days("a", "b")).collect()]
    assert got == [1.5, None, -0.5, 0.0]


def test_line_amounts(spark):
    df = spark.createDataFrame(
        [(3, Decimal("10.00"), Decimal("2.50")), (3, Decimal("10.00"), None), (None, Decimal("1.00"), Decimal("0")),
         (-1, Decimal("9.99"), Decimal("0.00"))],
        "quantity int, unit_price decimal(18,2), discount_amount decimal(18,2)",
    )
    got = [tuple(r) for r in df.select(columns.net_line_amount(), columns.gross_line_amount()).collect()]
    assert got == [(Decimal("27.50"), Decimal("30.00")), (None, Decimal("30.00")), (None, None),
                   (Decimal("-9.99"), Decimal("-9.99"))]


def test_line_total_kept_when_present(spark):
    df = spark.createDataFrame([(1, Decimal("2.00"), Decimal("0.00"), None)],
                               "quantity int, unit_price decimal(18,2), discount_amount decimal(18,2), line_total decimal(18,2)")
    assert columns.with_line_total(df).collect()[0]["line_total"] is None


def test_nps_flags_and_class(spark):
    scores = [0, 6, 7, 8, 9, 10, -1, 11, None]
    df = _one_col(spark, scores, "score int")
    rows = df.select("score", *columns.nps_flags(), columns.nps_class().alias("c")).collect()
    got = {r["score"]: (r["is_detractor"], r["is_passive"], r["is_promoter"], r["c"]) for r in rows}
    assert got[0] == got[6] == got[-1] == (1, 0, 0, "detractor")
    assert got[7] == got[8] == (0, 1, 0, "passive")
    assert got[9] == got[10] == got[11] == (0, 0, 1, "promoter")
    assert got[None] == (0, 0, 0, None)


def test_status_rules(spark):
    df = _one_col(spark, ["PAID", "FULFILLED", "paid", "Fulfilled ", None, "CANCELLED"])
    assert [r[0] for r in df.select(columns.is_included_sale("s")).collect()] == [True, True, False, False, False, False]
    df = _one_col(spark, ["APPROVED", " aprobado ", "approved", "REJECTED", None])
    assert [r[0] for r in df.select(columns.is_approved_payment("s")).collect()] == [True, True, True, False, False]


def test_normalize_text_is_idempotent(spark):
    # made-up names for the test
    values = ["  juan   PÉREZ ", "\tana maría", "", "   ", None, "straße"]
    df = _one_col(spark, values).select("s", cleaning.normalize_text("s", "upper").alias("n"))
    once = {r["s"]: r["n"] for r in df.collect()}
    assert once["  juan   PÉREZ "] == "JUAN PÉREZ"
    assert once[""] is None and once["   "] is None and once[None] is None
    assert once["straße"] == "STRASSE"
    twice = df.select("n", cleaning.normalize_text("n", "upper").alias("m")).collect()
    assert all(r["n"] == r["m"] for r in twice)


def test_domain_form_strips_accents(spark):
    df = _one_col(spark, ["Rápido Sur", "RAPIDO  SUR ", "rápido sur", "Ñandú", ""])
    got = [r[0] for r in df.select(cleaning.domain_form("s")).collect()]
    assert got == ["RAPIDO SUR", "RAPIDO SUR", "RAPIDO SUR", "NANDU", ""]


def test_rescale_score_rounds_half_up(spark):
    df = _one_col(spark, [0, 1, 2, 3, 4, 5, None, -1, 6], "score int")
    got = [r[0] for r in df.select(cleaning.rescale_score("score", 0, 4)).collect()]
    assert got == [0, 3, 5, 8, 10, None, None, None, None]


def test_blank_to_null(spark):
    got = [r[0] for r in _one_col(spark, ["", "  ", "ARS", None]).select(cleaning.blank_to_null("s")).collect()]
    assert got == [None, None, "ARS", None]


def test_row_filters(spark):
    df = spark.createDataFrame([("online", "2024-01-01 00:00:00"), ("ONLINE ", "junk"), ("Online", None)],
                               "code string, t string")
    assert columns.filter_code_ignore_case(df, "code", "ONLINE").count() == 2
    assert timestamps.drop_invalid_dates(df, "t").count() == 1
    assert columns.row_sum(["a", "b"]) is not None
    sums = spark.createDataFrame([(1, None), (None, None), (2, 3)], "a int, b int").select(columns.row_sum(["a", "b"]))
    assert [r[0] for r in sums.collect()] == [1, 0, 5]


def test_accents_go_in_either_encoding(spark):
    from starforge.functions.cleaning import strip_accents

    rows = spark.createDataFrame([("Ra\u0301pido",), ("R\u00e1pido",), ("Vi\u1ec7t",), ("\u0939\u093f",)], "t string")
    assert [r[0] for r in rows.select(strip_accents("t")).collect()] == ["Rapido", "Rapido", "Viet", "\u0939\u093f"]


def test_impossible_offsets_are_no_timestamps(spark):
    from starforge.functions.timestamps import utc_timestamp

    rows = spark.createDataFrame([(f"2024-05-01 10:00:00{z}",) for z in ("+99:99", "+18:30", "-03:60", "-03:00")], "t string")
    assert [r[0] is None for r in rows.select(utc_timestamp("t")).collect()] == [True, True, True, False]
