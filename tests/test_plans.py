"""Retail plans on small built inputs and on the table sets, checked against brute force."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starforge import jobs
from starforge.plans import cleaning, quality, warehouse
from starforge.sources.io import read_sources
from starforge.streaming import activity, answers


def test_category_hierarchy_roots_breaks_and_cycles(spark):
    cats = spark.createDataFrame(
        [(1, "Root", None), (2, "Child", 1), (3, "Leaf", 2), (4, "Orphan", 777), (5, "UnderOrphan", 4),
         (6, "CycleA", 7), (7, "CycleB", 6)],
        "category_id bigint, name string, parent_id bigint",
    )
    out = {r["category_id"]: tuple(r)[1:] for r in cleaning.category_hierarchy({"product_category": cats}).collect()}
    assert out[1] == (1, 0, "Root", False)
    assert out[3] == (1, 2, "Root > Child > Leaf", False)
    assert out[4] == (4, 0, "Orphan", True)
    assert out[5] == (4, 1, "Orphan > UnderOrphan", True)
    assert out[6][0] is None and out[6][2] is None and out[6][3] is True


def test_conform_domain_picks_most_frequent_variant(spark):
    ship = spark.createDataFrame([("Andes Cargo",)] * 3 + [("ANDES  cargo ",)] * 2 + [("Ándes Cargo",), (None,), ("",)],
                                 "carrier string")
    got = {r["raw_value"]: (r["canonical"], r["n_rows"]) for r in cleaning.domain_mapping(ship, "carrier").collect()}
    assert got == {"Andes Cargo": ("Andes Cargo", 3), "ANDES  cargo ": ("Andes Cargo", 2),
                   "Ándes Cargo": ("Andes Cargo", 1), "": ("", 1)}


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "nps_id bigint, responded_at string, channel_id bigint, customer_id bigint, score int, comment string"
    )


def test_latest_answer_is_order_independent(spark):
    rows = [
        (1, "2024-01-01 10:00:00", 1, 5, 3, None),
        (1, "2024-01-02 10:00:00", 1, 5, 9, None),
        (1, "2024-01-02T07:00:00-03:00", 2, 5, 9, None),  # same instant, larger channel loses
        (2, "junk", 1, 6, 10, None),
        (2, "2024-01-01 00:00:00", 1, 6, 1, None),  # a valid time beats an invalid one
        (3, "2024-01-01 00:00:00", None, None, None, None),
        (3, "2024-01-01 00:00:00", None, None, 4, None),
    ]
    root_a = tempfile.mkdtemp(prefix="answers-")
    for batch, part in enumerate((rows[:3], rows[3:], rows[:2])):  # the last one comes again
        answers.merge_answers(_responses(spark, part), root_a, batch, span=2)
    root_b = tempfile.mkdtemp(prefix="answers-")
    answers.merge_answers(_responses(spark, list(reversed(rows))), root_b, 0)
    a = sorted(tuple(r) for r in answers.current_answers(spark, root_a).collect())
    b = sorted(tuple(r) for r in answers.current_answers(spark, root_b).collect())
    assert a == b
    got = {r[0]: r for r in a}
    assert got[1][2] == 1 and got[1][4] == 9
    assert got[2][4] == 1
    assert got[3][4] == 4


@pytest.mark.parametrize("swapped", [False, True])
def test_online_activity_stream_matches_batch(spark, tmp_path, swapped):
    # sessions with resends, a longer-duration update, a late arrival and an invalid date
    src = tmp_path / "src"
    src.mkdir()
    first = [(1, "2024-01-01 10:00:00", 7, "web", "mobile", 10), (2, "2024-01-01 11:00:00", None, "web", "mobile", None),
             (3, "2024-01-02 09:00:00", 7, "ads", "desktop", 5), (4, "N/A", 8, "ads", "desktop", 3)]
    second = [(1, "2024-01-01 10:00:00", 7, "web", "mobile", 10), (1, "2024-01-01 10:00:00", 7, "web", "mobile", 25),
              (5, "2023-12-31 23:00:00", 9, "web", "tablet", 1), (2, "2024-01-01 11:00:00", None, "web", "mobile", 4),
              (3, "2024-02-01 00:00:01", 11, "ads", "desktop", 2)]  # seen in another month, by another customer
    schema = "session_id bigint, started_at string, customer_id bigint, source string, device string, duration_seconds int"
    root = str(tmp_path / "out")
    for i, rows in enumerate((second, first) if swapped else (first, second)):
        spark.createDataFrame(rows, schema).toPandas().astype(
            {"customer_id": "Int64", "duration_seconds": "Int32"}
        ).to_parquet(src / f"web_session_{i}.parquet")
        q = activity.run_online_activity(spark, str(src), root)
        q.awaitTermination()
    got = {r["date_sk"]: tuple(r)[1:] for r in activity.read_online_activity(spark, root).collect()}
    assert got == {20240101: (2, 1, 29), 20240102: (1, 2, 5), 20231231: (1, 1, 1), None: (1, 1, 3)}


def test_active_customers_approx_within_bounds(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    src = read_sources(spark, folder, ["sales_order"])
    approx = {r[0]: r[1] for r in jobs.active_customers_approx(spark, folder).collect()}
    o = src["sales_order"].where(F.col("status").isin("PAID", "FULFILLED") & F.col("customer_id").isNotNull())
    from starforge.functions.timestamps import month_key

    exact = {r[0]: r[1] for r in o.groupBy(month_key("order_date")).agg(F.count_distinct("customer_id")).collect()
             if r[0] is not None}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        assert abs(approx[k] - n) <= 0.05 * n


def test_session_duration_quantiles_rank_error(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    got = jobs.session_duration_quantiles(spark, folder).collect()
    w = read_sources(spark, folder, ["web_session"])["web_session"].where(F.col("duration_seconds").isNotNull())
    values = {}
    for r in w.select("device", "duration_seconds").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        vals = values[r["device"]]
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            share = sum(1 for x in vals if x <= v) / len(vals)
            assert abs(share - q) <= 0.01 or v == min(x for x in vals if sum(1 for y in vals if y <= x) / len(vals) >= q)


def test_dq_suite_reports_failures(spark):
    star = {t: spark.createDataFrame([(1,)], "x int") for t in quality.OUTPUT_TABLES}
    star["dim_channel"] = spark.createDataFrame([], "x int")
    star["fact_sales_order"] = spark.createDataFrame([("CANCELLED",), ("paid",)], "status string")
    star["fact_nps_response"] = spark.createDataFrame([(1, 0, 0), (0, 0, 0)], "is_detractor int, is_passive int, is_promoter int")
    rep = {(r["check"], r["table"]): (r["observed"], r["passed"]) for r in quality.dq_suite(star).collect()}
    assert rep[("not_empty", "dim_channel")] == (0, False)
    assert rep[("has_included_sales", "fact_sales_order")] == (0, False)
    assert rep[("flags_exclusive", "fact_nps_response")] == (1, False)
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.dq_suite(star))


def test_builds_repeat_and_are_published_together(spark, tmp_path):
    folder, root = os.path.join(data_dir(), "sf0.001"), str(tmp_path / "warehouse")
    a, b = (warehouse.build_warehouse(spark, folder, root, ("flags_exclusive",)) for _ in range(2))
    counts = {r["table"]: r["n_rows"] for r in warehouse.written_counts(spark, a).collect()}
    assert len(counts) == 13 and counts == {r["table"]: r["n_rows"] for r in warehouse.written_counts(spark, b).collect()}
    for name in ("dim_customer", "dim_store", "fact_sales_order"):
        assert sorted(map(str, warehouse.read_table(spark, a, name).collect())) == sorted(map(str, warehouse.read_table(spark, b, name).collect()))
    assert counts["fact_sales_order_item"] == jobs.fact_sales_order_item(spark, folder).count()
    assert warehouse.run_status(spark, a) == "accepted"

    warehouse.publish(spark, a, "shop_test", ("flags_exclusive",))
    assert {r["table"]: r["n_rows"] for r in warehouse.published_counts(spark, "shop_test").collect()} == counts
    shown = spark.table("shop_test.fact_payment")
    assert "run" not in shown.columns and f"= {a.id})" in shown._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(quality.QualityGateError):
        warehouse.publish(spark, b, "shop_test")
    assert spark.table("shop_test.published_run").first()["run"] == a.id
    warehouse.publish(spark, b, "shop_test", ("flags_exclusive",))
    assert spark.table("shop_test.published_run").first()["run"] == b.id
    assert {r["table"]: r["n_rows"] for r in warehouse.published_counts(spark, "shop_test").collect()} == counts


def test_missing_source_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.extract_sources(spark, str(tmp_path))


def test_quarantine_holds_every_failing_row(spark, sf001):
    src = read_sources(spark, sf001, quality.VALIDATION_DUPLICATE_TABLES)
    report = quality.validate_sources(src)
    expected = sum(r["observed"] for r in report.collect() if r["check"] in ("bad_timestamp", "score_range"))
    bad = quality.quarantine_rows(src)
    assert bad.count() == expected
    assert set(r[0] for r in bad.select("check").distinct().collect()) <= {"bad_timestamp", "score_range"}


def test_expected_columns_reports_missing_and_unexpected(spark):
    channel = spark.createDataFrame([(1, "ONLINE", "x")], "channel_id bigint, code string, extra string")
    items = spark.createDataFrame([(1, 1, 1, 1, None, None, None)],
                                  "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                  "unit_price decimal(18,2), discount_amount decimal(18,2), line_total decimal(18,2)")
    got = {(r["table"], r["column"], r["problem"])
           for r in quality.dq_expected_columns(spark, {"sales_channel": channel, "sales_order_item": items}).collect()}
    assert got == {("sales_channel", "name", "missing"), ("sales_channel", "extra", "unexpected")}


def test_dim_store_has_the_province_of_its_address(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet").collect()
    address = {r["address_id"]: r["province_id"] for r in read("address")}
    key = {r["province_id_src"]: r["province_sk"] for r in jobs.dim_province(spark, sf001).collect()}
    want = {(r["store_id"], r["name"], r["address_id"], key.get(address.get(r["address_id"]))) for r in read("store")}
    assert {tuple(r) for r in jobs.dim_store(spark, sf001).collect()} == want


def test_fact_dates_lie_in_calendar_and_row_counts_hold(spark, sf001):
    cal = jobs.dim_calendar(spark, sf001).select("date_sk")
    src = read_sources(spark, sf001)
    for name, key in (("fact_payment", "date_sk"), ("fact_shipment", "shipped_date_sk"),
                      ("fact_shipment", "delivered_date_sk"), ("fact_web_session", "date_sk"),
                      ("fact_nps_response", "date_sk"), ("fact_sales_order_item", "date_sk")):
        fact = getattr(jobs, name)(spark, sf001)
        outside = fact.where(F.col(key).isNotNull()).join(cal, fact[key] == cal["date_sk"], "left_anti")
        assert outside.count() == 0, name
    for fact, source in (("fact_payment", "payment"), ("fact_shipment", "shipment"),
                         ("fact_web_session", "web_session"), ("fact_nps_response", "nps_response"),
                         ("fact_sales_order_item", "sales_order_item")):
        assert getattr(jobs, fact)(spark, sf001).count() == src[source].count(), fact


def test_ticket_trend_fills_empty_months(spark):
    from starforge.plans import metrics
    from starforge.sources.schemas import source_schema

    def order(i, day, status="PAID"):
        return (i, day, 1, 1, None, None, None, None, None, None, status, "EUR")

    orders = spark.createDataFrame(
        [order(1, "2024-01-05 10:00:00"), order(2, "2024-04-02 10:00:00"), order(3, "2024-04-20 10:00:00"),
         order(4, "2024-02-10 10:00:00", "CANCELLED"), order(5, "2024-05-01 10:00:00"), order(6, "bad date")],
        source_schema("sales_order"),
    )
    items = spark.createDataFrame(
        [(1, 1, 1, 2, Decimal("10.00"), Decimal("0.00")), (2, 2, 1, 1, Decimal("5.00"), Decimal("1.00")),
         (3, 3, 1, 1, Decimal("7.00"), Decimal("0.00")), (4, 4, 1, 1, Decimal("9.00"), Decimal("0.00")),
         (5, 5, 1, 3, Decimal("1.00"), Decimal("0.00")), (6, 6, 1, 1, Decimal("1.00"), Decimal("0.00"))],
        source_schema("sales_order_item"),
    )
    got = [tuple(r) for r in metrics.ticket_and_volume_trend({"sales_order": orders, "sales_order_item": items})
           .orderBy("month_key").collect()]
    assert [(r[0], r[1], r[2], r[3], r[5]) for r in got] == [
        (202401, 1, 2, Decimal("20.00"), None),
        (202402, 0, 0, Decimal("0.00"), Decimal("-20.00")),
        (202403, 0, 0, Decimal("0.00"), Decimal("0.00")),
        (202404, 2, 2, Decimal("11.00"), Decimal("11.00")),
        (202405, 1, 3, Decimal("3.00"), Decimal("-8.00")),
    ]
    assert got[0][4] == 20.0 and got[1][4] is None and got[3][4] == 5.5
