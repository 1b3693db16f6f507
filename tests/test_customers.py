"""Customer questions on small rows made for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.asof import join_latest
from starforge.operators.ranks import rows_below
from starforge.plans import customers, metrics
from starforge.rules import Rules


@pytest.mark.parametrize("within_days", [None, 2])
def test_latest_earlier_row_as_by_a_search(spark, within_days):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    when = lambda: start + dt.timedelta(hours=rng.randrange(0, 24 * 20))
    right = {(rng.choice([1, 1, 1, 2, 3]), when()): rng.randrange(99) for _ in range(150)}  # customer 1 has most rows
    left = [(n, rng.choice([1, 1, 2, 4, None]), when() if n % 20 else None) for n in range(200)]
    want = []
    for n, key, at in left:
        earlier = [(t, v) for (k, t), v in right.items() if at and k == key and t <= at]
        t, v = max(earlier, default=(None, None))
        hit = t is not None and (within_days is None or at - t <= dt.timedelta(days=within_days))
        want.append((n, key, at, v if hit else None, hit))
    table = spark.createDataFrame([(k, t, v) for (k, t), v in right.items()], "key long, at timestamp_ntz, value int")
    found = join_latest(spark.createDataFrame(left, "n long, key long, at timestamp_ntz"), table, "key", "at", "value", within_days)
    assert found.columns == ["n", "key", "at", "value", "matched"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_rows_below_counts_equal_values_alike(spark):
    values = [None, 5, 5, 1, 9, 5, None, 2]
    found = rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    assert {r["v"]: r["below"] for r in found} == {None: 0, 1: 2, 2: 3, 5: 4, 9: 7}


def test_identities_reach_through_long_chains_and_common_phones(spark):
    rows = [(n, f" Mail{n // 2}@x.org", None) for n in range(100)]  # pairs by email
    rows += [(n, None, f"+{(n + 1) // 2}0") for n in range(100)]  # and the pairs in a chain by phone
    rows += [(1000 + n, f"own{n}@x.org", "(555) 1") for n in range(300)] + [(1000, "OWN7@x.org ", "5551"), (5000, "", "--"), (5001, None, None)]
    table = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    found = {r["customer_id"]: tuple(r)[1:] for r in customers.customer_identity({"shopper": table}).collect()}
    assert found == {**{n: (0, 100) for n in range(100)}, **{1000 + n: (1000, 300) for n in range(300)}, 5000: (5000, 1), 5001: (5001, 1)}


def test_an_order_is_paid_when_its_payments_reach_the_total(spark):
    orders = spark.createDataFrame([(n, "2024-01-01 00:00:00", 100) for n in range(1, 6)], "order_id long, order_date string, total_amount int")
    payments = [
        (1, 1, "APPROVED", "2024-01-03 00:00:00", 60), (1, 1, "APPROVED", "2024-01-03 00:00:00", 60), (1, 2, "approved ", "2024-01-02 00:00:00", 40),
        (2, 3, "APPROVED", "2024-01-02 00:00:00", 60), (2, 4, "REJECTED", "2024-01-02 00:00:00", 60), (2, 5, "APPROVED", None, 60),
        (3, 6, "APROBADO", "2024-01-02T03:00:00-03:00", 100), (3, 7, "APPROVED", "2024-01-05 00:00:00", None), (4, 8, "APPROVED", "soon", 100)]
    paid = spark.createDataFrame(payments, "order_id long, payment_id long, status string, paid_at string, amount int")
    none = spark.createDataFrame([], "order_id long, shipped_at string, delivered_at string")
    found = customers.order_lifecycle({"sales_order": orders, "payment": paid, "shipment": none}).collect()
    assert {r["order_id"]: (r["hours_to_pay"], r["stage"]) for r in found} == {
        1: (48.0, "paid"), 2: (None, "ordered"), 3: (30.0, "paid"), 4: (None, "ordered"), 5: (None, "ordered")}


def test_pairs_leave_out_rare_products(spark):
    orders = spark.createDataFrame([(n, "PAID") for n in range(6)] + [(9, "CREATED")], "order_id long, status string")
    lines = [(0, 1), (0, 2), (0, 2), (1, 1), (1, 2), (2, 1), (2, 3), (3, 2), (4, None), (5, 7), (9, 1), (9, 2)]
    found = customers.products_bought_together({"sales_order": orders, "sales_order_item": spark.createDataFrame(lines, "order_id long, product_id long")})
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2, 2 / 3, 2 / 3, 2 * 5 / 9)]


def test_rules_set_the_passive_band_and_keep_delivered_totals(spark):
    src = {
        "sales_order": spark.createDataFrame([(1, "2024-01-05 10:00:00", "NEW")], "order_id long, order_date string, status string"),
        "sales_order_item": spark.createDataFrame([(1, 5, 7.0), (1, 5, None)], "order_id long, quantity int, line_total double"),
        "nps_response": spark.createDataFrame([("2024-02-01 00:00:00", s) for s in (0, 5, 6, 7, 8, 9, None)], "responded_at string, score int"),
    }
    rules = Rules(included_statuses=("NEW",), detractor_max=5, passive_min=7)
    found = metrics.monthly_sales_and_classes(src, rules).orderBy("month_key").select("month_key", F.col("net_sales").cast("double"), "detractors", "passives", "promoters", "unclassified")
    assert [tuple(r) for r in found.collect()] == [(202401, 7.0, 0, 0, 0, 0), (202402, None, 2, 2, 1, 2)]


def test_kpis_by_month_and_period_add_up(spark, sf0001):
    from starforge.sources import io

    src = io.read_sources(spark, sf0001, ("payment", "shipment", "nps_response", "web_session"))
    year = ("2024-01-01", "2024-12-31")
    for kpi, count in ((metrics.kpi_approved_payments, "approved_payments"), (metrics.kpi_shipping_cost, "n_shipments"),
                       (metrics.kpi_nps, "n_responses"), (metrics.kpi_average_session_duration, "n_sessions")):
        months = {r["month_key"]: r[count] for r in kpi(src, by=["month_key"]).collect()}
        assert sum(months.values()) == kpi(src).first()[count]
        assert sum(n for m, n in months.items() if m and m // 100 == 2024) == kpi(src, period=year).first()[count]
