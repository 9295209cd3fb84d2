"""Six hand-made orders with ties, a repeat, an empty order and time going
backwards (all values made up for the test), through the live metrics and
the star schema."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from basketry.operators import metrics as M
from basketry.operators import reports as R
from basketry.operators.orders import accepted_orders
from basketry.operators.parse import lake_lines
from basketry.operators.star import Star
from basketry.schemas import STREAM_RECORD

UTC = dt.timezone.utc


def _item(pid, name, cat, price, qty):
    return {"product_id": pid, "product_name": name, "category": cat,
            "unit_price": price, "quantity": qty}


GOLDEN = [
    (1, "o1", "c1", "India", "INR", "10:00:05",
     [_item("p1", "Mouse", "Electronics", 799.00, 2), _item("p2", "Cable", "Electronics", 100.50, 1)]),
    (2, "o2", "c2", "US", None, "10:00:40", [_item("p3", "Mug", "Home", 50.25, 2)]),
    (3, "o3", "c1", "Germany", "EUR", "10:07:00", [_item("p4", "Mouse", "Office", 20.00, 1)]),
    (4, "o4", "c3", "US", "USD", "10:07:30", []),
    (5, "o2", "c2", "US", "USD", "10:08:00", [_item("p3", "Mug", "Home", 50.25, 2)]),
    (6, "o5", "c2", "US", "USD", "10:00:59", [_item("p5", "Apron", "Home", 33.50, 3)]),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for seq, oid, cust, country, cur, hms, items in GOLDEN:
        doc = {"order_id": oid, "customer_id": cust, "country": country, "items": items}
        if cur is not None:
            doc["currency"] = cur
        ts = dt.datetime.fromisoformat(f"2025-01-01T{hms}").replace(tzinfo=UTC)
        rows.append((None, json.dumps(doc).encode(), "orders_raw", 0, seq, ts, 0))
    return spark.createDataFrame(rows, STREAM_RECORD)


def test_lines_and_totals(raw):
    lines = lake_lines(raw).collect()
    assert len(lines) == 6
    assert sum(r.line_total for r in lines) == pytest.approx(2020.00)
    acc = {r.order_id: r for r in accepted_orders(raw).collect()}
    assert acc["o2"].offset == 2 and acc["o2"].currency == "USD"
    assert {k: round(v.total_amount, 2) for k, v in acc.items()} == {
        "o1": 1698.50, "o2": 100.50, "o3": 20.00, "o4": 0.00, "o5": 100.50}


def test_dashboard(raw):
    snap = M.dashboard_snapshot(accepted_orders(raw)).collect()[0]
    assert tuple(snap.summary) == (5, 1919.50, 383.90, 3)
    assert [(m.bucket, m.value) for m in snap.revenue_last_10_min] == [
        ("2025-01-01 10:00", 1899.50), ("2025-01-01 10:07", 20.00)]
    assert [(p.product_name, p.revenue, p.quantity) for p in snap.top_products] == [
        ("Mouse", 1618.00, 3), ("Cable", 100.50, 1), ("Mug", 100.50, 2), ("Apron", 100.50, 3)]


def test_minute_runs(raw):
    runs = M.revenue_minute_runs(accepted_orders(raw)).orderBy("run_no").collect()
    assert [(r.bucket[-5:], r.value, r.orders) for r in runs] == [
        ("10:00", 1799.00, 2), ("10:07", 20.00, 2), ("10:00", 100.50, 1)]


def test_empty_input(spark, raw):
    snap = M.dashboard_snapshot(accepted_orders(raw.limit(0))).collect()[0]
    assert tuple(snap.summary) == (0, 0.0, 0.0, 0)
    assert snap.revenue_last_10_min == [] and snap.top_products == []


def test_star(raw):
    star = Star(lake_lines(raw))
    totals = R.star_totals(star).collect()[0]
    assert (totals.revenue, totals.orders, totals.avg_order_value, totals.quantity) == (
        Decimal("1919.50"), 4, pytest.approx(479.875), Decimal(9))
    assert {r.customer_id: r.country for r in star.dim_customer.collect()} == {
        "c1": "Germany", "c2": "US"}
    assert {r.country: r.revenue for r in R.revenue_by_country(star).collect()} == {
        "Germany": Decimal("1718.50"), "US": Decimal("201.00")}
    shares = {r.category: round(r.share, 6) for r in R.category_share(star).collect()}
    assert shares == {"Electronics": 0.884866, "Home": 0.104715, "Office": 0.010419}
    top = [(r.product_id, r.revenue) for r in R.top_products_report(star).orderBy("rank").collect()]
    assert top == [("p1", Decimal("1598.00")), ("p2", Decimal("100.50")),
                   ("p3", Decimal("100.50")), ("p5", Decimal("100.50")), ("p4", Decimal("20.00"))]


def test_money_rounding(spark):
    from pyspark.sql import functions as F

    from basketry.functions.money import round_half_up, to_decimal
    df = spark.createDataFrame([(0.125 * 3, 0.145 * 3, 2.675, float("nan"))], "a double, b double, c double, d double")
    r = df.select(to_decimal(F.col("a")).alias("a"), to_decimal(F.col("b")).alias("b"),
                  round_half_up(F.col("c")).alias("c"), to_decimal(F.col("d")).alias("d")).collect()[0]
    assert (r.a, r.b, r.c, r.d) == (Decimal("0.38"), Decimal("0.44"), 2.68, None)
