"""The live dashboard's keyed state: restarts, replays, retractions, currencies and a start from the order store."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.operators import metrics as M
from basketry.operators.orders import accepted_orders, new_orders
from basketry.plans import streams
from basketry.schemas import STREAM_RECORD
from basketry.sources.tables import read_order_events, read_table
from basketry.streaming.keyed import STATE_STORE, state_store


def record(offset, minute, order, name, customer="u", currency="USD", price=5):
    """A made-up order of one item."""
    item = {"product_id": "p", "product_name": name, "category": "c", "unit_price": price, "quantity": 1}
    doc = {"order_id": order, "customer_id": customer, "country": "x", "currency": currency, "items": [item]}
    return (None, json.dumps(doc).encode(), "orders_raw", 0, offset, dt.datetime(2026, 3, 1, 10, minute, tzinfo=dt.timezone.utc), 0)


# "B" came first, until an earlier delivery of its order names "C" and another customer instead.
BATCHES = [[record(0, 1, "one", "B", "v"), record(1, 2, "two", "A")],
           [record(2, 0, "one", "C", "w", "EUR"), record(3, 3, "three", "B"), record(4, 4, "three", "B")],
           [record(5, 5, "two", "D"), record(6, 6, "four", "E", "v", "EUR", 1)],
           [record(7, 0, "three", "B", "x")]]


def feed(spark, folder, number):
    """Store one micro-batch as the next file of the record table."""
    spark.createDataFrame(BATCHES[number], STREAM_RECORD).coalesce(1).write.parquet(f"{folder}/order_events-{number}.parquet")


def plain(row):
    return json.loads(json.dumps(row.asDict(recursive=True)))


def test_currencies_have_their_own_dashboards(spark, odd):
    got = {r.currency: r for r in streams.stream_dashboard_by_currency(spark, odd).collect()}
    accepted = accepted_orders(read_order_events(spark, odd)).checkpoint()
    currencies = {r.currency for r in accepted.select("currency").distinct().collect()}
    assert set(got) == currencies and len(currencies) > 2
    for currency in currencies:
        want = M.dashboard_snapshot(accepted.where(F.col("currency") == currency)).first()
        assert plain(got[currency])["summary"] == plain(want)["summary"]
        assert [(m.bucket, pytest.approx(m.value)) for m in want.revenue_last_10_min] == [tuple(m) for m in got[currency].revenue_last_10_min]
        assert [(p.product_name, pytest.approx(p.revenue), p.quantity) for p in want.top_products] == [tuple(p) for p in got[currency].top_products]


def test_a_dashboard_restarted_from_the_store(spark, odd):
    got = streams.restart_live_dashboard(spark, odd).first()
    headers, items = read_table(spark, odd, "store_orders").collect(), read_table(spark, odd, "store_order_items").collect()
    new = new_orders(accepted_orders(read_order_events(spark, odd)), read_table(spark, odd, "store_orders")).collect()
    orders = [(h.total_amount, h.customer_id, h.created_at) for h in headers] + [(o.total_amount, o.customer_id, o.created_at) for o in new]
    summary = got.summary
    assert summary.total_orders == len(orders) and summary.unique_customers == len({o[1] for o in orders})
    assert summary.total_revenue == pytest.approx(sum(o[0] for o in orders), abs=0.01)
    minutes = defaultdict(float)
    for total, _, at in orders:
        if at is not None:
            minutes[at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M")] += total
    assert [tuple(m) for m in got.revenue_last_10_min] == [(m, pytest.approx(v)) for m, v in sorted(minutes.items())[-10:]]
    sold = defaultdict(lambda: [0.0, 0, None])
    known = {h.id for h in headers}
    places = [((0, i.order_id, i.id), i) for i in items if i.order_id in known]
    places += [((1, o.created_at, o.partition, o.offset, n), i) for o in new for n, i in enumerate(o["items"])]
    for place, i in places:
        name = sold[i.product_name]
        name[0], name[1], name[2] = name[0] + i.line_total, name[1] + i.quantity, min(name[2] or place, place)
    best = sorted(sold.items(), key=lambda s: (-round(s[1][0], 6), s[1][2]))[:5]
    assert [(p.product_name, p.revenue, p.quantity) for p in got.top_products] == [(n, pytest.approx(v[0]), v[1]) for n, v in best]


def test_orders_are_written_to_state_without_a_lookup_each(spark):
    def settings():
        return {name: spark.conf.get(name, None) for name in STATE_STORE}

    own = settings()
    with state_store(spark):
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
    assert settings() == own
