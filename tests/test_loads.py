"""Jobs that write: published records, the live store, lake rewrites,
incremental warehouse loads, and the approximate reports' bounds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute
from basketry.operators import increment, orders
from basketry.plans import ingest, star
from basketry.schemas import LAKE_LINE
from basketry.sources.tables import read_lake, read_table


def test_published_records_round_trip(spark, odd):
    out = ingest.publish_order_events(spark, odd).collect()
    rows = spark.read.parquet(odd + "/order_events.parquet").select("value").collect()
    want = []
    for r in rows:
        ok, strict, d = brute.check(r.value)
        if strict:
            items, _ = brute.priced(d)
            want.append({"order_id": d["order_id"], "customer_id": d["customer_id"],
                         "country": d["country"], "currency": d["currency"],
                         "items": [{"product_id": i[0], "product_name": i[1], "category": i[2],
                                    "unit_price": i[3], "quantity": i[4]} for i in items]})
    got = [json.loads(r.value.decode("utf-8")) for r in out]
    assert all(r.key is None for r in out)
    assert sorted(json.dumps(d, sort_keys=True) for d in got) == \
        sorted(json.dumps(d, sort_keys=True) for d in want)


def test_store_live_orders(spark, odd):
    stored = spark.read.parquet(odd + "/store_orders.parquet")
    new = ingest.store_live_orders(spark, odd)
    ids = {r.order_id for r in stored.collect()}
    rows = new.collect()
    assert len(rows) == len({r.order_id for r in rows})
    assert not ids & {r.order_id for r in rows}
    events = spark.read.parquet(odd + "/order_events.parquet")
    acc = brute.accepted([(r.partition, r.offset, r.timestamp, r.value) for r in events.collect()])
    assert {r.order_id for r in rows} == set(acc) - ids
    for r in rows:
        items, total = brute.priced(acc[r.order_id][1])
        assert r.total_amount == pytest.approx(total, rel=1e-12, abs=1e-9)
        assert [(i.product_id, i.quantity) for i in r.items] == [(i[0], i[4]) for i in items]


def test_partition_lake_keeps_every_row(spark, odd):
    out = star.partition_lake_by_day(spark, odd)
    lake = read_lake(spark, odd)
    assert out.count() == lake.count()
    assert out.where(F.col("order_date") != F.to_date("order_ts")).count() == 0


def test_increment_equals_full_load(spark, sf001):
    inc = star.load_star_increment(spark, sf001).drop("order_date")
    full = star.load_star_schema(spark, sf001)
    assert inc.count() == full.count()
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_store_stream_reconciliation(spark, odd):
    from basketry.plans import store

    got = {r.order_id: r for r in store.store_stream_reconciliation(spark, odd).collect()}
    events = spark.read.parquet(odd + "/order_events.parquet")
    acc = brute.accepted([(r.partition, r.offset, r.timestamp, r.value) for r in events.collect()])
    stored = {r.order_id: r for r in spark.read.parquet(odd + "/store_orders.parquet").collect()}
    assert set(got) == set(acc) & set(stored)
    for oid, r in got.items():
        total = brute.priced(acc[oid][1])[1]
        assert r.stream_total == pytest.approx(total, rel=1e-12, abs=1e-9)
        assert r.status == ("mismatch" if abs(stored[oid].total_amount - total) > 0.005 + 1e-9
                            else "match")


def test_incremental_dimensions_equal_full_build(spark, odd):
    import datetime as dt

    from basketry.operators.increment import StarLoader
    from basketry.operators.star import Star
    from basketry.session import run_folder
    from basketry.sources import lake as lake_io

    root = run_folder(spark, "test_increment_dims")
    lake_io.write_lake(read_lake(spark, odd), root + "/lake")
    days = sorted({r.order_date for r in spark.read.parquet(root + "/lake")
                   .select("order_date").distinct().collect()})
    loader = StarLoader(spark, root + "/star")
    # Ascending, then the oldest day again: a backfill that must not replace
    # newer attributes.
    for day in days + days[:1]:
        start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        loader.load(lake_io.scan_lake(spark, root + "/lake", start, end), start.date(), end.date())
    full = Star(read_lake(spark, odd))
    assert loader.dim_customer().exceptAll(full.dim_customer).count() == 0
    assert full.dim_customer.exceptAll(loader.dim_customer()).count() == 0
    assert loader.dim_product().exceptAll(full.dim_product).count() == 0
    assert full.dim_product.exceptAll(loader.dim_product()).count() == 0


def test_normalized_orders_rebuild_to_the_same_orders(spark, odd):
    from basketry.operators import store as S

    stored = S.orders_with_items(spark.read.parquet(odd + "/store_orders.parquet"),
                                 spark.read.parquet(odd + "/store_order_items.parquet"))
    headers, items = S.normalize_orders(stored)
    items = items.join(stored.select(F.col("id").alias("order_id"), F.posexplode("items")
                                     .alias("pos", "i")).select("order_id", "pos", "i.id"),
                       ["order_id", "pos"]).drop("pos")
    rebuilt = S.orders_with_items(headers, items)
    assert rebuilt.exceptAll(stored).count() == 0 and stored.exceptAll(rebuilt).count() == 0


@pytest.mark.parametrize("ids", [0, 100])
def test_orders_of_earlier_days_stay_out_whether_ids_are_broadcast_or_not(spark, tmp_path, monkeypatch, ids):
    monkeypatch.setattr(increment, "BROADCAST_IDS", ids)
    day = lambda d: dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc)
    line = lambda order, d: (order, "u", "x", "USD", "p", "P", "c", 1.0, 1, 1.0, day(d))
    loader = increment.StarLoader(spark, f"{tmp_path}/star")
    for d, names in ((1, ["a", None]), (2, ["a", "b", None]), (3, ["b", "c"]), (2, ["a", "b", None])):
        loader.load(spark.createDataFrame([line(n, d) for n in names], LAKE_LINE), day(d).date(), day(d + 1).date())
    got = sorted((r.order_date.day, r.order_id or "") for r in loader.fact().collect())
    assert got == [(1, ""), (1, "a"), (2, ""), (2, "b"), (3, "c")]
