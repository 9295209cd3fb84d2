"""Streaming jobs run end to end over the sample tables, against batch
operators or plain-Python statements."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from basketry.operators import metrics as M
from basketry.operators.orders import accepted_orders
from basketry.operators.parse import flatten_order_lines, parse_order_events
from basketry.operators.validate import rejected_records
from basketry.plans import streams


@pytest.fixture(scope="module")
def raw(spark, odd):
    return spark.read.parquet(odd + "/order_events.parquet")


def test_gate_quarantine_is_the_rejected_records(spark, raw, odd):
    got = streams.stream_validate_orders(spark, odd)
    want = rejected_records(raw)
    assert got.count() == want.count()
    assert got.select("partition", "offset").exceptAll(
        want.select("partition", "offset")).count() == 0
    assert got.where(F.size("reasons") == 0).count() == 0
    assert got.where(F.col("value").isNull()).count() == raw.where(
        F.col("value").isNull()).count()


def test_live_store_stream(spark, raw, odd):
    got = {r.order_id: r for r in streams.stream_live_orders(spark, odd).collect()}
    stored = {r.order_id for r in spark.read.parquet(odd + "/store_orders.parquet").collect()}
    acc = {r.order_id for r in accepted_orders(raw).collect()}
    assert set(got) == acc - stored


def test_aggregates_topic_holds_each_minute(spark, raw, odd):
    got = {r.key: json.loads(r.value.decode()) for r in streams.publish_aggregates(spark, odd).collect()}
    want = {r.bucket: r for r in M.revenue_per_minute(accepted_orders(raw)).collect()}
    assert set(got) == set(want)
    for k, v in got.items():
        assert v["bucket"] == k and v["orders"] == want[k].orders
        assert v["revenue"] == pytest.approx(want[k].revenue, rel=1e-9, abs=1e-9)


def test_unique_customers_stream(spark, raw, odd):
    got = streams.stream_unique_customers(spark, odd).first().unique_customers
    rows = raw.select("value").collect()
    want = {brute.check(r.value)[2]["customer_id"] for r in rows if brute.check(r.value)[0]}
    assert got == len(want)


def test_summary_and_minutes_stream(spark, raw, odd):
    acc = accepted_orders(raw)
    s = streams.stream_summary(spark, odd).first()
    assert s.orders == acc.count()
    total = acc.agg(F.sum("total_amount")).first()[0]
    assert s.revenue == pytest.approx(total, rel=1e-9)
    m = streams.stream_minute_revenue(spark, odd).orderBy("minute_start").collect()
    want = M.recent_minutes(M.revenue_per_minute(acc), 10).orderBy("minute_start").collect()
    assert [(r.bucket, r.orders) for r in m] == [(r.bucket, r.orders) for r in want]
    top = streams.stream_top_products(spark, odd).orderBy("rank").collect()
    want_top = M.top_products(acc).orderBy("rank").collect()
    assert [(r.product_name, r.quantity) for r in top] == \
        [(r.product_name, r.quantity) for r in want_top]


def test_dedupe_within_horizon_keeps_ids_apart(spark, odd):
    got = streams.stream_dedupe_within_horizon(spark, odd)
    per = got.groupBy("order_id").agg(F.collect_list("created_at").alias("ts")).collect()
    for r in per:
        ts = sorted(r.ts)
        assert all((b - a).total_seconds() > 3600 for a, b in zip(ts, ts[1:]))


def _permissive(value: bytes | None):
    """The lake job's reading of one record, for plain cases: dict or None."""
    if not value:
        return None
    try:
        d = json.loads(value.decode("utf-8"))
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def test_flatten_matches_python_reading(spark, raw):
    want = []
    for r in raw.select("value").collect():
        d = _permissive(r.value)
        if d is None or not isinstance(d.get("items"), list):
            continue
        for it in d["items"]:
            it = it if isinstance(it, dict) else {}
            q = it.get("quantity")
            q = q if isinstance(q, int) and not isinstance(q, bool) and -2**31 <= q < 2**31 else None
            pid = it.get("product_id")
            want.append((pid if isinstance(pid, str) or pid is None else "other", q))
    lines = flatten_order_lines(parse_order_events(raw)).collect()
    got = [(x.product_id if x.product_id is None or not x.product_id[:1].isdigit()
            else "other", x.quantity) for x in lines]
    assert sorted(got, key=repr) == sorted(want, key=repr)
