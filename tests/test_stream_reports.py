"""Reports over stored stream records against plain-Python versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from basketry.operators import metrics as M
from basketry.operators import orders as O
from basketry.operators import quality as Q
from basketry.operators import sequence
from basketry.operators.parse import lake_lines


@pytest.fixture(scope="module")
def raw(spark, odd):
    return spark.read.parquet(odd + "/order_events.parquet")


@pytest.fixture(scope="module")
def rows(raw):
    return [(r.partition, r.offset, r.timestamp, r.value)
            for r in raw.select("partition", "offset", "timestamp", "value").collect()]


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_out_of_order_events(spark, raw, rows, chunk, monkeypatch):
    monkeypatch.setattr(sequence, "DEFAULT_CHUNK", chunk)
    recs = raw.select("partition", "offset", "timestamp").distinct()
    with_max = sequence.prior_max(recs, "timestamp", chunk=chunk)
    got = {(r.partition, r.offset): r.lag_us for r in with_max.where(
        F.col("timestamp") < F.col("prior_max")).select(
        "partition", "offset",
        (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lag_us")).collect()}
    assert got == brute.out_of_order(rows)
    assert Q.out_of_order_events(raw).count() == len(got)


@pytest.mark.parametrize("chunk", [5, 1 << 20])
def test_revenue_minute_runs(spark, raw, rows, chunk, monkeypatch):
    monkeypatch.setattr(sequence, "DEFAULT_CHUNK", chunk)
    import basketry.operators.metrics as metrics
    acc = O.accepted_orders(raw)
    labelled = acc.select("partition", "offset", "total_amount",
                          F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("bucket"))
    prev = sequence.previous_value(labelled, "bucket", chunk=chunk)
    starts = prev.withColumn("_start", F.col("prev").isNull() | (F.col("prev") != F.col("bucket")))
    numbered = sequence.running_count(starts, "_start", "run_no", chunk=chunk)
    got = {}
    for r in numbered.collect():
        g = got.setdefault((r.partition, r.run_no), [r.bucket, r.offset, 0.0, 0])
        g[1] = min(g[1], r.offset)
        g[2] += r.total_amount
        g[3] += 1
    want = brute.minute_runs(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][:2] == w[:2] and got[k][3] == w[3]
        assert got[k][2] == pytest.approx(w[2], rel=1e-9)
    full = {(r.partition, r.run_no): r for r in metrics.revenue_minute_runs(acc).collect()}
    assert set(full) == set(want)


def test_rejected_events_per_day(raw, rows):
    want = defaultdict(lambda: [0, 0, 0])
    for p, o, ts, value in brute.distinct_records(rows):
        valid, strict, _ = brute.check(value)
        w = want[ts.date()]
        w[0] += 1
        w[1] += not valid
        w[2] += not strict
    got = {r.day: [r.records, r.rejected, r.rejected_strict]
           for r in Q.rejected_events_per_day(raw).collect()}
    assert got == dict(want)


def test_duplicate_order_ids(spark, raw, rows, odd):
    stored = {r.order_id for r in spark.read.parquet(odd + "/store_orders.parquet").collect()}
    per = defaultdict(list)
    for p, o, ts, value in brute.distinct_records(rows):
        ok, _, d = brute.check(value)
        if ok:
            per[d["order_id"]].append((ts, value))
    want = {k: (len(v), len({x[1] for x in v}), min(x[0] for x in v), max(x[0] for x in v),
                k in stored) for k, v in per.items() if len(v) >= 2}
    got = {r.order_id: (r.deliveries, r.distinct_values, r.first_ts, r.last_ts, r.in_store)
           for r in Q.duplicate_order_ids(raw, spark.read.parquet(
               odd + "/store_orders.parquet")).collect()}
    assert got == want


class _Obj(list):
    """A JSON object as its (key, value) pairs, repeated keys kept."""


def test_unknown_field_report(raw, rows):
    want = Counter()
    for p, o, ts, value in brute.distinct_records(rows):
        if value is None:
            continue
        try:
            pairs = json.loads(value.decode("utf-8"), object_pairs_hook=_Obj)
        except ValueError:
            continue
        if not isinstance(pairs, _Obj):
            continue
        top = {k for k, _ in pairs}
        for k in top - set(Q.DECLARED_ORDER_KEYS):
            want[("order", k)] += 1
        items = [v for k, v in pairs if k == "items"]
        found = set()
        for it in (items[-1] if items and isinstance(items[-1], list) else []):
            if isinstance(it, _Obj):
                found |= {k for k, _ in it} - set(Q.DECLARED_ITEM_KEYS)
        for k in found:
            want[("item", k)] += 1
    got = {(r.level, r.field_name): r.records for r in Q.unknown_field_report(raw).collect()}
    assert got == dict(want)


def test_dedupe_orders(spark, raw, rows, odd):
    stored = {r.order_id for r in spark.read.parquet(odd + "/store_orders.parquet").collect()}
    acc = brute.accepted(rows)
    got = {(r.partition, r.offset): (r.order_id, r.status) for r in O.dedupe_orders(
        raw, spark.read.parquet(odd + "/store_orders.parquet")).collect()}
    want = {}
    for p, o, ts, value in brute.distinct_records(rows):
        ok, _, d = brute.check(value)
        if ok:
            oid = d["order_id"]
            first = acc[oid][0] == (ts, p, o) and oid not in stored
            want[(p, o)] = (oid, "accepted" if first else "duplicate")
    assert got == want


def test_live_metrics(raw, rows):
    acc = brute.accepted(rows)
    orders = [(key, d, *brute.priced(d)) for key, d in acc.values()]
    per_minute = defaultdict(lambda: [0.0, 0])
    names = {}
    for key, d, items, total in sorted(orders, key=lambda x: x[0]):
        m = per_minute[key[0].strftime("%Y-%m-%d %H:%M")]
        m[0] += total
        m[1] += 1
        for pos, it in enumerate(items):
            n = names.setdefault(it[1], [0.0, 0, (key, pos)])
            n[0] += it[5]
            n[1] += it[4]
    accepted_df = O.accepted_orders(raw)
    got_minutes = {r.bucket: (r.revenue, r.orders)
                   for r in M.revenue_per_minute(accepted_df).collect()}
    assert set(got_minutes) == set(per_minute)
    for b, (rev, n) in per_minute.items():
        assert got_minutes[b][1] == n
        assert got_minutes[b][0] == pytest.approx(rev, rel=1e-9, abs=1e-9)
    ranked = sorted(names.items(), key=lambda kv: (-kv[1][0], kv[1][2]))[:5]
    top = M.top_products(accepted_df).orderBy("rank").collect()
    assert [r.product_name for r in top] == [k for k, _ in ranked]
    assert [r.quantity for r in top] == [v[1] for _, v in ranked]
    snap = M.dashboard_snapshot(accepted_df).collect()[0]
    assert snap.summary.total_orders == len(orders)
    assert snap.summary.unique_customers == len({d["customer_id"] for _, d, _, _ in orders})
    assert snap.summary.total_revenue == pytest.approx(
        sum(t for *_, t in orders), abs=0.006)
    recent = sorted(per_minute)[-10:]
    assert [m.bucket for m in snap.revenue_last_10_min] == recent


def test_revenue_gap_has_one_cause_per_record(raw, rows):
    counts, live, seen, orders = {}, {}, set(), set()
    for partition, offset, ts, value in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        ok, _, doc = brute.check(value)
        if (partition, offset) in seen:
            cause = "copy"
        elif not ok:
            cause = "rejected"
        else:
            cause = "duplicate" if doc["order_id"] in orders else "accepted"
            orders.add(doc["order_id"])
        seen.add((partition, offset))
        key = (ts.date(), cause)
        counts[key] = counts.get(key, 0) + 1
        live[key] = live.get(key, 0) + (brute.priced(doc)[1] if cause == "accepted" else 0)
    got = {(r.day, r.cause): r for r in Q.live_lake_revenue_gap(raw).collect()}
    assert {k: r.records for k, r in got.items()} == counts
    assert all(got[k].live_revenue == pytest.approx(v, rel=1e-9, abs=1e-6) for k, v in live.items())
    lake = lake_lines(raw).where("not isnan(line_total) and abs(line_total) < double('inf')")
    assert sum(r.lake_revenue for r in got.values()) == pytest.approx(lake.agg(F.sum("line_total")).first()[0], rel=1e-9)
