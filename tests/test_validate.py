"""Validation and acceptance against a plain-Python statement of the rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from basketry.functions import jsonrules as R
from basketry.operators import orders as O
from basketry.operators import validate as V
from basketry.schemas import STREAM_RECORD


def _records(spark, values):
    """Stream records built by the test; payloads are made up."""
    rows = [(None, None if v is None else v.encode("utf-8"), "orders_raw", 0, i,
             None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, STREAM_RECORD)
    return df.withColumn("timestamp", F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("offset")))


GOOD = {"order_id": "o1", "customer_id": "c1", "country": "US", "currency": "USD",
        "items": [{"product_id": "p1", "product_name": "Mug", "category": "Home",
                   "unit_price": 2.5, "quantity": 2}]}


def _with(**changes):
    d = json.loads(json.dumps(GOOD))
    item = changes.pop("item", None)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    if item:
        for k, v in item.items():
            if v is ...:
                d["items"][0].pop(k)
            else:
                d["items"][0][k] = v
    return json.dumps(d)


CASES = [
    (json.dumps(GOOD), True, True),
    ('{"order_id": "o1"', False, False),
    ("[" + json.dumps(GOOD) + "]", False, False),
    ("", False, False),
    (None, False, False),
    ("  " + json.dumps(GOOD) + "\n", True, True),
    (_with(customer_id=...), False, False),
    (_with(order_id=7), False, False),
    (_with(currency=...), True, False),
    (_with(currency=None), False, False),
    (_with(items=[]), True, True),
    (_with(items=[None]), False, False),
    (_with(items=None), False, False),
    (_with(item={"quantity": "2"}), True, True),
    (_with(item={"quantity": 2.0}), True, True),
    (_with(item={"quantity": 2.5}), False, False),
    (_with(item={"quantity": 3000000000}), True, True),
    (_with(item={"quantity": 2 ** 64}), False, False),
    (_with(item={"quantity": -1}), True, True),
    (_with(item={"quantity": True}), False, False),
    (_with(item={"unit_price": "1.5"}), True, True),
    (_with(item={"unit_price": "abc"}), False, False),
    (_with(item={"unit_price": True}), False, False),
    (_with(item={"category": ...}), False, False),
    (_with(coupon="X1"), True, True),
    (_with(customer_id=""), True, True),
    ('{"order_id": "o1", "order_id": "o2", "customer_id": "c", "country": "US", "items": []}',
     False, False),
    (json.dumps(GOOD).replace("2.5", "NaN"), False, False),
]


def test_rules_cases(spark):
    df = V.validate_orders(_records(spark, [c[0] for c in CASES]))
    got = {r.offset: (r.valid, r.valid_strict, r.reasons) for r in df.collect()}
    for i, (value, valid, strict) in enumerate(CASES):
        assert got[i][:2] == (valid, strict), (value, got[i])
        assert (len(got[i][2]) == 0) == strict
        assert brute.check(None if value is None else value.encode())[:2] == (valid, strict)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_validity_matches_python(spark, folder):
    from conftest import data_dir
    raw = spark.read.parquet(data_dir(folder) + "/order_events.parquet")
    got = {(r.partition, r.offset): (r.valid, r.valid_strict)
           for r in V.validate_orders(raw).collect()}
    rows = raw.select("partition", "offset", "value").collect()
    assert len(got) == len({(r.partition, r.offset) for r in rows})
    for r in rows:
        assert got[(r.partition, r.offset)] == brute.check(r.value)[:2]


def test_order_totals_match_python(spark, odd):
    raw = spark.read.parquet(odd + "/order_events.parquet")
    got = {r.order_id: r for r in O.order_totals(O.accepted_orders(raw)).collect()}
    best = {}
    for r in raw.select("partition", "offset", "timestamp", "value").collect():
        ok, _, d = brute.check(r.value)
        if not ok:
            continue
        key = (r.timestamp, r.partition, r.offset)
        if d["order_id"] not in best or key < best[d["order_id"]][0]:
            best[d["order_id"]] = (key, d)
    assert set(got) == set(best)
    for oid, (key, d) in best.items():
        items, total = brute.priced(d)
        assert got[oid].item_count == len(items)
        assert got[oid].total_amount == pytest.approx(total, rel=1e-12, abs=1e-9)
        assert got[oid].currency == d.get("currency", "USD")
        assert got[oid].created_at == key[0]


def test_usual_records_are_read_as_the_full_check_reads_them(spark, monkeypatch):
    """Made-up payloads; the pattern takes only records that pass every rule, and those give the same row."""
    good = json.dumps(GOOD)
    usual = [good, json.dumps(GOOD, separators=(",", ":")), f" {good}\n", _with(order_id='a"\\\u00e9\n', country="\u00e9"),
             _with(items=[]), _with(items=GOOD["items"] * 5000), _with(item={"unit_price": 0, "quantity": -3}),
             good.replace('"country"', '"coupon": null, "country"').replace("]}", '], "n": 1.5}')]
    unusual = [v for v, _, strict in CASES if not strict] + [
        good + "0", good.replace('"country"', '"order_id": "x", "country"'), good.replace("]}", '], "items": []}'),
        good.replace('"country"', '"n": 1, "country"').replace("]}", '], "n": 2}'), good.replace("Mug", "M\tug"),
        good.replace("2.5", "02.5"), good.replace("2.5", "1e999"), good.replace("Mug", "\\ud83d"),
        _with(item={"quantity": 2 ** 63}), _with(item={"quantity": 2.5}), _with(item={"unit_price": "2.5"})]
    matched = _records(spark, usual + unusual).select("offset", F.col("value").cast("string").rlike(R.USUAL).alias("m"))
    assert {r.offset for r in matched.where("m").collect()} == set(range(len(usual)))

    stored = _records(spark, usual + unusual)
    quick = V.check_records(stored, "partition", "offset")
    monkeypatch.setattr(R, "USUAL", "(?!)")
    full = V.check_records(stored, "partition", "offset")
    assert quick.exceptAll(full).isEmpty() and full.exceptAll(quick).isEmpty()
