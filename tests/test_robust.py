"""Odd input that must not stop or mislead the jobs: huge amounts, trailing text, restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from basketry.operators import quality
from basketry.operators.increment import StarLoader
from basketry.operators.orders import accepted_orders
from basketry.operators.validate import validate_orders
from basketry.schemas import LAKE_LINE, STREAM_RECORD

T0 = dt.datetime(2026, 3, 1, 12)


def order(i, price=1.0, quantity=1):
    return {"order_id": f"o{i}", "customer_id": "c", "country": "DE", "currency": "EUR",
            "items": [{"product_id": "p", "product_name": "n", "category": "k", "unit_price": price, "quantity": quantity}]}


def records(spark, values):
    rows = [(None, v if isinstance(v, (bytes, type(None))) else v.encode(), "t", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, STREAM_RECORD)


def test_text_beside_the_order_is_rejected(spark):
    # Deliberately corrupted texts, made up for this test.
    good = json.dumps(order(1))
    values = [good, f" {good}\n", good + good, good + " xyz", good + "] [", f"{good},{good}", good.encode() + b"\xff", "", None,
              *(json.dumps(order(1, p)) for p in ("1.5", "1e3", "1.5d", "0x1p3", "NaN"))]
    got = {r.offset: r.valid for r in validate_orders(records(spark, values)).collect()}
    assert [i for i in sorted(got) if got[i]] == [0, 1, 9, 10]


def test_dimensions_grow_when_each_day_is_a_new_process(spark):
    root = tempfile.mkdtemp(prefix="daily-")
    for d in range(3):
        day = dt.date(2026, 1, 1 + d)
        at = dt.datetime(2026, 1, 1 + d, 10)
        rows = [(f"o{d}", f"c{d}", "DE", "EUR", "p", f"name {d}", "k", 1.0, 1, 1.0, at)]
        StarLoader(spark, root).load(spark.createDataFrame(rows, LAKE_LINE), day, day + dt.timedelta(days=1))
    loaded = StarLoader(spark, root)
    assert {r.customer_id for r in loaded.dim_customer().collect()} == {"c0", "c1", "c2"}
    assert [r.product_name for r in loaded.dim_product().collect()] == ["name 2"]


def test_unknown_fields_of_records_with_nan_count(spark):
    text = json.dumps(order(1, float("nan")) | {"channel": "app"})
    assert [(r.level, r.field_name, r.records) for r in quality.unknown_field_report(records(spark, [text])).collect()] == [("order", "channel", 1)]
