"""Retention, baskets, attribute histories, rebuilt orders and lake backfills against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from basketry.functions.money import to_decimal
from basketry.operators.parse import lake_lines
from basketry.operators.star import Star
from basketry.plans import star as warehouse
from basketry.plans import store
from basketry.sources.tables import read_lake, read_table


@pytest.fixture(scope="module")
def lines(spark, odd):
    """Fact lines as rows, with their wall time in UTC and their exact total."""
    rows = Star(read_lake(spark, odd)).lines
    return rows.withColumn("at", F.col("order_ts").cast("timestamp_ntz")).withColumn("total", to_decimal(F.col("line_total"))).collect()


def test_customer_retention(spark, odd, lines):
    monday = lambda r: r.at.date() - dt.timedelta(days=r.at.weekday())
    bought = [r for r in lines if r.customer_id is not None]
    cohort = {}
    for r in bought:
        cohort[r.customer_id] = min(cohort.get(r.customer_id, monday(r)), monday(r))
    size, last = Counter(cohort.values()), max(map(monday, bought))
    want = {}
    for week in size:
        for later in range((last - week).days // 7 + 1):
            rows = [r for r in bought if cohort[r.customer_id] == week and monday(r) == week + dt.timedelta(weeks=later)]
            active, totals = len({r.customer_id for r in rows}), [r.total for r in rows if r.total is not None]
            want[week, later] = (size[week], active, active / size[week], sum(totals, Decimal(0)) if totals else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in warehouse.customer_retention(spark, odd).collect()}
    assert got == want and len(got) > 2


def test_products_bought_together(spark, odd, lines):
    baskets = defaultdict(set)
    for r in lines:
        if r.order_id is not None and r.product_id is not None:
            baskets[r.order_id].add(r.product_id)
    sold = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b, key=str.encode), 2))
    want = {(a, b): (n, sold[a], sold[b], pytest.approx(n * len(baskets) / (sold[a] * sold[b]))) for (a, b), n in pairs.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in warehouse.products_bought_together(spark, odd).collect()} == want


def test_dimension_history(spark, odd, lines):
    low = lambda value: tuple((v is not None, (v or "").encode()) for v in value)
    want = set()
    for name, attributes in (("customer", ("country",)), ("product", ("product_name", "category"))):
        values = defaultdict(dict)
        for r in lines:
            if r[f"{name}_id"] is not None:
                value, seen = tuple(r[a] for a in attributes), values[r[f"{name}_id"]]
                seen[r.at] = max(seen.get(r.at, value), value, key=low)
        for key, seen in values.items():
            runs = [(value, next(run)[0]) for value, run in groupby(sorted(seen.items()), key=lambda s: s[1])]
            for (value, start), (_, end) in zip(runs, runs[1:] + [(None, None)]):
                want.add((name, key, *(value + (None, None) if name == "customer" else (None, *value)), start, end))
    got = warehouse.load_dimension_history(spark, odd).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_orders_with_items(spark, odd):
    items = defaultdict(list)
    for i in read_table(spark, odd, "store_order_items").collect():
        items[i.order_id].append(i.asDict())
    want = {h.id: (h.order_id, [{k: v for k, v in i.items() if k != "order_id"} for i in sorted(items[h.id], key=lambda i: i["id"])])
            for h in read_table(spark, odd, "store_orders").collect()}
    assert {r.id: (r.order_id, [i.asDict() for i in r["items"]]) for r in store.orders_with_items(spark, odd).collect()} == want
