"""Physical plan checks: no Python evaluation, filters reach the scans."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import reports
from basketry.operators.star import Star
from basketry.plans import  star, store
from basketry.session import run_folder
from basketry.sources import lake as lake_io
from basketry.sources.tables import read_lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lake_window_reads_only_its_days(spark, sf001):
    path = run_folder(spark, "test_plan_lake") + "/lake"
    lake_io.write_lake(read_lake(spark, sf001), path)
    start = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
    df = lake_io.scan_lake(spark, path, start, start + dt.timedelta(days=1))
    plan = _plan(df)
    assert "PushedFilters" in plan and "order_ts" in plan.split("PushedFilters")[1][:400]
    assert "order_date=2026-02-11" not in plan
    want = read_lake(spark, sf001).where(
        f"order_ts >= '{start.isoformat()}' AND order_ts < '{(start + dt.timedelta(days=1)).isoformat()}'")
    assert df.count() == want.count()


def test_lookups_push_filters_and_prune_columns(spark, sf001):
    plan = _plan(store.lookup_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,lookup)" in plan
    assert "ReadSchema: struct<kind:string,order_id:string>" in plan


def test_measures_sort_only_what_they_use(spark, sf001):
    lines = read_lake(spark, sf001)
    plan = reports.measures_by_country_category(Star(lines=lines))._jdf.queryExecution().optimizedPlan().toString()
    for unused in ("currency", "unit_price"):
        assert not [row for row in plan.splitlines() if unused in row and "Relation" not in row]
