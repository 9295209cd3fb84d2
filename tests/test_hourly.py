"""Warehouse loads of hours against the full build, however time is cut."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.operators.hourly import PART, HourlyLoader, repeated_orders
from basketry.operators.star import Star
from basketry.schemas import LAKE_LINE
from basketry.sources.tables import read_lake

UTC = dt.timezone.utc


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def same_star(loader, lake):
    """Fact and dimensions equal those built from the whole lake."""
    full = Star(lake)
    assert rows(loader.fact()) == rows(full.fact_with_date())
    assert rows(loader.dim_customer()) == rows(full.dim_customer)
    assert rows(loader.dim_product()) == rows(full.dim_product)


def test_any_order_of_windows_gives_the_full_build(spark, tmp_path):
    # Made-up orders; "a" and "b" come again later with other attributes.
    def line(order, hour, customer="c", country="x", product="p", name="n", minute=0):
        return (order, customer, country, "USD", product, name, "k", 1.5, 2, 3.0, dt.datetime(2026, 1, 1 + hour // 24, hour % 24, minute, tzinfo=UTC))

    lines = [line("a", 30, country="late", name="late"), line("a", 5, country="early"), line("b", 23, product="q"), line("b", 24, product="q", name="again"),
             line("b", 23, product="r", minute=0), line(None, 5), line(None, 30, customer=None), line("d", 5, country="between", minute=30), line("e", 31)]
    lake = spark.createDataFrame(lines, LAKE_LINE)
    day = dt.datetime(2026, 1, 1, tzinfo=UTC)

    def load(root, start, end, source=lake):
        start, end = day + dt.timedelta(hours=start), day + dt.timedelta(hours=end)
        HourlyLoader(spark, root).load(source.where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end))), start, end)

    # Later hours first: the earlier deliveries of "a" and "b" then move them, and two hours end up empty.
    root = str(tmp_path / "backwards")
    for start, end in ((30, 31), (24, 48), (6, 24), (0, 6), (0, 6)):
        load(root, start, end)
    same_star(HourlyLoader(spark, root), lake)
    # A line that reaches the lake after its hour was loaded comes in when the hour is loaded again.
    root = str(tmp_path / "again")
    load(root, 0, 48, lake.where("order_id != 'd' or order_id is null"))
    load(root, 5, 6)
    same_star(HourlyLoader(spark, root), lake)


def test_a_backfill_and_hours_equal_the_full_build(spark, sf001, tmp_path):
    lake, root = read_lake(spark, sf001), str(tmp_path)
    cuts = [dt.datetime(*day, tzinfo=UTC) for day in ((2025, 12, 1), (2026, 2, 27), (2026, 2, 27, 9), (2026, 3, 2))]
    for start, end in [*zip(cuts, cuts[1:]), (cuts[1], cuts[2])]:
        HourlyLoader(spark, root).load(lake.where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end))), start, end)
    same_star(HourlyLoader(spark, root), lake)


def test_history_is_not_shuffled(spark, sf001, tmp_path):
    fact = Star(read_lake(spark, sf001)).fact_with_date().withColumn("order_hour", F.hour("order_ts"))
    fact.write.parquet(str(tmp_path / "fact"))
    fact.limit(500).write.parquet(str(tmp_path / "few"))
    held, few = (spark.read.parquet(str(tmp_path / name)) for name in ("fact", "few"))
    plan = HourlyLoader._also_held(held, few)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lines_of_orders_delivered_once_are_not_shuffled(spark, sf001, tmp_path):
    lake = read_lake(spark, sf001)
    parts = dict(zip(PART, (F.to_date("order_ts"), F.hour("order_ts"))))
    plan = HourlyLoader(spark, str(tmp_path))._fact(lake, parts, long=True)._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert plan[0].startswith("Union")
    once = [line for line in plan[1:] if line.startswith(":")]
    assert any("FileScan" in line for line in once)
    assert not any(word in line for line in once for word in ("Aggregate", "Window", "SortMergeJoin", "Exchange", "Rebalance"))


def test_repeated_orders(spark):
    # Made-up lines: "late" comes again later, "twice" has equal lines, "plain" two different ones.
    def line(order, minute=0, quantity=1):
        return (order, "c", "x", "USD", "p", "n", "k", 1.5, quantity, 1.5 * quantity, dt.datetime(2026, 1, 1, 0, minute, tzinfo=UTC))

    lines = [line("late"), line("late", 5), line("twice"), line("twice"), line("plain"), line("plain", quantity=2), line("single"), line(None), line(None)]
    ids = spark.createDataFrame([("late",), ("twice",)], "order_id string").select(F.xxhash64("order_id"))
    assert rows(repeated_orders(spark.createDataFrame(lines, LAKE_LINE))) == rows(ids)
