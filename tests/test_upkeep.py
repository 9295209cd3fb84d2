"""Refreshed reports against reports built from the whole lake."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.operators import reports as R
from basketry.operators.parse import lake_lines
from basketry.operators.star import Star
from basketry.operators.upkeep import ReportUpkeep
from basketry.plans.star import refresh_bi_reports
from basketry.sources.tables import read_lake, read_order_events


def test_refreshed_reports_equal_a_rebuild(spark, odd, tmp_path):
    got = {(r.report, r.item): (r.revenue, r.share) for r in refresh_bi_reports(spark, odd, str(tmp_path)).collect()}
    star = Star(lines=read_lake(spark, odd).unionByName(lake_lines(read_order_events(spark, odd))).transform(lambda lake: Star(lake).lines).checkpoint())
    want = {("revenue_by_country", r.country): (r.revenue, None) for r in R.revenue_by_country(star).collect()}
    want |= {("top_products_report", r.product_id): (r.revenue, None) for r in R.top_products_report(star).collect()}
    want |= {("daily_revenue_trend", str(r.day)): (r.revenue, None) for r in R.daily_revenue_trend(star).collect()}
    want |= {("category_share", r.category): (r.revenue, r.share) for r in R.category_share(star).collect()}
    assert got == want

    kept = ReportUpkeep(spark, str(tmp_path))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert kept.refresh() == set()
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == files
    # One late line redoes its day alone.
    late = read_lake(spark, odd).orderBy("order_ts").limit(1).withColumn("order_id", F.lit("made up"))
    kept.lake.add(late)
    assert kept.refresh() == {late.select(F.to_date("order_ts")).first()[0]}
