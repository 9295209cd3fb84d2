"""Upkeep of the BI reports over a lake that keeps growing.

A refresh redoes only days that have gained order lines, and those that the
load changed besides:

* the lake only ever gains lines, so a day is new when its number of lines differs
  from the one noted at the last refresh (a count that Parquet footers answer);
* the star takes in those days (see :mod:`basketry.operators.hourly`);
* ``daily_sales`` keeps each day's revenue per customer and per product, and
  the reports are sums over it, so they never read the fact's history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.money import ratio
from basketry.operators.hourly import HourlyLoader
from basketry.sources import store as versions
from basketry.sources.fs import path_exists
from basketry.sources.lake import OrderLake

REVENUE = "decimal(28,2)"
REPORTS = ("revenue_by_country", "top_products_report", "daily_revenue_trend", "category_share")


def runs(days: list[dt.date]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Sorted days as windows [start, end) of days in a row."""
    out: list[list[dt.date]] = []
    for day in days:
        if out and day == out[-1][1]:
            out[-1][1] = day + dt.timedelta(days=1)
        else:
            out.append([day, day + dt.timedelta(days=1)])
    return [tuple(dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in run) for run in out]


def daily_sales(fact: DataFrame) -> DataFrame:
    """Revenue per day and customer, and per day and product: ``order_date, kind, key, revenue``."""
    sides = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("key")) for kind in ("customer", "product")))
    return (fact.select("order_date", "line_total", F.inline(sides)).groupBy("order_date", "kind", "key")
            .agg(F.sum("line_total").cast(REVENUE).alias("revenue")))


class ReportUpkeep:
    """Lake, star, daily sales and reports under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.lake = OrderLake(spark, f"{self.root}/lake")
        self.star = HourlyLoader(spark, f"{self.root}/star")

    def refresh(self) -> set[dt.date]:
        """Bring star and reports up to date with the lake; returns the days redone.

        The count of lines is noted last, so a refresh that died is simply run again.
        """
        lines = self.lake.scan().groupBy("order_date").agg(F.count("*").alias("n")).checkpoint()
        noted = versions.read_current(self.spark, f"{self.root}/noted", "days")
        fresh = lines if noted is None else lines.join(noted, ["order_date", "n"], "left_anti")
        days: set[dt.date] = set()
        for start, end in runs(sorted(r.order_date for r in fresh.collect())):
            days |= self.star.load(self.lake.scan(start, end), start, end)
        if days:
            self._redo(days)
            number = versions.next_sequence(self.spark, f"{self.root}/noted")
            versions.commit(self.spark, f"{self.root}/noted", versions.commit_name(number, "snapshot"), {"days": lines})
        return days

    def _redo(self, days: set[dt.date]) -> None:
        """Work out the daily sales of ``days`` again, then all reports."""
        sales = daily_sales(self.star.fact().where(F.col("order_date").isin(days))).checkpoint()
        path = f"{self.root}/daily_sales"
        sales.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(path)
        for day in days - {r.order_date for r in sales.select("order_date").distinct().collect()}:
            sales.limit(0).drop("order_date").write.mode("overwrite").parquet(f"{path}/order_date={day}")
        for name, report in self._reports(self.spark.read.schema(sales.schema).parquet(path)).items():
            report.write.mode("overwrite").parquet(f"{self.root}/reports/{name}")

    def _reports(self, sales: DataFrame) -> dict[str, DataFrame]:
        """``item, revenue, share`` of each report from the daily sales and the current dimensions."""
        total = F.sum("revenue").cast(REVENUE).alias("revenue")

        def per(kind: str, dimension: DataFrame, name: str) -> DataFrame:
            """Revenue per attribute of a customer or product."""
            sums = sales.where(F.col("kind") == kind).groupBy("key").agg(total)
            return sums.join(dimension, F.col("key") == F.col(f"{kind}_id"), "left").groupBy(F.col(name).alias("item")).agg(total)

        none = F.lit(None).cast("double").alias("share")
        products = sales.where("kind = 'product'")
        best = products.where("key is not null").groupBy(F.col("key").alias("item")).agg(total).where("revenue is not null")
        categories = per("product", self.star.dim_product(), "category")
        # One row per category stands in this window.
        whole = F.sum("revenue").over(Window.partitionBy())
        frames = (per("customer", self.star.dim_customer(), "country").select("item", "revenue", none),
                  best.orderBy(F.desc("revenue"), "item").limit(10).select("item", "revenue", none),
                  products.groupBy(F.col("order_date").cast("string").alias("item")).agg(total).select("item", "revenue", none),
                  categories.select("item", "revenue", F.when(whole != 0, ratio(F.col("revenue"), whole)).alias("share")))
        return dict(zip(REPORTS, frames))

    def reports(self) -> DataFrame:
        """All reports in one table: ``report, item, revenue, share``; no rows before the lake holds lines."""
        if not path_exists(self.spark, f"{self.root}/reports/{REPORTS[-1]}/_SUCCESS"):
            return self.spark.createDataFrame([], f"report string, item string, revenue {REVENUE}, share double")
        parts = (self.spark.read.parquet(f"{self.root}/reports/{name}").select(F.lit(name).alias("report"), "item", "revenue", "share") for name in REPORTS)
        return reduce(DataFrame.unionByName, parts)
