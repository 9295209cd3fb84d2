"""Incremental, retry-safe star loads from a day-partitioned lake.

Each load covers a half-open window of whole UTC days:

* fact: the window's lines become fact lines (distinct rows, each order
  id's earliest delivery), minus order ids the fact already holds on an
  earlier day, so an order first delivered on an earlier day stays out of
  later ones.  Only the window's ``order_date`` partitions are overwritten.
* dimensions: the window's candidates are merged with the current ones by
  the greatest ``(order_ts, attributes)``, so a newer order wins and a
  backfill never replaces newer attributes.  The dimension state keeps that
  ``order_ts`` and is written as a new committed version.

Loading the same window twice gives the same tables: the fact days are
replaced, and the dimension merge is idempotent.

Finding order ids held on earlier days reads the fact's ``order_id`` column
for all earlier days, but shuffles only the ids that the window has too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.timefmt import utc_day
from basketry.operators.star import fact_lines, to_fact
from basketry.schemas import FACT_COLUMNS
from basketry.sources import store as versions
from basketry.sources.fs import path_exists


# Lake attributes kept beside the fact columns in the loader's fact folders,
# so the dimension merge reads them back instead of recomputing the lines.
ATTRIBUTES = ("country", "product_name", "category")
# Order ids of a window that are sent to every executor; with more, the fact's history is shuffled.
BROADCAST_IDS = 4_000_000


def candidates(lines: DataFrame) -> DataFrame:
    """What each line says about its customer and its product: ``kind, key, a, b, order_ts``."""
    cust = (lines.where(F.col("customer_id").isNotNull())
            .select(F.lit("customer").alias("kind"), F.col("customer_id").alias("key"),
                    F.col("country").alias("a"), F.lit(None).cast("string").alias("b"),
                    "order_ts"))
    prod = (lines.where(F.col("product_id").isNotNull())
            .select(F.lit("product").alias("kind"), F.col("product_id").alias("key"),
                    F.col("product_name").alias("a"), F.col("category").alias("b"),
                    "order_ts"))
    return cust.unionByName(prod)


class StarLoader:
    """Keeps a fact folder and versioned dimensions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fact_path = f"{root}/fact_order_item"
        self.dims_root = f"{root}/dimensions"

    def fact(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path).select(*FACT_COLUMNS, "order_date")

    def dimension(self, name: str) -> DataFrame | None:
        return versions.read_current(self.spark, self.dims_root, name)

    def load(self, window_lake: DataFrame, start: dt.date, end: dt.date) -> None:
        """Load the lake rows of [start, end) (already filtered to it)."""
        lines = fact_lines(window_lake)
        if path_exists(self.spark, self.fact_path):
            earlier = self.fact().where(F.col("order_date") < F.lit(start))
            earlier = earlier.where(F.col("order_id").isNotNull()).select("order_id")
            ids = window_lake.select("order_id").distinct()
            if ids.count() <= BROADCAST_IDS:
                earlier = earlier.join(F.broadcast(ids), "order_id", "left_semi").distinct()
            lines = lines.join(earlier, "order_id", "left_anti")
        facts = to_fact(lines, keep=ATTRIBUTES).withColumn("order_date", utc_day(F.col("order_ts")))
        folders = []
        for i in range((end - start).days):
            day = start + dt.timedelta(days=i)
            folder = f"{self.fact_path}/order_date={day.isoformat()}"
            # Each day is its own folder, so the read of earlier days above
            # never overlaps the folder being replaced.
            facts.where(F.col("order_date") == F.lit(day)).drop("order_date") \
                .write.mode("overwrite").parquet(folder)
            folders.append(folder)
        written = self.spark.read.option("basePath", self.fact_path).parquet(*folders)
        self._merge_dimensions(written)

    def _merge_dimensions(self, lines: DataFrame) -> None:
        """Merge the window's candidates into the dimension state.

        Both dimensions live in one table keyed by (``kind``, ``key``) with up
        to two attributes, so a load merges them in one aggregation and one
        write.  The winner is the greatest (order_ts, attributes): the newest
        line, ties broken as in the full build.
        """
        rows, old = candidates(lines), self.dimension("dimensions")
        self._commit_dimensions(rows if old is None else rows.unionByName(old))

    def _commit_dimensions(self, rows: DataFrame) -> None:
        """Write the greatest candidate of each key as the new dimension state."""
        merged = rows.groupBy("kind", "key").agg(
            F.max(F.struct("order_ts", "a", "b")).alias("w")).select(
            "kind", "key", "w.a", "w.b", "w.order_ts")
        # Numbered from what is committed, so a new process goes on where the last one ended.
        number = versions.next_sequence(self.spark, self.dims_root)
        versions.commit(self.spark, self.dims_root, versions.commit_name(number, "snapshot"),
                        {"dimensions": merged})

    def dim_customer(self) -> DataFrame:
        d = self.dimension("dimensions")
        return d.where(F.col("kind") == "customer").select(
            F.col("key").alias("customer_id"), F.col("a").alias("country"))

    def dim_product(self) -> DataFrame:
        d = self.dimension("dimensions")
        return d.where(F.col("kind") == "product").select(
            F.col("key").alias("product_id"), F.col("a").alias("product_name"),
            F.col("b").alias("category"))
