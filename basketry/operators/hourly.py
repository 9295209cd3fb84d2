"""Star loads of any whole hours, whose result never shows how time was cut.

The fact is partitioned by UTC day, and a day that was loaded in pieces by hour
as well.  A load replaces what the fact holds of its window.  An order keeps only the lines of its earliest delivery, wherever
the others lie:

* an order that the fact already holds from before the window stays out of it;
* an order that the fact holds from after the window moves: its later lines go,
  and their partitions are written again without them.

Dimensions follow the newest line of the fact.  Where lines go away, the
attributes they gave are worked out again for their customers and products.

The order ids of a usual window are few, so Spark sends them to the scan of
the fact's id column, and the history itself is never shuffled.

Most orders of a long window were delivered once.  Their lines go from the lake
to the fact as they lie, day by day; only the lines of other orders are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.timefmt import utc_day
from basketry.operators.increment import ATTRIBUTES, BROADCAST_IDS, StarLoader, candidates
from basketry.operators.star import fact_lines, to_fact
from basketry.schemas import LAKE_COLUMNS
from basketry.sources.fs import path_exists

#: Partition columns; a day loaded whole has one partition, of hour ``WHOLE``.
PART, WHOLE = ("order_date", "order_hour"), -1


def repeated_orders(lake: DataFrame) -> DataFrame:
    """``order``, the hashed ids of orders with lines of several times or with equal lines.

    Hashes that meet by chance only add orders.  Each task sends a few bytes per line, and the lines of
    one order have at most 65,536 hashes, so an id that many lines share needs little memory.
    """
    lines = lake.where(F.col("order_id").isNotNull()).select(
        F.xxhash64("order_id").alias("order"), "order_ts", F.shiftright(F.hash(*LAKE_COLUMNS), 16).alias("line"))
    found = lines.groupBy("order").agg(F.min("order_ts").alias("first"), F.max("order_ts").alias("last"),
                                       F.count("*").alias("n"), F.size(F.collect_set("line")).alias("different"))
    return found.where((F.col("first") < F.col("last")) | (F.col("n") > F.col("different"))).select("order")


class HourlyLoader(StarLoader):
    """Keeps a partitioned fact and versioned dimensions under ``root``.

    Nothing is kept in memory between loads, so each may run in a new process.  A load that
    died halfway is made good by running it again.
    """

    def _staged(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows, written beside the tables, so that Spark knows their size and the fact can be replaced."""
        path = f"{self.root}/staged/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _few(self, ids: DataFrame) -> DataFrame:
        """Written ids, to be sent to every executor unless they are very many."""
        return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def _fact(self, window_lake: DataFrame, parts: dict[str, Column], long: bool) -> DataFrame:
        """Fact rows of the window with their partition, those of a partition close together."""
        def fact(lines: DataFrame) -> DataFrame:
            return to_fact(lines, keep=ATTRIBUTES).withColumns(parts)

        if not long:
            return fact(fact_lines(window_lake)).hint("rebalance", *PART)
        repeated = self._few(self._staged("repeated", repeated_orders(window_lake)))
        keyed = window_lake.withColumn("order", F.xxhash64("order_id"))
        once = keyed.where(F.col("order_id").isNotNull()).join(repeated, "order", "left_anti")
        others = keyed.where(F.col("order_id").isNotNull()).join(repeated, "order", "left_semi").select(*LAKE_COLUMNS)
        others = others.unionByName(window_lake.where(F.col("order_id").isNull()).select(*LAKE_COLUMNS))
        return fact(once).unionByName(fact(fact_lines(others)).hint("rebalance", *PART))

    def load(self, window_lake: DataFrame, start: dt.datetime, end: dt.datetime) -> set[dt.date]:
        """Load the lake rows of [start, end), two whole UTC hours (already filtered to it).

        Returns the days of the fact that it wrote.
        """
        first, last = (F.lit(t.astimezone(dt.timezone.utc).replace(tzinfo=None)) for t in (start, end))
        day = utc_day(F.col("order_ts"))
        hour = F.when((day >= first) & (F.date_add(day, 1) <= last), WHOLE).otherwise(F.hour("order_ts"))
        lines = self._staged("lines", self._fact(window_lake, {"order_date": day, "order_hour": hour}, end - start > dt.timedelta(days=1)))
        if not path_exists(self.spark, self.fact_path):
            self._merge_dimensions(lines)
            return self._replace(lines)
        held = self.spark.read.schema(lines.schema).parquet(self.fact_path)
        near = (F.col("order_date") >= F.to_date(first)) & (F.col("order_date") <= F.to_date(last))
        inside = near & (F.col("order_ts") >= first) & (F.col("order_ts") < last)
        met = self._staged("met", self._also_held(held.where(~inside), lines))
        lines = lines.join(self._few(met.where("order_ts < arrived").select("order_id").distinct()), "order_id", "left_anti").select(*held.columns)
        moved = met.where("order_ts > arrived")
        parts = self._staged("parts", held.where(inside).select(*PART).unionByName(moved.select(*PART)).distinct())
        if parts.isEmpty():
            self._merge_dimensions(lines)
            return self._replace(lines)

        touched = held.join(F.broadcast(parts), list(PART), "left_semi")
        stay = touched.where(~inside).join(moved.select("order_id").distinct(), "order_id", "left_anti").select(*held.columns)
        now = lines.unionByName(self._staged("stay", stay))
        # What a line says holds its time, so it can only still be said on the same day.
        same_days = now.join(F.broadcast(parts.select("order_date").distinct()), "order_date", "left_semi")
        gone = self._staged("gone", candidates(touched).subtract(candidates(same_days)).select("kind", "key").distinct())
        rest = candidates(held.join(F.broadcast(parts), list(PART), "left_anti")).join(gone, ["kind", "key"], "left_semi")
        known = self.dimension("dimensions").join(gone, ["kind", "key"], "left_anti")
        self._commit_dimensions(candidates(now).unionByName(known).unionByName(rest))
        days = self._replace(now)
        for date, hour in parts.join(now.select(*PART).distinct(), list(PART), "left_anti").collect():
            now.limit(0).drop(*PART).write.mode("overwrite").parquet(f"{self.fact_path}/order_date={date}/order_hour={hour}")
            days.add(date)
        return days

    @staticmethod
    def _also_held(others: DataFrame, lines: DataFrame) -> DataFrame:
        """Orders of ``lines`` that the fact holds elsewhere too, with both times."""
        arrived = lines.where(F.col("order_id").isNotNull()).select("order_id", F.col("order_ts").alias("arrived")).distinct()
        return others.select("order_id", "order_ts", *PART).join(arrived, "order_id").distinct()

    def _replace(self, rows: DataFrame) -> set[dt.date]:
        """Write the partitions of ``rows`` anew; others stay.  Returns their days."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PART).parquet(self.fact_path))
        return {r.order_date for r in rows.select("order_date").distinct().collect()}
