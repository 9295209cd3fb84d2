"""What customers do over time and per basket, from fact lines (see :mod:`basketry.operators.star`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import to_decimal
from basketry.functions.timefmt import utc_day, utc_wall_time


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many of the customers won in a week buy again in each later week, and for how much.

    A customer's cohort is the week (from Monday) of the first line.  Every week from the cohort's own to
    the last one of all lines has a row.  Lines without a customer are left out.
    """
    weekly = (lines.where("customer_id is not null")
              .groupBy("customer_id", utc_day(F.date_trunc("week", "order_ts")).alias("week"))
              .agg(F.sum(to_decimal(F.col("line_total"))).alias("revenue")))
    # One row per week stands in a customer's window.
    cohorts = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort_week", "week").agg(
        F.count("*").alias("active"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", F.struct("active", "revenue"))))
    grouped = active.groupBy("cohort_week").agg(by_week.alias("weeks"))
    # One row per cohort stands in this window.
    last = F.max(F.array_max(F.map_keys("weeks"))).over(Window.partitionBy())
    rows = grouped.withColumn("last", last).select(
        "cohort_week", "weeks", F.explode(F.sequence("cohort_week", "last", F.expr("interval 7 days"))).alias("week"))
    customers, now = F.col("weeks")[F.col("cohort_week")]["active"], F.col("weeks")[F.col("week")]
    count = F.coalesce(now["active"], F.lit(0))
    return rows.select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
                       customers.alias("customers"), count.alias("active"),
                       (count.cast("double") / customers).alias("retention"), now["revenue"].alias("revenue"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often they meet than by chance (``lift``).

    An order of n products gives all its n(n-1)/2 pairs.  Lines without an order or a product are left out.
    """
    bought = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct().checkpoint()
    total = bought.agg(F.count_distinct("order_id").alias("n")).first().n
    a, b = (bought.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    for side in "ab":
        sold = bought.groupBy(F.col("product_id").alias(f"product_{side}")).agg(F.count("*").alias(f"orders_{side}"))
        pairs = pairs.join(sold, f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b",
                        (F.col("orders").cast("double") * F.lit(total) / chance).alias("lift"))


def attribute_history(lines: DataFrame, key: str, attributes: tuple[str, ...]) -> DataFrame:
    """Every period in which an id had one value of ``attributes``: ``id``, the attributes, ``valid_from, valid_to``.

    Null is a value like any other.  Where lines of one time differ, the greatest value holds.  A value
    that comes back opens a new period; the last period has no end.
    """
    at = (lines.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), "order_ts")
          .agg(F.max(F.struct(*attributes)).alias("value")))

    def changed(rows: DataFrame, *part: str) -> DataFrame:
        w = Window.partitionBy(*part).orderBy("order_ts")
        new = F.lag("order_ts").over(w).isNull() | ~F.lag("value").over(w).eqNullSafe(F.col("value"))
        return rows.withColumn("new", new).where("new").drop("new")

    # First within each day, so that an id with very many lines comes with few rows into its own window.
    runs = changed(changed(at.withColumn("day", utc_day(F.col("order_ts"))), "id", "day"), "id")
    end = F.lead("order_ts").over(Window.partitionBy("id").orderBy("order_ts"))
    return runs.select("id", "value.*", utc_wall_time(F.col("order_ts")).alias("valid_from"), utc_wall_time(end).alias("valid_to"))
