"""Approximate answers for very large history.

Distinct customers use HyperLogLog++ sketches (``approx_count_distinct``),
which merge per task and per shuffle with constant memory per group.  Order
value quantiles use Spark's mergeable percentile summaries.  Product
revenue is a partial-then-final sum per product, which is already bounded
by the number of products, so its top twenty is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import exact_sum
from basketry.functions.timefmt import utc_day

# Relative standard deviation of the sketches: 0.7% asked, 2^15 registers
# (about 0.57%), so a 2% bound is more than three standard deviations away.
SKETCH_RSD = 0.007


def _usable_total() -> F.Column:
    return F.col("line_total").isNotNull() & ~F.isnan("line_total")


def approx_unique_customers(lake: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct non-null customer ids and the exact count of their lines."""
    c = lake.where(F.col("customer_id").isNotNull())
    return c.agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("customers_estimate"),
                 F.count(F.lit(1)).alias("lines"))


def approx_daily_unique_customers(lake: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct customer ids per UTC day of order_ts."""
    return (lake.where(F.col("customer_id").isNotNull())
            .groupBy(utc_day(F.col("order_ts")).alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("customers_estimate")))


def approx_top_products(lake: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` products by the sum of usable line totals (neither null nor NaN)."""
    per = (lake.where(F.col("product_id").isNotNull() & _usable_total())
           .groupBy("product_id").agg(exact_sum(F.col("line_total")).alias("revenue")))
    top = per.orderBy(F.desc("revenue"), "product_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id"))
    return top.select(rank.cast("int").alias("rank"), "product_id", "revenue")


def order_value_quantiles(lake: DataFrame, qs=(0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order value (sum of usable line totals per
    order id); rank error at most 1/accuracy of the order count."""
    values = (lake.where(F.col("order_id").isNotNull() & _usable_total())
              .groupBy("order_id").agg(exact_sum(F.col("line_total")).alias("value")))
    est = values.agg(F.percentile_approx("value", list(qs), accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value")))
        .alias("z")).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))
