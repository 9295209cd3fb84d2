"""BI measures and reports over the star schema.

The four measures are evaluated under any grouping: revenue is the exact
decimal sum of ``line_total``, orders the distinct non-null ``order_id``
(not additive across groups), average order value their ratio as an
unrounded double, and quantity the exact sum.  Amounts in different
currencies are added unconverted; group by currency for meaningful totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import ratio
from basketry.functions.timefmt import utc_day
from basketry.operators.star import Star


def revenue() -> Column:
    """Exact decimal revenue (nulls skipped; null when none)."""
    return F.sum("line_total").alias("revenue")


def orders() -> Column:
    """Distinct non-null order ids."""
    return F.count_distinct("order_id").alias("orders")


def quantity() -> Column:
    """Exact sum of non-null quantities."""
    return F.sum("quantity").alias("quantity")


def measures(fact: DataFrame, by=(), where: Column | None = None) -> DataFrame:
    """All four measures under ``by`` and an optional filter."""
    src = fact if where is None else fact.where(where)
    return (src.groupBy(*by).agg(revenue(), orders(), quantity())
            .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders"))))


def star_totals(star: Star) -> DataFrame:
    """The four measures over the whole fact."""
    return measures(star.fact).select("revenue", "orders", "avg_order_value", "quantity")


def revenue_by_country(star: Star) -> DataFrame:
    """Revenue, orders and quantity by the customer's (latest) country."""
    f = star.with_customer(star.fact)
    return f.groupBy("country").agg(revenue(), orders(), quantity())


def revenue_by_currency(star: Star) -> DataFrame:
    """The four measures per currency as sent."""
    return measures(star.fact, by=("currency",)).select(
        "currency", "revenue", "orders", "avg_order_value", "quantity")


def measures_by_country_category(star: Star) -> DataFrame:
    """The four measures per (customer country, product category)."""
    # Each join sorts its rows with all their columns, so only those that are measured go in.
    sold = star.fact.select("order_id", "customer_id", "product_id", "quantity", "line_total")
    f = star.with_product(star.with_customer(sold).drop("customer_id")).drop("product_id", "product_name")
    return measures(f, by=("country", "category")).select(
        "country", "category", "revenue", "orders", "avg_order_value", "quantity")


def measures_by_customer(star: Star) -> DataFrame:
    """Per-customer history, including first and last order time."""
    f = star.fact.where(F.col("customer_id").isNotNull())
    return (f.groupBy("customer_id")
            .agg(revenue(), orders(), quantity(),
                 F.min("order_ts").alias("first_order_ts"),
                 F.max("order_ts").alias("last_order_ts"))
            .select("customer_id", "revenue", "orders",
                    ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
                    "quantity", "first_order_ts", "last_order_ts"))


def daily_revenue_trend(star: Star) -> DataFrame:
    """Revenue, orders and quantity per UTC day of order_ts."""
    return (star.fact.groupBy(utc_day(F.col("order_ts")).alias("day"))
            .agg(revenue(), orders(), quantity()))


def hourly_revenue_by_country(star: Star) -> DataFrame:
    """Revenue and orders per UTC hour and customer country."""
    f = star.with_customer(star.fact)
    return (f.groupBy(F.date_trunc("hour", F.col("order_ts")).cast("timestamp_ntz")
                      .alias("hour"), "country")
            .agg(revenue(), orders()))


def _share(part: str, whole: str) -> Column:
    """part / whole as a double; null when the whole is 0 or either null."""
    return F.when(F.col(whole) != 0, ratio(F.col(part), F.col(whole)))


def _shares(per: DataFrame, within: tuple[str, ...], name: str) -> DataFrame:
    """Add ``name``: each grouped row's revenue over its ``within`` total.

    The window runs over already-aggregated rows (one per category in a
    group), so each of its partitions stays small.
    """
    total = F.sum("revenue").over(Window.partitionBy(*within))
    return per.withColumn("_whole", total).withColumn(name, _share("revenue", "_whole")) \
        .drop("_whole")


def _revenue_by_category(star: Star, per: DataFrame, *by: str) -> DataFrame:
    """Revenue per ``by`` and category from rows already summed per product.

    Summing first leaves few rows of any one product to join.
    """
    whole = F.sum("revenue").cast(per.schema["revenue"].dataType)
    named = per.join(star.dim_product.select("product_id", "category"), "product_id", "left")
    return named.groupBy(*by, "category").agg(whole.alias("revenue"))


def category_share(star: Star) -> DataFrame:
    """Each category's share of total revenue (null category is a group)."""
    per = _revenue_by_category(star, star.fact.groupBy("product_id").agg(revenue()))
    return _shares(per, (), "share").select("category", "revenue", "share")


def daily_revenue_by_category(star: Star) -> DataFrame:
    """Revenue per (day, category) and its share of the day's revenue."""
    daily = star.fact.groupBy(utc_day(F.col("order_ts")).alias("day"), "product_id").agg(revenue())
    per = _revenue_by_category(star, daily, "day")
    return _shares(per, ("day",), "share_of_day").select(
        "day", "category", "revenue", "share_of_day")


def category_share_by_country(star: Star) -> DataFrame:
    """Revenue per (country, category) and its share of the country's revenue."""
    sold = star.with_customer(star.fact).groupBy("country", "product_id").agg(revenue())
    per = _revenue_by_category(star, sold, "country")
    return _shares(per, ("country",), "share").select("country", "category", "revenue", "share")


def _daily_revenue(star: Star) -> DataFrame:
    return (star.fact.groupBy(utc_day(F.col("order_ts")).alias("day"))
            .agg(F.coalesce(F.sum("line_total"), F.lit(0).cast("decimal(28,2)"))
                 .alias("revenue")))


def rolling_7day_revenue(star: Star) -> DataFrame:
    """Daily revenue and its trailing 7-day total, gap days included.

    Each day's revenue is fanned out to the 7 days it counts towards and
    summed per target day: a distributed aggregation, no ordered window.
    """
    daily = _daily_revenue(star)
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    fanned = daily.select(F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"),
                          "revenue")
    window_sum = fanned.groupBy("day").agg(F.sum("revenue").alias("revenue_7d"))
    zero = F.lit(0).cast("decimal(28,2)")
    return (days.join(daily, "day", "left").join(window_sum, "day", "left")
            .select("day", F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue"),
                    F.coalesce("revenue_7d", zero).cast("decimal(28,2)").alias("revenue_7d")))


def cumulative_daily_revenue(star: Star) -> DataFrame:
    """Revenue to date per day with sales.

    The running sum is a window over the per-day aggregate, one row per day
    of history, so its single ordered partition stays small.
    """
    daily = _daily_revenue(star)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
                        F.sum("revenue").over(w).cast("decimal(28,2)").alias("revenue_to_date"))


def _top_per_group(per: DataFrame, group: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc("revenue"), "product_id")
    return (per.where(F.col("revenue").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_products_report(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue, keyed by id, with current name
    and category; ties go to the smaller product_id."""
    per = (star.fact.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(revenue(), quantity())
           .where(F.col("revenue").isNotNull()))
    top = per.orderBy(F.desc("revenue"), "product_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id"))
    ranked = top.select(rank.cast("int").alias("rank"), "product_id", "revenue", "quantity").checkpoint()
    # Both broadcasts hold at most k rows.
    named = star.dim_product.join(F.broadcast(ranked.select("product_id")), "product_id", "left_semi")
    return (ranked.join(F.broadcast(named), "product_id", "left")
            .select("rank", "product_id", "product_name", "category", "revenue", "quantity"))


def top_products_by_country(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` product ids by revenue within each customer country."""
    f = star.with_customer(star.fact.where(F.col("product_id").isNotNull()))
    per = f.groupBy("country", "product_id").agg(revenue())
    return _top_per_group(per, "country", k).select("country", "rank", "product_id", "revenue")


def top_products_by_category(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` product ids by revenue within each category, with names."""
    sold = star.fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(revenue())
    per = sold.join(star.dim_product, "product_id", "left")
    return _top_per_group(per, "category", k).select(
        "category", "rank", "product_id", "product_name", "revenue")


def customers_per_country(star: Star) -> DataFrame:
    """Rows of the customer dimension per country."""
    return star.dim_customer.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def daily_new_customers(star: Star) -> DataFrame:
    """Customers per day of their first fact line."""
    first = (star.fact.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("order_ts").alias("_first")))
    return first.groupBy(utc_day(F.col("_first")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def daily_unique_customers(star: Star) -> DataFrame:
    """Distinct customers and orders per day among lines with a customer."""
    return (star.fact.where(F.col("customer_id").isNotNull())
            .groupBy(utc_day(F.col("order_ts")).alias("day"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("order_id").alias("orders")))
