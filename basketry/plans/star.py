"""Warehouse jobs: star-schema loads and the BI reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import to_decimal
from basketry.operators import customers as C
from basketry.operators import quality as Q
from basketry.operators import reports as R
from basketry.operators import star as ST
from basketry.operators.hourly import HourlyLoader
from basketry.operators.parse import lake_lines
from basketry.operators.upkeep import ReportUpkeep
from basketry.operators.star import Star
from basketry.schemas import FACT_COLUMNS, LAKE_COLUMNS
from basketry.session import ensure_utc, run_folder, shared_root
from basketry.sources import lake as lake_io
from basketry.sources.tables import read_lake, read_order_events
from basketry.sources.warehouse import publish_star

NAMESPACE = "basketry_star"


def _star(spark: SparkSession, folder: str) -> Star:
    ensure_utc(spark)
    return Star(read_lake(spark, folder))


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full load: both dimensions and the fact (partitioned by order date)
    published to the warehouse namespace; returns the fact.

    The three tables are three writes; the fact lines under them (one lake
    shuffle) are checkpointed once rather than recomputed per write.
    """
    ensure_utc(spark)
    star = Star(lines=ST.fact_lines(read_lake(spark, folder)).checkpoint())
    location = run_folder(spark, "load_star_schema") + "/warehouse"
    publish_star(spark, NAMESPACE, {
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "fact_order_item": star.fact_with_date(),
    }, location=location, partitions={"fact_order_item": ["order_date"]},
        namespace_location=f"{shared_root(spark)}/basketry/warehouse/{NAMESPACE}.db")
    return spark.table(f"{NAMESPACE}.fact_order_item").select(*FACT_COLUMNS)


def load_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a customer had one country, or a product one name and category.

    Both histories are published beside the star's tables.  They are built from the whole lake, so lines
    that reach it late correct earlier periods.
    """
    ensure_utc(spark)
    lines = ST.fact_lines(read_lake(spark, folder)).checkpoint()
    parts = {"customer": ("country",), "product": ("product_name", "category")}
    publish_star(spark, NAMESPACE, {f"{name}_history": C.attribute_history(lines, f"{name}_id", attributes) for name, attributes in parts.items()},
                 location=run_folder(spark, "load_dimension_history") + "/warehouse",
                 namespace_location=f"{shared_root(spark)}/basketry/warehouse/{NAMESPACE}.db")
    both = (spark.table(f"{NAMESPACE}.{name}_history").withColumn("dimension", F.lit(name)) for name in parts)
    return next(both).unionByName(next(both), allowMissingColumns=True).select(
        "dimension", "id", "country", "product_name", "category", "valid_from", "valid_to")


def partition_lake_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the lake into day partitions, every row kept."""
    ensure_utc(spark)
    out = run_folder(spark, "partition_lake_by_day") + "/lake"
    lake_io.write_lake(read_lake(spark, folder), out)
    return spark.read.parquet(out).select(*LAKE_COLUMNS, "order_date")


def load_star_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lake one UTC day at a time, ascending, then one day again.

    The lake is first partitioned by day so each increment reads only its
    window's folders; each increment replaces its days in the fact and
    merges the dimensions (a newer order time wins).
    """
    from basketry.operators.increment import StarLoader

    ensure_utc(spark)
    root = run_folder(spark, "load_star_increment")
    lake_path = root + "/lake"
    lake_io.write_lake(read_lake(spark, folder), lake_path)
    days = [r[0] for r in spark.read.parquet(lake_path).select("order_date")
            .distinct().orderBy("order_date").collect()]
    loader = StarLoader(spark, root + "/star")
    for day in days + days[:1]:
        start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
        loader.load(lake_io.scan_lake(spark, lake_path, start, start + dt.timedelta(days=1)),
                    start.date(), (start + dt.timedelta(days=1)).date())
    return loader.fact()


def load_star_hourly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Backfill all but the lake's last day, then load that day hour by hour, and its first hour again.

    ``root`` names the folder that keeps fact and dimensions; each load finds there all it needs.
    """
    ensure_utc(spark)
    lake, root = read_lake(spark, folder), root or run_folder(spark, "load_star_hourly") + "/star"
    first, last = lake.agg(F.date_trunc("hour", F.min("order_ts")), F.date_trunc("day", F.max("order_ts"))).first()
    if first is None:
        return Star(lake).fact_with_date()
    first, last = (t.astimezone(dt.timezone.utc) for t in (first, last))
    hours = [last + dt.timedelta(hours=h) for h in range(25)]
    for start, end in [(min(first, last), last), *zip(hours, hours[1:]), (hours[0], hours[1])]:
        window = lake.where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end)))
        HourlyLoader(spark, root).load(window, start, end)
    return HourlyLoader(spark, root).fact()


def refresh_bi_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The scheduled refresh: new order lines join the lake, then the star and four BI reports follow.

    ``root`` names the folder that keeps lake, star and reports; a further run with nothing new
    changes nothing.  Here the history is taken in first and the stored stream records after it.
    """
    ensure_utc(spark)
    kept = ReportUpkeep(spark, root or run_folder(spark, "refresh_bi_reports"))
    for number, lines in enumerate((read_lake(spark, folder), lake_lines(read_order_events(spark, folder))), 1):
        kept.lake.add(lines, sequence=number)
        kept.refresh()
    return kept.reports()


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: each customer's country from their latest order line."""
    return _star(spark, folder).dim_customer


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: each product's name and category from its latest order line."""
    return _star(spark, folder).dim_product


def star_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct orders, average order value and quantity over the whole fact."""
    return R.star_totals(_star(spark, folder))


def enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact line with its customer's current country and its product's current name
    and category.
    """
    return ST.enriched_order_lines(_star(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and quantity by the customer's current country."""
    return R.revenue_by_country(_star(spark, folder))


def top_products_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most revenue, keyed by id, with current name and category."""
    return R.top_products_report(_star(spark, folder))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and quantity per UTC day with sales."""
    return R.daily_revenue_trend(_star(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product category's share of total revenue."""
    return R.category_share(_star(spark, folder))


def measures_by_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures on a customer country by product category matrix."""
    return R.measures_by_country_category(_star(spark, folder))


def measures_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer revenue, orders, average order value, quantity and first and last order
    time.
    """
    return R.measures_by_customer(_star(spark, folder))


def hourly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per UTC hour and customer country."""
    return R.hourly_revenue_by_country(_star(spark, folder))


def daily_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per category with its share of the day."""
    return R.daily_revenue_by_category(_star(spark, folder))


def rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and its trailing seven-day total over every day of the fact's span."""
    return R.rolling_7day_revenue(_star(spark, folder))


def cumulative_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue to date for each day with sales."""
    return R.cumulative_daily_revenue(_star(spark, folder))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products within each customer country."""
    return R.top_products_by_country(_star(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products within each category."""
    return R.top_products_by_category(_star(spark, folder))


def category_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How each customer country's revenue splits across categories."""
    return R.category_share_by_country(_star(spark, folder))


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures per currency, the grouping in which sums are meaningful."""
    return R.revenue_by_currency(_star(spark, folder))


def customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers the customer dimension places in each country."""
    return R.customers_per_country(_star(spark, folder))


def daily_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose first order line falls on each day."""
    return R.daily_new_customers(_star(spark, folder))


def daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct customers and orders per day."""
    return R.daily_unique_customers(_star(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose lines name several countries (trimmed, case-folded), with the one
    kept.
    """
    star = _star(spark, folder)
    return Q.customer_country_conflicts(star.lines, star.dim_customer)


def product_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids sold under more than one name or category."""
    return Q.product_attribute_conflicts(_star(spark, folder).lines)


def product_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product names shared by several product ids, which the dashboard merges."""
    star = _star(spark, folder)
    lines = star.lines.select("product_id", "product_name",
                              to_decimal(F.col("line_total")).alias("line_total"))
    return Q.product_name_collisions(lines)


def lake_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row, null and NaN counts for every lake column."""
    ensure_utc(spark)
    return Q.lake_null_audit(read_lake(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each week come back in later weeks, and what they spend."""
    return C.customer_retention(_star(spark, folder).lines)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy in the same order, and how much more often than by chance."""
    return C.products_bought_together(_star(spark, folder).lines)
