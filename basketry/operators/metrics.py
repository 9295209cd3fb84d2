"""Live sales metrics over accepted orders.

Input is the frame of :func:`basketry.operators.orders.accepted_orders`:
one row per order id with ``total_amount``, ``created_at``, ``customer_id``,
``currency`` and priced ``items``.  Money in rounded summaries is summed as
exact decimals, so the figures do not depend on partitioning; unrounded
series are double sums.  Every aggregation is partial before its shuffle, so
a hot customer or product only costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import EXACT, exact_part, exact_sum, large_part
from basketry.functions.timefmt import minute_label, minute_start
from basketry.operators.sequence import previous_value, running_count

def summary(accepted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Order count, revenue and average order value (rounded half-up to 2
    places) and distinct customers; zeros on no input when ungrouped."""
    revenue = F.coalesce(F.sum(exact_part(F.col("total_amount"))), F.lit(0).cast(EXACT))
    large = F.sum(large_part(F.col("total_amount")))
    n = F.count(F.lit(1))
    return accepted.groupBy(*by).agg(
        n.alias("total_orders"),
        F.coalesce(revenue.cast("double") + large, F.round(revenue, 2).cast("double"))
        .alias("total_revenue"),
        F.coalesce(F.try_divide(revenue.cast("double") + large, n),
                   F.round(F.try_divide(revenue, n), 2).cast("double"), F.lit(0.0))
        .alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def order_summary_by_currency(accepted: DataFrame) -> DataFrame:
    """The dashboard summary per currency as sent (USD where absent)."""
    return summary(accepted, by=("currency",)).select(
        "currency", F.col("total_orders").alias("orders"),
        F.col("total_revenue").alias("revenue"), "avg_order_value", "unique_customers")


def revenue_per_minute(accepted: DataFrame) -> DataFrame:
    """Unrounded revenue and order count per UTC minute that has orders."""
    return (accepted.groupBy(minute_start(F.col("created_at")).alias("minute_start"))
            .agg(exact_sum(F.col("total_amount")).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .select(minute_label(F.col("minute_start")).alias("bucket"),
                    "minute_start", "revenue", "orders"))


def recent_minutes(per_minute: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest minutes of a per-minute series (a top-k, not a sort)."""
    return per_minute.orderBy(F.desc("minute_start")).limit(n)


def revenue_minute_runs(accepted: DataFrame) -> DataFrame:
    """Runs of consecutive same-minute orders per stream partition.

    Orders are taken in offset order within each partition; a run is a
    maximal stretch with one minute label, so a minute that comes back after
    another opens a new run.  Scans run chunk by chunk (see
    :mod:`basketry.operators.sequence`) instead of one task per partition.
    """
    labelled = accepted.select(
        "partition", "offset", "total_amount",
        minute_label(F.col("created_at")).alias("bucket"))
    with_prev = previous_value(labelled, "bucket")
    starts = with_prev.withColumn(
        "_start", F.col("prev").isNull() | (F.col("prev") != F.col("bucket")))
    numbered = running_count(starts, "_start", "run_no")
    return (numbered.groupBy("partition", "run_no")
            .agg(F.first("bucket").alias("bucket"),
                 F.min("offset").alias("first_offset"),
                 exact_sum(F.col("total_amount")).alias("value"),
                 F.count(F.lit(1)).alias("orders"))
            .select("partition", F.col("run_no").cast("long"), "bucket",
                    "first_offset", "value", "orders"))


def order_items(accepted: DataFrame) -> DataFrame:
    """One row per item of each accepted order, with its list position."""
    return accepted.select(
        "order_id", "created_at", "partition", "offset",
        F.posexplode("items").alias("pos", "item")).select(
        "order_id", "created_at", "partition", "offset", "pos", "item.*")


def basket_size_distribution(accepted: DataFrame) -> DataFrame:
    """Accepted orders and their revenue per item count (0 for empty orders)."""
    return accepted.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("revenue"))


def product_sales(accepted: DataFrame) -> DataFrame:
    """Revenue, quantity, line count and distinct ids per product name."""
    return order_items(accepted).groupBy("product_name").agg(
        exact_sum(F.col("line_total")).alias("revenue"),
        F.try_sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("product_ids"))


def top_products(accepted: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with most revenue, rank 1..k.

    A revenue tie goes to the name whose first item came earlier by
    (timestamp, partition, offset, list position).
    """
    first = F.struct("created_at", "partition", "offset", "pos")
    per_name = order_items(accepted).groupBy("product_name").agg(
        exact_sum(F.col("line_total")).alias("revenue"),
        F.try_sum("quantity").alias("quantity"),
        F.min(first).alias("_first"))
    top = per_name.orderBy(F.desc("revenue"), "_first").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "_first"))
    return top.select(rank.cast("int").alias("rank"), "product_name", "revenue",
                      F.col("quantity").cast("long").alias("quantity"))


def dashboard_snapshot(accepted: DataFrame, minutes: int = 10, k: int = 5) -> DataFrame:
    """The dashboard as one row: summary, last active minutes, top products.

    Each part is an aggregate with one output row; the two lists are built
    from at most ``minutes`` and ``k`` rows, so nothing unbounded is
    collected.
    """
    s = summary(accepted).select(F.struct(
        "total_orders", "total_revenue", "avg_order_value",
        "unique_customers").alias("summary"))
    recent = recent_minutes(revenue_per_minute(accepted), minutes).agg(
        F.sort_array(F.collect_list(F.struct(
            "minute_start", "bucket", F.col("revenue").alias("value")))).alias("m"))
    recent = recent.select(F.transform("m", lambda x: F.struct(
        x.getField("bucket").alias("bucket"),
        x.getField("value").alias("value"))).alias("revenue_last_10_min"))
    top = top_products(accepted, k).agg(
        F.sort_array(F.collect_list(F.struct(
            "rank", "product_name", "revenue", "quantity"))).alias("t"))
    top = top.select(F.transform("t", lambda x: F.struct(
        x.getField("product_name").alias("product_name"),
        x.getField("revenue").alias("revenue"),
        x.getField("quantity").alias("quantity"))).alias("top_products"))
    return combine_one_row_parts(s, recent, top)


def combine_one_row_parts(*parts: DataFrame) -> DataFrame:
    """Put one-row frames side by side: union them with nulls, then take
    each column's single non-null value."""
    names = [p.columns[0] for p in parts]
    types = {p.columns[0]: p.schema.fields[0].dataType for p in parts}
    stacked = None
    for p in parts:
        mine = p.columns[0]
        row = p.select(*[F.col(n) if n == mine else F.lit(None).cast(types[n]).alias(n)
                         for n in names])
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
