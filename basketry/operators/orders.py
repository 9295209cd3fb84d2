"""Accepting orders: first arrival wins, per exact order_id.

An order id is accepted from its first valid record by
``(timestamp, partition, offset)``.  The choice is a ``row_number() = 1``
filter over a window partitioned by ``order_id``, which Spark runs as a
partial per-partition top-1 before the shuffle and a final one after it, so
repeated deliveries never cross the network more than once.  No order id is
hot (deliveries per id are few), so the shuffle is balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.validate import check_records, valid_orders

ARRIVAL = ("created_at", "partition", "offset")


def first_per_order(orders: DataFrame, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """Keep each order_id's first row by ``order`` (whole copies tie; any wins)."""
    w = Window.partitionBy("order_id").orderBy(*order)
    return (orders.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def accepted_orders(raw: DataFrame, strict: bool = False) -> DataFrame:
    """One row per order id: its first valid record, typed and priced."""
    return first_per_order(valid_orders(raw, strict=strict))


def order_totals(accepted: DataFrame) -> DataFrame:
    """Total amount, item count and creation time per accepted order."""
    return accepted.select("order_id", "customer_id", "currency", "item_count",
                           "total_amount", "created_at")


def stored_ids(store_orders: DataFrame) -> DataFrame:
    """Distinct business ids already in the order store."""
    return store_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def dedupe_orders(raw: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Mark every distinct valid record 'accepted' or 'duplicate'.

    A record is accepted when it is the first valid one of its order_id by
    (timestamp, partition, offset) and that id is not already stored.  Only
    the narrow key columns are shuffled.
    """
    return dedupe_checked(check_records(raw, "partition", "offset", "timestamp", "value"), store_orders)


def dedupe_checked(checked: DataFrame, store_orders: DataFrame) -> DataFrame:
    """The same as :func:`dedupe_orders` for records already checked."""
    keys = (checked.filter("valid")
            .select("partition", "offset", "timestamp",
                    "order_id")
            .distinct())
    w = Window.partitionBy("order_id").orderBy("timestamp", "partition", "offset")
    ranked = keys.withColumn("_first", F.row_number().over(w) == 1)
    stored = stored_ids(store_orders).withColumn("_stored", F.lit(True))
    return (ranked.join(stored, "order_id", "left")
            .select("partition", "offset", "order_id",
                    F.when(F.col("_first") & F.col("_stored").isNull(), "accepted")
                    .otherwise("duplicate").alias("status")))


def new_orders(accepted: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Accepted orders whose id the store does not hold yet."""
    return accepted.join(stored_ids(store_orders), "order_id", "left_anti")
