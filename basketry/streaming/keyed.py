"""Signed changes to the accepted orders, from keyed state in Spark's state store.

An order id is accepted from its first valid record by ``(created_at, partition, offset)``.  Records
arrive out of that order, so a later micro-batch can bring one that beats the record already counted.
Each micro-batch therefore gives signed rows: ``+1`` for an id's new first record and ``-1`` for the one
it replaces.  Any sum over them equals the sum over the accepted orders.

The first record of each id is the state of a streaming aggregation and lies in RocksDB, so a micro-batch
looks up only the ids it brings.  Replaced records are few; they are read back from the stored changes of the
micro-batches since their ids were first seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.orders import first_per_order
from basketry.operators.store import orders_with_items

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A row count would cost a lookup for every order written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Arrival of an order that was stored before the stream (ahead of any record), and the micro-batch it counts in.
BEFORE_ALL = -(1 << 63)
STORED = -1


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, outside the heap; the session's own choice stays."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sold_items() -> Column:
    """What the dashboard needs of an order's items."""
    return F.transform("items", lambda i: F.struct(*(i[c].alias(c) for c in ("product_name", "line_total", "quantity")))).alias("items")


def first_records(orders: DataFrame, scope: Column, stored: DataFrame | None = None) -> DataFrame:
    """Streamed valid orders as changes of sign 1: the ids whose first record so far came with this micro-batch.

    ``scope`` is the group of a dashboard that an order belongs to.  Orders whose ``order_id`` is in
    ``stored`` are repeats.  ``seen`` is the time of the micro-batch, ``since`` that of the id's earliest
    one, and ``again`` tells ids that an earlier micro-batch brought too.
    """
    if stored is not None:
        orders = orders.join(stored.select("order_id"), "order_id", "left_anti")
    # One value for all rows of a micro-batch, and the same one if it is replayed.
    now = F.unix_micros(F.current_timestamp())
    record = F.struct(F.unix_micros("created_at").alias("at"), F.col("partition").cast("long").alias("partition"),
                      F.col("offset").cast("long").alias("offset"), "seen", scope.alias("scope"),
                      "customer_id", "total_amount", _sold_items())
    first = (orders.withColumn("seen", now).select("order_id", "seen", record.alias("record")).groupBy("order_id")
             .agg(F.min("record").alias("first"), F.min("seen").alias("since"), F.max("seen").alias("until")))
    return first.withColumn("now", now).where(F.col("first.seen") == F.col("now")).select(
        "first.scope", "order_id", "first.customer_id", "first.at", "first.partition", "first.offset",
        F.timestamp_micros("first.at").alias("created_at"), "first.total_amount", "first.items", F.lit(1).alias("sign"),
        "first.seen", "since", ((F.col("since") != F.col("now")) | (F.col("until") != F.col("now"))).alias("again"))


def replaced_records(new: DataFrame, earlier: DataFrame) -> DataFrame | None:
    """Changes of sign -1 for the records that ``new`` first records replace, if any.

    ``earlier`` has the changes of all earlier micro-batches.
    """
    again = new.where("again")
    since = again.agg(F.min("since")).first()[0]
    if since is None:
        return None
    counted = earlier.where((F.col("sign") == 1) & (F.col("seen") >= since)).join(again.select("order_id"), "order_id", "left_semi")
    # An id's first record only ever moves ahead, so the earliest is the one that counts.
    return first_per_order(counted, ("at", "partition", "offset")).withColumn("sign", F.lit(-1)).select(*new.columns)


def stored_changes(headers: DataFrame, items: DataFrame, scope: Column) -> DataFrame:
    """All orders of an order store as changes of sign 1, ahead of any streamed order.

    An order counts with its stored total.  Items stand in order of header id, then item id; those of no
    stored order are left out.
    """
    none = F.lit(None).cast("long")
    return orders_with_items(headers, items).select(
        scope.alias("scope"), "order_id", "customer_id", F.lit(BEFORE_ALL).alias("at"),
        F.lit(0).cast("long").alias("partition"), F.col("id").cast("long").alias("offset"),
        "created_at", "total_amount", _sold_items(), F.lit(1).alias("sign"),
        none.alias("seen"), none.alias("since"), F.lit(False).alias("again"))
