"""Permissive parse of stream records and the lake's flattening.

This is the lake job's behaviour: each value is decoded with ``from_json``
against the permissive order schema, so malformed input gives nulls rather
than errors, a mistyped field is null on its own, a number where text is
expected becomes its text and a repeated key keeps its last value.  Nothing
is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import LAKE_COLUMNS, PERMISSIVE_ORDER


def permissive_items(value: Column) -> Column:
    """The item list of a record's value as the lake reads it."""
    return F.from_json(value.cast("string"), PERMISSIVE_ORDER).getField("items")


def parse_order_events(raw: DataFrame) -> DataFrame:
    """One typed nested order per stream record, copies included.

    Keeps ``partition``, ``offset`` and ``timestamp``; a null, empty or
    non-object value gives all order fields null.
    """
    doc = F.from_json(F.col("value").cast("string"), PERMISSIVE_ORDER)
    return raw.select(
        "partition", "offset", "timestamp",
        doc.getField("order_id").alias("order_id"),
        doc.getField("customer_id").alias("customer_id"),
        doc.getField("country").alias("country"),
        doc.getField("currency").alias("currency"),
        doc.getField("items").alias("items"),
    )


def explode_order_items(orders: DataFrame) -> DataFrame:
    """One row per item (``item`` struct, ``line_no`` its 0-based position).

    Not the outer form: an empty or null item list gives no row, as in the
    lake; a null item gives a row with a null ``item``.
    """
    cols = [c for c in orders.columns if c != "items"]
    return orders.select(*cols, F.posexplode("items").alias("line_no", "item"))


def price_lines(lines: DataFrame) -> DataFrame:
    """``line_total = unit_price * quantity`` (no tax, discount or rounding)."""
    return lines.withColumn("line_total", F.col("unit_price") * F.col("quantity"))


def stamp_orders(orders: DataFrame, ts_col: str | None = "timestamp") -> DataFrame:
    """``order_ts``: the source's create time, else the current time.

    Prefer the source time: ``current_timestamp()`` changes on a backfill.
    """
    ts = F.col(ts_col) if ts_col else F.current_timestamp()
    return orders.withColumn("order_ts", ts)


def flatten_order_lines(orders: DataFrame) -> DataFrame:
    """One priced lake line per item of each parsed order.

    An empty or null item list gives no line; a null item gives one line of
    null item fields.  ``line_total`` is ``unit_price * quantity`` in double
    precision and ``order_ts`` is the record timestamp.  Narrow: no shuffle.
    """
    items = explode_order_items(stamp_orders(orders).select(
        "order_id", "customer_id", "country", "currency", "order_ts", "items"))
    item = F.col("item")
    return price_lines(items.select(
        "order_id", "customer_id", "country", "currency",
        item.getField("product_id").alias("product_id"),
        item.getField("product_name").alias("product_name"),
        item.getField("category").alias("category"),
        item.getField("unit_price").alias("unit_price"),
        item.getField("quantity").alias("quantity"),
        "order_ts")).select(*LAKE_COLUMNS)


def lake_lines(raw: DataFrame) -> DataFrame:
    """Stream records straight to lake lines (parse, then flatten)."""
    return flatten_order_lines(parse_order_events(raw))
