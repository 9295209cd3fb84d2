"""The live order store: headers and items, and the work done on them.

The store is two tables, ``store_orders`` (one row per order, surrogate
``id``) and ``store_order_items`` (``order_id`` points at the header's
``id``).  Lookups are pushed-down filters or semi joins; deletes produce new
table versions instead of changing files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.schemas import LAKE_LINE, STORE_ORDER_COLUMNS

ITEM_FIELDS = ("id", "product_id", "product_name", "category", "unit_price",
               "quantity", "line_total")


def _requested(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where((F.col("kind") == kind) & F.col("order_id").isNotNull())


def lookup_orders(store_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored headers whose order_id equals a lookup request's id exactly."""
    ids = _requested(requests, "lookup").select("order_id")
    return store_orders.join(ids, "order_id", "left_semi").select(*STORE_ORDER_COLUMNS)


def lookup_orders_by_customer(store_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """All stored headers of customers named by lookups without an order id."""
    cust = requests.where((F.col("kind") == "lookup") & F.col("order_id").isNull()
                          & F.col("customer_id").isNotNull()).select("customer_id")
    return store_orders.join(cust, "customer_id", "left_semi").select(*STORE_ORDER_COLUMNS)


def orders_with_items(store_orders: DataFrame, store_items: DataFrame) -> DataFrame:
    """Each header with its items nested, ascending by item id; [] if none.

    Items are grouped per header id (an order's item count is bounded by one
    order's size); items with a null or dangling pointer are dropped before
    grouping so they never pile up in one group.
    """
    nested = (store_items.where(F.col("order_id").isNotNull())
              .groupBy(F.col("order_id").alias("_hid"))
              .agg(F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items")))
    empty = F.array().cast(nested.schema["items"].dataType)
    return (store_orders.join(nested, store_orders["id"] == nested["_hid"], "left")
            .select(*STORE_ORDER_COLUMNS, F.coalesce("items", empty).alias("items")))


def orders_missing_in(lake: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Stored headers whose order_id no line of the lake has."""
    return store_orders.join(lake.select("order_id").distinct(), "order_id", "left_anti").select(*STORE_ORDER_COLUMNS)


def stored_order_lines(headers: DataFrame, store_items: DataFrame) -> DataFrame:
    """Lake lines of stored orders, one per item, with the stored values.

    The lake needs a time: headers without ``created_at`` give no line.
    """
    h = headers.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("_hid"), F.col("order_id").alias("_order"), "customer_id", "country", "currency", F.col("created_at").alias("order_ts"))
    lines = store_items.join(h, F.col("order_id") == F.col("_hid")).withColumn("order_id", F.col("_order"))
    return lines.select(*(F.col(f.name).cast(f.dataType) for f in LAKE_LINE.fields))


def cascade_delete(store_orders: DataFrame, store_items: DataFrame,
                   requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surviving (headers, items) after the delete requests.

    Deleted headers are those whose order_id equals a delete request's id
    exactly; items survive only when they point at a surviving header, so
    items of deleted orders and orphans go too.
    """
    doomed = _requested(requests, "delete").select("order_id")
    headers = store_orders.join(doomed, "order_id", "left_anti").select(*STORE_ORDER_COLUMNS)
    items = store_items.join(headers.select(F.col("id").alias("_hid")),
                             store_items["order_id"] == F.col("_hid"), "left_semi")
    return headers, items


def surviving_rows(headers: DataFrame, items: DataFrame) -> DataFrame:
    """(table_name, id) of every row in the two surviving tables."""
    return (headers.select(F.lit("store_orders").alias("table_name"), "id")
            .unionByName(items.select(F.lit("store_order_items").alias("table_name"), "id")))


def _not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Null counts of several columns in one pass, one row per rule."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rules = F.explode(F.array(*[
        F.struct(F.lit(f"not_null({c})").alias("rule"), F.col(c).alias("violations"))
        for c in cols]))
    return counts.select(rules.alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.violations")


def _unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """Rows whose non-null value of ``col`` occurs in another row too."""
    repeated = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    return repeated.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"unique({col})").alias("rule"), "violations")


def check_constraints(store_orders: DataFrame, store_items: DataFrame) -> DataFrame:
    """Violation counts of the store's declared rules, zero counts included.

    Not-null rules take one pass per table; each unique rule is one
    aggregation on its column; the foreign key is one anti join.
    """
    o, i = "store_orders", "store_order_items"
    parts = [
        _not_null(store_orders, o, ["id", "order_id", "customer_id", "total_amount"]),
        _unique(store_orders, o, "id"), _unique(store_orders, o, "order_id"),
        _not_null(store_items, i, ["id", "product_id", "unit_price", "quantity", "line_total"]),
        _unique(store_items, i, "id"),
    ]
    dangling = (store_items.where(F.col("order_id").isNotNull())
                .join(store_orders.select(F.col("id").alias("_hid")),
                      F.col("order_id") == F.col("_hid"), "left_anti"))
    parts.append(dangling.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(i).alias("table_name"), F.lit("foreign_key(order_id)").alias("rule"),
        "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_total_mismatches(store_orders: DataFrame, store_items: DataFrame,
                            tolerance: float = 0.005) -> DataFrame:
    """Headers whose total differs from their items' sum by more than
    ``tolerance``.  Item sums are exact decimals, so the comparison does not
    depend on summation order."""
    sums = (store_items.where(F.col("order_id").isNotNull())
            .groupBy(F.col("order_id").alias("_hid"))
            .agg(F.sum(F.col("line_total").cast("decimal(38,10)")).alias("_sum"),
                 F.count(F.lit(1)).alias("item_count")))
    joined = store_orders.join(sums, store_orders["id"] == sums["_hid"], "left").select(
        "id", "order_id", "total_amount",
        F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias("items_total"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"))
    diff = F.abs(F.col("total_amount").cast("decimal(38,10)")
                 - F.col("items_total").cast("decimal(38,10)"))
    return joined.where(diff > F.lit(tolerance))


def empty_orders(store_orders: DataFrame, store_items: DataFrame) -> DataFrame:
    """Headers that no item points at."""
    pointers = store_items.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("_hid"))
    return (store_orders.join(pointers, store_orders["id"] == pointers["_hid"], "left_anti")
            .select(*STORE_ORDER_COLUMNS))


def priced_order_rows(orders: DataFrame) -> DataFrame:
    """Accepted orders in the store's nested shape (items with 64-bit
    quantities and line totals, in list order)."""
    return orders.select("order_id", "customer_id", "country", "currency",
                         "total_amount", "created_at", "items")


def assign_store_ids(orders: DataFrame, above: int) -> DataFrame:
    """Give new orders surrogate ids greater than ``above`` (the stored
    maximum), unique without a global sort: ``monotonically_increasing_id``
    is unique per partition and row.  Write the result once, since a
    recomputation may number rows differently.
    """
    return orders.withColumn("id", F.lit(above) + F.monotonically_increasing_id() + 1)


def max_store_id(store_orders: DataFrame) -> int:
    """The largest stored header id (0 for an empty store): one scalar."""
    return store_orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def normalize_orders(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split nested orders into header rows and item rows linked by key."""
    return split_store_rows(stored)


def split_store_rows(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and item rows (linked by the header ``id``) of nested stored
    orders.  Item rows carry their list position ``pos``; callers assign
    item ids."""
    headers = stored.select(*STORE_ORDER_COLUMNS)
    items = stored.select(F.col("id").alias("order_id"),
                          F.posexplode("items").alias("pos", "item")).select(
        "order_id", "pos", "item.product_id", "item.product_name", "item.category",
        "item.unit_price", "item.quantity", "item.line_total")
    return headers, items


def assign_item_ids(items: DataFrame, above: int) -> DataFrame:
    """Item ids greater than ``above``, unique (see :func:`assign_store_ids`)."""
    return items.select((F.lit(above) + F.monotonically_increasing_id() + 1).alias("id"),
                        "order_id", "product_id", "product_name", "category",
                        "unit_price", "quantity", "line_total")


def store_stream_reconciliation(accepted: DataFrame, store_orders: DataFrame,
                                tolerance: float = 0.005) -> DataFrame:
    """Orders present both in the store and among accepted stream orders,
    with both totals and whether they agree within ``tolerance``.

    Compared on exact decimals; ``status`` is 'match' or 'mismatch'.
    """
    s = store_orders.select("order_id", F.col("id").alias("store_id"),
                            F.col("total_amount").alias("store_total"),
                            F.col("customer_id").alias("store_customer_id"))
    a = accepted.select("order_id", F.col("total_amount").alias("stream_total"),
                        F.col("customer_id").alias("stream_customer_id"))
    diff = F.abs(F.col("store_total").cast("decimal(38,10)")
                 - F.col("stream_total").cast("decimal(38,10)"))
    return (a.join(s, "order_id")
            .select("order_id", "store_id", "store_total", "stream_total",
                    diff.cast("double").alias("difference"),
                    (F.col("store_customer_id") == F.col("stream_customer_id"))
                    .alias("same_customer"),
                    F.when(diff > F.lit(tolerance), "mismatch").otherwise("match")
                    .alias("status")))
