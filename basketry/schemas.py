"""Canonical schemas of the order data."""

from __future__ import annotations

from pyspark.sql import types as T

# The order document as the lake job reads it: every field nullable,
# quantity a 32-bit int (values beyond it read as null).
ITEM_FIELDS = ("product_id", "product_name", "category", "unit_price", "quantity")
ORDER_FIELDS = ("order_id", "customer_id", "country", "currency", "items")

PERMISSIVE_ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
])

PERMISSIVE_ORDER = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("items", T.ArrayType(PERMISSIVE_ITEM)),
])

# Stream records carry the message broker's own columns.
STREAM_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One priced row per order item, as appended to the lake.
LAKE_LINE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("order_ts", T.TimestampType()),
])
LAKE_COLUMNS = tuple(f.name for f in LAKE_LINE.fields)

# Accepted (validated) order items: 64-bit quantities, priced.
PRICED_ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("line_total", T.DoubleType()),
])

# Star schema fact at line grain.
FACT_COLUMNS = ("order_id", "customer_id", "product_id", "currency",
                "unit_price", "quantity", "line_total", "order_ts")

STORE_ORDER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])
STORE_ORDER_COLUMNS = tuple(f.name for f in STORE_ORDER.fields)

STORE_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("line_total", T.DoubleType()),
])
