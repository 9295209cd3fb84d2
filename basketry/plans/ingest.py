"""Jobs over the raw order stream: parse, flatten, validate, accept, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import orders as O
from basketry.operators import parse as P
from basketry.operators import store as S
from basketry.operators import validate as V
from basketry.schemas import LAKE_COLUMNS
from basketry.session import ensure_utc, run_folder
from basketry.sources import lake, store as store_sink, topic
from basketry.sources.tables import read_order_events, read_table


def parse_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Permissive parse of every stream record into a typed nested order."""
    ensure_utc(spark)
    return P.parse_order_events(read_order_events(spark, folder))


def flatten_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the lake from stored records: one priced line per item,
    written partitioned by UTC day (a rerun replaces its days)."""
    ensure_utc(spark)
    out = run_folder(spark, "flatten_order_lines") + "/lake"
    lake.write_lake(P.lake_lines(read_order_events(spark, folder)), out)
    return spark.read.parquet(out).select(*LAKE_COLUMNS)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every distinct record under both currency policies.

    Records are checked and written once; the folder ``rejected=true`` holds those that fail, with
    payload and reasons.
    """
    ensure_utc(spark)
    out = run_folder(spark, "validate_orders") + "/records"
    V.sorted_records(read_order_events(spark, folder)).write.partitionBy("rejected").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "valid", "valid_strict", "reasons").distinct().drop("topic")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders priced: total, item count, creation time."""
    ensure_utc(spark)
    return O.order_totals(O.accepted_orders(read_order_events(spark, folder)))


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival of each new order id versus duplicates."""
    ensure_utc(spark)
    return O.dedupe_orders(read_order_events(spark, folder),
                           read_table(spark, folder, "store_orders"))


def published_records(raw: DataFrame) -> DataFrame:
    """Strictly valid records as canonical unkeyed JSON order documents."""
    good = O.valid_orders(raw, strict=True)
    doc = F.struct(
        "order_id", "customer_id", "country", "currency",
        F.transform("items", lambda x: F.struct(
            x.getField("product_id").alias("product_id"),
            x.getField("product_name").alias("product_name"),
            x.getField("category").alias("category"),
            x.getField("unit_price").alias("unit_price"),
            x.getField("quantity").alias("quantity"))).alias("items"))
    return good.select("order_id", F.lit(None).cast("binary").alias("key"),
                       F.encode(F.to_json(doc), "UTF-8").alias("value"))


def publish_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion API as a batch: publish strictly valid orders to the
    order topic (here a folder with the topic's columns) and return rejected
    requests, with reasons, to a separate folder."""
    ensure_utc(spark)
    raw = read_order_events(spark, folder)
    root = run_folder(spark, "publish_order_events")
    recs = published_records(raw)
    recs.write.mode("overwrite").parquet(root + "/published")
    V.rejected_records(raw, strict=True).write.mode("overwrite").parquet(root + "/rejected")
    written = spark.read.parquet(root + "/published")
    topic.publish(topic.as_records(written), "orders_raw", fmt="parquet",
                  path=root + "/topic")
    return written


def store_live_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The live order path in batch: accept new orders (USD default, first
    arrival wins, ids not already stored), price them and commit headers
    with their items to the store in one visible step.  Rejected records and
    duplicate requests are written back with their reasons."""
    ensure_utc(spark)
    raw = read_order_events(spark, folder)
    stored = read_table(spark, folder, "store_orders")
    items = read_table(spark, folder, "store_order_items")
    root = run_folder(spark, "store_live_orders")
    checked = V.checked_once(raw, root + "/checked")
    fresh = O.new_orders(O.first_per_order(V.typed_orders(checked)), stored)
    nested = S.assign_store_ids(S.priced_order_rows(fresh), S.max_store_id(stored))
    nested.write.mode("overwrite").parquet(root + "/staged")
    staged = spark.read.parquet(root + "/staged")
    headers, new_items = S.split_store_rows(staged)
    new_items = S.assign_item_ids(new_items, S.max_store_id(items))
    store_sink.commit(spark, root + "/store", store_sink.commit_name(1, "batch"),
                      {"store_orders": headers, "store_order_items": new_items})
    V.rejected(checked).select(*raw.columns, "reasons").write.mode("overwrite").parquet(root + "/rejected")
    (O.dedupe_checked(checked, stored).where(F.col("status") == "duplicate")
     .withColumn("reasons", F.array(F.lit("order_id already stored or repeated")))
     .write.mode("overwrite").parquet(root + "/duplicates"))
    return staged.select("order_id", "customer_id", "country", "currency",
                         "total_amount", "created_at", "items")
