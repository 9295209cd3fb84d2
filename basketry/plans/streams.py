"""Streaming jobs run over the stored record table, replayed as a stream.

Each job starts its query with an available-now trigger over the folder's
``order_events`` files, waits for it, and returns what its sink holds.
Outputs and checkpoints live in a fresh run folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.timefmt import minute_label
from basketry.operators.store import max_store_id
from basketry.schemas import LAKE_COLUMNS
from basketry.session import ensure_utc, run_folder
from basketry.sources.lake import OrderLake
from basketry.sources.tables import read_lake, read_table, replay_order_events
from basketry.streaming import jobs as J
from basketry.streaming.state import revenue_total
from basketry.streaming.runner import batch_ids, run_to_end, stop_after_batch

ORDER_OUT = ("order_id", "customer_id", "country", "currency", "total_amount",
             "created_at", "partition", "offset")


def _setup(spark: SparkSession, folder: str, job: str):
    ensure_utc(spark)
    return replay_order_events(spark, folder), run_folder(spark, job)


def stream_orders_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The lake job: stream records to priced lines appended to a day-partitioned lake."""
    raw, root = _setup(spark, folder, "stream_orders_to_lake")
    run_to_end(J.stream_orders_to_lake(raw, root + "/lake", root + "/checkpoint"))
    return spark.read.parquet(root + "/lake").select(*LAKE_COLUMNS)


def extend_order_lake(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """The lake job as a lasting service: history and streamed lines in one lake folder.

    ``lake`` names the folder; it takes in the history when new and keeps the job's checkpoint, so a
    further run only adds what the stream has brought since.  The job stops once on the way and
    starts again.
    """
    ensure_utc(spark)
    kept = OrderLake(spark, lake or run_folder(spark, "extend_order_lake"))
    kept.add(read_lake(spark, folder), sequence=1)
    stop_after_batch(kept.follow(replay_order_events(spark, folder, max_files_per_trigger=1), {"processingTime": "0 seconds"}))
    # The rest comes in one micro-batch, so that all cores share it however many files there are.
    run_to_end(kept.follow(replay_order_events(spark, folder)))
    return kept.scan().select(*LAKE_COLUMNS)


def stream_validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest gate: valid orders to one folder, rejected records with reasons to a
    quarantine; returns the quarantine.
    """
    raw, root = _setup(spark, folder, "stream_validate_orders")
    for q in J.stream_validate_orders(raw, root + "/orders", root + "/quarantine",
                                      root + "/checkpoint"):
        run_to_end(q)
    return spark.read.parquet(root + "/quarantine").select(
        "partition", "offset", "timestamp", "value", "reasons")


def stream_dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders with repeated order ids removed, seen ids kept in checkpointed state."""
    raw, root = _setup(spark, folder, "stream_dedupe_orders")
    run_to_end(J.stream_dedupe_orders(raw, root + "/orders", root + "/checkpoint"))
    return spark.read.parquet(root + "/orders").select(*ORDER_OUT)


def stream_dedupe_within_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by order id within one hour of create time."""
    raw, root = _setup(spark, folder, "stream_dedupe_within_horizon")
    run_to_end(J.stream_dedupe_orders(raw, root + "/orders", root + "/checkpoint",
                                      horizon="1 hour"))
    return spark.read.parquet(root + "/orders").select(*ORDER_OUT)


def stream_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Running exact count of distinct customers of valid records."""
    raw, root = _setup(spark, folder, "stream_unique_customers")
    run_to_end(J.stream_unique_customers(raw, root + "/result", root + "/checkpoint"))
    ids = batch_ids(spark, root + "/result")
    return spark.read.parquet(f"{root}/result/batch_id={ids[-1]}").select("unique_customers")


def stream_minute_revenue_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised minutes with a 10-minute lateness limit."""
    raw, root = _setup(spark, folder, "stream_minute_revenue_late_cutoff")
    run_to_end(J.stream_minute_revenue_late_cutoff(raw, root + "/minutes",
                                                   root + "/checkpoint"))
    return spark.read.parquet(root + "/minutes")


def _dashboard(spark: SparkSession, folder: str, job: str, by: str | None = None,
               stored: tuple[DataFrame, DataFrame] | None = None) -> J.LiveDashboard:
    raw, root = _setup(spark, folder, job)
    dash = J.LiveDashboard(spark, root + "/live", by)
    run_to_end(dash.start(raw, root + "/checkpoint", stored=stored))
    return dash


def stream_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The live dashboard kept over the stream; returns the latest snapshot."""
    return _dashboard(spark, folder, "stream_dashboard").latest_snapshot().drop("scope")


def stream_dashboard_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """A live dashboard for each currency; returns the latest snapshot, one row per currency with orders."""
    latest = _dashboard(spark, folder, "stream_dashboard_by_currency", by="currency").latest_snapshot()
    return latest.withColumnRenamed("scope", "currency").drop("batch_id")


def restart_live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The live dashboard begun anew from the order store, then kept over the stream; returns the latest snapshot.

    Orders that the store holds count as stored, and their records in the stream are repeats.
    """
    stored = read_table(spark, folder, "store_orders"), read_table(spark, folder, "store_order_items")
    return _dashboard(spark, folder, "restart_live_dashboard", stored=stored).latest_snapshot().drop("scope", "batch_id")


def stream_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Running order count, revenue and average order value over accepted orders."""
    s = _dashboard(spark, folder, "stream_summary").table("summary")
    revenue = revenue_total()
    return s.select(F.col("orders").cast("long").alias("orders"), revenue.alias("revenue"),
                    F.coalesce(F.try_divide(revenue, F.col("orders")), F.lit(0.0))
                    .alias("avg_order_value"))


def stream_minute_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute revenue kept over the stream; returns the ten latest active minutes."""
    m = _dashboard(spark, folder, "stream_minute_revenue").table("minutes")
    return (m.orderBy(F.desc("minute_start")).limit(10)
            .select(minute_label(F.col("minute_start")).alias("bucket"), "minute_start",
                    revenue_total().alias("revenue"),
                    F.col("orders").cast("long").alias("orders")))


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-name revenue and quantity; returns the current top five."""
    top = _dashboard(spark, folder, "stream_top_products").top_products()
    return top.select(F.col("rank").cast("int").alias("rank"), "product_name",
                      revenue_total().alias("revenue"),
                      F.col("quantity").try_cast("long").alias("quantity"))


def publish_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute order metrics published as keyed records; returns the last record per
    minute.
    """
    raw, root = _setup(spark, folder, "publish_aggregates")
    pub = J.MinutePublisher(spark, root + "/live", root + "/topic")
    run_to_end(pub.start(raw, root + "/checkpoint"))
    last = J.latest_messages(spark, root + "/topic")
    orders = F.get_json_object(F.col("value").cast("string"), "$.orders").cast("long")
    return last.where(orders > 0)


def stream_live_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The live order path as a stream: returns the orders it stored."""
    raw, root = _setup(spark, folder, "stream_live_orders")
    stored = read_table(spark, folder, "store_orders")
    items = read_table(spark, folder, "store_order_items")
    live = J.LiveOrderStore(spark, root + "/live", stored, max_store_id(items))
    run_to_end(live.start(raw, root + "/checkpoint"))
    return live.stored().select("order_id", "customer_id", "country", "currency",
                                "total_amount", "created_at", "items")
