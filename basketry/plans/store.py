"""Order-store jobs: lookups, rebuilds, deletes and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import store as S
from basketry.operators.parse import lake_lines
from basketry.session import ensure_utc, run_folder
from basketry.sources import store as store_sink
from basketry.sources.lake import OrderLake
from basketry.sources.tables import read_lake, read_order_events, read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def lookup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders whose business id a support lookup names exactly."""
    return S.lookup_orders(*_tables(spark, folder, "store_orders", "order_requests"))


def lookup_orders_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """All stored orders of the customers that support lookups name."""
    return S.lookup_orders_by_customer(*_tables(spark, folder, "store_orders", "order_requests"))


def orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored order nested with its items, ascending by item id; empty orders kept."""
    return S.orders_with_items(*_tables(spark, folder, "store_orders", "store_order_items"))


def cascade_delete_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Carry out delete requests: write the surviving headers and items as
    one committed store version, and return the surviving row ids."""
    orders, items, requests = _tables(spark, folder, "store_orders", "store_order_items",
                                      "order_requests")
    headers, kept = S.cascade_delete(orders, items, requests)
    root = run_folder(spark, "cascade_delete_orders") + "/store"
    store_sink.commit(spark, root, store_sink.commit_name(1, "snapshot"),
                      {"store_orders": headers, "store_order_items": kept})
    return S.surviving_rows(store_sink.read_current(spark, root, "store_orders"),
                            store_sink.read_current(spark, root, "store_order_items"))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the store's not-null, unique and foreign-key rules."""
    return S.check_constraints(*_tables(spark, folder, "store_orders", "store_order_items"))


def stored_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders whose total differs from the sum of their items."""
    return S.stored_total_mismatches(*_tables(spark, folder, "store_orders", "store_order_items"))


def empty_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders without items, which the lake and the star schema never see."""
    return S.empty_orders(*_tables(spark, folder, "store_orders", "store_order_items"))


def store_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders that the store also holds, with both totals compared."""
    from basketry.operators.orders import accepted_orders

    ensure_utc(spark)
    return S.store_stream_reconciliation(accepted_orders(read_order_events(spark, folder)),
                                         read_table(spark, folder, "store_orders"))


def backfill_lake_from_store(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Add the lines of stored orders that the lake lacks; returns the added lines.

    ``lake`` names the folder that keeps the lake; it takes in the history and the stored stream records
    when new.  Readers see a backfill once all of it is written, and a further run adds nothing.  Missing
    orders without a creation time can't be placed in the lake; they are listed in ``left_out`` beside it.
    """
    orders, items = _tables(spark, folder, "store_orders", "store_order_items")
    root = lake or run_folder(spark, "backfill_lake_from_store")
    kept = OrderLake(spark, root)
    kept.add(read_lake(spark, folder), sequence=1)
    kept.add(lake_lines(read_order_events(spark, folder)), sequence=2)
    missing = S.orders_missing_in(kept.scan(), orders).checkpoint()
    left_out = f"{root}/left_out"
    run = store_sink.commit_name(store_sink.next_sequence(spark, left_out), "snapshot")
    store_sink.commit(spark, left_out, run, {"orders": missing.where("created_at is null")})
    added = S.stored_order_lines(missing, items).checkpoint()
    if not added.isEmpty():
        kept.add(added)
    return added
