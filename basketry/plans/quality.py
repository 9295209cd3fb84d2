"""Stream quality jobs: rejects per day, duplicates, lateness, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import quality as Q
from basketry.operators.orders import accepted_orders
from basketry.session import ensure_utc
from basketry.sources.tables import read_order_events, read_table


def rejected_events_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC day and how many fail validation under each currency policy."""
    ensure_utc(spark)
    return Q.rejected_events_per_day(read_order_events(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered more than once, telling plain retries from changed resends."""
    ensure_utc(spark)
    return Q.duplicate_order_ids(read_order_events(spark, folder),
                                 read_table(spark, folder, "store_orders"))


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records created before a record that arrived earlier in their partition, with the
    lag.
    """
    ensure_utc(spark)
    return Q.out_of_order_events(read_order_events(spark, folder))


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys producers send that the order schema does not declare, per level, with counts."""
    ensure_utc(spark)
    return Q.unknown_field_report(read_order_events(spark, folder))


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Records failing each validation rule per UTC day."""
    ensure_utc(spark)
    return Q.rejection_reasons(read_order_events(spark, folder))


def late_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders that arrived after a later-created one of their partition, with lag and revenue."""
    ensure_utc(spark)
    return Q.late_orders_report(accepted_orders(read_order_events(spark, folder)))


def live_lake_revenue_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Why dashboard and lake report different revenue for the same stream, by day and cause."""
    ensure_utc(spark)
    return Q.live_lake_revenue_gap(read_order_events(spark, folder))
