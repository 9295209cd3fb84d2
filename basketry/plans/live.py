"""Live dashboard jobs over accepted orders, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import metrics as M
from basketry.operators.orders import accepted_orders
from basketry.session import ensure_utc
from basketry.sources.tables import read_order_events


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return accepted_orders(read_order_events(spark, folder))


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The three dashboard parts read accepted orders once: they are
    checkpointed (to the shared checkpoint folder) before the summary,
    minute and product aggregates branch off."""
    return M.dashboard_snapshot(_accepted(spark, folder).checkpoint())


def revenue_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and order count for every UTC minute holding an accepted order."""
    return M.revenue_per_minute(_accepted(spark, folder))


def revenue_minute_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The run scan reads its input several times (per chunk and for the
    chunk ends), so the narrow accepted columns are checkpointed first."""
    narrow = _accepted(spark, folder).select(
        "partition", "offset", "created_at", "total_amount").checkpoint()
    return M.revenue_minute_runs(narrow)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five product names with most revenue over accepted orders, as the dashboard
    ranks them.
    """
    return M.top_products(_accepted(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity, lines and distinct product ids for every product name sold."""
    return M.product_sales(_accepted(spark, folder))


def order_summary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard summary per currency, since currencies are never converted."""
    return M.order_summary_by_currency(_accepted(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders and revenue per number of items in the order."""
    return M.basket_size_distribution(_accepted(spark, folder))
