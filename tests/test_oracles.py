"""Warehouse and store jobs against their reference SQL, run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from basketry.plans import (ingest, ingest_sql, live, quality, quality_sql, star, store,
                            store_sql, streams, warehouse_sql)
from conftest import data_dir

PAIRS = {
    "star_totals": (warehouse_sql.STAR_TOTALS, star.star_totals),
    "build_dim_customer": (warehouse_sql.BUILD_DIM_CUSTOMER, star.build_dim_customer),
    "build_dim_product": (warehouse_sql.BUILD_DIM_PRODUCT, star.build_dim_product),
    "revenue_by_country": (warehouse_sql.REVENUE_BY_COUNTRY, star.revenue_by_country),
    "revenue_by_currency": (warehouse_sql.REVENUE_BY_CURRENCY, star.revenue_by_currency),
    "daily_revenue_trend": (warehouse_sql.DAILY_REVENUE_TREND, star.daily_revenue_trend),
    "customers_per_country": (warehouse_sql.CUSTOMERS_PER_COUNTRY, star.customers_per_country),
    "daily_new_customers": (warehouse_sql.DAILY_NEW_CUSTOMERS, star.daily_new_customers),
    "daily_unique_customers": (warehouse_sql.DAILY_UNIQUE_CUSTOMERS, star.daily_unique_customers),
    "measures_by_customer": (warehouse_sql.MEASURES_BY_CUSTOMER, star.measures_by_customer),
    "category_share": (warehouse_sql.CATEGORY_SHARE, star.category_share),
    "top_products_report": (warehouse_sql.TOP_PRODUCTS_REPORT, star.top_products_report),
    "cumulative_daily_revenue": (warehouse_sql.CUMULATIVE_DAILY_REVENUE,
                                 star.cumulative_daily_revenue),
    "rolling_7day_revenue": (warehouse_sql.ROLLING_7DAY_REVENUE, star.rolling_7day_revenue),
    "product_attribute_conflicts": (warehouse_sql.PRODUCT_ATTRIBUTE_CONFLICTS,
                                    star.product_attribute_conflicts),
    "product_name_collisions": (warehouse_sql.PRODUCT_NAME_COLLISIONS,
                                star.product_name_collisions),
    "customer_country_conflicts": (warehouse_sql.CUSTOMER_COUNTRY_CONFLICTS,
                                   star.customer_country_conflicts),
    "lake_null_audit": (warehouse_sql.LAKE_NULL_AUDIT, star.lake_null_audit),
    "load_star_schema": (warehouse_sql.LOAD_STAR_SCHEMA, star.load_star_schema),
    "enriched_order_lines": (warehouse_sql.ENRICHED_ORDER_LINES, star.enriched_order_lines),
    "hourly_revenue_by_country": (warehouse_sql.HOURLY_REVENUE_BY_COUNTRY,
                                  star.hourly_revenue_by_country),
    "measures_by_country_category": (warehouse_sql.MEASURES_BY_COUNTRY_CATEGORY,
                                     star.measures_by_country_category),
    "daily_revenue_by_category": (warehouse_sql.DAILY_REVENUE_BY_CATEGORY,
                                  star.daily_revenue_by_category),
    "category_share_by_country": (warehouse_sql.CATEGORY_SHARE_BY_COUNTRY,
                                  star.category_share_by_country),
    "top_products_by_country": (warehouse_sql.TOP_PRODUCTS_BY_COUNTRY,
                                star.top_products_by_country),
    "top_products_by_category": (warehouse_sql.TOP_PRODUCTS_BY_CATEGORY,
                                 star.top_products_by_category),
    "partition_lake_by_day": (warehouse_sql.PARTITION_LAKE_BY_DAY, star.partition_lake_by_day),
    "out_of_order_events": (quality_sql.OUT_OF_ORDER_EVENTS, quality.out_of_order_events),
    "late_orders_report": (ingest_sql.LATE_ORDERS_REPORT, quality.late_orders_report),
    "validate_orders": (ingest_sql.VALIDATE_ORDERS, ingest.validate_orders),
    "rejection_reasons": (ingest_sql.REJECTION_REASONS, quality.rejection_reasons),
    "basket_size_distribution": (ingest_sql.BASKET_SIZE_DISTRIBUTION,
                                 live.basket_size_distribution),
    "store_stream_reconciliation": (ingest_sql.STORE_STREAM_RECONCILIATION,
                                    store.store_stream_reconciliation),
    "rejected_events_per_day": (ingest_sql.REJECTED_EVENTS_PER_DAY,
                                quality.rejected_events_per_day),
    "order_totals": (ingest_sql.ORDER_TOTALS, ingest.order_totals),
    "dedupe_orders": (ingest_sql.DEDUPE_ORDERS, ingest.dedupe_orders),
    "duplicate_order_ids": (ingest_sql.DUPLICATE_ORDER_IDS, quality.duplicate_order_ids),
    "revenue_per_minute": (ingest_sql.REVENUE_PER_MINUTE, live.revenue_per_minute),
    "product_sales": (ingest_sql.PRODUCT_SALES, live.product_sales),
    "top_products": (ingest_sql.TOP_PRODUCTS, live.top_products),
    "order_summary_by_currency": (ingest_sql.ORDER_SUMMARY_BY_CURRENCY,
                                  live.order_summary_by_currency),
    "revenue_minute_runs": (ingest_sql.REVENUE_MINUTE_RUNS, live.revenue_minute_runs),
    "stream_summary": (ingest_sql.STREAM_SUMMARY, streams.stream_summary),
    "stream_validate_orders": (ingest_sql.STREAM_VALIDATE_ORDERS,
                               streams.stream_validate_orders),
    "stream_unique_customers": (ingest_sql.STREAM_UNIQUE_CUSTOMERS,
                                streams.stream_unique_customers),
    "stream_minute_revenue": (ingest_sql.STREAM_MINUTE_REVENUE, streams.stream_minute_revenue),
    "stream_top_products": (ingest_sql.STREAM_TOP_PRODUCTS, streams.stream_top_products),
    "lookup_orders": (store_sql.LOOKUP_ORDERS, store.lookup_orders),
    "lookup_orders_by_customer": (store_sql.LOOKUP_ORDERS_BY_CUSTOMER,
                                  store.lookup_orders_by_customer),
    "empty_orders": (store_sql.EMPTY_ORDERS, store.empty_orders),
    "stored_total_mismatches": (store_sql.STORED_TOTAL_MISMATCHES,
                                store.stored_total_mismatches),
    "cascade_delete_orders": (store_sql.CASCADE_DELETE_ORDERS, store.cascade_delete_orders),
    "check_constraints": (store_sql.CHECK_CONSTRAINTS, store.check_constraints),
}

TABLES = ("order_lake", "store_orders", "store_order_items", "order_requests", "order_events")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    if isinstance(a, (int, decimal.Decimal)) and isinstance(b, (int, decimal.Decimal)):
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, name, folder):
    sql, job = PAIRS[name]
    root = data_dir(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    df = job(spark, root)
    got = _rows(df.collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
