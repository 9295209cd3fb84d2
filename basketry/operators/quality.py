"""Data-quality reports over the stream, the lake and the fact.

Stream reports treat records as distinct by (partition, offset): whole
copies count once.  Per-record work (parsing, validation, key lists) runs
before copies are dropped, so only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.money import exact_sum
from basketry.functions.text import fold
from basketry.functions.timefmt import utc_day
from basketry.operators.orders import stored_ids
from basketry.operators.parse import permissive_items
from basketry.operators.sequence import prior_max
from basketry.operators.validate import check_records, items_total
from basketry.schemas import LAKE_LINE

DECLARED_ORDER_KEYS = ("order_id", "customer_id", "country", "currency", "items")
DECLARED_ITEM_KEYS = ("product_id", "product_name", "category", "unit_price", "quantity")


def rejected_events_per_day(raw: DataFrame) -> DataFrame:
    """Records per UTC day and how many fail each validation policy."""
    checked = (check_records(raw, "partition", "offset", "timestamp", "value")
               .select("partition", "offset", "timestamp", "valid", "valid_strict")
               .distinct())
    return checked.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(~F.col("valid_strict")).alias("rejected_strict"))


def rejection_reasons(raw: DataFrame) -> DataFrame:
    """Distinct records failing each rule per UTC day (strict policy, so an
    absent currency is listed too); a record counts once per rule it breaks."""
    checked = (check_records(raw, "partition", "offset", "timestamp", "value")
               .select("partition", "offset", "timestamp", "reasons")
               .distinct())
    return (checked.select(utc_day(F.col("timestamp")).alias("day"),
                           F.explode("reasons").alias("reason"))
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("records")))


def duplicate_order_ids(raw: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Order ids held by two or more valid records, with how many distinct
    payloads they carried and whether the store knows them.

    Payloads are compared by SHA-256 digest, so the shuffle carries 32 bytes
    per record instead of the document.
    """
    recs = (check_records(raw, "partition", "offset", "timestamp", "value")
            .filter("valid")
            .select("partition", "offset", "timestamp",
                    "order_id",
                    F.sha2(F.col("value"), 256).alias("digest"))
            .distinct())
    dup = (recs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("digest").alias("distinct_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
        .where(F.col("deliveries") >= 2))
    stored = stored_ids(store_orders).withColumn("in_store", F.lit(True))
    return (dup.join(stored, "order_id", "left")
            .select("order_id", "deliveries", "distinct_values", "first_ts", "last_ts",
                    F.coalesce("in_store", F.lit(False)).alias("in_store")))


def out_of_order_events(raw: DataFrame) -> DataFrame:
    """Records whose create time is older than an earlier record of the same
    partition, with the lag in microseconds."""
    recs = raw.select("partition", "offset", "timestamp").distinct()
    with_max = prior_max(recs, "timestamp")
    lag = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (with_max.where(F.col("timestamp") < F.col("prior_max"))
            .select("partition", "offset", "timestamp", lag.alias("lag_us")))


def late_orders_report(accepted: DataFrame) -> DataFrame:
    """Accepted orders created before one that arrived earlier in their
    partition, with the lag in microseconds and the revenue affected."""
    orders = accepted.select("order_id", "partition", "offset", "currency", "created_at", "total_amount")
    # The scan reads its input twice.
    with_max = prior_max(orders.checkpoint(), "created_at")
    lag = F.unix_micros("prior_max") - F.unix_micros("created_at")
    return (with_max.where(F.col("created_at") < F.col("prior_max"))
            .select("order_id", "partition", "offset", "currency", "created_at",
                    lag.alias("lag_us"), F.col("total_amount").alias("revenue")))


def live_lake_revenue_gap(raw: DataFrame) -> DataFrame:
    """Per UTC day and cause: records, and the revenue that the live dashboard and the lake take from them.

    Each record has one cause: 'copy' for all but one of the rows with the same
    partition and offset, 'rejected' if it fails the lenient rules, 'accepted'
    for the first arrival of an order, else 'duplicate'.  Only accepted records
    count live; the lake prices every row, leaving out lines without a finite total.
    """
    price = lambda x: x.getField("unit_price") * x.getField("quantity")
    finite = lambda t: t.isNotNull() & ~F.isnan(t) & (F.abs(t) < float("inf"))
    lines = F.filter(F.transform(permissive_items(F.col("value")), price), finite)
    priced = check_records(raw, "partition", "offset", "timestamp", "value").select(
        "partition", "offset", "timestamp", "order_id", "valid", F.when(F.col("valid"), items_total()).alias("live"),
        F.coalesce(F.aggregate(lines, F.lit(0.0), lambda s, t: s + t), F.lit(0.0)).alias("lake"))
    # Copies are equal, so any of them stands for all.
    records = priced.groupBy("partition", "offset").agg(
        F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in ("timestamp", "order_id", "valid", "live", "lake"))).checkpoint()
    # A minimum per id, joined back by record, spreads an id that many records share.
    first = (records.where("valid").groupBy("order_id").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
             .select("first.partition", "first.offset", F.lit(True).alias("accepted")))
    cause = F.when(~F.col("valid"), "rejected").when(F.col("accepted"), "accepted").otherwise("duplicate")
    own = F.struct(cause.alias("cause"), F.lit(1).cast("long").alias("records"),
                   F.when(F.col("accepted"), F.col("live")).otherwise(0.0).alias("live"), F.col("lake"))
    copies = F.struct(F.lit("copy").alias("cause"), (F.col("n") - 1).alias("records"), F.lit(0.0).alias("live"),
                      (F.col("lake") * (F.col("n") - 1)).alias("lake"))
    causes = records.join(first, ["partition", "offset"], "left").select(
        utc_day(F.col("timestamp")).alias("day"), F.inline(F.array(own, copies))).where("records > 0")
    return causes.groupBy("day", "cause").agg(
        F.sum("records").alias("records"), exact_sum(F.col("live")).alias("live_revenue"), exact_sum(F.col("lake")).alias("lake_revenue"))


def unknown_field_report(raw: DataFrame) -> DataFrame:
    """Undeclared keys per level ('order' or 'item') and how many records
    hold them.  Keys are read from JSON text, repeated keys included."""
    text = F.col("value").cast("string")
    declared_top = F.array(*[F.lit(k) for k in DECLARED_ORDER_KEYS])
    declared_item = F.array(*[F.lit(k) for k in DECLARED_ITEM_KEYS])
    items_text = F.from_json(text, T.StructType([
        T.StructField("items", T.ArrayType(T.StringType()))])).getField("items")
    # As a map a document may also hold NaN, which strict JSON readers refuse.
    keys = lambda doc: F.map_keys(F.from_json(doc, "map<string,string>"))
    top_keys = keys(text)
    item_keys = F.flatten(F.transform(
        F.coalesce(items_text, F.array().cast("array<string>")),
        lambda x: F.coalesce(keys(x), F.array().cast("array<string>"))))
    recs = raw.select(
        "partition", "offset",
        F.array_except(top_keys, declared_top).alias("order_keys"),
        F.when(top_keys.isNotNull(), F.array_except(item_keys, declared_item))
        .alias("item_keys"))
    recs = recs.where(F.size("order_keys") + F.size("item_keys") > 0).distinct()
    found = recs.select(F.explode(F.array_union(
        F.transform("order_keys", lambda k: F.struct(F.lit("order").alias("level"),
                                                     k.alias("field_name"))),
        F.transform("item_keys", lambda k: F.struct(F.lit("item").alias("level"),
                                                    k.alias("field_name"))))).alias("f"))
    return found.groupBy("f.level", "f.field_name").agg(F.count(F.lit(1)).alias("records"))


def lake_null_audit(lake: DataFrame) -> DataFrame:
    """Row, null and NaN counts for every lake column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in LAKE_LINE.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.DoubleType):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"nan_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan_{f.name}"))
    wide = lake.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                 F.col(f"nan_{f.name}").alias("nans")) for f in LAKE_LINE.fields]))
    return wide.select(F.col("_rows").alias("rows"), per_col.alias("c")).select(
        "c.column_name", "rows", "c.nulls", "c.nans")


def customer_country_conflicts(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers whose lines name two or more countries (trimmed,
    case-folded), with the country the dimension keeps."""
    norm = fold(F.col("country"))
    per = (lines.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_distinct(norm).alias("countries"), F.count(F.lit(1)).alias("lines"))
           .where(F.col("countries") >= 2))
    return (per.join(dim_customer, "customer_id", "left")
            .select("customer_id", "countries", "lines",
                    F.col("country").alias("latest_country")))


def product_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids sold under more than one name or category."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count_distinct("product_name").alias("names"),
                 F.count_distinct("category").alias("categories"))
            .where((F.col("names") > 1) | (F.col("categories") > 1)))


def product_name_collisions(fact_lines: DataFrame) -> DataFrame:
    """Product names shared by two or more product ids, with their revenue.

    ``fact_lines`` carries ``product_name`` and the decimal ``line_total``.
    """
    return (fact_lines.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count_distinct("product_id").alias("product_ids"),
                 F.sum("line_total").alias("revenue"))
            .where(F.col("product_ids") >= 2))
