"""Validation of stream records against the order API's field rules.

Validation is per record and narrow (no shuffle): each value is parsed once
into a variant and checked by the expressions of
:mod:`basketry.functions.jsonrules`.  Two policies are reported: ``valid``
lets an absent currency through (it defaults to USD later), ``valid_strict``
requires it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import jsonrules as R

ABSENT_CURRENCY = R.ABSENT_CURRENCY


def check_records(raw: DataFrame, *keep: str) -> DataFrame:
    """Keep ``keep`` (default: all columns) and add the checked fields.

    Adds ``reasons`` (every failed rule under the strict policy, so it is
    empty exactly when ``valid_strict``), ``valid``, ``valid_strict``, the
    document's ``order_id``, ``customer_id``, ``country`` and ``currency``
    (as sent) and its typed, priced ``items``.  Copies are not removed.
    """
    cols = list(keep) or raw.columns
    checked = raw.select(*cols, R.checked_document("value"))
    return checked.select(
        "*",
        F.forall("reasons", lambda r: r == F.lit(ABSENT_CURRENCY)).alias("valid"),
        (F.size("reasons") == 0).alias("valid_strict"),
    )


def validate_orders(raw: DataFrame) -> DataFrame:
    """One row per distinct (partition, offset) with its validity and reasons.

    Copies of a record are equal, so the checks run per row before the
    copies are dropped; only the small result rows are shuffled.
    """
    return (
        check_records(raw, "topic", "partition", "offset", "value")
        .select("topic", "partition", "offset", "valid", "valid_strict", "reasons")
        .distinct()
        .select("partition", "offset", "valid", "valid_strict", "reasons")
    )


def sorted_records(raw: DataFrame) -> DataFrame:
    """All records with ``valid``, ``valid_strict`` and ``reasons``, in one pass.

    ``rejected`` tells those that fail the strict policy; only they keep their
    key and payload.
    """
    checked = check_records(raw).withColumn("rejected", ~F.col("valid_strict"))
    kept = [F.when(F.col("rejected"), F.col(c)).alias(c) if c in ("key", "value") else F.col(c)
            for c in raw.columns]
    return checked.select(*kept, "valid", "valid_strict", "reasons", "rejected")


def rejected_records(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Records that fail validation, as received, with their reasons.

    Under the lenient policy an absent currency is not a reason.
    """
    return rejected(check_records(raw), strict).select(*raw.columns, "reasons")


def rejected(checked: DataFrame, strict: bool = False) -> DataFrame:
    """Those of checked records that fail validation; see :func:`rejected_records`."""
    out = checked.filter(~F.col("valid_strict" if strict else "valid"))
    if not strict:
        out = out.withColumn(
            "reasons", F.filter("reasons", lambda r: r != F.lit(ABSENT_CURRENCY)))
    return out


def checked_once(raw: DataFrame, path: str) -> DataFrame:
    """Checked records, written to ``path`` and read back, for jobs that use them more than once.

    Only rejected records keep their key and payload.
    """
    kept = [F.when(~F.col("valid"), F.col(c)).alias(c) if c in ("key", "value") else F.col(c) for c in raw.columns]
    checked = check_records(raw)
    checked.select(*kept, *checked.columns[len(raw.columns):]).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def valid_orders(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed orders of the records that pass, copies included.

    Values come from the parsed document, not the permissive parse: "2" and
    2.0 read as 2 (64-bit), string prices as numbers.  ``currency`` is USD
    where it was absent (``currency_sent`` keeps what was sent); each item
    carries ``line_total = unit_price * quantity``; ``total_amount`` sums the
    line totals in list order (0 for no items); ``created_at`` is the record
    timestamp.
    """
    return typed_orders(check_records(raw, "partition", "offset", "timestamp", "value"), strict)


def typed_orders(checked: DataFrame, strict: bool = False) -> DataFrame:
    """Typed orders of those checked records that pass; see :func:`valid_orders`."""
    good = checked.filter(F.col("valid_strict") if strict else F.col("valid"))
    typed = default_currency(good.select(
        "partition", "offset", "value",
        F.col("timestamp").alias("created_at"),
        "order_id", "customer_id", "country", "currency", "items",
    ))
    return typed.select(
        "*",
        items_total().alias("total_amount"),
        F.size("items").cast("int").alias("item_count"),
    )


def items_total() -> Column:
    """Sum of the line totals of checked ``items`` in list order, 0 for none."""
    return F.aggregate("items", F.lit(0.0).cast("double"), lambda acc, x: acc + x.getField("line_total"))


def default_currency(orders: DataFrame, default: str = "USD") -> DataFrame:
    """Fill an absent currency (the live API's default); keeps what was sent
    in ``currency_sent``."""
    return orders.withColumn("currency_sent", F.col("currency")).withColumn(
        "currency", F.coalesce(F.col("currency"), F.lit(default)))
