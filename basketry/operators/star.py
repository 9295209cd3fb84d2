"""Star schema built from the order lake.

Fact lines are the lake's distinct rows, keeping for each order id only the
rows at its earliest ``order_ts`` (an order delivered twice keeps its first
copy); rows with a null order id all stay.  The fact converts money to
``decimal(18,2)`` (half-up via 6 places, NaN to null), quantity to
``decimal(18,0)`` and time to ``timestamp_ntz`` holding the UTC wall time.

The dimensions take one row per key from the line with the latest
``order_ts`` (``max_by``, a partial aggregate, so a hot customer costs one
buffer per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import to_decimal
from basketry.functions.timefmt import utc_day, utc_wall_time
from basketry.schemas import FACT_COLUMNS, LAKE_COLUMNS


def fact_lines(lake: DataFrame) -> DataFrame:
    """Distinct lake rows of each order id's earliest delivery.

    ``distinct`` runs first, so repeated rows are collapsed in each task
    before any shuffle and a heavily copied row never piles up in one
    partition.  The per-order minimum then runs over distinct rows keyed by
    the order id, or for a null order id by a hash of the whole row (those
    rows all stay, and they spread out instead of forming one group).
    """
    cols = list(LAKE_COLUMNS)
    keyed = lake.select(*cols).distinct().withColumn(
        "_k", F.coalesce(F.col("order_id"),
                         F.concat(F.lit("\u0000"), F.xxhash64(*cols).cast("string"))))
    first_ts = F.min("order_ts").over(Window.partitionBy("_k"))
    return (keyed.withColumn("_first", first_ts)
            .filter(F.col("order_id").isNull() | (F.col("order_ts") == F.col("_first")))
            .drop("_k", "_first"))


def to_fact(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with warehouse types (plus the lake columns in ``keep``)."""
    return lines.select(
        "order_id", "customer_id", "product_id", "currency",
        to_decimal(F.col("unit_price")).alias("unit_price"),
        F.col("quantity").cast("decimal(18,0)").alias("quantity"),
        to_decimal(F.col("line_total")).alias("line_total"),
        utc_wall_time(F.col("order_ts")).alias("order_ts"), *keep)


def build_dim_customer(lines: DataFrame, with_counts: bool = False) -> DataFrame:
    """One (customer_id, country) per customer: the latest line's country.

    Lines at the same latest time are broken deterministically: the greatest
    country wins, a null only when all of them are null.  ``with_counts``
    adds ``_n``, the customer's line count, from the same aggregation.
    """
    aggs = [F.max_by("country", F.struct("order_ts", "country")).alias("country")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(*aggs))


def build_dim_product(lines: DataFrame, with_counts: bool = False) -> DataFrame:
    """One (product_id, product_name, category) per product, taken together
    from its latest line (ties: greatest name, then greatest category).
    ``with_counts`` adds ``_n``, the product's line count."""
    latest = F.max_by(F.struct("product_name", "category"),
                      F.struct("order_ts", "product_name", "category"))
    aggs = [latest.alias("_p")] + ([F.count(F.lit(1)).alias("_n")] if with_counts else [])
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(*aggs)
            .select("product_id", "_p.product_name", "_p.category",
                    *(["_n"] if with_counts else [])))


class Star:
    """The fact and both dimensions derived from one lake frame.

    ``lines`` may be given instead of ``lake`` when the fact lines were
    already computed (for instance checkpointed once for several writes).
    """

    def __init__(self, lake: DataFrame | None = None, lines: DataFrame | None = None):
        self.lines = lines if lines is not None else fact_lines(lake)
        self.fact = to_fact(self.lines)
        self._customers = build_dim_customer(self.lines, with_counts=True)
        self._products = build_dim_product(self.lines, with_counts=True)
        self.dim_customer = self._customers.drop("_n")
        self.dim_product = self._products.drop("_n")

    def with_customer(self, fact: DataFrame, hot_rows: int | None = None) -> DataFrame:
        """``fact`` (lines of this star) left-joined to the customer
        dimension; hot customers are found from the dimension's line counts."""
        return skew_safe_left_join(fact, self._customers.select("customer_id", "country", "_n"),
                                   "customer_id", hot_rows or HOT_ROWS, count_col="_n")

    def with_product(self, fact: DataFrame, hot_rows: int | None = None) -> DataFrame:
        """``fact`` left-joined to the product dimension (hot products from
        the dimension's line counts)."""
        return skew_safe_left_join(fact, self._products, "product_id", hot_rows or HOT_ROWS,
                                   count_col="_n")

    def fact_with_date(self) -> DataFrame:
        return self.fact.withColumn("order_date", utc_day(F.col("order_ts")))


# A key with more fact rows than this is hot: its rows are spread over
# ceil(rows / HOT_ROWS) salted join groups instead of landing in one task.
# The hot set holds at most (fact rows / HOT_ROWS) keys, which bounds its
# broadcast.
HOT_ROWS = 2_000_000
# Rows with a null key match nothing; they are spread over this many groups.
NULL_SPREAD = 1024


def skew_safe_left_join(fact: DataFrame, dim: DataFrame, key: str,
                        hot_rows: int = HOT_ROWS, count_col: str | None = None) -> DataFrame:
    """Many-to-one left join of ``fact`` to ``dim`` (one row per ``key``)
    that no single key can overload.

    Hot keys are those with more than ``hot_rows`` fact rows, read from
    ``dim[count_col]`` when the dimension carries its line counts (no extra
    pass), else counted with a partial aggregation over the fact.  Both sides
    then get a ``_salt``: a hot key's fact rows a hash of the row modulo its
    group count ``ceil(rows / hot_rows)``, its dimension row one copy per
    group; other keys salt 0; null keys a hash spread (they match nothing).
    One join on (key, salt) keeps every join group under ``hot_rows`` rows.
    The hot set, at most (rows / hot_rows) keys, is joined by broadcast.
    """
    limit = max(int(hot_rows), 1)
    if count_col is not None:
        counts = dim.select(key, F.col(count_col).alias("_n"))
        dim = dim.drop(count_col)
    else:
        counts = (fact.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("_n")))
    hot = (counts.where(F.col("_n") > limit)
           .select(key, F.ceil(F.col("_n") / F.lit(limit)).cast("long").alias("_salts")))
    spread = F.xxhash64(*fact.columns)
    salted = (fact.join(F.broadcast(hot), key, "left")
              .withColumn("_salt",
                          F.when(F.col(key).isNull(), F.pmod(spread, F.lit(NULL_SPREAD)))
                          .when(F.col("_salts").isNotNull(), F.pmod(spread, F.col("_salts")))
                          .otherwise(F.lit(0)).cast("long"))
              .drop("_salts"))
    dim_hot = (dim.join(F.broadcast(hot), key, "inner")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.col("_salts") - 1)))
               .drop("_salts"))
    dim_cold = dim.join(F.broadcast(hot), key, "left_anti").withColumn(
        "_salt", F.lit(0).cast("long"))
    return salted.join(dim_hot.unionByName(dim_cold), [key, "_salt"], "left").drop("_salt")


def fact_with_customer(fact: DataFrame, dim_customer: DataFrame,
                       hot_rows: int = HOT_ROWS) -> DataFrame:
    """Many-to-one left join on customer_id: a line never loses revenue, and
    a customer holding a large share of all lines is joined map-side (see
    :func:`skew_safe_left_join`)."""
    return skew_safe_left_join(fact, dim_customer.select("customer_id", "country"),
                               "customer_id", hot_rows)


def fact_with_product(fact: DataFrame, dim_product: DataFrame,
                      hot_rows: int = HOT_ROWS) -> DataFrame:
    """Many-to-one left join on product_id; popular products are joined
    map-side (see :func:`skew_safe_left_join`)."""
    return skew_safe_left_join(fact, dim_product, "product_id", hot_rows)


def enriched_order_lines(star: Star) -> DataFrame:
    """Each fact line with its customer's country and its product's name and
    category; nothing is lost."""
    return (star.with_product(star.with_customer(star.fact))
            .select(*FACT_COLUMNS, F.col("country").alias("customer_country"),
                    "product_name", "category"))
