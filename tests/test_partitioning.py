"""No result depends on how rows are partitioned."""

from __future__ import annotations

import pytest

from basketry.plans import live, star


@pytest.mark.parametrize("job", [star.revenue_by_country, star.star_totals,
                                 star.category_share, live.dashboard_snapshot,
                                 live.order_summary_by_currency])
def test_same_result_for_any_shuffle_width(spark, odd, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for width in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted(job(spark, odd).collect(), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("hot_rows", [0, 50, 10 ** 9])
def test_hot_key_join_gives_the_plain_join(spark, odd, hot_rows):
    from pyspark.sql import functions as F

    from basketry.operators.star import Star, skew_safe_left_join
    from basketry.sources.tables import read_lake

    star_ = Star(read_lake(spark, odd))
    fact = star_.fact.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    plain = fact.join(star_.dim_customer, "customer_id", "left")
    split = skew_safe_left_join(fact, star_.dim_customer, "customer_id", hot_rows)
    assert split.count() == fact.count()
    assert plain.exceptAll(split.select(*plain.columns)).count() == 0
    assert split.select(*plain.columns).exceptAll(plain).count() == 0
