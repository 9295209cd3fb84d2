"""Groups of linked items: connected components by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest number that links of pairs (left, right) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every linked id: the smallest id that its links lead to.

    ``links`` has pairs of ids ``a, b``.  Each round hangs an id's larger neighbours, then its
    smaller ones, under its smallest neighbour, until every group is a star; that takes about
    as many rounds as the logarithm of the longest chain.  Rounds are checkpointed, so a lost
    executor repeats one round at most.
    """
    # A pair always points from the larger id to the smaller.
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    size = None
    while True:
        both = down.union(down.select(F.col("b"), F.col("a")))
        around = Window.partitionBy("a")
        low = F.least("a", F.min("b").over(around))
        large = both.withColumn("m", low).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        small = large.withColumn("m", F.min("b").over(around)).select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")).select("e.a", F.col("e.m").alias("b"))
        down = small.where("a > b").distinct().checkpoint()
        # All groups are stars once no id is both above and below another.
        now = down.agg(F.count("*"), F.count_distinct("a"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == size:
            return down.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct())
        size = now
