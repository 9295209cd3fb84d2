"""Searches for the highest inner products against brute force in whole numbers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import product_search
from basketry.llm.product_search import highest_products, whole_numbers


def best(vectors, asked, k):
    """(query, rank, id, score) of the k highest products, by looking at all."""
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    out = []
    for q in filter(asked, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(frame, k=5):
    rows = frame.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    queries = rows.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return sorted(map(tuple, highest_products(queries, rows, k).collect()))


def test_highest_products_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    sizes = [0.01, 1, 5, 1e5]  # the longest need 64-bit sums
    vectors = {i: (rng.normal(size=8) * rng.choice(sizes)).astype("f4").tolist() for i in range(900)}
    near = rng.normal(size=8)  # close enough for a single coordinate to rule most others out
    vectors |= {2000 + i: (near + rng.normal(size=8) * 0.001).astype("f4").tolist() for i in range(100)}
    vectors |= {3000 + i: [1.0] * 8 for i in range(300)} | {4000: [0.0] * 8, 4001: [], 4020: [2.0, 3.0]}
    odd = {5000: None, 5020: [float("nan")] * 8, 5040: [1.0, None], 5060: [float("inf")]}
    frame = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    expected = best(vectors, lambda i: i % 20 == 0, 5)
    assert found(frame) == expected
    monkeypatch.setattr(product_search, "BUCKET", 200)
    monkeypatch.setattr(product_search, "QUERIES", 9)
    assert found(frame) == expected


def test_queries_meet_their_buckets_in_many_partitions(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=4).astype("f4").tolist() for i in range(400)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    monkeypatch.setattr(product_search, "BUCKET", 50)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        assert found(frame) == best(vectors, lambda i: i % 20 == 0, 5)
    finally:
        spark.conf.unset(merging)


def test_fewer_vectors_than_asked_for(spark):
    frame = spark.createDataFrame([(20, [1.0]), (3, [-1.0]), (1, [-1.0])], "vec_id long, embedding array<float>")
    assert found(frame) == [(20, 1, 1, -65536), (20, 2, 3, -65536)]
    assert found(frame.where("vec_id = 20")) == found(frame.limit(0)) == []
