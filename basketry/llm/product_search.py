"""Exact search for the vectors of highest inner product, in buckets of like length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a bucket, and queries that meet it in one task, about.
BUCKET, QUERIES = 8192, 8192
#: Scores that a task holds at a time.
SCORES = 1 << 24
#: A coordinate is worth pruning by if it leaves one candidate in so many.
SELECTIVE = 16
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null for a vector without a place in the search.

    That is one that is null or holds null or non-finite components.
    """
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def as_rows(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as the rows of a matrix; shorter lists end in zeros."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def by_coordinate(queries: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates left by each query's largest coordinate: (order, first, stop) into sorted coordinates.

    ``queries`` and ``rows`` have length one and ``least`` is the smallest cosine that can matter.
    Two directions at most an angle apart differ by no more than that angle from any axis, which
    gives the range in which a candidate's coordinate must lie.
    """
    focus = np.abs(queries).argmax(1)
    order = np.argsort(rows, axis=0)
    angle, apart = (np.arccos(np.clip(x, -1, 1)) for x in (queries[np.arange(len(queries)), focus], least))
    low, high = np.cos(np.minimum(angle + apart, np.pi)) - 1e-9, np.cos(np.maximum(angle - apart, 0)) + 1e-9
    first, stop = np.zeros((2, len(queries)), np.int64)
    for f in np.unique(focus):
        of, column = focus == f, rows[order[:, f], f]
        first[of], stop[of] = np.searchsorted(column, low[of], "left"), np.searchsorted(column, high[of], "right")
    return order[:, focus], first, stop


def best_products(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a bucket for each query, ties to the smaller id.

    ``queries`` has query_id, asked (its vector) and ``least``, the score that a row must reach (null: any).
    """
    rows = rows.sort_by("vec_id")
    ids, asked = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    width = max(max(lists.combine_chunks().value_lengths().to_numpy().max() for lists in (queries["asked"], rows["vector"])), 1)
    q, p = as_rows(queries["asked"], width), as_rows(rows["vector"], width)
    q_size, p_size = np.linalg.norm(q, axis=1), np.linalg.norm(p, axis=1)
    top = float(q_size.max() * p_size.max())
    # No partial sum exceeds the product of the lengths, so these types lose nothing.
    kind = np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64
    q_whole, p_whole = q.astype(kind), p.astype(kind)
    least = queries["least"].to_numpy().astype(float)
    # Products of rows shorter than least / |query| fall short of it, whatever their direction.
    reach = np.where(least > 0, least / np.maximum(q_size, 1e-300), 0) * (1 - 1e-9)
    cosine = np.where(least > 0, reach / max(p_size.max(), 1e-300), -1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    open_ = np.flatnonzero(cosine <= 1)
    steep = open_[cosine[open_] > 0.5]
    if len(steep):
        unit = p / np.maximum(p_size, 1e-300)[:, None]
        order, first, stop = by_coordinate(q[steep] / q_size[steep, None], cosine[steep], unit)
        few = (stop - first) * SELECTIVE <= len(ids)
        for at, c, a, b in zip(steep[few], order.T[few], first[few], stop[few]):
            near = np.sort(c[a:b])
            near = near[(ids[near] != asked[at]) & (p_size[near] >= reach[at])]
            score = p_whole[near] @ q_whole[at]
            best = np.argsort(-score, kind="stable")[:k]
            out.append((np.full(len(best), asked[at]), ids[near[best]], score[best]))
        open_ = np.setdiff1d(open_, steep[few])
    step = max(1, SCORES // len(ids))
    open_ = open_[np.argsort(reach[open_])]
    lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    for part in (open_[i:i + step] for i in range(0, len(open_), step)):
        long_ = np.flatnonzero(p_size >= reach[part[0]])
        score = q_whole[part] @ p_whole[long_].T
        own = np.searchsorted(ids[long_], asked[part])
        same = np.flatnonzero(ids[long_][np.minimum(own, len(long_) - 1)] == asked[part]) if len(long_) else []
        score[same, own[same]] = lowest
        lines = np.arange(len(part))
        for _ in range(min(k, len(long_))):
            # The first of equal scores has the smallest id.
            best = score.argmax(1)
            value = score[lines, best]
            there = value > lowest
            out.append((asked[part][there], ids[long_][best[there]], value[there]))
            score[lines, best] = lowest
    merged = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(merged, ["query_id", "vec_id", "score"])


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors of highest inner product: ``query_id, rank, vec_id, score``.

    ``queries`` has ``query_id, vector`` and ``vectors`` has ``vec_id, vector``, both of whole numbers
    as ``whole_numbers`` gives them; rows with a null vector are left out.  Ids are unique, and a
    query never meets the vector of its own id.  Ranks start at 1, equal scores go to the smaller
    ``vec_id``; a query has fewer rows if there are fewer vectors.  Shorter vectors count as
    ending in zeros.  Scores must fit in 64 bits.

    Vectors are dealt into buckets by length.  The bucket of the longest is searched first and
    gives each query a score to beat.  A query then goes only to buckets long enough to reach it,
    and inside one it checks the rows that its largest coordinate leaves, or those long enough,
    whichever its local cosine threshold makes fewer.  Queries meet buckets in blocks, so a task
    never holds more than a block of each.
    """
    squares = lambda v: F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)
    # Equal lengths spread over neighbouring buckets by id.
    spread = 1 + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / float(1 << 40)
    rows = vectors.where("vector is not null").select("vec_id", "vector", ((squares(F.col("vector")) + 1) * spread).alias("square")).checkpoint()
    asked = queries.where("vector is not null").select("query_id", "vector", squares(F.col("vector")).alias("square"))
    buckets, blocks = -(-rows.count() // BUCKET), -(-asked.count() // QUERIES)
    if not buckets or not blocks:
        return asked.limit(0).select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0).cast("long").alias("score"))
    cuts = rows.agg(F.percentile_approx("square", [i / buckets for i in range(1, buckets)], 20 * buckets)).first()[0] if buckets > 1 else []
    edges = F.array(*map(F.lit, cuts)).cast("array<double>")
    bucket = F.size(F.filter(edges, lambda e: e < F.col("square")))
    rows = rows.withColumn("bucket", bucket)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    within = F.sequence(F.lit(0), F.lit(blocks - 1))

    def search(asked: DataFrame, rows: DataFrame) -> DataFrame:
        """``asked`` has ``least`` and ``bucket``; both sides meet by bucket and block."""
        # Both sides need one type: Spark deals equal numbers of different types to different partitions.
        tile = lambda frame: frame.withColumn("tile", F.col("bucket").cast("long") * blocks + F.col("block"))
        left = tile(asked).select("tile", "query_id", F.col("vector").alias("asked"), "least").groupBy("tile")
        right = tile(rows.withColumn("block", F.explode(within))).select("tile", "vec_id", "vector").groupBy("tile")
        empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()
        return left.cogroup(right).applyInArrow(lambda q, r: best_products(q, r, k) if len(q) and len(r) else empty, FOUND)

    last = buckets - 1
    first = search(asked.withColumns({"bucket": F.lit(last), "least": F.lit(None).cast("long")}), rows.where(F.col("bucket") == last)).checkpoint()
    if not last:
        found = first
    else:
        beat = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
        known = asked.join(beat, F.col("query_id") == F.col("id"), "left")
        # A bucket reaches a score if the longest that its upper edge allows does.
        lengths = F.filter(F.sequence(F.lit(0), F.lit(last - 1)), lambda b: F.coalesce(
            F.col("least") <= 0, F.lit(True)) | (F.col("square") * F.get(edges, b) * (1 + 1e-9) >= F.col("least").cast("double") * F.col("least")))
        found = first.union(search(known.withColumn("bucket", F.explode(lengths)), rows.where(F.col("bucket") < last)))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
