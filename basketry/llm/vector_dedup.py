"""Near duplicates among embeddings: exact cosine links, found in tiles ordered by principal components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components, smallest_linked

#: Vectors of one block, and of the squares that a tile of two blocks is compared in.
BLOCK, SQUARE = 8192, 2048
#: Vectors that the principal axes are worked out from.  Any axes give the same links.
AXES_ROWS = 10_000
LINKS = "id long, low long, n_links long"


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of an Arrow list column as rows of length one, in double precision."""
    rows = column.combine_chunks().flatten().to_numpy().reshape(-1, dims).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, those of most variance first."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, least: float, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``least``; ``pa_`` and ``pb`` hold them along the axes.

    The first ``step`` dimensions are multiplied for all pairs at once.  What the others can add
    is at most the product of the lengths that they leave.  A pair stays only while its sum and
    that bound reach the threshold; survivors are settled on the original numbers.
    """
    rest = lambda p, k: np.sqrt(np.maximum(0, (p[:, k:] ** 2).sum(1)))
    lead = lambda p: np.column_stack([p[:, :step], rest(p, step)]).astype(np.float32)
    i, j = np.nonzero(lead(pa_) @ lead(pb).T >= least - 1e-4)
    if len(i) > len(a) * len(b) // 32:
        return np.nonzero(a @ b.T >= least)
    total = np.einsum("ij,ij->i", pa_[i, :step], pb[j, :step])
    for k in range(step, a.shape[1], step):
        open_ = total + rest(pa_, k)[i] * rest(pb, k)[j] >= least - 1e-9
        i, j, total = i[open_], j[open_], total[open_]
        total += np.einsum("ij,ij->i", pa_[i, k:k + step], pb[j, k:k + step])
    linked = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return i[linked], j[linked]


def link_vectors(vectors: DataFrame, least: float = 0.95, block: int = BLOCK) -> DataFrame:
    """Link all vectors whose cosine is ``least`` or more: ``vec_id, n_links, component_id``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that
    links lead to.  Vectors that are null, zero, hold null or non-finite numbers or differ in
    length from most others link with nothing.  ``vec_id`` must be unique.

    Equal vectors are compared once.  The others are cut into blocks along the first principal
    axis, and a vector goes only to blocks within reach of the threshold on it.  Each pair of
    blocks is one task of bounded size that returns one row a linked vector, never pairs.  The
    number of such tasks grows with the square of the blocks where nothing can be ruled out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", "embedding", usable.alias("usable"), F.size("embedding").alias("dims"),
                           F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"))
    most = keyed.where("usable").groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    if most is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    dims = most["dims"]
    good = keyed.where(F.col("usable") & (F.col("dims") == dims))
    distinct = good.groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).checkpoint()
    n = distinct.count()
    share = int(min(1, AXES_ROWS / n) * (1 << 20))
    sample = unit_rows(distinct.where(F.pmod("k1", F.lit(1 << 20)) <= share).limit(2 * AXES_ROWS).select("embedding").toArrow().column(0), dims)
    axes = principal_axes(sample if len(sample) else np.eye(dims))
    edges = np.quantile(sample @ axes[:, 0], np.arange(1, -(-n // block)) * block / n) if len(sample) else np.empty(0)
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def deal(batches):
        """Send each vector to every pair of blocks in which it may have a link."""
        for batch in batches:
            at = unit_rows(pa.chunked_array([batch["embedding"]]), dims) @ axes[:, 0]
            home, low, high = (np.searchsorted(edges, x, "right") for x in (at, at - reach, at + reach))
            rows = np.repeat(np.arange(len(at)), high - low + 1)
            other = np.arange(len(rows)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[rows]
            tile = np.minimum(home[rows], other) * (len(edges) + 1) + np.maximum(home[rows], other)
            yield pa.RecordBatch.from_arrays([pa.array(tile), pa.array(home[rows]), *(batch[c].take(pa.array(rows)) for c in ("id", "copies", "embedding"))],
                                             ["tile", "home", "id", "copies", "embedding"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("home")
        home, ids, copies = (table[c].to_numpy() for c in ("home", "id", "copies"))
        rows = unit_rows(table["embedding"], dims)
        turned, split = rows @ axes, int(np.searchsorted(home, home[0], "right"))
        within = split == len(rows) and table["tile"][0].as_py() == home[0] * (len(edges) + 2)
        left, right = [], []
        for a in range(0, split, SQUARE):
            for b in range(a if within else split, len(rows), SQUARE):
                p, q = slice(a, min(a + SQUARE, split)), slice(b, b + SQUARE)
                i, j = close_pairs(rows[p], rows[q], turned[p], turned[q], least)
                once = (i + a < j + b) if a == b else slice(None)
                left.append((i + a)[once])
                right.append((j + b)[once])
        left, right = np.concatenate(left or [[]]).astype(int), np.concatenate(right or [[]]).astype(int)
        order = np.argsort(ids)
        place = np.argsort(order)
        low = ids[order[smallest_linked(len(ids), place[left], place[right])]][place]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        some = links > 0
        return pa.table({"id": ids[some], "low": low[some], "n_links": links[some].astype(np.int64)})

    dealt = distinct.select("id", "copies", "embedding").mapInArrow(deal, "tile long, home long, id long, copies long, embedding array<float>")
    found = dealt.groupBy("tile").applyInArrow(compare, LINKS).checkpoint()
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "linked")
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("n_links").alias("others"))
    marked = (distinct.select("k1", "k2", "id", "copies").join(counts, F.col("id") == F.col("counted"), "left")
              .join(groups, F.col("id") == F.col("linked"), "left")
              .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    used = good.select("vec_id", "k1", "k2").join(marked, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    unused = keyed.where(~F.col("usable") | (F.col("dims") != dims)).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return used.union(unused)
