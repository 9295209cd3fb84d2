"""Similarity join of texts on word n-grams by chosen paths, with exact links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components, smallest_linked
from basketry.llm.sizes import sent_if_small

WORDS, LEAST = 5, 0.8
#: Runs of the recursion, tokens that a set follows at each step, and steps.  A pair at the
#: threshold meets in a run with probability 0.94, so it is missed once in 5,000.
RUNS, BRANCHES, STEPS = 3, 2, 3
#: A bucket of at most this many sets is compared by brute force; a larger one is split again.
SMALL = 64
#: Sets that one task compares with as many others, and pairs that it looks at together.
BLOCK, PAIRS = 4096, 1 << 18
#: Minimum hashes of a sketch, one byte each, and how far below the threshold an estimated
#: similarity may lie: four standard errors.
SKETCH, SLACK = 64, 0.2


def mix(x: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit hashes of numbers, different for each seed."""
    x = (x ^ seed * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


SKETCH_SEEDS = np.arange(100, 100 + SKETCH, dtype=np.uint64)[:, None]


def word_hash(word: str) -> bytes:
    """Eight bytes that stand for a word in every process."""
    return blake2b(word.encode(), digest_size=8).digest()


class Ngrams(dict):
    """Hashes of word n-grams; remembers those of words."""

    def __missing__(self, word: str) -> bytes:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = word_hash(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The distinct runs of ``WORDS`` words of a text; a shorter text is one run."""
        codes = np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), np.uint64)
        if not len(codes):
            return codes
        width = min(WORDS, len(codes))
        total = np.zeros(len(codes) - width + 1, np.uint64)
        for k in range(width):
            total = mix(total + codes[k:k + len(total)], np.array([k + 1], np.uint64))
        return np.unique(total)


def bucket_keys(tokens: np.ndarray) -> list[list[int]]:
    """Keys of a set's buckets at each step of all runs, a bucket's children side by side.

    Each step follows the ``BRANCHES`` tokens of the set that hash lowest on the path so far, so
    similar sets choose mostly the same.  A set with fewer tokens has keys of 0 in their place.
    """
    path, steps = np.arange(1, RUNS + 1, dtype=np.uint64), []
    for _ in range(STEPS):
        ranks = mix(tokens, path[:, None])
        if len(tokens) > BRANCHES:
            ranks = np.partition(ranks, BRANCHES - 1, axis=1)[:, :BRANCHES]
        chosen = np.zeros((len(path), BRANCHES), np.uint64)
        chosen[:, :ranks.shape[1]] = mix(np.sort(ranks, axis=1), path[:, None])
        path = chosen.ravel()
        steps.append(path.view(np.int64).tolist())
    return steps


def in_tiles(rows: DataFrame, group: str, id: str, size: str) -> DataFrame:
    """Deal the rows of each group into tiles of two blocks at most; adds ``tile`` and ``home``.

    ``size`` names the column with the group's number of rows.  A group of up to ``BLOCK`` rows is
    one tile; in a larger one each row meets the rows of every block in one tile.
    """
    blocks = F.ceil(F.col(size) / BLOCK)
    home = F.pmod(F.xxhash64(id, F.lit(3)), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    dealt = rows.withColumns({"home": home, "other": other})
    return dealt.withColumn("tile", F.xxhash64(group, F.least("home", "other"), F.greatest("home", "other"))).drop("other")


def by_tile(rows: DataFrame, work: Callable[[dict[str, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the columns of each tile, tile after tile within a task."""
    names = [c for c in rows.columns if c != "tile"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            tiles = batch["tile"].to_numpy()
            if len(tiles) and tiles[0] != tiles[-1] or sum(b.num_rows for b in held) == 0:
                ready = pa.Table.from_batches(held)
                last = int(np.searchsorted(ready["tile"].to_numpy(), tiles[-1]))
                yield from each(ready[:last])
                held = ready[last:].to_batches()
        if held:
            yield from each(pa.Table.from_batches(held))

    def each(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        tiles = table["tile"].to_numpy()
        columns = {c: table[c].to_numpy() for c in names}
        cuts = np.append(np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1)), len(tiles))
        made = [work({c: v[a:b] for c, v in columns.items()}) for a, b in zip(cuts, cuts[1:]) if b > a + 1]
        if made := [m for m in made if m.num_rows]:
            yield from pa.concat_tables(made).combine_chunks().to_batches()

    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def linked_rows(ids: np.ndarray, left: np.ndarray, right: np.ndarray, weight: np.ndarray) -> pa.Table:
    """For each id with links: the smallest id that they lead to, and the weight of its neighbours."""
    order = np.argsort(ids, kind="stable")
    place = np.argsort(order)
    low = ids[order[smallest_linked(len(ids), place[left], place[right])]][place]
    links = np.bincount(left, weight[right], len(ids)) + np.bincount(right, weight[left], len(ids))
    some = links > 0
    return pa.table({"id": ids[some], "low": low[some], "n_links": links[some].astype(np.int64)})


def maybe_similar(tile: dict[str, np.ndarray]) -> pa.Table:
    """Links of a bucket's sets whose sketches agree about as often as the threshold asks."""
    ids, home = tile["id"], tile["home"]
    sketch = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(len(ids), SKETCH)
    inner, lefts, rights = home[0] == home[-1] and (home == home[0]).all(), [], []
    step = max(1, PAIRS // len(ids))
    for a in range(0, len(ids), step):
        same = (sketch[a:a + step, None] == sketch[None]).mean(2) >= LEAST - SLACK
        i, j = np.nonzero(same)
        once = (i + a < j) & (inner | (home[i + a] != home[j]))
        lefts.append((i + a)[once])
        rights.append(j[once])
    return linked_rows(ids, np.concatenate(lefts), np.concatenate(rights), np.ones(len(ids)))


def similar(tile: dict[str, np.ndarray]) -> pa.Table:
    """Exact links of the sets of a tile: products of their columns for all tokens that two share."""
    ids, home = tile["id"], tile["home"]
    sets = [np.frombuffer(t, np.uint64) for t in tile["tokens"]]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = seen > 1
    column = (np.cumsum(shared) - 1)[token]
    token_shared = shared[token]
    owner, column = owner[token_shared], column[token_shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    first = home == home[0]
    inner = first.all()
    a, b = np.flatnonzero(first), np.arange(len(ids)) if inner else np.flatnonzero(~first)
    both = np.zeros((len(a), len(b)), np.float32)
    width = 2048
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        m = np.zeros((len(ids), width), np.float32)
        m[owner[part], column[part] - start] = 1
        both += m[a] @ m[b].T
    i, j = np.nonzero(both >= LEAST * (sizes[a][:, None] + sizes[b][None] - both) - 1e-3)
    i, j = a[i], b[j]
    once = i < j if inner else slice(None)
    return linked_rows(ids, i[once], j[once], tile["copies"])


def join_similar(docs: DataFrame) -> DataFrame:
    """Link all texts that share four fifths of their distinct runs of five words.

    Returns ``doc_id, text_id, n_links, class_id`` for every document: the smallest document with
    the same text, the number of other documents linked directly (copies included), and the
    smallest document that links lead to.  Null and empty texts equal each other; texts without
    words link with no other text.  ``doc_id`` must be unique.

    Equal texts are compared once.  Sets of n-grams are split recursively into buckets by
    sampled tokens, in ``RUNS`` runs.  Sketches are compared within small buckets and within
    those that no longer split, and leave candidate groups.  Each group's whole sets then meet
    once and settle all links exactly.  No step emits pairs: tasks return one row a linked text.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2"))
    steps = [f"step{k}" for k in range(STEPS)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = Ngrams()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = ngrams.of(text.as_py())
                if len(tokens):
                    sketch = mix(tokens, SKETCH_SEEDS).min(1).astype(np.uint8).tobytes()
                    rows.append((sketch, *bucket_keys(tokens)))
                else:
                    rows.append((None, *[None] * STEPS))
            kinds = [pa.binary(), *[pa.list_(pa.int64())] * STEPS]
            new = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *new], ["doc_id", "sketch", *steps])

    texts = keyed.groupBy("k1", "k2").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    described = keyed.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, sketch binary, " + ", ".join(f"{s} array<long>" for s in steps))
    described = described.join(texts.select("id"), F.col("doc_id") == F.col("id")).drop("doc_id").checkpoint()

    # Only narrow rows are counted; sketches follow for sets that meet another.
    rows = described.select("id", F.posexplode(steps[0]).alias("place", "key"))
    met = None
    for k in range(STEPS):
        sizes = rows.where("key != 0").groupBy(F.col("key").alias("bucket")).agg(F.count("*").alias("size")).where("size > 1")
        rows = rows.join(sizes, F.col("key") == F.col("bucket")).checkpoint()
        last = k == STEPS - 1
        small = (rows if last else rows.where(F.col("size") <= SMALL)).select("key", "id", "size")
        met = small if met is None else met.union(small)
        if not last:
            large = sent_if_small(rows.where(F.col("size") > SMALL).select(F.col("id").alias("split"), "place"))
            below = F.slice(steps[k + 1], F.col("place") * BRANCHES + 1, BRANCHES)
            rows = (described.select("id", steps[k + 1]).join(large, F.col("id") == F.col("split"))
                    .select("id", "place", F.posexplode(below).alias("branch", "key"))
                    .select("id", (F.col("place") * BRANCHES + F.col("branch")).alias("place"), "key"))
    met = met.join(described.select(F.col("id").alias("drawn"), "sketch"), F.col("id") == F.col("drawn"))
    schema = "id long, low long, n_links long"
    maybe = by_tile(in_tiles(met, "key", "id", "size").select("tile", "home", "id", "sketch"), maybe_similar, schema)
    groups = components(maybe.select(F.col("id").alias("a"), F.col("low").alias("b")))
    groups = groups.join(groups.groupBy(F.col("component").alias("c")).agg(F.count("*").alias("size")), F.col("component") == F.col("c"))
    members = sent_if_small(groups.join(texts.select(F.col("id").alias("text_id"), "copies"), F.col("id") == F.col("text_id")).select("id", "component", "size", "copies"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = Ngrams()
        for batch in batches:
            tokens = pa.array([ngrams.of(t.as_py()).tobytes() for t in batch["text"]], pa.binary())
            yield batch.drop_columns(["text"]).append_column("tokens", tokens)

    whole = keyed.select("doc_id", "text").join(members, F.col("doc_id") == F.col("id")).select("id", "component", "size", "copies", "text")
    sets = whole.mapInArrow(tokenize, "id long, component long, size long, copies long, tokens binary")
    found = by_tile(in_tiles(sets, "component", "id", "size").select("tile", "home", "id", "copies", "tokens"), similar, schema).checkpoint()
    classes = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "linked")
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("n_links").alias("others"))
    marked = (texts.select("k1", "k2", "id", "copies").join(counts, F.col("id") == F.col("counted"), "left")
              .join(classes, F.col("id") == F.col("linked"), "left")
              .select("k1", "k2", F.col("id").alias("text_id"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("class_id")))
    return keyed.select("doc_id", "k1", "k2").join(marked, ["k1", "k2"]).select("doc_id", "text_id", "n_links", "class_id")
