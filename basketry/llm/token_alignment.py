"""Alignment of two tokenizers: where their tokens of one text end together, and which ids belong together."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from basketry.llm.chunk_ids import slices
from basketry.llm.word_bpe import byte_symbols
from basketry.session import run_folder

#: Id pairs that are sent whole to every executor, at most.
BROADCAST_PAIRS = 500_000
#: How byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "links array<struct<pair: long, times: int>>")


class TwoTokenizers:
    """A byte-level vocabulary (A) and a SentencePiece model (B), with the bytes that each id stands for.

    Texts are read with a space before them, which B adds by itself.
    """

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as f:
            spec = json.load(f)
        byte, vocab = {c: i for i, c in enumerate(byte_symbols())}, spec["model"]["vocab"]
        special = {t["id"] for t in spec["added_tokens"]}
        self.a_bytes = [bytes(map(byte.__getitem__, t)) for t in sorted(vocab, key=vocab.get)]
        # Ids follow the order of merges, so they serve as ranks.
        self.a = Encoding("byte_level", pat_str=SPLIT, mergeable_ranks={b: i for i, b in enumerate(self.a_bytes) if i not in special}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.b_bytes = [piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        numbers = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = pa.array([f"{i}{s}" for i in numbers for s in (",", "|", ";", "")], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B; both empty where either doesn't give back the text's bytes."""
        spaced = [" " + t if t else "" for t in texts]
        a = [self.a.encode_ordinary(t) for t in spaced]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            data = text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a[i])) != data or b"".join(map(self.b_bytes.__getitem__, b[i])) != data:
                a[i] = b[i] = []
        return a, b


@lru_cache(maxsize=2)
def two_tokenizers(byte_level: str, pieces: str) -> TwoTokenizers:
    """Both tokenizers, loaded once in each worker process."""
    return TwoTokenizers(byte_level, pieces)


def last_of_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two sequences over the same bytes, the A token that its group ends with.

    ``a_ends`` and ``b_ends`` are the rising offsets at which tokens end; both close with the same one.
    Tokens that overlap, directly or through others, form a group.  Every token points to the
    overlapping one that reaches farthest right.  Successors are then doubled until all tokens
    point to the end of their chain, which takes the logarithm of the longest chain in steps.
    """
    into_b, into_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    closed = b_ends[into_b] == a_ends
    points = np.concatenate([np.where(closed, np.arange(len(a_ends)), len(a_ends) + into_b), into_a])
    while ((farther := points[points]) != points).any():
        points = farther
    return points[:len(a_ends)], points[len(a_ends):]


def align(texts: list[str], both: TwoTokenizers) -> tuple[np.ndarray, list[str], pa.Array]:
    """Counts (tokens by A and B, groups), digest of the groups, and links with their number, for each text."""
    a_lists, b_lists = both.encode(texts)
    sizes = np.array([[len(a), len(b)] for a, b in zip(a_lists, b_lists)], np.int64)
    a, b = (np.fromiter(chain.from_iterable(lists), np.int64, n) for lists, n in zip((a_lists, b_lists), sizes.sum(0)))
    a_group, b_group = last_of_groups(np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b]))
    a_last = np.flatnonzero(a_group == np.arange(len(a)))
    b_last = np.flatnonzero(np.diff(b_group, append=-1))
    doc = np.searchsorted(np.cumsum(sizes[:, 0]), a_last, "right")
    n_groups = np.bincount(doc, minlength=len(texts))

    # Write each group as its A ids, then its B ids; the separator after an id is part of it.
    a_number, b_number = np.searchsorted(a_last, a_group), np.searchsorted(a_last, b_group)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, b_last + 1)[a_number]] = 4 * a + (a_group == np.arange(len(a)))
    after = np.zeros(len(b), np.int64)
    after[b_last] = 2 + (np.diff(doc, append=-1) != 0)
    order[np.arange(len(b)) + a_last[b_number] + 1] = 4 * b + after
    # The taken strings lie end to end in one buffer, which is cut at the texts.
    _, offsets, written = both.written.take(pa.array(order)).buffers()
    ends = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(sizes.sum(1)))].tolist()
    digests = [hashlib.sha256(written[i:j]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

    pairs = len(both.a_bytes) * len(both.b_bytes)
    links, times = np.unique(doc * pairs + a[a_last] * len(both.b_bytes) + b[b_last], return_counts=True)
    cuts = np.searchsorted(links, np.arange(len(texts) + 1) * pairs).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(links % pairs), pa.array(times.astype(np.int32))], ["pair", "times"])
    return np.column_stack([sizes, n_groups]), digests, pa.ListArray.from_arrays(pa.array(cuts), items)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two vocabularies fall together in each whole text.

    ``docs`` has ``doc_id`` (unique) and ``text``; ``byte_level`` is a ``tokenizers`` JSON file (A) and
    ``pieces`` a SentencePiece model (B), readable on every executor.  Returns ``doc_id``; ``n_a`` and
    ``n_b``, the tokens; ``n_groups``, the stretches between bytes where tokens of both end;
    ``n_links``, the pairs of tokens that end there together; ``n_best``, the links whose id pair is the
    most frequent of all texts for its B id, ties included; ``count_sum``, how often the pairs of all
    links occur in all texts; and ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2``.  Texts that are null or empty, or that a vocabulary doesn't give back byte for
    byte, have zeros and an empty digest.

    Texts are tokenized once; their links are written to the shared folder, summed over all texts
    and looked up again.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_tokenizers(byte_level, pieces)
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                counts, digests, links = align(part, both)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][at:at + len(part)], *map(pa.array, counts.T), pa.array(digests, pa.string()), links],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
                at += len(part)

    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "token_alignment")
    docs.select("doc_id", "text").mapInArrow(each, ALIGNED).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    links = aligned.select("doc_id", F.inline("links"))
    b_ids = two_tokenizers(byte_level, pieces).b.get_piece_size()
    links.groupBy("pair").agg(F.sum("times").alias("n")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs").withColumn("b", F.col("pair") % b_ids)
    # One row for each B id at most.
    highest = pairs.groupBy(F.col("b").alias("id")).agg(F.max("n").alias("highest"))
    counts = pairs.join(F.broadcast(highest), F.col("b") == F.col("id")).select(
        F.col("pair").alias("known"), "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))

    # Pairs with this share of all links are few, whatever the size of the corpus; no other pair is hot.
    total = pairs.agg(F.sum("n")).first()[0] or 0
    often, rare = counts.where(F.col("n") * BROADCAST_PAIRS >= total), counts.where(F.col("n") * BROADCAST_PAIRS < total)
    found = links.join(F.broadcast(often), F.col("pair") == F.col("known"))
    if not rare.isEmpty():
        found = found.union(links.join(rare, F.col("pair") == F.col("known")))
    sums = found.groupBy(F.col("doc_id").alias("linked")).agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.join(sums, F.col("doc_id") == F.col("linked"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
