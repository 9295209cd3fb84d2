"""Packing of tokenized examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketry.llm.chunk_ids import slices
from basketry.llm.word_bpe import word_bpe

#: Tokens that a task holds back before it packs them; more gives the packer more choice.
WINDOW_TOKENS = 1 << 21
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
ROWS = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, segments (pieces of examples) and loss-bearing tokens."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


#: A piece of an example: its key, first token, length and the example's first loss-bearing token.
Piece = tuple[int, int, int, int]


class Packer:
    """Places pieces of examples by the dot-product heuristic of vector bin packing.

    Of the pieces that fit all limits, one of those goes next whose needs point most the way of
    what the sequence has left.  When none fits, the largest one is cut to fill it.  Pieces of
    equal needs are looked at as one, so many short examples cost no more than a few.
    """

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.all = np.array(astuple(limits), float)
        self.tokens = 0
        # Pieces of equal needs wait on one shelf; the arrays tell each shelf's needs and whether it holds any.
        self.place_of: dict[tuple[int, int], int] = {}
        self.shelves: list[list[Piece]] = []
        self.needs, self.stock = np.empty((64, 3)), np.zeros(64, bool)

    def add(self, key: int, size: int, prompt: int) -> None:
        """Let an example wait in pieces that a sequence can take whole."""
        step = min(self.limits.tokens, self.limits.loss_tokens) if prompt < size else self.limits.tokens
        for start in range(0, size, step):
            self.put((key, start, min(step, size - start), prompt))

    def put(self, piece: Piece) -> None:
        _, start, size, prompt = piece
        need = size, max(0, start + size - max(start, prompt))
        at = self.place_of.setdefault(need, len(self.shelves))
        if at == len(self.shelves):
            self.shelves.append([])
            if at == len(self.stock):
                self.needs, self.stock = np.concatenate([self.needs, self.needs]), np.concatenate([self.stock, self.stock & False])
            self.needs[at] = size, 1, need[1]
        self.shelves[at].append(piece)
        self.stock[at] = True
        self.tokens += size

    def fill(self, room: int) -> list[tuple[Piece, int]]:
        """Take waiting pieces for one sequence of at most ``room`` tokens, each with its offset."""
        left, offset, taken = np.array([room, *self.all[1:]]), 0, []
        while left[0] > 0 and left[1] > 0 and self.tokens:
            needs, stock = self.needs[:len(self.shelves)], self.stock[:len(self.shelves)]
            fits = stock & (needs[:, 0] <= left[0]) & (needs[:, 2] <= left[2])
            best = int(np.where(fits, needs @ (left / self.all ** 2), -1).argmax())
            if not fits[best]:
                best = int(np.where(stock, needs[:, 0], -1).argmax())
            length, loss = int(needs[best, 0]), int(needs[best, 2])
            size = int(min(left[0], length - max(0, loss - left[2])))
            if size <= 0:
                break
            key, start, _, prompt = self.shelves[best].pop()
            self.stock[best] = bool(self.shelves[best])
            self.tokens -= length
            if size < length:
                self.put((key, start + size, length - size, prompt))
            taken.append(((key, start, size, prompt), offset))
            offset += size
            left -= (size, 1, max(0, start + size - max(start, prompt)))
        return taken

    def place(self, last: bool) -> list[tuple[int, int, int, int, int]]:
        """Pack what waits; returns (example, start, length, sequence, offset).

        Unless these are a task's last pieces, less than a full sequence goes on waiting.  A
        sequence that its limits or the last pieces leave short ends at a power of two, which
        needs no padding, and gives back the rest.
        """
        placed, whole = [], self.limits.tokens
        while self.tokens >= (1 if last else whole):
            taken = self.fill(min(whole, self.tokens))
            size = sum(piece[2] for piece, _ in taken)
            keep = size if size == whole else 1 << size.bit_length() - 1
            for (key, start, length, prompt), offset in taken:
                kept = min(length, keep - offset)
                if kept > 0:
                    placed.append((key, start, kept, self.next_id, offset))
                if kept < length:
                    self.put((key, start + max(kept, 0), length - max(kept, 0), prompt))
            self.next_id += 1
        return placed


def pack_batches(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Pack the examples of one task: batches of doc_id, ids and prompt."""
    packer = Packer(limits, TaskContext.get().partitionId() << 40)
    held: dict[int, tuple[int, bytes]] = {}
    count = 0

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        if placed := packer.place(last):
            out = [(held[k][0], s, held[k][1][4 * s:4 * (s + n)], len(held[k][1]) // 4, q, o) for k, s, n, q, o in placed]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)
        for k in held.keys() - {piece[0] for shelf in packer.shelves for piece in shelf}:
            del held[k]

    for batch in batches:
        docs, lists, prompts = batch.columns
        flat, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
        for doc, start, end, prompt in zip(docs.to_pylist(), ends, ends[1:], prompts.to_pylist()):
            held[count] = doc, flat[start:end].tobytes()
            packer.add(count, end - start, prompt or 0)
            count += 1
            if packer.tokens >= WINDOW_TOKENS:
                yield from flush(False)
    yield from flush(True)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack tokenized examples; one row per piece with its ids, sequence and offset there.

    ``examples`` has ``doc_id``, ``ids`` (array<int>) and ``prompt`` (leading tokens that bear no
    loss; null: none).  Every id lands in exactly one piece; an example without ids has none.  Each task packs its own examples without a shuffle, a bounded window at a
    time, so nothing depends on the size of the table.  Returns ``doc_id, start, ids, doc_tokens,
    sequence_id, offset``, ids as four little-endian bytes each; sequence ids are unique, not consecutive.
    """
    return examples.select("doc_id", "ids", "prompt").mapInArrow(lambda batches: pack_batches(batches, limits), ROWS)


def pack_texts(docs: DataFrame, vocabulary: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Tokenize and pack whole texts in one pass; each ends in ``end_id``, and all tokens bear loss.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts consist of ``end_id`` alone.
    ``vocabulary`` is a file as for ``word_ids``.  Returns the same as ``pack_examples``.
    """

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_bpe(vocabulary).memory
        for batch in batches:
            docs, texts = batch.columns
            at = 0
            for part in slices(texts):
                ids, sizes = memory.encode(part)
                ends = np.cumsum(sizes)
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.insert(ids, ends, end_id), pa.int32()))
                yield pa.RecordBatch.from_arrays([docs[at:at + len(part)], lists, pa.nulls(len(part), pa.int32())], ["doc_id", "ids", "prompt"])
                at += len(part)

    return docs.select("doc_id", "text").mapInArrow(lambda batches: pack_batches(tokenized(batches), limits), ROWS)
