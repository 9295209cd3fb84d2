"""Token ids of texts that are cut into chunks, each distinct chunk being encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a worker cuts into chunks at a time.
SLICE_BYTES = 4 << 20
#: Chunks whose ids a worker remembers between slices; beyond it the memory starts afresh.
REMEMBERED = 300_000


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``SLICE_BYTES``, nulls as empty ones; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")
        stop = max(at + 1, int(upto))
        yield pc.fill_null(texts[at:stop], "").to_pylist()
        at = stop


def gather(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of lists laid end to end, those numbered ``which``, laid end to end, and their sizes."""
    starts, taken = (np.cumsum(sizes) - sizes)[which], sizes[which]
    ends = np.cumsum(taken)
    return ids[np.repeat(starts - ends + taken, taken) + np.arange(taken.sum())], taken


class ChunkIds:
    """Remembers the ids of chunks in one growing array.

    ``cut`` writes a text as its chunks with ``separator`` between them, and ``learn`` returns
    the ids of new chunks, one after the other, and how many each has.
    """

    def __init__(self, cut: Callable[[str], str], separator: str, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.cut, self.separator, self.learn = cut, separator, learn
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The chunks of all texts as numbers in memory, and the place of each text's first one."""
        if len(self.known) > REMEMBERED:
            self.forget()
        lists = pc.split_pattern(pa.array(map(self.cut, texts), pa.large_string()), self.separator)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [c for c in distinct if c not in self.known]:
            ids, sizes = self.learn(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return at[coded.indices.to_numpy()], lists.offsets.to_numpy()

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        chunks, firsts = self.find(texts)
        return np.diff(np.append(0, np.cumsum(self.sizes[chunks]))[firsts])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        chunks, firsts = self.find(texts)
        ids, sizes = gather(self.ids, self.sizes, chunks)
        return ids, np.diff(np.append(0, np.cumsum(sizes))[firsts])


def id_lists(memory: ChunkIds, texts: pa.Array) -> pa.Array:
    """The ids of each text as a list of 32-bit numbers."""
    parts = [memory.encode(part) for part in slices(texts)]
    offsets = np.append(0, np.cumsum(np.concatenate([sizes for _, sizes in parts]))) if parts else np.zeros(1)
    ids = np.concatenate([ids for ids, _ in parts]) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
