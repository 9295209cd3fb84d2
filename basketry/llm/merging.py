"""Byte-pair merging of many words at once over flat numpy arrays."""

from __future__ import annotations

import numpy as np

NO_PAIR = np.iinfo(np.int32).max


class MergeTable:
    """Ranks of mergeable symbol pairs.

    ``pairs`` holds (left id, right id, rank, merged id); a lower rank merges first.  A pair
    is marked ``lone`` if merging it can bring up a pair that ranks before it: then only the
    leftmost occurrence may merge in a round, or the order would differ from merging one
    pair at a time.
    """

    def __init__(self, pairs: np.ndarray):
        left, right, rank, merged = pairs.astype(np.int64).T
        order = np.lexsort((right, left))
        self.keys = (left << 32 | right)[order]
        self.rank, self.merged = rank[order].astype(np.int32), merged[order].astype(np.int32)
        best = np.full(int(max(left.max(), right.max(), merged.max())) + 1, NO_PAIR, np.int64)
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        self.lone = best[self.merged] < self.rank

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, -1 where it cannot merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word until no pair of it is left; returns the symbols and each word's length.

    ``symbols`` holds the words one after the other, ``lengths`` how many symbols each has
    (at least one).  A round finds the lowest rank of each word, merges its occurrences in
    all words at once and drops the consumed symbols.  Finished words leave the arrays.
    """
    ends = np.cumsum(lengths)
    out, out_word = [], []
    word = np.repeat(np.arange(len(lengths)), lengths)
    at = table.find(symbols[:-1], symbols[1:]) if len(symbols) else np.empty(0, np.int64)
    at = np.append(at, -1)
    at[ends - 1] = -1
    while len(symbols):
        rank = np.where(at >= 0, table.rank[at], NO_PAIR)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(starts, append=len(word))
        lowest = np.minimum.reduceat(rank, starts)
        if (done := lowest == NO_PAIR).any():
            ended = np.repeat(done, sizes)
            out.append(symbols[ended])
            out_word.append(word[ended])
            going = ~ended
            symbols, word, at, rank = symbols[going], word[going], at[going], rank[going]
            lowest, sizes = lowest[~done], sizes[~done]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
        # Overlapping occurrences (a run of one repeated symbol) merge at every other place.
        fresh = np.diff(hits, prepend=-2) != 1
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
        take = (np.arange(len(hits)) - run) % 2 == 0
        take &= ~table.lone[at[hits]] | (np.diff(word[hits], prepend=-1) != 0)
        hits = hits[take]
        symbols[hits] = table.merged[at[hits]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        at[hits] = np.where(at[hits + 1] >= 0, 0, -1)
        moved = np.cumsum(keep)[hits] - 1
        last = np.diff(word, append=-1)[hits + 1] != 0
        symbols, word, at = symbols[keep], word[keep], at[keep]
        # Only the pairs on either side of a merged symbol have changed.
        inner = moved[~last]
        at[moved[last]] = -1
        at[inner] = table.find(symbols[inner], symbols[inner + 1])
        before = moved[moved > 0] - 1
        before = before[word[before] == word[before + 1]]
        at[before] = table.find(symbols[before], symbols[before + 1])
    if not out:
        return symbols, np.zeros(len(lengths), np.int64)
    symbols, word = np.concatenate(out), np.concatenate(out_word)
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))
