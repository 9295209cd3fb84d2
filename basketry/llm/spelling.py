"""Spelling variants of words: pairs one edit apart, from composed finite-state machines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that a task puts into one acceptor, about; a group is never split.
CHUNK = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LATIN = r"[A-Za-zÀ-ÿ]+"


def latin_words(text: Column) -> Column:
    """The runs of Latin letters of a whole text in order, A to Z in lower case; a null text has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LATIN), F.lit(0))
    return F.transform(found, lambda w: F.translate(w, UPPER, LOWER))


def spread(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges (first, size) laid end to end, and the range that each number comes from."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


@dataclass
class Acceptor:
    """Minimised machine of several groups of words, each with an initial state of its own.

    Arcs are sorted by state and symbol.  ``skipped`` counts the words of a state that come before
    those of an arc, so the sums along a path number the words in order.
    """

    initial: np.ndarray
    final: np.ndarray
    first: np.ndarray
    arcs: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(cls, group: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> Acceptor:
        """``codes`` has the words end to end, sorted within each group; ``group`` numbers from 0."""
        start, node, alive, made = np.cumsum(lengths) - lengths, group.copy(), np.arange(len(group)), int(group[-1]) + 1
        finals, levels = [], []
        for depth in range(int(lengths.max()) + 1):
            ends = lengths[alive] == depth
            finals.append(node[ends])
            alive, node = alive[~ends], node[~ends]
            if not len(alive):
                break
            symbol = codes[start[alive] + depth]
            new = (np.diff(node, prepend=-1) != 0) | (np.diff(symbol, prepend=-1) != 0)
            levels.append((node[new], symbol[new], np.arange(made, made + new.sum())))
            node = made + np.cumsum(new) - 1
            made += int(new.sum())
        final = np.zeros(made, np.int64)
        final[np.concatenate(finals)] = 1
        # A node's language is known once its children's are; equal languages share a state.
        language, count = final.astype(np.uint64), final.copy()
        for parent, symbol, child in reversed(levels):
            mixed = (language[child] ^ symbol.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
            np.add.at(language, parent, mixed ^ mixed >> np.uint64(29))
            np.add.at(count, parent, count[child])
        _, kept, state = np.unique(language, return_index=True, return_inverse=True)
        parent, symbol, child = (np.concatenate(x) if levels else np.empty(0, np.int64) for x in (zip(*levels) if levels else [[]] * 3))
        own = kept[state[parent]] == parent
        order = np.lexsort((symbol[own], state[parent[own]]))
        source, symbol, child = state[parent[own]][order], symbol[own][order], child[own][order]
        arcs = np.bincount(source, minlength=len(kept))
        first = np.cumsum(arcs) - arcs
        before = np.append(0, np.cumsum(count[child]))
        return cls(state[:int(group[-1]) + 1], final[kept], first, arcs, symbol, state[child],
                   before[:-1] - before[first[source]] + final[kept[source]])

    def next(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs that leave the states, and the place of the state that each leaves."""
        return spread(self.first[state], self.arcs[state])

    def one_edit(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words (left, right) of a group that one edit turns into each other, both ways.

        This is the machine composed with a one-edit transducer and itself again.  Before the edit
        both sides are in one state, so only that is kept; after it they must go on alike.
        ``word`` is the number of each group's first word.
        """
        state, keys = self.initial, np.repeat(np.arange(len(self.arcs)), self.arcs) << 21 | self.symbol
        after, found = [np.empty(0, np.int64)] * 4, []
        while len(state) or len(after[0]):
            p, q, i, j = after
            both = (self.final[p] & self.final[q]) == 1
            found.append(i[both] << 32 | j[both])
            left, of = self.next(p)
            right = np.searchsorted(keys, q[of] << 21 | self.symbol[left])
            same = right < len(keys)
            same[same] = keys[right[same]] == (q[of] << 21 | self.symbol[left])[same]
            left, right, of = left[same], right[same], of[same]
            alike = self.target[left], self.target[right], i[of] + self.skipped[left], j[of] + self.skipped[right]

            arc, of = self.next(state)
            target, number = self.target[arc], word[of] + self.skipped[arc]
            left, at = self.next(state[of])
            other = word[of][at] + self.skipped[left]
            changed = self.symbol[left] != self.symbol[arc][at]
            replaced = target[at], self.target[left], number[at], other
            after = [np.concatenate([a, r[changed], d, n]) for a, r, d, n in zip(
                alike, replaced, (target, state[of], number, word[of]), (state[of], target, word[of], number))]
            state, word = target, number
        pairs = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
        return pairs >> 32, pairs & 0xFFFFFFFF


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by one inserted, deleted or replaced character, both ways.

    ``words`` has ``word`` (distinct, of at least two characters) and ``n``; returns ``word, n, near, near_n``.

    An edit leaves one half of a word as it is.  Words therefore meet by half and length: those
    that share the first half, and, written backwards, those that share the last.  The shared
    half leads to an initial state, from which the machine of the remaining parts is composed.
    """
    def place(longer: Column, back: bool) -> Column:
        """Where a word meets those of which the longer of two has so many characters."""
        half = F.floor(longer / 2).cast("int")
        text, kept = (F.reverse("word"), longer - half) if back else (F.col("word"), half)
        return F.struct(longer.alias("longer"), F.lit(back).alias("back"),
                        F.substr(text, F.lit(1), kept).alias("half"), F.substr(text, kept + 1).alias("rest"))

    size = F.char_length("word")
    met = words.select("word", "n", F.inline(F.array(*(place(n, back) for n in (size, size + 1) for back in (False, True)))))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) >= CHUNK:
                ready = pa.concat_tables(held)
                group = groups(ready)
                last = int(np.searchsorted(group, group[-1]))
                yield from pairs(ready[:last])
                held = [ready[last:]]
        if held:
            yield from pairs(pa.concat_tables(held))

    def groups(table: pa.Table) -> np.ndarray:
        """Number of each row's group, from 0."""
        keys = list(zip(*(table[c].to_pylist() for c in ("longer", "back", "half"))))
        return np.cumsum([a != b for a, b in zip(keys, keys[:1] + keys)])

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) < 2:
            return
        group, rest = groups(table), table["rest"].to_pylist()
        codes = np.frombuffer("".join(rest).encode("utf-32-le"), np.uint32).astype(np.int64)
        machine = Acceptor.of(group, codes, np.fromiter(map(len, rest), np.int64, len(rest)))
        left, right = machine.one_edit(np.flatnonzero(np.diff(group, prepend=-1)))
        longer, size = table["longer"].to_numpy(), np.fromiter(map(len, table["word"].to_pylist()), np.int64, len(table))
        full = np.maximum(size[left], size[right]) == longer[left]
        a, b = table.take(pa.array(left[full])), table.take(pa.array(right[full]))
        yield from pa.table([a["word"], a["n"], b["word"], b["n"], a["longer"], a["back"]],
                            ["word", "n", "near", "near_n", "longer", "back"]).combine_chunks().to_batches()

    found = (met.repartition("longer", "back", "half").sortWithinPartitions("longer", "back", "half", "rest")
             .mapInArrow(compose, "word string, n long, near string, near_n long, longer int, back boolean"))
    # An edit amid equal letters may leave both halves as they are: such a pair counts by its first half.
    start = lambda word: F.substr(word, F.lit(1), F.floor(F.col("longer") / 2).cast("int"))
    return found.where(~F.col("back") | (start("word") != start("near"))).select("word", "n", "near", "near_n")


def spelling_variants(occurrences: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of a corpus, each with the more frequent spelling that it is likely a variant of.

    ``occurrences`` has one row per place with a ``word``; null words are skipped.  Counted are words of at
    least ``least_length`` characters (two or more) and ``least_count`` places.  Returns ``word``; ``n``, its places; ``n_near``, the
    words one edit away; ``form``, the most frequent of them if it is at least ``times`` as frequent, ties
    to the first in code-point order, else null; ``form_n``; and ``root``, where following forms ends.
    """
    long_ = occurrences.where(F.char_length("word") >= least_length)
    words = long_.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy(F.col("word").alias("edited")).agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= times * F.col("n")
    known = words.join(near, F.col("word") == F.col("edited"), "left").select(
        "word", F.when(clear, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, -F.col("best.n")).alias("form_n")).checkpoint()

    # Each round doubles the steps that a word has followed its forms.
    ahead = known.where("form is not null").select(F.col("word").alias("variant"), F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("variant").alias("passed"), F.col("root").alias("beyond"))
        moved = ahead.join(further, F.col("root") == F.col("passed"), "left").select(
            "variant", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        ahead = moved.select("variant", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(ahead, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
