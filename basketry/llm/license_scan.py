"""Licence scans: templates with optional and replaceable regions, matched as word automata."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Markup: plain words must stand as written, ``[...]`` may be left out, ``{n}`` takes the place
#: of up to n words.  Each template gives its label to every text that holds its wording.
PHRASES = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}
TEMPLATES = PHRASES | {
    "apache-2.0": ["licensed under the apache license version 2 [0]",
                   "licensed under the apache license version 2 0 the license you may not use this file except in "
                   "compliance with the license"],
    "mit": ["under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of {8} to deal in {8} without "
            "restriction"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "gpl-2": ["licensed under the [gnu] general public license [as published by the free software foundation] "
              "[either] version 2"],
    "gpl-3": ["licensed under the [gnu] general public license [as published by the free software foundation] "
              "[either] version 3"],
    "cc-by-4.0": ["licensed under [a] [the] cc by 4 0",
                  "licensed under [a] [the] creative commons attribution 4 0 [international] [license]"],
    "cc-by-nc": ["licensed under [a] [the] cc by nc [4 0]"],
    "cc-by-sa": ["licensed under [a] [the] cc by sa [4 0]"],
    "copyright-holder": ["copyright {6} all rights reserved"],
}
MATCH = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("exact", pa.int64())])
SCAN = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(MATCH))])

WORD = "0-9a-z\x80-\xff"
#: Lower-cases A-Z and turns every byte outside words into a space; bytes over 0x7F belong to words.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


class Automaton:
    """Word automaton of many templates: ``steps[state]`` maps the next word to the states it leads to.

    A state is a place inside one template; ``ends`` gives the label and the number of fixed
    words of the places where a template is complete.
    """

    def __init__(self, templates: dict[str, list[str]]):
        self.steps: list[dict[bytes, set[int]]] = [{}]
        self.any: list[set[int]] = [set()]
        self.ends: dict[int, tuple[str, int]] = {}
        for label, texts in templates.items():
            for text in texts:
                self.add(label, text)

    def state(self) -> int:
        self.steps.append({})
        self.any.append(set())
        return len(self.steps) - 1

    def path(self, froms: set[int], words: Iterable[str]) -> set[int]:
        for word in words:
            to = self.state()
            for s in froms:
                self.steps[s].setdefault(word.encode(), set()).add(to)
            froms = {to}
        return froms

    def add(self, label: str, text: str) -> None:
        """Compile a template: an optional region branches past its words, a replaceable one takes any word."""
        at, exact = {0}, 0
        for choice, gap, word in re.findall(r"\[([^\]]*)\]|\{(\d+)\}|([^\s\[\]{}]+)", text):
            if word:
                at, exact = self.path(at, [word]), exact + 1
            elif gap:
                last = at
                for _ in range(int(gap)):
                    to = self.state()
                    for s in last:
                        self.any[s].add(to)
                    last = {to}
                    at = at | last
            else:
                ways = [re.findall(f"[{WORD}]+", w) for w in choice.split("|")]
                at = at.union(*(self.path(at, w) for w in ways if w))
        for s in at:
            self.ends[s] = (label, exact)

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[str, int, int, int]]]:
        """Number of words, and each (label, first word, word after the last, fixed words) found.

        Of several ends for one label at one start, the longest counts.
        """
        words = (text or b"").translate(FOLD).split()
        first, found = self.steps[0], []
        for start in [i for i, w in enumerate(words) if w in first]:
            at, best = first[words[start]], {}
            stop = start + 1
            while at:
                best |= {label: (stop, exact) for label, exact in sorted(self.ends[s] for s in at if s in self.ends)}
                if stop == len(words):
                    break
                at = set().union(*(self.steps[s].get(words[stop], ()) for s in at), *(self.any[s] for s in at))
                stop += 1
            found += [(label, start, end, exact) for label, (end, exact) in sorted(best.items())]
        return len(words), found


@lru_cache(maxsize=4)
def automaton(templates: tuple[tuple[str, tuple[str, ...]], ...]) -> Automaton:
    """The automaton of a set of templates, compiled once in each worker process."""
    return Automaton({label: list(texts) for label, texts in templates})


def scan_licenses(text: Column, templates: dict[str, list[str]] = TEMPLATES) -> Column:
    """Words and licence wording of each whole text: struct(n_words, matches).

    ``matches`` holds each (label, start, stop, exact): the words from ``start`` up to ``stop``
    are accepted by a template of that label, which fixes ``exact`` of them.  Words are runs of
    letters, digits and characters beyond ASCII, counted from 0; A-Z match a-z.  A null text has
    no words.
    """
    fixed = tuple((label, tuple(texts)) for label, texts in templates.items())

    @F.arrow_udf("struct<n_words: bigint, matches: array<struct<label: string, start: bigint, stop: bigint, exact: bigint>>>")
    def scan(texts: pa.Array) -> pa.Array:
        words = automaton(fixed)
        return pa.array([words.scan(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts], SCAN)

    return scan(text)
