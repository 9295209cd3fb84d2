"""Tokens of whole texts by a byte-level BPE vocabulary with word ends, in numpy batches."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex

from basketry.llm.chunk_ids import ChunkIds, gather
from basketry.llm.merging import MergeTable, merge_words

def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a ``tokenizers`` JSON file: lower case, white space dropped, ``</w>`` word ends.

    Texts are cut at spaces into chunks (a word with its punctuation).  Each distinct chunk is
    merged once (``merge_words``); a text's tokens are those of its chunks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [(*(m.split(" ") if isinstance(m, str) else m), i) for i, m in enumerate(spec["model"]["merges"])]
        self.table = MergeTable(np.array([(vocab[a], vocab[b], i, vocab[a + b]) for a, b, i in pairs]))
        self.inside = np.array([vocab[c] for c in byte_symbols()], np.int32)
        self.final = np.array([vocab[c + end] for c in byte_symbols()], np.int32)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # A chunk never holds a line break, so the break keeps control strings apart from text.
        self.special = {"\n" + t["content"]: t["id"] for t in spec["added_tokens"]}
        self.mark = re.compile("(" + "|".join(re.escape(s[1:]) for s in self.special) + ")")
        self.memory = ChunkIds(self.cut, " ", self.learn)

    def cut(self, text: str) -> str:
        """The chunks of a text between spaces; control strings of the vocabulary stand for themselves."""
        if self.special and "<|" in text and self.mark.search(text):
            parts = self.mark.split(text)
            return " ".join("\n" + p if i % 2 else self.cut(p) for i, p in enumerate(parts))
        if not text.isascii():
            # Lower case goes character by character: a capital sigma never takes its final form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace("\n", " ")

    def learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new chunks, one after the other, and how many each has."""
        split = [[c] if c.isalpha() or c in self.special else self.split.findall(c) for c in chunks]
        of = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, split), np.int64, len(split)))
        words: dict[str, int] = {}
        which = np.fromiter((words.setdefault(w, len(words)) for ws in split for w in ws), np.int64, len(of))
        data = [w.encode() for w in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        codes = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inside[codes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[codes[ends]]
        ids, counts = merge_words(symbols, lengths, self.table)
        for control, id in self.special.items():
            if control in words:
                at = words[control]
                first = counts[:at].sum()
                ids = np.concatenate([ids[:first], [id], ids[first + counts[at]:]])
                counts[at] = 1
        ids, sizes = gather(ids, counts, which)
        return ids, np.bincount(of, sizes, len(chunks)).astype(np.int64)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, built once in each worker process."""
    return WordBpe(path)
