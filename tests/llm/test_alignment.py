"""Alignment of two tokenizers against a plain walk over their tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketry.llm import token_alignment
from basketry.llm.token_alignment import align_tokenizers, last_of_groups

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def token_bytes(text):
    """(id, bytes) of each token by both libraries."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    both = token_alignment.two_tokenizers(*FILES)
    return ([(i, both.a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, both.b_bytes[i]) for i in b.encode(text)])


def walked(text):
    """Groups of A and B ids, by taking a token from whichever side is behind."""
    sides = token_bytes(text) if text else ([], [])
    if any(b"".join(x for _, x in s) != (" " + text if text else "").encode() for s in sides):
        return []
    out, at, group = [], [0, 0], ([], [])
    left = [list(s) for s in sides]
    while left[0] or left[1]:
        k = 0 if at[0] <= at[1] and left[0] else 1
        i, data = left[k].pop(0)
        group[k].append(i)
        at[k] += len(data)
        if at[0] == at[1]:
            out.append(group)
            group = ([], [])
    return out


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    texts = [None, "", " ", "Tokenizers disagree on unbelievable words, 1234567 times.", "a▁b", "日本語 😀😀 naïve", "x\x00y",
             "<s> <|endoftext|>", "  a   b\n\n c\t\td  ", "ab" * 4000, "a\U0010ffffb", "unbelievable words, words, words"]
    groups = {i: walked(t or "") for i, t in enumerate(texts)}
    links = {i: [(a[-1], b[-1]) for a, b in g] for i, g in groups.items()}
    counts = Counter(x for l in links.values() for x in l)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    digest = lambda g: hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in pair) for pair in g).encode()).hexdigest() if g else ""
    expected = {i: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(counts[x] == highest[x[1]] for x in links[i]),
                    sum(counts[x] for x in links[i]), digest(g)) for i, g in groups.items()}
    assert not groups[4] and groups[9] and groups[10]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    for most in (500_000, 5):  # pairs sent whole, and most of them joined by a shuffle
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", most)
        assert {r.doc_id: tuple(r)[1:] for r in align_tokenizers(frame, *FILES).collect()} == expected
    assert align_tokenizers(frame.limit(0), *FILES).count() == 0
    assert [tuple(r)[1:] for r in align_tokenizers(frame.where("text is null"), *FILES).collect()] == [(0,) * 6 + ("",)]


def test_long_chains_end_in_one_group():
    n = 10_001  # tokens of two bytes, one byte apart, meet only at the end
    a, b = np.append(np.arange(1, 2 * n, 2), 2 * n), np.arange(2, 2 * n + 1, 2)
    left, right = last_of_groups(a, b)
    assert (left == n).all() and (right == n).all()


def test_byte_level_ids_are_those_of_the_library():
    both, library, rnd = token_alignment.two_tokenizers(*FILES), Tokenizer.from_file(FILES[0]), random.Random(1)
    library.encode_special_tokens = True
    texts = [f"a{chr(c)}1{chr(c)} {chr(c)}." for c in range(0, 0x110000, 61) if not 0xD800 <= c < 0xE000]
    texts += ["".join(rnd.choices(" \n\t\u3000'sdtmlre19.,é日😀\x85", k=rnd.randint(1, 30))) for _ in range(20_000)]
    assert [e.ids for e in library.encode_batch(texts, add_special_tokens=False)] == list(map(both.a.encode_ordinary, texts))
