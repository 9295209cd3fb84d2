"""Spelling variants against a search through all edits of each word."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.llm import spelling
from basketry.llm.spelling import latin_words, spelling_variants


def edits(word, letters):
    """All strings one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def variants(counts, times=5):
    """(form, root, n, n_near, form_n) of each word."""
    letters, near = set("".join(counts)), {}
    for w in counts:
        near[w] = edits(w, letters) & counts.keys()
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def found(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}


def test_variants_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(3)
    # Few letters give many words one edit apart, runs of one letter included.
    counts = {"".join(rnd.choice("abé") for _ in range(rnd.randint(6, 8))): rnd.randint(5, 400) for _ in range(1500)}
    counts |= {"a" * 299: 30, "a" * 300: 5, "chained": 5, "chaine": 25, "chain": 900, "chainé": 125}
    frame = spark.createDataFrame([*counts.items(), ("seldom", 4), (None, 9)], "word string, k int")
    frame = frame.select("word", F.explode(F.sequence(F.lit(1), "k")).alias("clash"))
    expected = variants({w: n for w, n in counts.items() if len(w) > 5})
    assert found(frame) == expected
    monkeypatch.setattr(spelling, "CHUNK", 50)
    assert found(frame) == expected
    assert found(frame.limit(0)) == {}


def test_latin_words(spark):
    rows = [("Über-ALL, naïve\nÉtude x2y",), (None,), ("",), ("日本",)]
    got = [r[0] for r in spark.createDataFrame(rows, "text string").select(latin_words(F.col("text"))).collect()]
    assert got == [["Über", "all", "naïve", "Étude", "x", "y"], [], [], []]
