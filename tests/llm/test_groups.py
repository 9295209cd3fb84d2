"""Similarity joins and toxicity scores against brute force and held-out labels."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm import jaccard_join
from basketry.llm.components import components
from basketry.llm.jaccard_join import join_similar
from basketry.llm.toxicity import score_toxicity
from basketry.llm.vector_dedup import link_vectors


def groups(ids, linked):
    """Number of links and smallest reachable id of each item, by plain search."""
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            todo = [k for j in todo for k in ids if k not in seen and linked(j, k) and not seen.add(k)]
        out[i] = (sum(linked(i, k) for k in ids if k != i), min(seen))
    return out


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 7), (7, 3), (5, 5)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 61)} | {100: 3, 7: 3, 3: 3}


def test_similar_texts_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(1)
    bases = [[f"w{rnd.randrange(400)}" for _ in range(rnd.randint(3, 120))] for _ in range(12)]
    texts = {}
    for i in range(150):
        words = list(bases[i % 12 if i % 3 else 0])
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = f"w{rnd.randrange(400)}"
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: " ", 203: "a", 204: "a"}

    def grams(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in texts.items()}
    link = lambda a, b: (texts[a] or "") == (texts[b] or "") or 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    expected = groups(list(texts), link)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, id int")
    for block in (4096, 40):  # whole groups, and groups cut into tiles
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        assert {r.doc_id: (r.n_links, r.class_id) for r in join_similar(docs).collect()} == expected
    assert join_similar(docs.limit(0)).count() == 0


def test_close_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(10, 16))
    vectors = {i: (base[i % 10] + rng.normal(size=16) * 0.25).astype("f4").tolist() for i in range(120)} | {i: base[0].tolist() for i in range(200, 205)}
    unit = {i: np.array(v, "f4").astype(float) / np.linalg.norm(np.array(v, "f4").astype(float)) for i, v in vectors.items()}
    expected = groups(list(unit), lambda a, b: unit[a] @ unit[b] >= 0.95)
    odd = {300: None, 301: [0.0] * 16, 302: [float("nan")] * 16, 303: [1.0], 304: [None] * 16, 305: []}
    frame = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    for block in (8192, 30):
        got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(frame, block=block).collect()}
        assert got == expected | {i: (0, i) for i in odd}
    assert link_vectors(frame.limit(0)).count() == 0


def test_toxicity_on_texts_not_learned_from(spark):
    # Made-up insults stand for toxic wording.
    rnd, plain, rude = random.Random(2), [f"w{i}" for i in range(300)], ["grumblor", "snarkwit", "fooldrop"]
    docs, labels = [(-1, None), (-2, "")], []
    for i in range(600):
        words = rnd.choices(plain, k=rnd.randint(20, 80))
        if i % 5 == 0:
            words[rnd.randrange(20)] = rnd.choice(rude)
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0) if i % 11 else None))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 400], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(frame, known).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)) >= 196
    assert scores[-1] == scores[-2] < 0.5
    assert max(r.score for r in score_toxicity(frame, known.limit(0)).collect()) < 0.5
