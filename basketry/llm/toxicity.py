"""Toxicity scores from class-conditional Kneser-Ney models of the words of a text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.sizes import sent_if_small

#: Labelled documents that the final calibration looks at, at most; word counts use them all.
CALIBRATION_ROWS = 20_000
#: A ratio beyond e^3, twenty to one, is clear evidence.
CLEAR = 3.0
FEATURES = ("strongest", "per_word", "evidence", "clear")


def words(text: Column) -> Column:
    """Lower-case words of a whole text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_evidence(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each word that speaks for toxic texts, by three models.

    ``labelled`` has ``text``, ``toxic`` (0 or 1) and ``half`` (0 or 1).  The class is the context
    that a word is predicted from: it counts the documents that hold the word, less a discount
    of one, and hands the discounted mass to a backoff that both classes share.  That backoff
    counts in how many classes a word occurs, not how often.  A word seen in a single toxic
    document thus says nothing about the class, and one seen in many says more than one in two.  ``by_0`` and ``by_1`` learn from one half each, ``by_all``
    from both; words without toxic evidence are left out and count as even.
    """
    one = lambda toxic, half: F.sum(((F.col("toxic") == toxic) & (F.col("half") == half)).cast("int"))
    seen = labelled.select("toxic", "half", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = seen.groupBy(F.xxhash64("word").alias("word")).agg(
        *(one(c, h).alias(f"n{c}{h}") for c in (0, 1) for h in (0, 1))).checkpoint()
    parts = {"by_0": lambda c: F.col(f"n{c}0"), "by_1": lambda c: F.col(f"n{c}1"), "by_all": lambda c: F.col(f"n{c}0") + F.col(f"n{c}1")}
    total = counts.agg(*(x for k, n in parts.items() for c in (0, 1) for x in (
        F.sum(n(c)).alias(f"{k}_{c}"), F.sum((n(c) > 0).cast("int")).alias(f"{k}_{c}_types")))).first()

    def ratio(k: str) -> Column:
        n = parts[k]
        size = [float(total[f"{k}_{c}"] or 0) + 1 for c in (0, 1)]
        types = [(total[f"{k}_{c}_types"] or 0) + 1 for c in (0, 1)]
        shared = ((n(0) > 0).cast("int") + (n(1) > 0).cast("int")) / sum(types)
        p = [F.greatest(n(c) - 1, F.lit(0)) / size[c] + types[c] / size[c] * shared for c in (0, 1)]
        return F.when(n(1) > 1, F.greatest(F.log(p[1] / p[0]), F.lit(0.0))).otherwise(0.0)

    found = counts.where(F.col("n10") + F.col("n11") > 1)
    return sent_if_small(found.select("word", *(ratio(k).alias(k) for k in parts)).where("by_0 + by_1 + by_all > 0"))


def features(docs: DataFrame, evidence: DataFrame, ratio: Column) -> DataFrame:
    """``doc_id`` and what its words say: the strongest ratio, the length-normalised sum, the sum, and how far words are clear."""
    split = docs.select("doc_id", "half", words(F.col("text")).alias("words"))
    each = split.select("doc_id", "half", F.size("words").alias("n"), F.explode_outer(F.array_distinct("words")).alias("w"))
    known = each.join(evidence, F.xxhash64("w") == F.col("word"), "left")
    ratio = F.coalesce(ratio, F.lit(0.0))
    return known.groupBy("doc_id").agg(F.max(ratio).alias("strongest"), (F.sum(ratio) / F.greatest(F.max("n"), F.lit(1))).alias("per_word"),
                                       F.log1p(F.sum(ratio)).alias("evidence"),
                                       F.sum(F.greatest(ratio - CLEAR, F.lit(0.0))).alias("clear"))


def calibrate(rows: list[tuple[float, ...]]) -> tuple[float, list[float]]:
    """Logistic regression of the last column on the others: intercept and weights."""
    data = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
    x, y = data[:, :-1], data[:, -1]
    if y.sum() in (0, len(y)):
        return 4.0 if y.sum() else -4.0, [0.0] * len(FEATURES)
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w = np.zeros(z.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), z.T @ (y - p) - 0.1 * w)
    return float(w[0] - (w[1:] * mean / scale).sum()), (w[1:] / scale).tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every document: how likely it is toxic, 0 to 1, from its text alone.

    ``labels`` has ``doc_id`` and ``toxic`` for the documents to learn from; null labels are
    skipped.  Word counts come from all of them.  The weights of the features come from up
    to ``CALIBRATION_ROWS`` of them, each scored by the model of the other half.  Null and empty
    texts score as texts without evidence; without any labels every score is low.  ``doc_id``
    must be unique.
    """
    half = (F.xxhash64("doc_id") % 2 == 0).cast("int").alias("half")
    texts = docs.select("doc_id", "text", half)
    known = sent_if_small(labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), "toxic"))
    labelled = texts.join(known, F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "half", "toxic")
    evidence = word_evidence(labelled)
    share = CALIBRATION_ROWS / max(known.count(), 1)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))
    crossed = features(sample, evidence, F.when(F.col("half") == 0, F.col("by_1")).otherwise(F.col("by_0")))
    judged = crossed.join(known, F.col("doc_id") == F.col("labelled")).select(*FEATURES, "toxic")
    start, weights = calibrate([tuple(r) for r in judged.collect()])
    all_docs = features(texts, evidence, F.col("by_all"))
    return all_docs.select("doc_id", (1 / (1 + F.exp(-(F.lit(start) + sum(w * F.col(f) for w, f in zip(weights, FEATURES)))))).alias("score"))
