"""Secret scans: credential spans, and weak candidates that count only beside their counterparts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.sizes import sent_if_small

#: Kinds of span in report order.  The first three stand for themselves; a bare key and an
#: endpoint are weak signs that thousands of harmless texts hold.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
KEY = r"(?<![A-Za-z0-9+/=])(?=[0-9+/a-z]*[A-Z])(?=[0-9+/A-Z]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"(?<![a-z0-9.-])[a-z0-9.-]{1,200}?\.amazonaws\.com|(?:postgres|postgresql|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+"
KINDS = ("assign", "access", "hex", "key", "endpoint")
#: Characters between two parts of one credential, at most.
SCOPE = 400


def places(text: Column, pattern: str, kind: int, least: int = 0, group: int = 0) -> Column:
    """Matches of a pattern, leftmost first, as (start, kind, stop) in code points.

    Matches whose ``group`` is shorter than ``least`` take their place in the search and are
    dropped after it.  Positions are the running lengths of the texts between the matches.
    """
    expression = F.lit(pattern)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    sized = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"),
                         F.regexp_extract_all(text, expression, F.lit(group)).alias("part"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, kind: int, stop: int>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["before"])
        stop = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
        kept = F.coalesce(F.char_length(x["part"]) >= least, F.lit(False))
        return F.struct(stop.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(sized, zero, step)["spans"]).otherwise(zero["spans"])


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of credentials in each whole text: ``doc_id`` and ``spans``, sorted by start and kind.

    Spans are (start, kind, stop) in code points, kinds numbered as in ``KINDS``.  An access id,
    a long hex string and a value assigned to a telling name are always reported.  A bare key is
    reported if an access id lies within ``scope`` characters of it, an endpoint if an access id
    or a reported assignment does: spans of a text are laid out in order and each weak one looks
    up its nearest counterparts on either side.  A null or empty text has no spans; ``doc_id``
    must be unique.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(places(text, ASSIGN, 0, 8, 2), places(text, ACCESS, 1, 16), places(text, HEX, 2, 32),
                     places(text, KEY, 3), places(text, ENDPOINT, 4))
    spans = docs.select("doc_id", F.explode_outer(found).alias("span")).select("doc_id", "span", "span.*")
    texts, so_far = Window.partitionBy("doc_id"), (Window.unboundedPreceding, 0)
    before = texts.orderBy("start", "kind", "stop").rowsBetween(*so_far)
    after = texts.orderBy(F.desc("start"), F.desc("kind"), F.desc("stop")).rowsBetween(*so_far)

    def near(*kinds: int) -> Column:
        one = F.col("kind").isin(*kinds)
        left = F.max(F.when(one, F.col("stop"))).over(before)
        right = F.min(F.when(one, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - left <= scope, F.lit(False)) | F.coalesce(right - F.col("stop") <= scope, F.lit(False))

    linked = spans.withColumns({"by_access": near(1), "by_any": near(0, 1)})
    kept = (F.col("kind") < 3) | (F.col("kind") == 3) & F.col("by_access") | (F.col("kind") == 4) & F.col("by_any")
    return linked.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.when(kept, F.col("span")))).alias("spans"))


def mask_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The documents with each reported span replaced by ``[secret]``; all columns and rows stay.

    Overlapping spans are masked as one.  ``doc_id`` must be unique.
    """
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col("doc.text")

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        fresh = (s["start"] >= state["at"]) & (s["stop"] > s["start"])
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(gap, F.lit("[secret]")))).otherwise(state["parts"]).alias("parts"))

    done = F.aggregate("spans", zero, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1)))
    spans = sent_if_small(scan_secrets(docs, scope).where(F.size("spans") > 0))
    # Whole rows travel as one column, so no name of theirs can clash.
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    masked = F.when(F.col("spans").isNotNull(), done).otherwise(text).alias("text")
    return rows.join(spans, "doc_id", "left").select(*(masked if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
