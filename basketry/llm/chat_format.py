"""Chat turns written in a reversible training format, with attachments and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that a placeholder expands to where a part doesn't say so itself.
PLACEHOLDER_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART = "struct<type: string, text: string, url: string, tokens: bigint>"

TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>\n((?:[^\\]|\\.)*?)</turn>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: Column) -> Column:
    """Put a backslash before backslashes and angle brackets, so that no text can pass for markup."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\\<>]", r"\\$0")


def text_part(text: Column) -> Column:
    """The content of a plain text turn: one part of type text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("url"),
                            F.lit(None).cast("bigint").alias("tokens"))).cast(f"array<{PART}>")


def format_turns(turns: DataFrame) -> DataFrame:
    """Write each turn as ``<turn ROLE>``, a line break, its content and ``</turn>``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``: text, image, audio and document
    parts in order (null: none).  Texts are escaped and joined; another part leaves a placeholder
    ``<TYPE N>`` with its number in the turn and an entry in ``attachments``; ``extra_tokens`` is
    what placeholders grow by when the model's processor expands them.  ``loss_start`` and
    ``loss_length`` mark the assistant's content in ``formatted``, in code points; other roles
    have none.  A null role is written as an empty one.  One row per turn: rows of a conversation,
    sorted by ``turn``, join to its text, however long it is.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    files = F.filter(parts, lambda p: ~p["type"].eqNullSafe("text"))
    default = F.create_map(*(F.lit(x) for pair in PLACEHOLDER_TOKENS.items() for x in pair))
    attachments = F.transform(files, lambda p, i: F.struct(
        (i + 1).alias("number"), p["type"].alias("type"), p["url"].alias("url"),
        F.coalesce(p["tokens"], F.try_element_at(default, F.coalesce(p["type"], F.lit(""))), F.lit(0)).cast("bigint").alias("tokens")))
    # Without attachments, as in most turns, the number of a placeholder is never worked out.
    number = lambda i: F.size(F.filter(F.slice(parts, 1, i + 1), lambda q: ~q["type"].eqNullSafe("text")))
    content = F.array_join(F.transform(parts, lambda p, i: F.when(p["type"] == "text", escape(p["text"])).otherwise(
        F.concat(F.lit("<"), escape(p["type"]), F.lit(" "), number(i).cast("string"), F.lit(">")))), "")
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))
    learned = F.col("role").eqNullSafe("assistant")
    return (turns.select("conv_id", "turn", "role", attachments.alias("attachments"), head.alias("head"), content.alias("content"))
            .select("conv_id", "turn", "attachments",
                    F.concat("head", "content", F.lit("</turn>\n")).alias("formatted"),
                    F.when(learned, F.char_length("head")).alias("loss_start"),
                    F.when(learned, F.char_length("content")).alias("loss_length"),
                    F.aggregate("attachments", F.lit(0).cast("bigint"), lambda a, x: a + x["tokens"]).alias("extra_tokens")))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and contents of formatted turns, as they were before."""
    return [(ESCAPED.sub(r"\1", role), ESCAPED.sub(r"\1", text)) for role, text in TURN.findall(formatted)]


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back; one row per conversation with digests of its turns and of its loss text.

    A conversation's turns pass one by one in order (equal turns by their text), so a very long one
    takes no more memory than its longest turn.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        close = lambda c: (c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5])
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), DIGESTS)], schema=DIGESTS)
        for batch in batches:
            for conv, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv:
                    done += [close(now)] if now else []
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                for role, said in read_turns(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = ESCAPED.sub(r"\1", text[start:start + length])
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += len(text)
            if done:
                yield pack(done)
                done = []
        if now:
            yield pack([close(now)])

    turns = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return turns.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
