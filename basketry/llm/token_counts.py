"""Token counts of whole texts, by merging distinct words in numpy batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.chunk_ids import id_lists, slices
from basketry.llm.word_bpe import word_bpe


def word_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of each whole text as array<int>; null and empty texts have none.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file of the word-end kind, readable on
    every executor.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(word_bpe(vocabulary).memory, texts)

    return encode(text)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each whole text (long); null and empty texts have none."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        memory = word_bpe(vocabulary).memory
        return pa.array(np.concatenate([memory.counts(part) for part in slices(texts)] or [[]]), pa.int64())

    return count(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per document: its size in bytes and tokens, and whether it has more than ``limit`` tokens.

    A null text counts as empty.  Reads ``doc_id`` and ``text`` only; repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       count_tokens(text, vocabulary).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
