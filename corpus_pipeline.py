"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) over all documents that the one before it
kept.  Its result is written as Parquet and read again, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.jaccard_join import join_similar
from basketry.llm.packing import pack_texts
from basketry.llm.queries import WORD_VOCABULARY, scored, vocabulary
from basketry.llm.secret_scan import mask_secrets
from basketry.llm.sizes import sent_if_small
from basketry.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't predicted toxic; learns from the folder's labels.

    Null and empty texts hold no evidence and stay.
    """
    toxic = scored(spark, docs, folder).where("predicted = 1").select("doc_id")
    return docs.join(sent_if_small(toxic), "doc_id", "left_anti").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id from each class of near duplicates.

    Null and empty texts equal each other, so one of them stays.
    """
    others = join_similar(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(sent_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars``, if there, counted anew.

    Null and empty texts stay as they are.
    """
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids as pieces of full training sequences; see ``pack_texts``.

    Each document ends in id 2, which is all that null and empty texts hold.
    """
    return pack_texts(docs, vocabulary(WORD_VOCABULARY), end_id=2)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_similar), ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages; returns the packed pieces."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
