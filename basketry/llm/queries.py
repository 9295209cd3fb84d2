"""Ready-made jobs over the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.jaccard_join import join_similar
from basketry.llm.license_scan import PHRASES, scan_licenses
from basketry.llm.packing import pack_texts
from basketry.llm.product_search import highest_products, whole_numbers
from basketry.llm.secret_scan import KINDS, scan_secrets
from basketry.llm.sentencepiece_codec import recode_pieces
from basketry.llm.token_alignment import align_tokenizers
from basketry.llm.token_counts import token_counts
from basketry.llm.toxicity import score_toxicity
from basketry.llm.vector_dedup import link_vectors

WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over a 2,048-token context."""
    return token_counts(documents(spark, folder), vocabulary(WORD_VOCABULARY))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests to compare versions by."""
    model = vocabulary(PIECE_MODEL)
    coded = documents(spark, folder).select("doc_id", recode_pieces(F.col("text"), model).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def license_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording of every document: places of the base phrases, labels and a score.

    The score is the share of certainty that the longest accepted wording gives: n / (n + 2)
    for n fixed words, 0 without any.
    """
    scan = scan_licenses(F.col("text"))
    found = documents(spark, folder).select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
    base = F.filter("matches", lambda m: m["label"].isin(*PHRASES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    exact = F.coalesce(F.array_max("matches.exact"), F.lit(0))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        (exact / (exact + 2)).alias("score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 4,096 tokens; one row per piece."""
    return packed(documents(spark, folder))


def packed(docs: DataFrame, end_id: int = 2) -> DataFrame:
    """Pack the texts of documents, each ended by ``end_id``; see ``pack_texts``."""
    pieces = pack_texts(docs, vocabulary(WORD_VOCABULARY), end_id)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document: counts per certain kind, a digest of those spans, and all spans."""
    found = scan_secrets(documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a third of the labelled ones held out to judge the scores by."""
    return scored(spark, documents(spark, folder), folder)


def scored(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``, learned from the folder's labels of documents not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more; the smallest id of each group is kept."""
    linked = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: links, and the class that links join each document to."""
    return join_similar(documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary fall together in every document."""
    return align_tokenizers(documents(spark, folder), vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one, on components cut to 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return highest_products(vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), vectors)
