"""The corpus pipeline from small tables to token ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

# Made-up insult and credential.
RUDE, SECRET = "grumblor", "password = hunter2hunter2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd, words = random.Random(5), [f"w{i}" for i in range(400)]
    texts = {i: " ".join(rnd.choices(words, k=60) + [RUDE] * (i % 4 == 0)) for i in range(400)}
    texts |= {500: texts[1], 501: texts[1] + " more", 502: f"{texts[2][::-1]} {SECRET}", 503: None, 504: ""}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_hide_and_drop(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mild = corpus_pipeline.drop_toxic(spark, docs, folder)
    left = {r.doc_id for r in mild.collect()}
    assert left >= {i for i in range(400) if i % 4} | {500, 501, 502, 503, 504} and len(left) < 310
    single = corpus_pipeline.drop_similar(spark, docs, folder)
    assert {r.doc_id for r in docs.join(single, "doc_id", "left_anti").collect()} == {500, 501, 504}
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, docs, folder).collect()}
    assert hidden[502].text.endswith(" [secret]") and hidden[502].n_chars == len(hidden[502].text)
    assert hidden[503].text is None and hidden[504].text == ""
    for stage in (mild, single):
        assert stage.columns == docs.columns


def test_packed_ids_rebuild_the_kept_documents(spark, folder):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect():
        assert len(ids.setdefault(r.doc_id, [])) == r.start
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert {1, 2, 3, 502, 503} <= ids.keys() and not ids.keys() & {500, 501, 504}
    for i, found in ids.items():
        assert i == 502 or found == [*own.encode(texts[i] or "", add_special_tokens=False).ids, 2]


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
