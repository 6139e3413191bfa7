"""The stages from raw documents to token ids, run as a chain."""

from __future__ import annotations

import os

import corpus_pipeline
from sapor.llm import bpe


def test_stages_keep_all_columns_whatever_their_names(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = ["passes", "last_key", "kept", "n_words", "size", "key", "score", "held_out", "fp", "target", "_found", "label"]
    docs = docs.selectExpr("*", *(f"concat('{name}', doc_id) as {name}" for name in extra))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        path = f"{corpus_pipeline.new_work_dir(spark, 'stages')}"
        kept.write.parquet(path)
        assert 0 < spark.read.parquet(path).select("doc_id").distinct().count() <= docs.count()
        docs = spark.read.parquet(path)
        assert docs.where(" or ".join(f"{name} <> concat('{name}', doc_id)" for name in extra)).isEmpty()


def test_the_result_holds_the_tokens_of_the_mix(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    encoder = bpe.Encoder(bpe.read_vocabulary())
    assert found and all(next(encoder.encode([texts[r.doc_id]])) == bytes(r.ids) for r in found[:50])
