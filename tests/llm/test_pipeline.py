"""The corpus pipeline on a small corpus made up for the test, with odd rows and clashing column names."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from layerhouse.llm import jobs, language, quality
from layerhouse.llm.encoding import file_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, gone string, copy int, statistics int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    rng = np.random.default_rng(1)
    words = ["river", "stone", "cloud", "garden", "window", "paper", "silver", "morning", "table", "winter", "letter", "road"]
    good = [" ".join(rng.choice(words, 60)) + "." for _ in range(160)]
    junk = ["$$ ## || 99 " * 20 + str(i) for i in range(80)]
    texts = [*good, *junk, good[0], good[0], None, ""]
    rows = [(i, t, "en" if i < 240 else None, "s", 1, "x", 2, 3) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[1]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 160), int(i % 9 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_columns(spark, corpus):
    docs = jobs.table(spark, corpus, "documents")
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == names, name
    kept = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert kept == list(range(160))


def test_the_whole_pipeline_packs_what_is_left_and_takes_an_empty_corpus(spark, corpus, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {p.doc_id for p in pieces} == set(range(160))
    assert all(zlib.crc32(bytes(p.ids)) == p.ids_crc32 for p in pieces)
    for name in ("documents", "labels"):
        jobs.table(spark, corpus, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_held_out_documents_are_marked_by_their_checksum(spark, corpus):
    for job, parts, rest in ((jobs.document_quality, 4, 2), (jobs.document_languages, 4, 2), (jobs.document_toxicity, 5, 0)):
        rows = job(spark, corpus).collect()
        assert len(rows) == 245
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest) for r in rows)
        assert all(0 <= r.score <= 1 for r in rows)


def test_language_and_quality_free_what_packing_has_stored(spark, corpus, monkeypatch):
    """A process that has encoded texts gives that memory back before other work."""
    docs, steps = jobs.table(spark, corpus, "documents").select("doc_id", "text"), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, step, schema: steps.append(step) or self)
    language.keep_known_language(docs, language.fit(["river stone"], ["en"]))
    quality.with_statistics(docs, "text", "stats")
    assert len(steps) == 2
    for step in steps:
        file_encoder(jobs.tokenizer_file("word_bpe_49k.json"), keep_space=False)
        assert sum(b.num_rows for b in step(iter([pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["river"]})]))) == 1
        assert file_encoder.cache_info().currsize == 0
