"""Ready-made jobs over a folder of parquet tables: ``(spark, data_dir) -> DataFrame``.

Tables read: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm import (byte_pairs, embedding_links, language, licences, neighbours, packing, page_text, quality,
                            simhash, token_files, toxicity)
from layerhouse.llm.batches import store
from layerhouse.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """One document in four, by a checksum of its id: never learned from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    documents = table(spark, data_dir, "documents")
    model = language.learn_languages(documents.where(~held_out()))
    return language.predict_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred",
                                                               "score")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked at a cosine of 0.9 or above, with one kept of each."""
    return embedding_links.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, and list each document's ids as read back from the files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums and places of all documents' pieces, packed into as few sequences of 2048 tokens as possible."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's byte-pair ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_pages(table(spark, data_dir, "pages"), keep=("url",))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    rows = store(quality.with_statistics(documents, "text", "stats").select("doc_id", "stats"), "statistics")
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    model = quality.learn_quality(rows.join(labels, "doc_id"), "stats")
    return quality.score_quality(rows, "stats", model).select("doc_id", held_out().alias("held_out"), "score",
                                                              "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out (one in five)."""
    documents = table(spark, data_dir, "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn_toxicity(documents, table(spark, data_dir, "labels").where(~held))
    return toxicity.score_toxicity(documents, model).select("doc_id", held.alias("held_out"), "score", "predicted")
