"""Corpus preparation: raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes each stage's result as Parquet in the cluster's shared folder and reads
it back as the next stage's documents.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerhouse.llm import language, packing, quality, simhash
from layerhouse.llm.batches import hashed_sample, store
from layerhouse.llm.jobs import held_out, table, tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    chosen = hashed_sample(labels, quality.TRAIN_ROWS, "doc_id")
    # At most TRAIN_ROWS rows of two numbers: small enough for every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = store(quality.with_statistics(rows, "text", "stats").select("stats", "quality"), "quality-training")
    model = quality.learn_quality(rows, "stats")
    return quality.keep_good(docs, model)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no learned language."""
    return language.keep_known_language(docs, language.learn_languages(docs.where(~held_out())))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Repeated rows of one id are one document; rows without an id all stay.
    """
    groups = simhash.near_duplicates(docs)
    gone = store(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct(), "gone")
    left = docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
    name = "copy"
    while name in docs.columns:
        name += "_"
    copies = Window.partitionBy("doc_id").orderBy("doc_id")
    return left.withColumn(name, F.row_number().over(copies)).where(
        (F.col(name) == 1) | F.col("doc_id").isNull()).drop(name)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048, each piece with a checksum."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
