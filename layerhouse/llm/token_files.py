"""Token-id files: every id in the fewest bits that hold the vocabulary.

A file set is a Parquet table whose rows are blocks of whole documents in
ascending id order.  A block holds its documents' ids back to back as one
packed string of fixed-width fields, with the place of each document in it.
Because every id is ``bits`` wide, id ``i`` of a block starts at bit
``i * bits``: any range is read without touching what stands before, and a
whole block unpacks in a few vector operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerhouse.llm.batches import text_slices
from layerhouse.llm.encoding import file_encoder

# Ids gathered before a block is closed; a longer document is a block of its own.
BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = ("shard int, block int, bits int, shard_start long, n_ids long, doc_ids array<long>, "
                "offsets array<long>, payload binary")


def width(vocabulary: int) -> int:
    """Bits needed for ids ``0..vocabulary-1``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive little-endian fields of ``bits`` (1 to 32) bits; eight ids fill ``bits`` bytes."""
    rows = -(-len(ids) // 8)
    fields = np.zeros(rows * 8, dtype=np.uint64)
    fields[:len(ids)] = ids
    out = np.zeros((rows, bits + 8), dtype=np.uint8)
    for lane, column in enumerate(fields.reshape(rows, 8).T):
        byte, shift = divmod(lane * bits, 8)
        moved = (column << np.uint64(shift)).astype("<u8").view(np.uint8).reshape(rows, 8)
        used = -(-(shift + bits) // 8)
        out[:, byte:byte + used] |= moved[:, :used]
    return out[:, :bits].tobytes()[:-(-len(ids) * bits // 8)]


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed string, reading only their bytes."""
    first, last = start // 8, -(-(start + count) // 8)
    raw = np.zeros((last - first) * bits + 8, dtype=np.uint8)
    part = np.frombuffer(payload, dtype=np.uint8)[first * bits:last * bits]
    raw[:len(part)] = part
    rows = last - first
    ids = np.empty((rows, 8), dtype=np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(rows, dtype=np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= raw[byte + k:byte + k + rows * bits:bits][:rows].astype(np.uint64) << np.uint64(8 * k)
        ids[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[start - first * 8:start - first * 8 + count]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every whole text, add ``end_id``, and write blocks in ascending document id to ``path``.

    ``tokenizer`` is a byte-level file of the ``tokenizers`` library, readable
    at that path on every machine.  A null text is empty, so only its end id
    is written; a null document id comes first.  Repeated rows are written as
    often as they occur.  Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encode, end = file_encoder(tokenizer, keep_space=True), np.uint32(end_id).tobytes()
        bits = width(max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1))
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(x) // 4 for x in parts], dtype=np.int64)
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            row = {"shard": shard, "block": number, "bits": bits, "shard_start": before, "n_ids": len(ids),
                   "doc_ids": doc_ids, "offsets": np.cumsum(sizes) - sizes, "payload": pack(ids, bits)}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=t) for v, t in zip(row.values(), _BLOCK_TYPES)], names=list(row))

        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                for key, ids in zip(part.column("doc_id").to_pylist(), map(encode, texts)):
                    doc_ids.append(key)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield block()
                        before, number, doc_ids, parts, held = before + held, number + 1, [], [], 0
        if parts:
            yield block()

    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


_BLOCK_TYPES = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                pa.list_(pa.int64()), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document of a file set, from its unpacked ids.

    ``start`` counts the ids of all documents before it in the whole set, and
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    An empty set gives no row.
    """
    table = spark.read.parquet(path)
    # One row per shard: a shard is one writing task's output.
    sizes = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("set_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {n: batch.column(n)[row] for n in batch.schema.names}
                ids = unpack(block["payload"].as_buffer(), block["bits"].as_py(), 0, block["n_ids"].as_py())
                offsets = np.append(block["offsets"].values.to_numpy(), len(ids))
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block["shard"].as_py(), dtype=np.int32)), block["doc_ids"].values,
                     pa.array(offsets[:-1] + block["shard_start"].as_py()), pa.array(np.diff(offsets)),
                     pa.array(crc, type=pa.int64())],
                    names=["shard", "doc_id", "shard_start", "n_tokens", "ids_crc32"])

    read = table.mapInArrow(documents, "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("set_start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def read_range(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document, unpacking nothing else; an unknown id raises ``KeyError``."""
    found = spark.read.parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).take(1)
    if not found:
        raise KeyError(doc_id)
    row = found[0]
    k = row.doc_ids.index(doc_id)
    stop = row.offsets[k + 1] if k + 1 < len(row.offsets) else row.n_ids
    return unpack(bytes(row.payload), row.bits, row.offsets[k], stop - row.offsets[k])
