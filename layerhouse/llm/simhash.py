"""Near-duplicate documents by SimHash fingerprints, joined with pigeonring filtering.

A fingerprint's 64 bits lie on a ring of ``max_bits + 1`` segments.  If two
fingerprints differ in at most ``max_bits`` bits, then from at least one
segment on, every chain of 1, 2, 3, ... consecutive segments differs in no
more than its proportional share of those bits.  A chain's first segment is
then equal and its second at most one bit off, so pairs are looked up by
these two; longer chains prune them before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import map_texts, store
from layerhouse.llm.components import LocalUnion, connected

SEED = 42

# Bits set in each byte value, lowest bit first.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1

# Candidate pairs compared at once.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of the shingles of ``words`` words, repeats included; no word gives zero.

    A-Z count as lower case and ASCII white space separates words.  A text
    with fewer words is one shingle.  A bit is set if over half of the
    shingles' hashes have it.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype="<u8", count=n)
    columns = hashed.view(np.uint8).reshape(n, 8).T
    counts = np.concatenate([np.bincount(c, minlength=256) @ _BITS for c in columns])
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """``key, fingerprint`` (a signed long) of every whole text; a null text has fingerprint 0."""
    def run(rows: pa.RecordBatch) -> dict:
        made = [fingerprint(t, words) if t else 0 for t in rows.column("text").cast(pa.binary()).to_pylist()]
        return {key: rows.column("key"), "fingerprint": pa.array(np.array(made, dtype=np.uint64).view(np.int64))}

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return map_texts(rows, "text", run, f"{key} long, fingerprint long")


def segments(max_bits: int) -> np.ndarray:
    """Where each segment of the ring begins, ending with 64."""
    return np.linspace(0, 64, max_bits + 2).round().astype(int)


def close_pairs(ring: np.ndarray, first: int, second: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of sorted, distinct ``ring`` within ``max_bits`` of each other whose chain starts at the top.

    ``first`` and ``second`` are the widths of the top two segments.
    """
    n, low = len(ring), np.uint64(64 - first - second)
    top = ring >> low
    for flip in [0, *(1 << b for b in range(second if max_bits else 0))]:
        want = top ^ np.uint64(flip)
        start = np.searchsorted(top, want, side="left")
        stop = np.searchsorted(top, want, side="right")
        start = np.maximum(start, np.arange(n) + 1)
        size = np.maximum(stop - start, 0)
        ends = np.cumsum(size)
        at = 0
        while at < n:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
            a = np.repeat(np.arange(at, to), size[at:to])
            b = np.arange(len(a)) - np.repeat(ends[at:to] - size[at:to] - done, size[at:to]) + start[a]
            yield a, b
            at = to


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` holds each fingerprint once.  Every task joins what it finds
    and gives one link for each fingerprint joined, never all pairs.
    """
    cuts = segments(max_bits)
    sizes = np.diff(cuts)
    count = len(sizes)
    budgets = [(k + 1) * max_bits // count for k in range(count)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            value = b.column("fingerprint").to_numpy().view(np.uint64)
            for k in range(count):
                turned = _turn(value, int(cuts[k]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(value), k, dtype=np.int32)),
                     pa.array((turned >> np.uint64(64 - sizes[k])).astype(np.int32)), pa.array(turned.view(np.int64))],
                    names=["segment", "value", "turned"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column("segment").to_numpy(), b.column("turned").to_numpy().view(np.uint64)) for b in batches]
        if not rows:
            return
        segment, turned = (np.concatenate(c) for c in zip(*rows))
        for k in range(count):
            ring = np.sort(turned[segment == k])
            union = LocalUnion(len(ring))
            order = np.roll(sizes, -k)
            low = 64 - np.cumsum(order)
            for a, b in close_pairs(ring, order[0], order[1] if count > 1 else 0, max_bits):
                differ = ring[a] ^ ring[b]
                for shift, budget in zip(low[1:], budgets[1:]):
                    near = np.bitwise_count(differ >> np.uint64(shift)) <= budget
                    a, b, differ = a[near], b[near], differ[near]
                union.add(a, b)
            a, b = union.edges()
            back = _turn(ring, 64 - int(cuts[k])).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back[a]), pa.array(back[b])], names=["a", "b"])

    buckets = distinct.select("fingerprint").mapInArrow(spread, "segment int, value int, turned long")
    return buckets.repartition("segment", "value").mapInArrow(join, "a long, b long")


def _turn(value: np.ndarray, bits: int) -> np.ndarray:
    """Rotate so that ``bits`` highest bits go to the low end."""
    if bits % 64 == 0:
        return value
    return (value << np.uint64(bits)) | (value >> np.uint64(64 - bits))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``key, fingerprint, component_id`` for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits (0 to
    31) are linked, and ``component_id`` is the smallest key reachable.  The
    fingerprint is given as 16 hex digits.  Texts without a word all have
    fingerprint zero and are linked like others.  A repeated row appears as
    often as in ``df``; a null key is never the smallest unless all are null;
    other columns are ignored.
    """
    rows = store(fingerprints(df, key, text, words), "fingerprints")
    distinct = store(rows.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct")
    roots = connected(link_fingerprints(distinct, max_bits))
    linked = distinct.join(roots, distinct.fingerprint == roots.node)
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = store(linked.join(least, "root").select("fingerprint", "component_id"), "groups")
    groups = store(distinct.join(groups, "fingerprint", "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("component_id", "least").alias("component_id")), "groups")
    return rows.join(groups, F.col("fingerprint") == F.col("f")).select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
