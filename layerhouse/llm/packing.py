"""Packing of documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a good packing, and there
are at most as many lengths as tokens in a sequence.  So Spark tokenizes,
counts lengths, and later gives each piece its place; the search runs once
over the table of lengths, whose size doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerhouse.llm.batches import store, text_slices
from layerhouse.llm.encoding import file_encoder

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
                "part int, part_rank long")

# Encoded parts of texts kept by one task process.
KEPT_PARTS = 900_000

# Fillings chosen, and lengths tried for them, before the search keeps the best packing found so far.
SEARCH_STEPS, SEARCH_TRIES = 3_000, 500_000

Pattern = tuple[int, list[tuple[int, int]]]


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
               text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Token pieces of at most ``capacity`` ids of every whole text, each text ended by ``end_id``.

    ``part`` and ``part_rank`` number the pieces of each length within the
    task that made them; the result must be stored before it is read twice.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = file_encoder(tokenizer, keep_space=False, kept=KEPT_PARTS), np.uint32(end_id).tobytes()
        part, ranks, step = TaskContext.get().partitionId(), [0] * (capacity + 1), 4 * capacity
        for batch in batches:
            for rows_ in text_slices(batch, "text"):
                out = []
                texts = [t or "" for t in rows_.column("text").to_pylist()]
                for key, ids in zip(rows_.column("doc_id").to_pylist(), map(encode, texts)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), step)):
                        piece = ids[at:at + step]
                        length = len(piece) // 4
                        out.append((key, k, at // 4, length, piece, part, ranks[length]))
                        ranks[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*out), _PIECE_TYPES)], names=_PIECE_NAMES)

    return rows.mapInArrow(run, PIECE_SCHEMA)


_PIECE_NAMES = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    A document's ids are those of its whole text (null: none) and ``end_id``.
    Only a document longer than ``capacity`` is cut, into full pieces and a
    rest.  Sequences have no gap and hold at most ``capacity`` ids.  Repeated
    rows are packed as often as they occur; other columns are ignored; an
    empty table gives an empty result.  Columns: ``doc_id, piece, start,
    length, ids, sequence_id, offset``.  ``ids`` holds the piece's token ids
    as little-endian 32-bit numbers; those of a sequence, in the order of
    ``offset``, are the sequence.
    """
    pieces = store(cut_pieces(documents, tokenizer, capacity, end_id, text, doc_id), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = store(by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(pack_lengths(counts, capacity))
    ranked = pieces.join(by_part.drop("n"), ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids",
                           (F.col("before") + F.col("part_rank")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequence, offset = places
        for b in batches:
            length, rank = (b.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(_key(lengths, firsts), _key(length, rank), side="right") - 1
            turn, at = np.divmod(rank - firsts[row], each[row])
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(sequence[row] + turn), pa.array(offset[row] + at * length)],
                names=[*b.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, "
                                    "sequence_id long, offset long")


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length.astype(np.int64) << 44) | rank.astype(np.int64)


def _places(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Where pieces of each length go, by their rank: one row per length of each pattern."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in patterns:
        offset = 0
        for length, each in filling:
            first = used.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            used[length] = first + each * times
            offset += length * each
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return tuple(table.T)


def pack_lengths(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS,
                 tries: int = SEARCH_TRIES) -> list[Pattern]:
    """Fill sequences of ``capacity`` from ``counts`` pieces of each length: ``(times, [(length, each)])``.

    Bin completion: take the longest piece left, enumerate the undominated
    ways to fill the rest of its sequence, least waste first, and use the
    chosen filling as often as the pieces allow.  The best-fit packing is the
    first incumbent.  A branch ends when the waste it has made already leaves
    no room for fewer sequences than the incumbent has; the search ends when
    the incumbent meets the bound given by total length and by pieces over
    half a sequence, or after ``steps`` fillings chosen or ``tries`` lengths
    tried for them.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    bound = max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    best = best_fit(dict(counts), capacity)
    size = sum(t for t, _ in best)
    left_to_try = iter(range(tries))
    # Each open node: sequences and waste so far, pieces left, patterns so far, untried fillings.
    stack = [(0, 0, counts, [], None)]
    while stack and size > bound and steps > 0:
        made, waste, left, patterns, options = stack.pop()
        if not left:
            if made < size:
                best, size = patterns, made
            continue
        allowed = (size - 1) * capacity - total - waste
        if allowed < 0:
            continue
        if options is None:
            options = fillings(left, capacity, allowed, left_to_try)
        filling = next(options, None)
        steps -= 1
        if filling is None:
            continue
        stack.append((made, waste, left, patterns, options))
        times = min(left[n] // each for n, each in filling)
        lost = capacity - sum(n * each for n, each in filling)
        if lost:
            times = min(times, allowed // lost)
        rest = dict(left)
        for n, each in filling:
            rest[n] -= each * times
            if not rest[n]:
                del rest[n]
        stack.append((made + times, waste + times * lost, rest, [*patterns, (times, filling)], None))
    return best


def best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Best fit on lengths: each sequence takes the longest piece that still fits, again and again."""
    patterns = []
    order = sorted(left, reverse=True)
    while left:
        room, filling = capacity, []
        for n in order:
            each = min(left.get(n, 0), room // n)
            if each:
                filling.append((n, each))
                room -= n * each
        times = min(left[n] // each for n, each in filling)
        patterns.append((times, filling))
        for n, each in filling:
            left[n] -= each * times
            if not left[n]:
                del left[n]
                order.remove(n)
    return patterns


def fillings(left: dict[int, int], capacity: int, allowed: int,
             tries: Iterator[int]) -> Iterator[list[tuple[int, int]]]:
    """Undominated fillings around the longest piece left, wasting at most ``allowed``, least waste first.

    A filling is dominated if a piece left over fits in its waste, or could
    replace a shorter one of it.  Each length tried takes one of ``tries``;
    without any left, no more fillings come.
    """
    longest = max(left)
    rest = dict(left)
    rest[longest] -= 1
    lengths = sorted((n for n, c in rest.items() if c and n <= capacity - longest), reverse=True)
    room = capacity - longest
    # Bit s is set if some pieces of lengths[k:] may sum to s, were there enough of them.
    sums = [1] * (len(lengths) + 1)
    mask = (1 << (room + 1)) - 1
    for k in range(len(lengths) - 1, -1, -1):
        s, step = sums[k + 1], lengths[k]
        while step <= room:
            s |= (s << step) & mask
            step *= 2
        sums[k] = s

    def exact(k: int, target: int) -> Iterator[list[tuple[int, int]]]:
        if not target:
            yield []
            return
        while k < len(lengths) and (sums[k] >> target) & 1 and next(tries, None) is not None:
            n = lengths[k]
            for each in range(min(rest[n], target // n), 0, -1):
                for more in exact(k + 1, target - each * n):
                    yield [(n, each), *more]
            k += 1

    for waste in range(min(room, allowed) + 1):
        if waste and lengths and lengths[-1] <= waste:
            return
        for filling in exact(0, room - waste):
            used = dict(filling)
            if waste and any(n < m <= n + waste and rest[m] > used.get(m, 0) for n in used for m in lengths):
                continue
            used[longest] = used.get(longest, 0) + 1
            yield sorted(used.items(), reverse=True)
