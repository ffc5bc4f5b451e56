"""Approximate nearest neighbours from a forest of random-projection trees.

Each tree halves a sample of the vectors again and again by random
directions.  A query walks all trees at once through one queue ordered by how
far it would have to cross a split, and gathers leaves until they hold the
wanted share of all vectors.  Every vector found is then compared exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerhouse.llm.batches import hashed_sample, sorted_groups, store, vectors
from layerhouse.llm.embedding_links import usable

# Vectors from which the trees' splits are drawn, vectors in a leaf, and the least levels of a tree.
SAMPLE, LEAF, LEVELS = 20_000, 1024, 6

# Sampled vectors that the search effort is tried on, and the shares tried.
PROBES, EFFORTS = 200, (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Vectors in a region: neighbouring leaves of a tree that one task handles, so that it merges their answers.
REGION = 16_384

# Queries compared with a leaf at once.
QUERIES_AT_ONCE = 2048

# Answers a task holds back to merge them by query.
HELD = 1_000_000


class Tree:
    """Splits of one tree, level by level: node ``k`` has the children ``2k`` and ``2k + 1`` below it."""

    def __init__(self, sample: np.ndarray, depth: int, rng: np.random.Generator):
        self.directions, self.cuts = [], []
        leaf = np.zeros(len(sample), dtype=np.int64)
        for level in range(depth):
            d = rng.normal(size=(2 ** level, sample.shape[1]))
            d /= np.linalg.norm(d, axis=1, keepdims=True)
            along = np.einsum("ij,ij->i", sample, d[leaf])
            cut = np.array([np.median(along[leaf == k]) if (leaf == k).any() else 0.0 for k in range(2 ** level)])
            self.directions.append(d)
            self.cuts.append(cut)
            leaf = 2 * leaf + (along > cut[leaf])
        self.sizes = np.bincount(leaf, minlength=2 ** depth) / max(1, len(sample))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(x), dtype=np.int64)
        for d, cut in zip(self.directions, self.cuts):
            leaf = 2 * leaf + (np.einsum("ij,ij->i", x, d[leaf]) > cut[leaf])
        return leaf

    def margins(self, x: np.ndarray) -> list[list[list[float]]]:
        """For each vector and level, how far it lies beyond each node's cut."""
        levels = [x @ d.T - cut for d, cut in zip(self.directions, self.cuts)]
        return [[level[i].tolist() for level in levels] for i in range(len(x))]


def search_leaves(margins: list, sizes: list[list[float]], share: float, least: float = 0.0) -> list[tuple[int, int]]:
    """``(tree, leaf)`` in the order of one shared queue until the leaves of all trees cover ``share`` of the vectors.

    Trees are drawn apart, so what one leaves out another covers by chance.
    The leaves of at least one tree hold ``least`` of the vectors for certain.
    """
    queue = [(0.0, tree, 0, 0) for tree in range(len(margins))]
    found, open_ = [], [1.0] * len(margins)
    while queue and (math.prod(open_) > 1 - share or 1 - min(open_) < least - 1e-9):
        crossed, tree, level, node = heapq.heappop(queue)
        while level < len(margins[tree]):
            beyond = margins[tree][level][node]
            side = int(beyond > 0)
            heapq.heappush(queue, (max(crossed, abs(beyond)), tree, level + 1, 2 * node + 1 - side))
            level, node = level + 1, 2 * node + side
        found.append((tree, node))
        open_[tree] = max(0.0, open_[tree] - sizes[tree][node])
    return found


def effort(forest: list[Tree], sample: np.ndarray, k: int, recall: float) -> float:
    """The least share of the vectors to search for ``recall``, measured on sampled vectors against brute force."""
    asked = sample[:PROBES]
    score = asked @ sample.T
    score[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-score, axis=1, kind="stable")[:, :max(1, min(k, len(sample) - 1))]
    leaves = [t.leaves(sample) for t in forest]
    margins = list(zip(*(t.margins(asked) for t in forest)))
    sizes = [t.sizes.tolist() for t in forest]
    for share in EFFORTS:
        hits = 0
        for near, margin in zip(best, margins):
            found = set(search_leaves(margin, sizes, share))
            hits += sum(any((n, leaf[i]) in found for n, leaf in enumerate(leaves)) for i in near.tolist())
        if hits >= recall * best.size:
            return share
    return 1.0


class Best:
    """The ``k`` best answers of each query among those a task has found, given out when there are many."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        self.rows.append((query, found, score))
        if sum(len(q) for q, _, _ in self.rows) > 2 * HELD:
            self._merge()

    def _merge(self) -> None:
        query, found, score = (np.concatenate(c) for c in zip(*self.rows))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        # A row found in several trees has the same score in each, so its copies lie side by side.
        new = np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1]))
        query, found, score = query[new], found[new], score[new]
        first = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
        place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
        self.rows = [tuple(c[place < self.k] for c in (query, found, score))]

    def full(self) -> bool:
        return len(self.rows) == 1 and len(self.rows[0][0]) > HELD

    def take(self) -> pa.RecordBatch:
        if self.rows:
            self._merge()
        columns = self.rows[0] if self.rows else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "found", "score"])


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            trees: int = 6, recall: float = 0.95, seed: int = 0) -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` rows of ``df`` of largest inner product with each query.

    ``queries`` has the same two columns; a query is never its own neighbour.
    Scores are inner products in double precision, ties go to the smaller
    key, and fewer than ``k`` rows are given only if there are no more.
    The share of the vectors searched is the least that finds ``recall`` of
    the true answers among sampled vectors: most of them where vectors have
    no structure, few where they cluster.  Rows that are null, zero, hold a
    null or non-finite component or are not of the commonest length take no
    part.  Of equal vectors only the ``k + 1`` with the smallest keys can be
    answers, so no more are indexed.  Other columns are ignored.
    """
    schema = f"query_id long, rank int, {key} long, score double"
    pick = lambda t: t.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        usable(F.col("vector")))
    rows, asked = pick(df), pick(queries)
    common = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").head()
    if common is None:
        return df.sparkSession.createDataFrame([], schema)
    dim, total = common["dim"], common["count"]
    same = Window.partitionBy("vector").orderBy("id")
    rows = rows.where(F.size("vector") == dim).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    rows = store(rows.select("id", "vector"), "indexed")
    sample = hashed_sample(rows, SAMPLE, "id").select("vector").toArrow().column(0)
    sample = vectors(sample, dim)
    deepest = int(math.log2(max(1, len(sample) / 8)))
    depth = min(deepest, max(LEVELS, round(math.log2(max(1, total / LEAF)))))
    rng = np.random.default_rng(seed)
    forest = [Tree(sample, depth, rng) for _ in range(trees)]
    sizes = [t.sizes.tolist() for t in forest]
    share = effort(forest, sample, k, recall)
    least = min(1.0, (k + 1) / total)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = vectors(b.column("vector"), dim)
            for n, tree in enumerate(forest):
                yield _placed(b, np.full(len(x), n), tree.leaves(x), False)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = vectors(b.column("vector"), dim)
            margins = [t.margins(x) for t in forest]
            found = [search_leaves([m[i] for m in margins], sizes, share, least) for i in range(len(x))]
            row = np.repeat(np.arange(len(x)), [len(f) for f in found])
            where = np.array([p for f in found for p in f], dtype=np.int64).reshape(-1, 2)
            for at in range(0, len(row), 20_000):
                part = slice(at, at + 20_000)
                yield _placed(b.take(pa.array(row[part])), where[part, 0], where[part, 1], True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, leaf = Best(k), None
        # A leaf's vectors come before its queries, which pass by in parts however many there are.
        for group in sorted_groups(batches, ["tree", "leaf", "asks"], QUERIES_AT_ONCE):
            here, asks = (group["tree"][0].as_py(), group["leaf"][0].as_py()), group["asks"][0].as_py()
            ids, x = group.column("id").to_numpy(), vectors(group.column("vector"), dim)
            if not asks:
                same_leaf = here == leaf
                ids_in = np.concatenate([ids_in, ids]) if same_leaf else ids
                x_in = np.concatenate([x_in, x]) if same_leaf else x
                longest, leaf = np.linalg.norm(x_in, axis=1).max(), here
                continue
            for at in range(0, len(ids) if here == leaf else 0, QUERIES_AT_ONCE):
                q, xq = ids[at:at + QUERIES_AT_ONCE], x[at:at + QUERIES_AT_ONCE]
                score = xq @ x_in.T
                score[q[:, None] == ids_in[None, :]] = -np.inf
                # The product of whole matrices may differ in the last bits, even between equal vectors.
                # So all near the k-th best stay, and are scored again one by one.
                last = np.partition(score, -min(k, len(x_in)), axis=1)[:, -min(k, len(x_in))]
                slack = 1e-12 * np.linalg.norm(xq, axis=1) * longest
                row, col = np.nonzero((score >= (last - slack)[:, None]) & (score > -np.inf))
                held.add(q[row], ids_in[col], np.einsum("ij,ij->i", xq[row], x_in[col]))
                if held.full():
                    yield held.take()
        yield held.take()

    kind = rows.schema["vector"].dataType.simpleString()
    placed = f"tree int, leaf int, asks boolean, id long, vector {kind}"
    both = rows.mapInArrow(index, placed).union(asked.where(F.size("vector") == dim).select(
        "id", F.col("vector").cast(kind).alias("vector")).mapInArrow(probe, placed))
    # Regions hold about as many vectors at any size, so the answers given for a query don't grow with the tasks.
    below = depth - min(depth, max(0, round(math.log2(total / REGION))))
    hits = both.repartition("tree", F.shiftright("leaf", below)).sortWithinPartitions("tree", "leaf", "asks").mapInArrow(
        compare, "query_id long, found long, score double")
    hits = hits.groupBy("query_id", "found").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(key), "score")


def _placed(b: pa.RecordBatch, tree: np.ndarray, leaf: np.ndarray, asks: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(tree.astype(np.int32)), pa.array(leaf.astype(np.int32)), pa.array(np.full(len(b), asks)),
         b.column("id"), b.column("vector")], names=["tree", "leaf", "asks", "id", "vector"])
