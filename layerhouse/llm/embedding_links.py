"""Near-duplicate vectors found by sorted projection passes.

Each pass writes the signs of random projections one after the other as one
number and sorts all vectors by it, so vectors with a small angle tend to
stand close.  Every vector is compared with the ones around it in that order,
and what is close enough is joined.  Each pass draws new projections: a pair
parted in one order meets in another.

How crowded a vector's surroundings are differs by vector and pass, so each
pass also measures how likely a near vector was among those compared.  Passes
go on with the vectors for which that isn't yet certain enough, until
comparing all of these with each other takes no longer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import sorted_groups, store, vectors
from layerhouse.llm.components import LocalUnion, connected

# Signs in one sort key, vectors compared at once, and vectors in one tile of an exact link count.
KEY_BITS, BLOCK, TILE = 48, 256, 1024

# Share of pairs just at the threshold that may stay apart in every pass.
MISSED = 0.002

# Passes made before measuring again, and comparisons of one vector that take as long as a pass with it.
PASSES_AT_ONCE, PASS_COST = 32, 4 * BLOCK

# Vectors in one tile where all are compared, and the least number of tiles.
WIDE_TILE, LEAST_TILES = 8192, 8


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, every component finite."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    return F.coalesce(vector.isNotNull() & F.forall(vector, good) & F.exists(vector, lambda x: x != 0), F.lit(False))


def passes(rows: int, min_cosine: float) -> int:
    """Passes after which at most ``MISSED`` of the pairs at ``min_cosine`` have never met, were all evenly spread.

    To stand within a block in sorted order, two vectors must share about
    ``log2(rows / BLOCK)`` leading signs.
    """
    same = 1 - math.acos(min_cosine) / math.pi
    meet = same ** max(0.0, math.log2(max(rows, 1) / BLOCK))
    return 2 if meet > 0.999 else max(2, math.ceil(math.log(MISSED) / math.log(1 - meet)))


def signs_to_part(key: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, how many leading signs no key outside its block's reach shares.

    Keys beyond the ends are not known; as none of them can share more than
    the end itself does, the ends stand for them.  ``KEY_BITS + 1`` if all
    signs are shared.
    """
    at = np.arange(len(key))
    apart = np.minimum(key ^ key[np.maximum(at - BLOCK - 1, 0)], key ^ key[np.minimum(at + BLOCK + 1, len(key) - 1)])
    return KEY_BITS + 1 - np.frexp(apart.astype(np.float64))[1]


def sorted_passes(items: DataFrame, dim: int, min_cosine: float, rounds: int, seed: int = 0) -> DataFrame:
    """Links ``a, b`` between rows of ``items`` (``id long, vector``) found by ``rounds`` sorted passes.

    A block of the sorted order is compared with itself and the block before
    it; a task gives at most one link for each vector and block.  Rows without
    ``b`` hold in ``missed``, for each vector and pass, the logarithm of the
    probability that a vector at ``min_cosine`` to it was not compared with it.
    """
    planes = np.random.default_rng(seed).normal(size=(rounds, dim, KEY_BITS))
    weights = 2.0 ** np.arange(KEY_BITS)[::-1]
    # Log-probability that a vector at min_cosine has the same sign, by how far this one is from the plane.
    slope = min_cosine / math.sqrt(max(1e-12, 1 - min_cosine ** 2))
    far = np.linspace(0, 8, 2001)
    log_same = np.log([max(1e-300, math.erfc(-slope * t / math.sqrt(2)) / 2) for t in far])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = vectors(b.column("vector"), dim)
            for k in range(rounds):
                key = ((x @ planes[k] > 0) @ weights).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), k, dtype=np.int32)), pa.array(key), *b.columns],
                    names=["round", "key", *b.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["round"]):
            ids, x = group.column("id").to_numpy(), vectors(group.column("vector"), dim)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            signs, plane = signs_to_part(group.column("key").to_numpy()), planes[group.column("round")[0].as_py()]
            union, missed = LocalUnion(len(x)), np.empty(len(x))
            for at in range(0, len(x), BLOCK):
                first, here = max(0, at - BLOCK), x[at:at + BLOCK]
                a, b = np.nonzero(here @ x[first:at + BLOCK].T >= min_cosine)
                union.add(a + at, b + first)
                shared = np.cumsum(np.interp(np.abs(here @ plane), far, log_same), axis=1)
                shared = np.pad(shared, ((0, 0), (0, 1)), constant_values=-np.inf)
                meet = np.exp(shared[np.arange(len(here)), signs[at:at + BLOCK] - 1])
                missed[at:at + BLOCK] = np.log1p(-np.minimum(meet, 1 - 1e-9))
            a, b = union.edges()
            yield _links(ids[a], ids[b])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(missed)],
                                             names=["a", "b", "missed"])

    kind = items.schema["vector"].dataType.simpleString()
    keyed = items.select("id", "vector").mapInArrow(keys, f"round int, key long, id long, vector {kind}")
    # The id breaks ties, so that many equal keys may be cut between tasks.
    ordered = keyed.repartitionByRange("round", "key", F.xxhash64("id")).sortWithinPartitions(
        "round", "key", F.xxhash64("id"))
    return ordered.mapInArrow(compare, "a long, b long, missed double")


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.float64())],
                                      names=["a", "b", "missed"])


def all_links(items: DataFrame, rows: int, dim: int, min_cosine: float) -> DataFrame:
    """Links ``a, b`` that join all of the ``rows`` vectors of ``items`` at ``min_cosine`` or above, each pair compared."""
    tiled = tile_pairs(items.select("id", "vector"), F.lit(max(LEAST_TILES, math.ceil(rows / WIDE_TILE))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["low", "high"]):
            ids, tile, x = group.column("id").to_numpy(), group.column("tile").to_numpy(), vectors(group.column("vector"), dim)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            low = np.flatnonzero(tile == group.column("low")[0].as_py())
            high = np.flatnonzero(tile == group.column("high")[0].as_py())
            union, others = LocalUnion(len(x)), x[high].T
            for at in range(0, len(low), BLOCK):
                a, b = np.nonzero(x[low[at:at + BLOCK]] @ others >= min_cosine)
                union.add(low[a + at], high[b])
            a, b = union.edges()
            yield _links(ids[a], ids[b])

    grouped = tiled.repartition("low", "high").sortWithinPartitions("low", "high")
    return grouped.mapInArrow(compare, "a long, b long, missed double").select("a", "b")


def link_vectors(items: DataFrame, dim: int, min_cosine: float) -> DataFrame:
    """Links ``a, b`` that join the rows of ``items`` (``id long, vector``) at ``min_cosine`` or above.

    Of the pairs just at ``min_cosine``, at most about ``MISSED`` are never
    compared, however crowded their surroundings are.  A pair is settled as
    soon as one of its vectors is, so only vectors not yet settled go on.
    """
    left, rows = items.select("id", "vector", F.lit(0.0).alias("missed")), items.count()
    rounds, seed, found = min(PASSES_AT_ONCE, passes(rows, min_cosine)), 0, []
    while True:
        made = store(sorted_passes(left, dim, min_cosine, rounds, seed), "passes")
        found.append(made.where("b is not null").select("a", "b"))
        more = made.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("missed").alias("more"))
        left = store(left.drop("more").join(more, "id").select("id", "vector", (F.col("missed") + F.col("more")).alias("missed"), "more")
                     .where(F.col("missed") > math.log(MISSED)), "unsettled")
        rows, missed, gained = left.agg(F.count(F.lit(1)), F.avg("missed"), F.avg("more")).first()
        if not rows:
            break
        needed = (math.log(MISSED) - missed) * rounds / min(gained, -1e-12)
        if rows / 2 <= needed * PASS_COST:
            found.append(all_links(left, rows, dim, min_cosine))
            break
        rounds, seed = min(PASSES_AT_ONCE, math.ceil(needed)), seed + 1
    return reduce(DataFrame.union, found)


def tile_pairs(rows: DataFrame, tiles: Column) -> DataFrame:
    """Deal rows to ``tiles`` by their ``id``, and copy each to every pair of tiles ``low, high`` that its ``tile`` is in."""
    tiled = rows.withColumn("tile", F.pmod(F.xxhash64("id"), tiles).cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), (tiles - 1).cast("int"))))
    return tiled.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other")


def count_links(members: DataFrame, dim: int, min_cosine: float) -> DataFrame:
    """``id, n`` where ``n`` counts the other vectors of the same group at ``min_cosine`` or above.

    ``members`` has ``root, id, vector, copies``; a row stands for ``copies``
    equal vectors.  A large group is cut into tiles and each pair of tiles is
    counted in a task of its own; only counts leave the tasks.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiled = tile_pairs(members.join(store(sizes, "tiles"), "root"), F.col("tiles")).select(
        "root", "low", "high", "tile", "id", "vector", "copies")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["root", "low", "high"]):
            ids, copies, tile = (group.column(c).to_numpy() for c in ("id", "copies", "tile"))
            x = vectors(group.column("vector"), dim)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            a = np.flatnonzero(tile == low)
            b = np.flatnonzero(tile == high)
            near = x[a] @ x[b].T >= min_cosine
            if low == high:
                np.fill_diagonal(near, False)
                made = [(ids[a], near @ copies[b])]
            else:
                made = [(ids[a], near @ copies[b]), (ids[b], copies[a] @ near)]
            for key, n in made:
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n.astype(np.int64))], names=["id", "n"])

    grouped = tiled.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    return grouped.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = 0.9) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    Vectors are linked at a cosine of ``min_cosine`` or above, computed in
    double precision.  Equal vectors are compared once and counted as often
    as they occur.  ``component_id`` is the smallest key reachable by links
    and ``kept`` marks the row that has it.  A vector that is null, zero or
    holds a null or non-finite component, or is not of the commonest length,
    links with nothing.  Keys must be unique and not null; other columns are
    ignored.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = rows.withColumn("ok", usable(F.col("vector")))
    lengths = rows.where("ok").groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").head()
    out = ["id as " + key, "n_links", "component_id", "id = component_id as kept"]
    if lengths is None:
        return rows.selectExpr("id", "0L as n_links", "id as component_id").selectExpr(*out)
    dim = lengths["dim"]
    rows = rows.where("ok").where(F.size("vector") == dim)
    items = store(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    roots = store(connected(link_vectors(items, dim, min_cosine)), "roots")
    members = items.join(roots.withColumnRenamed("node", "id"), "id")
    least = members.groupBy("root").agg(F.min("id").alias("component_id"))
    linked = count_links(members, dim, min_cosine).join(
        roots.withColumnRenamed("node", "id").join(least, "root").select("id", "component_id"), "id")
    groups = store(items.select("vector", "id", "copies").join(linked, "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "groups")
    every = df.select(F.col(key).cast("long").alias("id"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    return every.join(groups, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).selectExpr(*out)
