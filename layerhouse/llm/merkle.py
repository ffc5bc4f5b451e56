"""Merkle manifest of a table: one root checksum, and for every row a proof that it belongs to it.

Rows are leaves.  The leaves of a group, in order of their key, form a tree in
which each run of eight nodes is hashed into one, until one is left; the
groups' roots, in order of their names, form a last tree of the same kind.

Trees are cut into superblocks of 512 neighbouring nodes, three levels high.
A first exchange reduces every superblock to its top; tops are the leaves of
the tree above, which is reduced the same way.  On the way back, each
superblock meets the one node that stands for it outside, with the siblings
on its path to the root, and finishes reduction, proofs and folding at once.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from layerhouse.llm.batches import store

# Nodes hashed into one, and levels that one superblock holds.
RUN, LEVELS = 8, 3
SUPERBLOCK = RUN ** LEVELS

_PATH = "before array<string>, after array<string>, subroot string, root string"


def leaf_hash(*columns: Column | str) -> Column:
    """Checksum of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _climb(nodes: list[str], size: int) -> tuple[list[list[str]], list[list[str]], str, int]:
    """Reduce one superblock of a tree with ``size`` nodes.

    Returns, for every node, the joined siblings before and after its path at
    each level, then the top and the number of tops in the tree.
    """
    before: list[list[str]] = [[] for _ in nodes]
    after: list[list[str]] = [[] for _ in nodes]
    level, width = nodes, 1
    for _ in range(LEVELS):
        if size == 1:
            break
        for at in range(len(level)):
            first = at - at % RUN
            left, right = "".join(level[first:at]), "".join(level[at + 1:first + RUN])
            for node in range(at * width, min((at + 1) * width, len(nodes))):
                before[node].append(left)
                after[node].append(right)
        level = [_hash(*level[i:i + RUN]) for i in range(0, len(level), RUN)]
        size, width = -(-size // RUN), width * RUN
    return before, after, level[0], size


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are dealt by tree and order together, so that a tree with most of
    the rows spreads over all tasks; each is numbered by its position in its
    partition and the tree's rows in earlier ones.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = store(rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "leaves")
    runs = placed.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", "tree", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(whole).alias("size"))
    return placed.join(runs, ["part", "tree"]).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _tops(nodes: DataFrame) -> DataFrame:
    """``tree, place, size, digest`` of the top of every superblock."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        *_, top, size = _climb(list(block["digest"]), int(block["size"].iloc[0]))
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [size], "digest": [top]})

    narrow = nodes.select("tree", "place", "size", "digest", F.expr(f"place div {SUPERBLOCK}").alias("block"))
    return store(narrow.groupBy("tree", "block").applyInPandas(
        reduce, "tree string, place long, size long, digest string"), "tops")


def _paths(nodes: DataFrame, groups: bool) -> DataFrame:
    """``nodes`` with their siblings on the way to the root, and the roots.

    ``groups`` tells whether the trees are those of groups, whose roots form one more tree.
    """
    tops = _tops(nodes)
    if (tops.agg(F.max("size")).first()[0] or 1) > 1:
        outer = _paths(tops, groups)
    elif groups:
        names = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
        outer = _paths(_numbered(names, "name"), False).select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after",
            F.col("digest").alias("subroot"), "root")
    else:
        nothing = F.array().cast("array<string>")
        outer = tops.select("tree", "place", nothing.alias("before"), nothing.alias("after"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    outer = outer.select("tree", F.col("place").alias("block"), "before", "after", "subroot", "root")
    extra = [c for c in nodes.columns if c not in ("tree", "place", "size", "digest")]
    folds = "claimed" in extra

    def join(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        before, after, _, _ = _climb(list(block["digest"]), int(block["size"].iloc[0]))
        above = outside.iloc[0]
        outer_before, outer_after = list(above["before"]), list(above["after"])
        made = block.drop(columns="block")
        made["before"] = [b + outer_before for b in before]
        made["after"] = [a + outer_after for a in after]
        made["subroot"], made["root"] = above["subroot"], above["root"]
        if folds:
            made["folded_root"] = [fold(c, b, a) for c, b, a in zip(made["claimed"], made["before"], made["after"])]
        return made

    added = StructType.fromDDL(_PATH + ", folded_root string" * folds)
    schema = StructType([*nodes.select("tree", "place", "size", "digest", *extra).schema, *added])
    left = nodes.select("tree", "place", "size", "digest", *extra, F.expr(f"place div {SUPERBLOCK}").alias("block"))
    return left.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for left, right in zip(before, after):
        leaf = _hash(left, leaf, right)
    return leaf


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf",
             claimed: str | None = None) -> DataFrame:
    """``key, leaf, subroot, root, before, after, folded_root`` for every row.

    ``leaf`` is a row's checksum, as from ``leaf_hash``.  ``before`` and
    ``after`` hold, level by level, the checksums left and right of the row's
    path to the ``root`` through its group's ``subroot``.  ``folded_root``
    follows from ``claimed``, the checksum of the row as received (``leaf``
    by default), and equals ``root`` only if nothing was changed.

    Within a group, rows go by key, a null key first; equal keys by leaf, so
    repeated rows are leaves of their own.  Groups go by name bytewise, null
    first.  An empty table has no root and gives no row.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = store(rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                               F.col(claimed or leaf).alias("claimed")), "checksums")
    return _paths(_numbered(leaves, "key", "digest"), True).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "before", "after", "folded_root")
