"""Connected components of link graphs, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import store


class LocalUnion:
    """Union of vectorised link lists between rows ``0..n-1`` of one task."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            open_ = x != y
            if not open_.any():
                return
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.label[self.label]
                if np.array_equal(up, self.label):
                    break
                self.label = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One edge for each row that isn't the first of its component: (row, first row)."""
        rows = np.flatnonzero(self.label != np.arange(len(self.label)))
        return rows, self.label[rows]


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected links ``a, b`` (longs).

    Each pass points every node at the neighbour (or itself) with the least
    hash, then replaces both ends of each link by what they point at.  The
    hash differs by pass, so chains shrink by a constant factor whatever
    their order, and a hub costs one row per task.  Passes end when no link
    is left; the pointers are then followed back, largest pass last.
    """
    links = edges.where("a <> b").select("a", "b").distinct()
    links = store(links.union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    steps = []
    while not links.isEmpty():
        near = links.groupBy("a").agg(F.min(_ranked("b", len(steps))).alias("near"))
        aims = store(near.select(F.col("a").alias("node"),
                                 F.least(_ranked("a", len(steps)), F.col("near"))["node"].alias("aim")), "aims")
        steps.append(aims)
        for end in ("a", "b"):
            links = links.join(aims.select(F.col("node").alias(end), F.col("aim").alias(f"{end}_aim")), end)
        links = store(links.where("a_aim <> b_aim").select(F.col("a_aim").alias("a"), F.col("b_aim").alias("b"))
                      .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop().select("node", F.col("aim").alias("root"))
    while steps:
        later = roots.select(F.col("node").alias("aim"), "root")
        roots = store(steps.pop().join(later, "aim", "left").select("node", F.coalesce("root", "aim").alias("root")),
                      "roots")
    return roots


def _ranked(column: str, step: int) -> Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(step)).alias("rank"), F.col(column).alias("node"))
