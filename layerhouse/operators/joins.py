"""Joins of a large table against a set of keys, sized before they are planned.

Lines of a fact table are never shuffled just to test key membership.  The
keys are first reduced to their distinct values (partial aggregation before
the shuffle, so a hot key costs one row per task), stored with
``checkpoint()`` in the session's shared checkpoint folder, and measured.
Only a key set of at most ``max_broadcast_bytes`` is broadcast; a larger one
is joined by shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.session import shared_dir

# Largest table sent whole to every executor, and what a value takes there besides its characters.
MAX_BROADCAST_BYTES, VALUE_BYTES = 64 << 20, 16


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class StoredTable:
    """A DataFrame computed once into the shared checkpoint folder, with its rows and bytes measured."""

    def __init__(self, df: DataFrame):
        self.df = materialize(df)
        size = F.lit(VALUE_BYTES * len(df.columns)).cast("long")
        for name, kind in df.dtypes:
            if kind == "string" or kind == "binary":
                size = size + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
        rows, total = self.df.agg(F.count(F.lit(1)), F.sum(size)).first()
        self.rows, self.bytes = rows, total or 0


def join_keys(df: DataFrame, on: Column, keys: DataFrame | StoredTable, how: str,
              max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` semi- or anti-joined with ``keys`` on ``on``, broadcasting only a key set measured small."""
    stored = keys if isinstance(keys, StoredTable) else StoredTable(keys)
    side = F.broadcast(stored.df) if stored.bytes <= max_broadcast_bytes else stored.df
    return df.join(side, on, how)


def unmatched_keys(keys: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    """Distinct values of ``keys[key]`` (null included) equal to no ``reference[ref_key]``."""
    mine = keys.select(F.col(key).alias("_k")).distinct()
    theirs = reference.select(F.col(ref_key).alias("_r")).where(F.col("_r").isNotNull()).distinct()
    return mine.join(theirs, F.col("_k") == F.col("_r"), "left_anti")


def rows_without_match(df: DataFrame, key: str, reference: DataFrame, ref_key: str,
                       max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no value of ``reference[ref_key]``.

    A null key never matches, so its rows are always returned.  Only the
    distinct unmatched keys are shuffled; ``df`` itself is filtered in place
    when those keys are few enough to broadcast.
    """
    missing = unmatched_keys(df, key, reference, ref_key)
    return join_keys(df, df[key].eqNullSafe(F.col("_k")), missing, "left_semi", max_broadcast_bytes)


def lookup_join(fact: DataFrame, dim: DataFrame | StoredTable, on: Column | str | list, how: str = "left",
                max_broadcast_bytes: int = MAX_BROADCAST_BYTES, columns: list | None = None) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only once measured small.

    The dimension is stored in the shared checkpoint folder and measured
    (pass a ``StoredTable`` to reuse one); above ``max_broadcast_bytes`` it is
    joined by shuffle, where adaptive execution splits the partitions of hot
    fact keys.  ``columns`` narrows the dimension before the join.
    """
    stored = dim if isinstance(dim, StoredTable) else StoredTable(dim)
    side = stored.df.select(*columns) if columns else stored.df
    side = F.broadcast(side) if stored.bytes <= max_broadcast_bytes else side
    return fact.join(side, on, how)
