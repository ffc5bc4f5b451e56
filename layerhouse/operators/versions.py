"""Ranking of record versions and top-one-per-key selection.

``latest_per_key`` is written as ``row_number() ... = 1``, which Spark plans
as a ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps
only its best row per key before the exchange, so a key holding a third of
all rows sends at most one row per task.  Shortcuts such as ``max_by`` or
``dropDuplicates`` are avoided on purpose: the first returns null when all of
a key's dates are null and the second does not say which row it keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.operators.joins import materialize

RANK_COLUMN = "version_rank"

# Order of customer versions: newest create date first, undated rows last,
# ties settled on the remaining raw columns by code point, nulls last.
CUSTOMER_KEYS = ("cst_id",)
CUSTOMER_ORDER = ("-cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                  "cst_marital_status", "cst_gndr")

# Order of product versions: latest start first, undated last, then the
# smallest id, then the remaining columns in table order.
PRODUCT_KEYS = ("prd_key",)
PRODUCT_ORDER = ("-prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def order_columns(order: Sequence[str]) -> list[Column]:
    """``'-c'`` sorts descending, ``'c'`` ascending; nulls always last."""
    return [F.col(o[1:]).desc_nulls_last() if o.startswith("-") else F.col(o).asc_nulls_last()
            for o in order]


def _window_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_column: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_columns(order))
    return require_keys(df, keys).withColumn(rank_column, F.row_number().over(w))


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  rank_column: str = RANK_COLUMN, partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``; rows without a key are dropped.

    A plain window would sort all rows of a key in one task.  Here the rows
    are range-partitioned on the key and the order together, so a key with a
    third of all rows spreads over many tasks.  Within a partition the rows
    are sorted and numbered by position; each row's rank adds the number of
    rows of its key in earlier partitions, taken from a small per-partition,
    per-key count (one row per key and partition it spans).
    """
    kept = require_keys(df, keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_last() for k in keys] + order_columns(order)
    # Stored once: ranges are drawn from a sample, and may differ if the placing runs again.
    placed = materialize(kept.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    segments = placed.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = placed.join(segments.drop("_n"), ["_part", *keys])
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(rank_column))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per non-null key: the first in ``order``.

    ``row_number() = 1`` over a window is planned as a ``WindowGroupLimit`` on
    both sides of the shuffle, so each task sends at most one row per key.
    """
    rank = "__version_rank"
    return _window_rank(df, keys, order, rank).where(F.col(rank) == 1).drop(rank)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows missing any business key; the filter reaches the parquet scan."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def latest_customer_versions(customers: DataFrame) -> DataFrame:
    """Newest raw version of each customer id, values unchanged."""
    return latest_per_key(customers, CUSTOMER_KEYS, CUSTOMER_ORDER)


def customer_version_rank(customers: DataFrame) -> DataFrame:
    """Every keyed raw customer row with its rank, newest first."""
    return rank_versions(customers, CUSTOMER_KEYS, CUSTOMER_ORDER)


def latest_product_versions(products: DataFrame) -> DataFrame:
    """Newest raw version of each product key, values unchanged."""
    return latest_per_key(products, PRODUCT_KEYS, PRODUCT_ORDER)
