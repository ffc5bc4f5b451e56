"""Approximate measures over order lines, each a single aggregation pass.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) are mergeable sketches: every task builds a
partial sketch, so only small sketches cross the shuffle, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch (1%, so a 5% bound is 5 sigma).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def order_year(order_dt: Column | str = "sls_order_dt") -> Column:
    """Year of an integer ``yyyymmdd`` order date within 19000101..20991231, else null."""
    c = F.col(order_dt) if isinstance(order_dt, str) else order_dt
    return F.when(c.between(19000101, 20991231), (c / 10000).cast("int"))


def distinct_customers_per_year(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (sales.groupBy(order_year().alias("order_year"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def sales_quantiles_per_year(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    return (sales.where(F.col("sls_sales").isNotNull())
            .groupBy(order_year().alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("order_year", "n", *[F.col("q")[i].cast("int").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))]))


def heavy_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys carrying at least ``min_share`` of all lines, with their share.

    Counts are exact: a grouped count with partial aggregation moves one row
    per key and task.  The total is a scalar subquery summing those counts,
    which reuses the same aggregation, so the lines are read once.
    """
    counts = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(min_share) * total)
            .select("sls_prd_key", (F.col("n") / total).alias("share")))
