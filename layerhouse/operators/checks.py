"""Data-quality checks over the raw tables.

Each check is a filter or a per-row expansion (``explode`` of the problems a
row has), so it reads its table once and shuffles only where counting needs
it.  Repeated input rows give repeated findings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.dates import yyyymmdd_is_valid
from layerhouse.functions.text import trim_spaces
from layerhouse.operators.joins import rows_without_match


def _explode_findings(df: DataFrame, findings: list, keep: list[str]) -> DataFrame:
    """One output row per non-null finding struct of each input row.

    A plain ``explode`` followed by a null filter stays inside whole-stage
    code generation, unlike a lambda ``filter`` over the array.
    """
    exploded = df.select(*keep, F.explode(F.array(*findings)).alias("_f"))
    return exploded.where(F.col("_f").isNotNull()).select(*keep, "_f.*")


def repeated_or_missing_ids(df: DataFrame, key: str = "cst_id") -> DataFrame:
    """Key values on more than one row, plus the null key if any row lacks one."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def names_with_outer_spaces(customers: DataFrame) -> DataFrame:
    """Rows and name columns whose value has leading or trailing U+0020 spaces."""
    findings = [
        F.when(F.col(c).isNotNull() & (F.col(c) != trim_spaces(c)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in ("cst_firstname", "cst_lastname")
    ]
    return _explode_findings(customers, findings, ["cst_id", "cst_key"])


def products_with_bad_cost(products: DataFrame) -> DataFrame:
    """Product versions whose cost is missing or negative; zero is allowed."""
    return (products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0))
            .select("prd_id", "prd_key", "prd_cost"))


def products_ending_before_start(products: DataFrame) -> DataFrame:
    """Product versions whose end is earlier than their start; open versions pass."""
    return (products.where(F.col("prd_end_dt") < F.col("prd_start_dt"))
            .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def sales_amount_problems(sales: DataFrame) -> DataFrame:
    """Order lines with a missing or non-positive amount, quantity or price,
    or whose amount differs from quantity times price."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")

    def bad(c):
        return c.isNull() | (c <= 0)

    mismatch = ((s > 0) & (q > 0) & (p > 0)
                & (s.cast("bigint") != q.cast("bigint") * p.cast("bigint")))
    findings = [
        F.when(bad(s), F.lit("sales_invalid")),
        F.when(bad(q), F.lit("quantity_invalid")),
        F.when(bad(p), F.lit("price_invalid")),
        F.when(mismatch, F.lit("sales_mismatch")),
    ]
    keep = ["sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"]
    exploded = sales.select(*keep, F.explode(F.array(*findings)).alias("problem"))
    return exploded.where(F.col("problem").isNotNull())


DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def sales_date_problems(sales: DataFrame) -> DataFrame:
    """Unusable integer dates and order dates after the ship or due date."""
    keep = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    flagged = sales.select(*keep, *DATE_COLUMNS,
                           *[yyyymmdd_is_valid(c).alias(f"_ok_{c}") for c in DATE_COLUMNS])
    findings = []
    for c in DATE_COLUMNS:
        findings.append(F.when(~F.col(f"_ok_{c}"),
                               F.struct(F.lit(f"invalid_{c}").alias("problem"), F.col(c).alias("value"))))
    order = F.col("sls_order_dt")
    for other, label in (("sls_ship_dt", "order_after_ship"), ("sls_due_dt", "order_after_due")):
        both = F.col("_ok_sls_order_dt") & F.col(f"_ok_{other}")
        findings.append(F.when(both & (order > F.col(other)),
                               F.struct(F.lit(label).alias("problem"), order.alias("value"))))
    return _explode_findings(flagged, findings, keep)


def implausible_birthdates(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Birth dates before 1900-01-01 or after ``as_of``; null dates are not reported."""
    b = F.col("bdate")
    problem = (F.when(b < F.lit(dt.date(1900, 1, 1)), F.lit("too_old"))
               .when(b > F.lit(as_of), F.lit("in_future")))
    return demographics.select("cid", "bdate", problem.alias("problem")).where(F.col("problem").isNotNull())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct stored value, null being one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def orphan_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines whose product key or customer id the raw tables do not hold.

    Keys compare exactly; a null key is always an orphan.  One row per line
    and missing kind.
    """
    keep = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    lines = sales.select(*keep)
    no_product = rows_without_match(lines, "sls_prd_key", products, "prd_key")
    no_customer = rows_without_match(lines, "sls_cust_id", customers, "cst_id")
    return (no_product.withColumn("missing", F.lit("product"))
            .unionByName(no_customer.withColumn("missing", F.lit("customer"))))
