"""Comparison of a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
               "erp_loc_a101", "erp_px_cat_g1v2", "feed_lines")


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df, con, sql: str, drop: tuple[str, ...] = ()):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    cols = [c for c in df.columns if c not in drop]
    got = bag(spark_rows(df.select(*cols)))
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns if c not in drop]
    assert want_cols == cols, (want_cols, cols)
    want = bag(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: spark-only {extra}, sql-only {missing}; "
                             f"sizes {sum(got.values())} vs {sum(want.values())}")
