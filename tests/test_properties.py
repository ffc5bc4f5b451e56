"""Properties of top-one-per-key against a brute-force version."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from layerhouse.operators.versions import CUSTOMER_ORDER, customer_version_rank, latest_customer_versions
from layerhouse.specs import table_spec

names = st.sampled_from([None, "", " a", "a", "a ", "B", "é", "\tx"])
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 1, 5)))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), names, names, names, names, names, dates),
                min_size=0, max_size=30)


def order_key(r):
    parts = [(r[6] is None, -(r[6].toordinal()) if r[6] else 0)]
    for i in range(1, 6):
        parts.append((r[i] is None, r[i] or ""))
    return parts


def brute_force_ranks(data):
    out = []
    for cid in {r[0] for r in data if r[0] is not None}:
        for i, r in enumerate(sorted((r for r in data if r[0] == cid), key=order_key), start=1):
            out.append((*r, i))
    return sorted(out, key=repr)


def brute_force_latest(data):
    key = order_key
    out = {}
    for r in data:
        if r[0] is None:
            continue
        if r[0] not in out or key(r) < key(out[r[0]]):
            out[r[0]] = r
    return sorted(out.values(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, parts=st.integers(1, 4))
def test_latest_matches_brute_force(spark, data, parts):
    assert CUSTOMER_ORDER[0] == "-cst_create_date"
    df = spark.createDataFrame(data, table_spec("crm_cust_info").schema()).repartition(parts)
    got = sorted((tuple(r) for r in latest_customer_versions(df).collect()), key=repr)
    assert got == brute_force_latest(data)
    ranked = sorted((tuple(r) for r in customer_version_rank(df).collect()), key=repr)
    assert ranked == brute_force_ranks(data)


def test_rank_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F
    from layerhouse.operators.versions import rank_versions

    df = spark.range(20000).select(F.lit(7).alias("k"), (F.col("id") % 997).alias("v"), "id")
    ranked = rank_versions(df, ["k"], ["v", "id"], partitions=8)
    parts = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    got = [r.r for r in ranked.orderBy("v", "id").select(F.col("version_rank").alias("r")).collect()]
    assert got == list(range(1, 20001))
