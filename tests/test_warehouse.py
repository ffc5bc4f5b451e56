"""Warehouse writes, resets and the raw-layer load on small landed files built here."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from layerhouse.functions.timing import elapsed_seconds
from layerhouse.plans import bronze, silver
from layerhouse.specs import TABLES
from layerhouse.warehouse import Warehouse

ARRIVED = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
HEADERS = {s.feed: ",".join(s.column_names) for s in TABLES}
GOOD = {"cust_info": "1,CU1,Ann,Lee,S,F,2024-01-01", "prd_info": "7,AC-1,Pack,10,M,2024-01-01,",
        "sales_details": "SO1,AC-1,1,20240101,20240105,20240110,10,1,10", "cust_az12": "CU1,1980-01-01,F",
        "loc_a101": "CU-1,DE", "px_cat_g1v2": "AC_BP,Accessories,Backpacks,No"}


def feed_file(feed, data, drop="2026-03-01", tag="a"):
    path = f"landing/source_x/{drop}/{tag}/{feed}.csv"
    return [(path, 1, HEADERS[feed], ARRIVED)] + [(path, i + 2, t, ARRIVED) for i, t in enumerate(data)]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, arrived_at timestamp")


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    w.reset()
    w.create_tables("bronze")
    w.create_tables("silver")
    w.ensure_ops()
    return w


def all_feeds(spark, extra=None):
    rows = []
    for s in TABLES:
        rows += feed_file(s.feed, [GOOD[s.feed]] * 2 + (extra or {}).get(s.feed, []))
    return lines_df(spark, rows)


def test_schemas_of_layers(wh):
    bronze_cols = wh.describe_columns("bronze").collect()
    silver_cols = wh.describe_columns("silver").collect()
    assert len(bronze_cols) == 32 and len(silver_cols) == 38
    assert {(r.table_name, r.column_name) for r in silver_cols if r.position == 8} >= {
        ("crm_cust_info", "dwh_create_date"), ("crm_prd_info", "dwh_create_date")}


def test_overwrite_replaces_and_failed_write_keeps_rows(spark, wh):
    cust = wh.table("bronze", "crm_cust_info")
    a = spark.createDataFrame([(1, "a", None, None, None, None, None)], cust.schema)
    b = spark.createDataFrame([(2, "b", None, None, None, None, None)] * 2, cust.schema)
    wh.overwrite(a, "bronze", "crm_cust_info")
    wh.overwrite(b, "bronze", "crm_cust_info")
    wh.overwrite(b, "bronze", "crm_cust_info")
    assert sorted(r.cst_id for r in wh.table("bronze", "crm_cust_info").collect()) == [2, 2]
    bad = b.withColumn("cst_id", F.raise_error("boom").cast("bigint"))
    with pytest.raises(PySparkException):
        wh.overwrite(bad, "bronze", "crm_cust_info")
    assert sorted(r.cst_id for r in wh.table("bronze", "crm_cust_info").collect()) == [2, 2]


def test_audit_default_one_stamp_per_statement(spark, wh):
    cols = ["cst_id", "cst_key"]
    rows = spark.range(50).select(F.col("id").alias("cst_id"), F.lit("k").alias("cst_key"))
    wh.insert_columns(rows, "silver", "crm_cust_info", cols)
    stamped = wh.table("silver", "crm_cust_info")
    assert stamped.select(F.count_distinct("dwh_create_date"), F.count_if(F.col("dwh_create_date").isNull())).first() == (1, 0)
    wh.insert_columns(rows.withColumn("dwh_create_date", F.lit(None).cast("timestamp_ntz")), "silver", "crm_cust_info")
    assert wh.table("silver", "crm_cust_info").where(F.col("dwh_create_date").isNull()).count() == 50


def test_reset_leaves_other_namespaces(spark, wh):
    other = f"{wh.prefix}gold"
    spark.sql(f"CREATE NAMESPACE `{other}` LOCATION '{wh.location}/gold'")
    spark.range(3).write.saveAsTable(f"`{other}`.`t`")
    wh.reset()
    wh.reset()
    assert spark.catalog.listTables(f"{wh.prefix}bronze") == []
    assert len(spark.catalog.listTables(other)) == 1 and spark.table(f"`{other}`.`t`").count() == 3


def test_reject_limit(spark, wh):
    ten = ["x,CU,a,b,S,F,2024-01-01"] * 10
    ok_lines = lines_df(spark, feed_file("cust_info", [GOOD["cust_info"]] + ten))
    res = bronze.load_feed(wh, ok_lines, "cust_info", max_errors=10)
    assert (res.status, res.rows_loaded, res.rows_rejected) == ("ok", 1, 10)
    bad_lines = lines_df(spark, feed_file("cust_info", ten + ten[:1]))
    with pytest.raises(bronze.FeedLoadError):
        bronze.load_feed(wh, bad_lines, "cust_info", max_errors=10)
    assert wh.table("bronze", "crm_cust_info").count() == 1
    assert wh.rejects().count() == 21


def test_load_bronze_missing_feed_reports_and_skips(spark, wh):
    lines = all_feeds(spark)
    bronze.load_bronze(wh, lines)
    missing = lines.where(~F.col("file_path").endswith("/sales_details.csv"))
    log = bronze.load_bronze(wh, missing, on_error="report").orderBy("step").collect()
    assert [r.status for r in log] == ["ok", "ok", "failed", "skipped", "skipped", "skipped"]
    assert log[2].error_condition == "FEED_NOT_FOUND" and log[2].rows_loaded == 0
    assert log[3].rows_loaded is None and log[3].rows_rejected is None
    assert wh.table("bronze", "crm_sales_details").count() == 2
    with pytest.raises(bronze.FeedLoadError):
        bronze.load_bronze(wh, missing)
    summary = bronze.run_summary(wh.log()).collect()
    assert len(summary) == 3


def test_header_only_file_loads_empty(spark, wh):
    lines = lines_df(spark, feed_file("loc_a101", []))
    res = bronze.load_feed(wh, lines, "loc_a101")
    assert res.status == "ok" and wh.table("bronze", "erp_loc_a101").count() == 0


def test_new_files_load_once(spark, wh):
    first = all_feeds(spark)
    bronze.load_new_files(wh, first)
    bronze.load_new_files(wh, first)
    assert wh.table("bronze", "crm_cust_info").count() == 2
    resent = lines_df(spark, feed_file("cust_info", [GOOD["cust_info"]] * 3, tag="b"))
    bronze.load_new_files(wh, first.unionByName(resent), feeds=["cust_info"])
    assert wh.table("bronze", "crm_cust_info").count() == 5
    assert wh.ledger().where(F.col("feed") == "cust_info").count() == 2


def test_silver_append_then_overwrite(spark, wh):
    bronze.load_bronze(wh, all_feeds(spark))
    silver.load_silver_customers(wh)
    silver.load_silver_customers(wh)
    assert wh.table("silver", "crm_cust_info").count() == 2
    silver.load_silver_customers(wh, mode="overwrite")
    assert wh.table("silver", "crm_cust_info").count() == 1


def test_elapsed_seconds_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_seconds("a", "b")).first()[0] == 1


def test_compact_keeps_rows(spark, wh):
    lines = all_feeds(spark)
    bronze.load_new_files(wh, lines)
    before = sorted(map(tuple, wh.table("bronze", "crm_sales_details").collect()))
    wh.compact("bronze", "crm_sales_details", files=1)
    assert sorted(map(tuple, wh.table("bronze", "crm_sales_details").collect())) == before
    bronze.load_new_files(wh, lines)
    assert wh.table("bronze", "crm_sales_details").count() == len(before)


def test_build_twice_gives_the_same_tables(spark, wh):
    from layerhouse.jobs.layers import build

    lines = all_feeds(spark, extra={"cust_info": ["2,CU2,Bo,Kim,M,M,2024-02-01", "bad"]})
    first = sorted(map(tuple, build(wh, lines).collect()))
    second = sorted(map(tuple, build(wh, lines).collect()))
    assert first == second
    assert ("silver", "crm_cust_info", 2) in first and ("bronze", "crm_cust_info", 3) in first
