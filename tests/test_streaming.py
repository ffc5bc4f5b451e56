"""Streaming loads over a landing folder built here: restarts, replays, merges."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from layerhouse.plans import bronze, silver
from layerhouse.specs import table_spec
from layerhouse.streaming import LINES_SCHEMA, landed_line_stream, start_customer_upsert, start_feed_ingest
from layerhouse.streaming.feeds import file_outcomes
from layerhouse.warehouse import Warehouse

HEADER = ",".join(table_spec("crm_cust_info").column_names)


def _wh(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="stream-"), prefix=f"s{uuid.uuid4().hex[:8]}_")
    w.reset()
    w.create_tables("bronze")
    w.create_tables("silver")
    w.ensure_ops()
    return w


def _drop(spark, landing, path, data, day):
    at = dt.datetime(2026, 4, day, 9, 0, tzinfo=dt.timezone.utc)
    rows = [(path, 1, HEADER, at)] + [(path, i + 2, t, at) for i, t in enumerate(data)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(wh, spark, landing, start):
    q = start(wh, landed_line_stream(spark, landing, files_per_batch=1), f"{wh.location}/checkpoint")
    q.awaitTermination()
    assert q.exception() is None


def test_feed_ingest_restarts_without_loss_or_repeat(spark):
    wh = _wh(spark)
    landing = f"{wh.location}/landing"
    _drop(spark, landing, "l/source_crm/2026-04-01/a/cust_info.csv",
          ["1,CU1,Ann,Lee,S,F,2024-01-01", "x,CU2,Bo,Kim,M,M,2024-01-01", "", "2,CU2,Bo,Kim,M,M,2024-02-01\r"], 1)
    _drop(spark, landing, "l/source_crm/2026-04-02/b/cust_info.csv", [], 2)
    _run(wh, spark, landing, start_feed_ingest)
    _run(wh, spark, landing, start_feed_ingest)
    assert wh.table("bronze", "crm_cust_info").count() == 2
    _drop(spark, landing, "l/source_crm/2026-04-09/a-resent/cust_info.csv",
          ["1,CU1,Ann,Lee,S,F,2024-01-01"], 9)
    _run(wh, spark, landing, start_feed_ingest)
    out = {r.file_path.split("/")[-2]: r for r in file_outcomes(wh).collect()}
    assert (out["a"].data_lines, out["a"].rows_accepted, out["a"].rows_rejected) == (3, 2, 1)
    assert (out["b"].data_lines, out["b"].rows_accepted) == (0, 0)
    assert out["a-resent"].rows_accepted == 1
    assert wh.table("bronze", "crm_cust_info").count() == 3
    replay = spark.read.schema(LINES_SCHEMA).parquet(landing)
    bronze.load_new_files(wh, replay)
    assert wh.table("bronze", "crm_cust_info").count() == 3
    assert wh.rejects().count() == 1


def test_customer_upsert_keeps_newest_version(spark):
    wh = _wh(spark)
    raw = spark.createDataFrame(
        [(1, "CU1", " Ann ", "Lee", "S", "F", dt.date(2024, 3, 1)),
         (2, "CU2", "Bo", "Kim", "M", "M", dt.date(2024, 1, 1))], table_spec("crm_cust_info").schema())
    wh.overwrite(raw, "bronze", "crm_cust_info")
    silver.load_silver_customers(wh)
    landing = f"{wh.location}/landing"
    # a late file with an older version of customer 1, then a newer version of 2 and a new id
    _drop(spark, landing, "l/source_crm/2026-04-01/a/cust_info.csv", ["1,CU1,Old,Lee,M,M,2023-01-01"], 1)
    _drop(spark, landing, "l/source_crm/2026-04-02/b/cust_info.csv",
          ["2,CU2,Bob,Kim,S,M,2024-06-01", "3,CU3,Cy,Poe,,f,", "bad line"], 2)
    _run(wh, spark, landing, start_customer_upsert)
    _run(wh, spark, landing, start_customer_upsert)
    got = {r.cst_id: r for r in wh.table("silver", "crm_cust_info").collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].cst_firstname, got[1].cst_marital_status) == ("Ann", "Single")
    assert (got[2].cst_firstname, got[2].cst_marital_status) == ("Bob", "Single")
    assert (got[3].cst_gndr, got[3].cst_marital_status) == ("Female", "n/a")
    assert all(r.dwh_create_date is not None for r in got.values())
    assert wh.rejects().where(F.col("reject_reason") == "field_count").count() == 1


def test_feed_ingest_from_csv_files(spark):
    import os

    from layerhouse.sources.landed import landed_file_stream

    wh = _wh(spark)
    landing = tempfile.mkdtemp(prefix="csv-landing-")

    def drop(rel, text):
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)

    def run():
        q = start_feed_ingest(wh, landed_file_stream(spark, landing, files_per_batch=1), f"{wh.location}/cp")
        q.awaitTermination()
        assert q.exception() is None

    drop("source_erp/2026-04-01/a/loc_a101.csv", "cid,cntry\r\nCU-1,DE\r\nCU-2\r\n\r\nCU-3, Germany \r\n")
    run()
    drop("source_erp/2026-04-02/b/cust_az12.csv", "cid,bdate,gen\nCU1,1990-02-30,F\nCU2,,\n")
    run()
    run()
    assert sorted(r.cntry for r in wh.table("bronze", "erp_loc_a101").collect()) == [" Germany ", "DE"]
    assert [(r.cid, r.bdate) for r in wh.table("bronze", "erp_cust_az12").collect()] == [("CU2", None)]
    rejects = sorted((r.feed, r.line_no, r.reject_reason) for r in wh.rejects().collect())
    assert rejects == [("cust_az12", 2, "type"), ("loc_a101", 3, "field_count")]


def test_a_large_delivery_is_typed_by_many_tasks(spark):
    wh = _wh(spark)
    landing = f"{wh.location}/landing"
    _drop(spark, landing, "l/source_crm/2026-04-01/a/cust_info.csv", [f"{i},CU{i},Ann,Lee,S,F,2024-01-01" for i in range(200)], 1)
    lines = spark.read.schema(LINES_SCHEMA).parquet(landing)
    typed = bronze.apply_files(wh, lines, "cust_info", "silver.crm_cust_info", "run")
    assert typed.count() == 200
    assert typed.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism > 1
