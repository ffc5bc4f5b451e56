"""Full reloads, incremental loads, merges and resets that meet in one warehouse; inputs are made up here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from layerhouse.operators.files import late_files
from layerhouse.operators.versions import rank_versions
from layerhouse.plans import bronze, silver
from layerhouse.operators.cleanse import clean_sales
from layerhouse.sources.landed import read_landed_files
from layerhouse.warehouse import Warehouse
from tests.test_warehouse import ARRIVED, all_feeds, feed_file, lines_df, wh  # the fixture is used by name

__all__ = ["wh"]


def ids(wh, layer="bronze"):
    return sorted(r.cst_id for r in wh.table(layer, "crm_cust_info").select("cst_id").collect())


def customers(spark, drop, *numbers):
    return lines_df(spark, feed_file("cust_info", [f"{n},CU{n},Ann,Lee,S,F,2024-01-01" for n in numbers], drop))


def test_lines_survive_other_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "loc_a101.csv"), "w") as f:
        f.write("cid,cntry\n" + "".join(f"CU-{i},DE\n" for i in range(3000)))
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        lines = read_landed_files(spark, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "13")
        assert sorted((r.line_no, r.line) for r in lines.collect())[1:] == [(i + 2, f"CU-{i},DE") for i in range(3000)]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_ranks_hold_without_exchange_reuse(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), F.hash("id").alias("o"), F.rand(1).alias("payload"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = rank_versions(df, ["k"], ["o"], "rank").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for k in range(3):
        mine = sorted((r for r in rows if r.k == k), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        order = [r.o for r in mine]
        assert order in (sorted(order), sorted(order, reverse=True))


def test_full_and_incremental_loads_share_the_ledger(spark, wh):
    lines = customers(spark, "2026-03-01", 1, 2)
    bronze.load_feed(wh, lines, "cust_info")
    bronze.load_new_files(wh, lines, feeds=["cust_info"])
    assert ids(wh) == [1, 2]
    wh.create_tables("bronze")
    bronze.load_new_files(wh, lines, feeds=["cust_info"])
    assert ids(wh) == [1, 2]


def test_merge_follows_reloads_and_repeated_appends(spark, wh):
    first, second = customers(spark, "2026-03-01", 1, 2), customers(spark, "2026-03-02", 3)
    bronze.load_feed(wh, first, "cust_info")
    silver.load_silver_customers(wh)
    silver.load_silver_customers(wh)
    silver.upsert_customers(wh, first)
    assert ids(wh, "silver") == [1, 2]
    bronze.load_feed(wh, first.union(second), "cust_info")
    silver.load_silver_customers(wh, mode="overwrite")
    silver.upsert_customers(wh, customers(spark, "2026-03-03", 4))
    assert ids(wh, "silver") == [1, 2, 3, 4]


def test_an_error_stops_at_its_own_feed(spark, wh):
    lines = all_feeds(spark)
    boom = F.when(F.col("file_path").endswith("px_cat_g1v2.csv"), F.raise_error(F.lit("x" * 5000))).otherwise(F.col("line"))
    log = bronze.load_bronze(wh, lines.withColumn("line", boom.cast("string")), on_error="report").collect()
    status = [r.status for r in sorted(log, key=lambda r: r.step)]
    assert status == ["ok"] * 5 + ["failed"]
    assert "x" * 5000 in next(r.message for r in log if r.status == "failed")
    assert ids(wh) == [1, 1]


def test_reset_leaves_a_neighbour_at_the_same_place(spark):
    place, tag = tempfile.mkdtemp(prefix="wh-"), uuid.uuid4().hex[:8]
    a, b = (Warehouse(spark, place, prefix=f"{x}{tag}_") for x in "ab")
    for w in (a, b):
        w.reset()
        w.create_tables("bronze")
        bronze.load_feed(w, customers(spark, "2026-03-01", 1), "cust_info")
    a.reset()
    b.spark.catalog.refreshTable(f"{b.namespace('bronze')}.crm_cust_info")
    assert ids(b) == [1]


@pytest.mark.parametrize("feed,data", [("sales_details", "SO1,AC-1,1,20240101,20240105,20240110,10,1,10\r\r"),
                                       ("prd_info", "7,AC-1,Pack,10,M,2024-01-01,2024-01-02\r\r")])
def test_a_second_carriage_return_is_no_number_or_time(spark, feed, data):
    rows = bronze.classified_feed(lines_df(spark, feed_file(feed, [data, data[:-1]])), feed).orderBy("line_no").collect()
    assert [r.reject_reason for r in rows] == ["type", None]


def test_amounts_stay_without_usable_quantity_or_price(spark):
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
              "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    cases = [(50, 0, 10, 50), (50, 2, None, 50), (50, 2, -10, 20), (None, 3, 5, 15), (-4, 0, 5, None), (7, 1, 0, 7)]
    rows = [(str(i), "p", 1, 20240101, 20240102, 20240103, s, q, p) for i, (s, q, p, _) in enumerate(cases)]
    got = {int(r.sls_ord_num): r.sls_sales for r in clean_sales(spark.createDataFrame(rows, schema)).collect()}
    assert [got[i] for i in range(len(cases))] == [c[3] for c in cases]


def test_an_impossible_drop_date_is_skipped(spark):
    lines = lines_df(spark, feed_file("cust_info", [], "2026-13-40") + feed_file("cust_info", [], "2026-02-20"))
    lines = lines.withColumn("file_path", F.expr("replace(file_path, 'source_x', 'source_crm')"))
    assert [r.drop_date for r in late_files(lines).collect()] == [dt.date(2026, 2, 20)]
    assert ARRIVED.date() == dt.date(2026, 3, 1)


class Stopped(BaseException):
    """Stands for a process that ends in the middle of a load."""


def stop(*_args, **_kwargs):
    raise Stopped


@pytest.mark.parametrize("where", ["before the switch", "after the switch"])
def test_a_stopped_reload_leaves_every_row_once(spark, wh, monkeypatch, where):
    old, both = customers(spark, "2026-03-01", 1, 2), customers(spark, "2026-03-01", 1, 2).union(customers(spark, "2026-03-02", 3))
    bronze.load_new_files(wh, old, feeds=["cust_info"])
    with monkeypatch.context() as m:
        if where == "before the switch":
            m.setattr(Warehouse, "point_to", stop)
        else:
            m.setattr(bronze, "append_log", stop)
        with pytest.raises(Stopped):
            bronze.load_feed(wh, both, "cust_info")
    bronze.load_new_files(wh, both, feeds=["cust_info"])
    assert ids(wh) == [1, 2, 3]


def test_compacting_after_a_stopped_load_leaves_every_row_once(spark, wh, monkeypatch):
    first, second = customers(spark, "2026-03-01", 1, 2), customers(spark, "2026-03-02", 3)
    bronze.load_new_files(wh, first, feeds=["cust_info"])
    with monkeypatch.context() as m:
        m.setattr(bronze, "record_files", stop)
        with pytest.raises(Stopped):
            bronze.load_new_files(wh, first.union(second), feeds=["cust_info"])
    wh.compact("bronze", "crm_cust_info")
    assert ids(wh) == [1, 2]
    bronze.load_new_files(wh, first.union(second), feeds=["cust_info"])
    assert ids(wh) == [1, 2, 3]
    wh.compact("bronze", "crm_cust_info")
    bronze.load_new_files(wh, first.union(second), feeds=["cust_info"])
    assert ids(wh) == [1, 2, 3]


def test_a_missing_table_fails_its_own_step(spark, wh):
    wh.spark.sql(f"DROP TABLE {wh.name('bronze', 'crm_sales_details')}")
    log = sorted(bronze.load_bronze(wh, all_feeds(spark), on_error="report").collect(), key=lambda r: r.step)
    assert [r.status for r in log] == ["ok", "ok", "failed", "skipped", "skipped", "skipped"]
    assert log[2].error_condition == "TABLE_OR_VIEW_NOT_FOUND" and log[2].message


def test_a_feed_with_only_headers_empties_its_table(spark, wh):
    bronze.load_feed(wh, customers(spark, "2026-03-01", 1), "cust_info")
    bronze.load_feed(wh, customers(spark, "2026-03-02"), "cust_info")
    assert ids(wh) == []
    bronze.load_new_files(wh, customers(spark, "2026-03-03", 5), feeds=["cust_info"])
    assert ids(wh) == [5]
