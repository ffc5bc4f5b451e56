"""Reading landed CSV files from a folder into numbered lines, split across tasks."""

from __future__ import annotations

import os
import tempfile

from layerhouse.plans import bronze
from layerhouse.sources.landed import read_landed_files
from layerhouse.warehouse import Warehouse


def _write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_line_numbers_exact_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    many = ["﻿cid,cntry"] + [f"CU-{i},DE" for i in range(3000)]
    _write(folder, "source_erp/2026-02-01/a/loc_a101.csv", "\n".join(many) + "\n")
    crlf = ["cid,bdate,gen", "A1,1990-05-01,F", "", "A2,,"]
    _write(folder, "source_erp/2026-02-01/b/cust_az12.csv", "\r\n".join(crlf) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_landed_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        got = {(os.path.basename(r.file_path), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == len(many) + len(crlf)
    # the reader drops a byte-order mark opening a file; line 1 is a header
    assert got[("loc_a101.csv", 1)] == many[0].lstrip("\ufeff")
    for i, text in enumerate(many[1:], start=2):
        assert got[("loc_a101.csv", i)] == text
    for i, text in enumerate(crlf, start=1):
        assert got[("cust_az12.csv", i)] == text + "\r"


def test_files_load_into_raw_tables(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _write(folder, "source_erp/2026-02-01/a/loc_a101.csv", "cid,cntry\nCU-1,DE\nCU-2\n\nCU-3, Germany \n")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="files_")
    wh.reset()
    wh.create_tables("bronze")
    res = bronze.load_feed(wh, read_landed_files(spark, folder), "loc_a101")
    assert (res.rows_loaded, res.rows_rejected) == (2, 1)
    assert sorted(r.cntry for r in wh.table("bronze", "erp_loc_a101").collect()) == [" Germany ", "DE"]
    rej = wh.rejects().collect()
    assert [(r.line_no, r.reject_reason) for r in rej] == [(3, "field_count")]
