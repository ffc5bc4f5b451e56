"""The full refresh rebuilds every table, and a failed raw load leaves later layers alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from layerhouse.jobs.ingest import landed_lines, open_warehouse
from layerhouse.plans.bronze import FeedLoadError
from layerhouse.plans.refresh import refresh_warehouse


def test_refresh_repeats_stops_on_failure_and_survives_a_reset(spark, data_root):
    lines = landed_lines(spark, os.path.join(data_root, "sf0.001"))
    wh = open_warehouse(spark, "refresh-test")
    as_of = dt.date(2026, 7, 1)
    rows = {(r.layer, r.table_name): r.rows for r in refresh_warehouse(wh, lines, as_of).collect()}
    assert len(rows) == 15
    assert rows["gold", "dim_customers"] == rows["silver", "crm_cust_info"]
    assert rows["gold", "fact_sales"] == rows["silver", "crm_sales_details"]
    assert rows["gold", "dim_products"] == wh.table("silver", "crm_prd_info").select("prd_key").distinct().count()
    assert wh.log().where("status = 'ok'").count() == 15

    with pytest.raises(FeedLoadError):
        refresh_warehouse(wh, lines.where(~F.col("file_path").endswith("px_cat_g1v2.csv")), as_of)
    assert wh.table("silver", "crm_cust_info").count() == rows["silver", "crm_cust_info"]

    wh.reset()
    assert wh.table("gold", "fact_sales").count() == rows["gold", "fact_sales"]
