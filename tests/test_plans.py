"""Physical plans: shuffles, pushdown, top-one per key and no Python evaluation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerhouse.jobs import checks, cleansing, ingest
from layerhouse.operators.joins import join_keys
from layerhouse.sources.conform import classify
from layerhouse.sources.landed import data_lines, for_feed
from layerhouse.sources.tables import read_table
from layerhouse.specs import feed_spec


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_latest_per_key_is_window_group_limit_with_one_shuffle(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(cleansing.latest_customer_versions(spark, sf))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("WindowGroupLimit") == 2, p
    assert p.count("Exchange hashpartitioning") == 1, p
    assert "isnotnull(cst_id" in p.replace(" ", "") or "IsNotNull(cst_id)" in p


def test_feed_typing_has_no_shuffle_and_pushes_the_file_filter(spark, sf):
    lines = read_table(spark, sf, "feed_lines")
    df = classify(data_lines(for_feed(lines, "cust_info")), feed_spec("cust_info"))
    p = plan(df)
    assert "Exchange" not in p
    assert "StringEndsWith(file_path,/cust_info.csv)" in p
    assert "PythonUDF" not in p and "EvalPython" not in p


@pytest.mark.parametrize("job", [checks.check_sales_dates, checks.check_sales_amounts, checks.check_name_spaces,
                                 ingest.csv_scan, ingest.load_rejects])
def test_row_checks_do_not_shuffle(spark, sf, job):
    p = plan(job(spark, sf))
    assert "Exchange" not in p and "EvalPython" not in p


def test_scans_read_only_needed_columns(spark, sf):
    p = plan(checks.check_product_cost(spark, sf))
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in p


READ_ONLY_JOBS = [checks.check_customer_id_uniqueness, checks.check_name_spaces, checks.check_product_cost,
                  checks.check_product_dates, checks.check_sales_dates, checks.check_sales_amounts,
                  checks.check_birthdates, checks.check_country_values, checks.check_orphan_sales,
                  cleansing.customer_version_rank, cleansing.latest_customer_versions,
                  cleansing.trim_customer_names, cleansing.decode_customer_codes,
                  cleansing.latest_product_versions, cleansing.dedupe_sales_lines,
                  ingest.csv_scan, ingest.typed_conform, ingest.load_rejects, ingest.feed_reject_summary,
                  ingest.delivery_elapsed_seconds, ingest.late_deliveries, ingest.detect_resent_files]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_pairs_and_no_python(spark, sf, job):
    p = plan(job(spark, sf))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
        assert bad not in p, (bad, p)


def test_few_long_keys_are_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select(F.repeat(F.col("id").cast("string"), 5000).alias("path"))
        keys = rows.limit(50).select(F.col("path").alias("_k"))
        on = F.col("path") == F.col("_k")
        wide = join_keys(rows, on, keys, "left_semi", max_broadcast_bytes=100_000)
        assert "BroadcastHashJoin" not in plan(wide) and wide.count() == 50
        small = join_keys(rows, on, keys, "left_semi")
        assert "BroadcastHashJoin" in plan(small) and small.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
