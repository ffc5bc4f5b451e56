"""Reading landed lines: header, carriage returns, blank lines, fields and reject reasons."""

from __future__ import annotations

import datetime as dt

import pytest

from layerhouse.sources.conform import classify
from layerhouse.sources.landed import data_lines, feed_name
from layerhouse.specs import feed_spec

ARRIVED = dt.datetime(2026, 2, 1, 3, 0, tzinfo=dt.timezone.utc)

# Data lines of a demographics file and the reason each must get (None: accepted).
CASES = [
    ("A1,1990-05-01,F", None),
    ("A2,,", None),
    (" A3 ,1990-05-01, M ", None),
    ('"A4",1990-05-01,F', None),
    ("A5,1990-02-30,F", "type"),
    ("A6,1990,F", "type"),
    ("A7,1990-05-01", "field_count"),
    ('A8,1990-05-01,"F,M"', "field_count"),
    ("A9,1990-05-01," + "x" * 51, "length"),
    ("B1, 1990-05-01 ,F", None),
    ("B2,   ,F", "type"),
    ("B3,1990-05-01\t,F", "type"),
]


def _lines(spark, crlf: bool):
    end = "\r" if crlf else ""
    rows = [("landing/source_erp/2026-02-01/d1/cust_az12.csv", 1, "﻿cid,bdate,gen" + end, ARRIVED)]
    rows += [("landing/source_erp/2026-02-01/d1/cust_az12.csv", i + 2, text + end, ARRIVED)
             for i, (text, _) in enumerate(CASES)]
    rows.append(("landing/source_erp/2026-02-01/d1/cust_az12.csv", len(CASES) + 2, end, ARRIVED))
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, arrived_at timestamp")


@pytest.mark.parametrize("crlf", [False, True])
def test_reject_reasons(spark, crlf):
    out = classify(data_lines(_lines(spark, crlf)), feed_spec("cust_az12")).orderBy("line_no").collect()
    assert [r.reject_reason for r in out] == [reason for _, reason in CASES]
    by_cid = {r.line_no: r for r in out}
    a2 = by_cid[3]
    assert a2.cid == "A2" and a2.bdate is None and a2.gen is None
    a3 = by_cid[4]
    assert a3.cid == " A3 " and a3.gen == " M " and a3.bdate == dt.date(1990, 5, 1)
    assert by_cid[5].cid == '"A4"'
    assert by_cid[11].bdate == dt.date(1990, 5, 1)


def test_integer_and_timestamp_rules(spark):
    spec = feed_spec("prd_info")
    texts = ["1,P,n,5,M,2024-01-02,", "x,P,n,5,M,2024-01-02,", "1,P,n,1.5,M,2024-01-02,",
             "1,P,n,2147483648,M,2024-01-02,", "9223372036854775807,P,n,-3,M,2024-01-02 10:11:12.5,",
             "1,P,n,+7,M,2024-01-02 24:00:00,", "1,P,n,7,M,31/12/2023,"]
    rows = [("prd_info.csv", 1, "h", ARRIVED)] + [("prd_info.csv", i + 2, t, ARRIVED) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string, arrived_at timestamp")
    out = classify(data_lines(df), spec).orderBy("line_no").collect()
    assert [r.reject_reason for r in out] == [None, "type", "type", "type", None, "type", "type"]
    assert out[4].prd_id == 9223372036854775807 and out[4].prd_cost == -3
    assert out[4].prd_start_dt == dt.datetime(2024, 1, 2, 10, 11, 12, 500000)


def test_feed_name(spark):
    df = spark.createDataFrame([("a/b/sales_details.csv",), ("loc_a101.csv",), ("x/y.csv.csv",)], "p string")
    assert [r[0] for r in df.select(feed_name("p")).collect()] == ["sales_details", "loc_a101", "y.csv"]


def test_accepted_plus_rejected_equals_data_lines(spark):
    out = classify(data_lines(_lines(spark, True)), feed_spec("cust_az12"))
    assert out.count() == len(CASES)
