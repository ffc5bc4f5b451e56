"""Column helpers against plain Python versions."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from layerhouse.functions.codes import decode_gender, decode_marital_status
from layerhouse.functions.timing import timer_message

EDGES = [None, 0, -20240101, 1231, 19000101, 18991231, 20240229, 20230229, 20231131, 20501231, 20501232,
         20510101, 99999999, 2024010, 202401011]


def python_date(v):
    if v is None or not 19000101 <= v <= 20501231:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def test_decode_codes(spark):
    codes = [None, "", "S", "s", "S ", " S", "M", "m ", "Single", "F", "f  ", " F", "Female", "\tM", "X"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [(r.m, r.g) for r in df.select(decode_marital_status("c").alias("m"), decode_gender("c").alias("g")).collect()]
    marital = {"S": "Single", "M": "Married"}
    gender = {"F": "Female", "M": "Male"}
    want = [(marital.get((c or "").rstrip(" ").upper(), "n/a"), gender.get((c or "").rstrip(" ").upper(), "n/a"))
            for c in codes]
    assert got == want


def test_timer_message(spark):
    df = spark.createDataFrame([(0,), (7,), (12345,)], "n bigint")
    assert [r[0] for r in df.select(timer_message("n")).collect()] == [
        "Loading Table: 0 seconds", "Loading Table: 7 seconds", "Loading Table: 12345 seconds"]
    assert df.select(timer_message(F.lit(None).cast("bigint"))).first()[0] is None
