"""Landed-file facts on small files built here: re-sent copies and late arrivals."""

from __future__ import annotations

import datetime as dt

from layerhouse.operators.files import late_files, resent_files


def at(day, hour=9):
    return dt.datetime(2026, 4, day, hour, 0, tzinfo=dt.timezone.utc)


def files(spark, spec):
    rows = []
    for path, arrived, lines in spec:
        rows += [(path, i + 1, text, arrived) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, arrived_at timestamp")


BODY = ["h1,h2", "1,a", "2,b\r"]


def test_resent_copies_point_at_the_earliest(spark):
    lines = files(spark, [
        ("l/source_crm/2026-04-01/a/cust_info.csv", at(1), BODY),
        ("l/source_crm/2026-04-05/c/cust_info.csv", at(5), BODY),
        ("l/source_crm/2026-04-05/b/cust_info.csv", at(5), BODY),
        ("l/source_crm/2026-04-06/d/cust_info.csv", at(6), ["h1,h2", "1,a", "2,b"]),
        ("l/source_erp/2026-04-07/e/loc_a101.csv", at(7), BODY),
        ("l/source_crm/2026-04-08/f/cust_info.csv", at(8), BODY + ["3,c"]),
    ])
    got = {r.file_path.split("/")[-2]: r.original_path.split("/")[-2] for r in resent_files(lines).collect()}
    assert got == {"b": "a", "c": "a"}


def test_late_files_by_utc_arrival_date(spark):
    lines = files(spark, [
        ("l/source_crm/2026-04-01/a/cust_info.csv", at(1, 23), ["h"]),
        ("l/source_crm/2026-04-01/b/cust_info.csv", at(2, 0), ["h"]),
        ("l/source_erp/2026-04-01/c/loc_a101.csv", at(4), ["h", "x"]),
        ("l/elsewhere/d/loc_a101.csv", at(9), ["h"]),
    ])
    got = {r.file_path.split("/")[-2]: (r.drop_date, r.days_late) for r in late_files(lines).collect()}
    assert got == {"b": (dt.date(2026, 4, 1), 1), "c": (dt.date(2026, 4, 1), 3)}
