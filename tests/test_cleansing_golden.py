"""Customer cleansing on hand-written rows covering each rule."""

from __future__ import annotations

import datetime as dt

from layerhouse.operators.cleanse import clean_customers, trim_customer_names
from layerhouse.specs import table_spec

D = dt.date.fromisoformat

RAW = [
    (1, "K1", "Old", "Name", "S", "F", D("2024-01-01")),
    (1, "K1", "  Ada ", " Stone", "M", "F", D("2024-03-01")),
    (2, "K2", "Bo", "de  la", "s", "m", D("2024-01-05")),
    (3, "K3", "Cy", "Reed", "M ", "f  ", D("2024-01-05")),
    (4, "K4", "Di", "Moss", " S", " F", D("2024-01-05")),
    (5, "K5", None, "   ", None, "", None),
    (6, "K6", "NoDate", "Hill", "S", "M", None),
    (6, "K6", "Dated", "Hill", None, "M", D("2020-01-01")),
    (7, "K7", "Zed", "Tie", "S", "M", D("2024-02-02")),
    (7, "K7", "Abe", "Tie", "M", "M", D("2024-02-02")),
    (8, " K8 ", "\tEd", "Zoë", "Single", "Female", D("2024-02-03")),
    (9, "K9", "Dup", "Row", "S", "F", D("2024-02-04")),
    (9, "K9", "Dup", "Row", "S", "F", D("2024-02-04")),
    (None, "KX", "No", "Id", "S", "F", D("2025-01-01")),
]

EXPECTED = {
    (1, "K1", "Ada", "Stone", "Married", "Female", D("2024-03-01")),
    (2, "K2", "Bo", "de  la", "Single", "Male", D("2024-01-05")),
    (3, "K3", "Cy", "Reed", "Married", "Female", D("2024-01-05")),
    (4, "K4", "Di", "Moss", "n/a", "n/a", D("2024-01-05")),
    (5, "K5", None, "", "n/a", "n/a", None),
    (6, "K6", "Dated", "Hill", "n/a", "Male", D("2020-01-01")),
    (7, "K7", "Abe", "Tie", "Married", "Male", D("2024-02-02")),
    (8, " K8 ", "\tEd", "Zoë", "n/a", "n/a", D("2024-02-03")),
    (9, "K9", "Dup", "Row", "Single", "Female", D("2024-02-04")),
}


def _raw(spark):
    return spark.createDataFrame(RAW, table_spec("crm_cust_info").schema())


def test_clean_customers_golden(spark):
    got = [tuple(r) for r in clean_customers(_raw(spark)).collect()]
    assert len(got) == len(EXPECTED)
    assert set(got) == EXPECTED


def test_trim_is_idempotent(spark):
    once = trim_customer_names(_raw(spark))
    twice = trim_customer_names(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_decoded_labels_never_null(spark):
    rows = clean_customers(_raw(spark)).collect()
    assert all(r.cst_marital_status in ("Single", "Married", "n/a") for r in rows)
    assert all(r.cst_gndr in ("Female", "Male", "n/a") for r in rows)
