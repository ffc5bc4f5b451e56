"""Every job that has reference SQL beside it gives the same rows as that SQL.

A job ``name`` in a ``layerhouse.jobs`` module is paired with the constant
``NAME_SQL`` of the same module; both read the same parquet tables.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.helpers import assert_same_bag, duck

MODULES = ["layerhouse.jobs.checks", "layerhouse.jobs.cleansing", "layerhouse.jobs.ingest",
           "layerhouse.jobs.insights", "layerhouse.jobs.layers", "layerhouse.jobs.reports"]

# Columns whose values are load times or run ids, open by design.
OPEN_COLUMNS = ("dwh_create_date", "run_id")


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, data_dir, job, sql):
    if not os.path.isdir(data_dir):
        pytest.skip(f"no folder {data_dir}")
    df = job(spark, data_dir)
    assert_same_bag(df, duck(data_dir), sql, drop=OPEN_COLUMNS)
