"""An updated sales report equals one built from all lines, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from layerhouse.plans import report_updates
from layerhouse.plans.report_updates import FIGURES, GROUP, apply_changes, create_report
from layerhouse.session import session_settings
from layerhouse.warehouse import Warehouse
from tests.test_warehouse import wh  # the fixture is used by name

__all__ = ["wh"]

SCHEMA = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
          "sls_sales int, sls_quantity int, sls_price int, change int")


def rows(df):
    return {tuple(r) for r in df.select(*GROUP, *FIGURES).collect()}


def test_updates_equal_a_rebuild(spark, wh, monkeypatch):
    rng = random.Random(7)

    def line():
        return (rng.choice(["S1", "S2", "S3", None]), rng.choice(["p", "q", None]), rng.choice([1, 2, None]),
                rng.choice([20240105, 20240220, 0, None]), 20240301, None, rng.choice([5, None, -1]), rng.choice([1, 2, 0]), 5)

    create_report(wh)
    stock: Counter = Counter()
    for step in range(3):
        change = Counter(line() for _ in range(40))
        change.subtract({k: rng.randint(0, n) for k, n in stock.items()})
        delta = spark.createDataFrame([(*k, n) for k, n in change.items() if n], SCHEMA)
        if step == 1:  # an update that stops before the report is switched leaves no trace
            with monkeypatch.context() as m:
                m.setattr(Warehouse, "point_to", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                with pytest.raises(KeyboardInterrupt):
                    apply_changes(wh, delta)
        before = rows(wh.table("gold", "sales_report"))
        updated = apply_changes(wh, delta)
        stock.update(change)
        got = rows(updated)
        assert rows(updated.where("not changed")) == got & before
        other = Warehouse(spark, wh.location + f"/again{step}", prefix=f"{wh.prefix}{step}_")
        create_report(other)
        assert got == rows(apply_changes(other, spark.createDataFrame([(*k, n) for k, n in stock.items() if n > 0], SCHEMA)))


def test_an_update_moves_each_line_once(spark, wh, monkeypatch):
    plans = []

    def noted(cls, name, frame):
        plain = getattr(cls, name)

        def run(self, *args, **options):
            plans.append(frame(self)._jdf.queryExecution().executedPlan().toString())
            return plain(self, *args, **options)
        monkeypatch.setattr(cls, name, run)

    lines = spark.createDataFrame([(f"S{i}", "p", i, 20240105, 20240301, None, 5, 1, 5, 1) for i in range(30)], SCHEMA)
    create_report(wh)
    apply_changes(wh, lines)
    noted(DataFrameWriter, "parquet", lambda writer: writer._df)
    noted(type(lines), "checkpoint", lambda df: df)
    apply_changes(wh, lines)
    # One exchange of the lines and one of the report.
    assert sum(p.count("Exchange ") for p in plans) == 2


def test_lines_are_read_in_small_tasks(spark, wh, monkeypatch):
    tasks = []
    write = DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        read = spark.table(f"{wh.prefix}gold.sales_report_lines")
        tasks.append([r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()])
        return write(self, path, *args, **options)

    for name, value in {"LINES_PER_READ": 20_000, "ROW_GROUP_BYTES": 100_000}.items():
        monkeypatch.setattr(report_updates, name, value)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    least, cost = "spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes"
    lines = spark.range(200_000).coalesce(1).selectExpr(
        "concat('S', id) AS sls_ord_num", "concat('p', id % 100) AS sls_prd_key", "id AS sls_cust_id", "20240105 AS sls_order_dt",
        "20240301 AS sls_ship_dt", "NULL AS sls_due_dt", "5 AS sls_sales", "1 AS sls_quantity", "5 AS sls_price", "1 AS change")
    create_report(wh)
    with session_settings(spark, {cost: 0}):
        updated = apply_changes(wh, lines)
    assert sum(tasks[0]) == 200_000 and max(tasks[0]) <= 40_000
    assert rows(updated) == {(dt.date(2024, 1, 1), f"p{i}", 2000, 2000, 2000, 10_000) for i in range(100)}
    # The session's own settings are back.
    assert spark.conf.get(least, None) is None and spark.conf.get("parquet.block.size", None) is None


def test_few_changes_among_many_lines(spark, wh):
    def line(i, change):
        return (f"S{i // 2}", f"p{i % 4}" if i % 4 else None, i % 3, 20240105 if i % 5 else 0, 20240301, None, 5, 1, 5, change)

    create_report(wh)
    apply_changes(wh, spark.createDataFrame([line(i, 1) for i in range(200)], SCHEMA))
    updated = apply_changes(wh, spark.createDataFrame([line(0, -1), line(1, -1), line(1, 1), line(201, 1)], SCHEMA))
    other = Warehouse(spark, wh.location + "/again", prefix=f"{wh.prefix}again_")
    create_report(other)
    assert rows(updated) == rows(apply_changes(other, spark.createDataFrame([line(i, 1) for i in [*range(1, 200), 201]], SCHEMA)))
    assert {tuple(r) for r in updated.where("changed").select(*GROUP).collect()} == {(None, None), (dt.date(2024, 1, 1), "p1")}
