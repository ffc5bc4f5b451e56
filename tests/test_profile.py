"""Column profiles count distinct values one column at a time."""

from __future__ import annotations

from layerhouse.operators.profile import profile_columns


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_columns_are_profiled_one_by_one(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), ("a ", None), (None, None), ("a", 2)], "s string, n int")
    found = profile_columns(df, "t")
    assert {tuple(r) for r in found.collect()} == {("t", "s", 5, 1, 3, 2), ("t", "n", 5, 2, 2, None)}
    assert {tuple(r) for r in profile_columns(df.limit(0), "t").collect()} == {("t", "s", 0, 0, 0, None),
                                                                              ("t", "n", 0, 0, 0, None)}
    assert "Expand" not in _plan(found)  # no task holds the values of all columns
