"""Column profile of a table: rows, nulls, distinct values, longest string."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, rows, null_values, distinct_values, max_length``.

    Each column is counted on its own, value by value, so a task reads one
    column and holds only that column's values.  Values compare exactly as
    stored.
    """
    return reduce(DataFrame.unionByName, (_profile_column(df, f, table_name) for f in df.schema.fields))


def _profile_column(df: DataFrame, field: T.StructField, table_name: str) -> DataFrame:
    values = df.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    length = F.max(F.char_length("value")) if isinstance(field.dataType, T.StringType) else F.lit(None)
    return values.agg(total("n").alias("rows"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_values"),
                      F.count("value").alias("distinct_values"), length.cast("int").alias("max_length")).select(
        F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "rows", "null_values",
        "distinct_values", "max_length")
