"""Typing of split feed lines against a raw table's declared schema.

Each line gets the first rule it breaks, checked in this order:

* ``field_count`` - the number of fields differs from the table's columns;
* ``type`` - a non-empty numeric, date or timestamp field does not convert.
  Integers are optionally signed ASCII digits within 64 bits for ids and 32
  bits otherwise; dates are valid ``yyyy-mm-dd``; timestamps are that or
  ``yyyy-mm-dd HH:MM:SS`` with an optional fraction.  Spaces around the value
  are ignored and a spaces-only value fails;
* ``length`` - a string field holds more than ``STRING_LIMIT`` code points.

Accepted lines carry typed values with strings exactly as delivered.  All
checks are built-in expressions evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.specs import STRING_LIMIT, TableSpec

REJECT_REASONS = ("field_count", "type", "length")

# Text patterns of convertible values (SQL string literals: backslashes doubled).
_INTEGER = "^[+-]?[0-9]+\\\\z"
_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\\\z"
_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\\\.[0-9]+)?)?\\\\z"

# Each expression below is SQL text handed to Spark in one call, so building
# the typing of a wide table costs one parse per column instead of thousands
# of calls from Python; Spark plans it exactly as the equivalent Column code.


def _raw_sql(i: int, fields: str = "_fields") -> str:
    """Field ``i`` (from 0) of the split line; an empty field is null."""
    return f"nullif(get({fields}, {i}), '')"


def _value_sql(raw: str, sql_type: str) -> str | None:
    """Typed value of a raw field, null when it does not convert; None for strings."""
    t = f"trim({raw})"
    if sql_type in ("bigint", "int"):
        return f"CASE WHEN {t} RLIKE '{_INTEGER}' THEN try_cast({t} AS {sql_type}) END"
    if sql_type == "date":
        return f"CASE WHEN {t} RLIKE '{_DATE}' THEN try_to_date({t}, 'yyyy-MM-dd') END"
    if sql_type == "timestamp_ntz":
        day_ok = f"try_to_date(substring({t}, 1, 10), 'yyyy-MM-dd') IS NOT NULL"
        return f"CASE WHEN {t} RLIKE '{_TIMESTAMP}' AND {day_ok} THEN try_cast({t} AS timestamp_ntz) END"
    if sql_type == "string":
        return None
    raise ValueError(f"unsupported column type {sql_type}")


def reason_sql(spec: TableSpec, fields: str = "_fields") -> str:
    """SQL for the first rule a split line breaks against ``spec``, else null."""
    type_ok, too_long = [], []
    for i, (_, sql_type) in enumerate(spec.columns):
        raw = _raw_sql(i, fields)
        value = _value_sql(raw, sql_type)
        if value is None:
            too_long.append(f"coalesce(char_length({raw}) > {STRING_LIMIT}, false)")
        else:
            type_ok.append(f"({raw} IS NULL OR ({value}) IS NOT NULL)")
    return (f"CASE WHEN size({fields}) <> {len(spec.columns)} THEN 'field_count' "
            f"WHEN NOT ({' AND '.join(type_ok) or 'true'}) THEN 'type' "
            f"WHEN {' OR '.join(too_long) or 'false'} THEN 'length' END")


def value_sql(spec: TableSpec, i: int, fields: str = "_fields") -> str:
    """SQL for the typed value of column ``i`` of ``spec``; strings pass as delivered."""
    raw = _raw_sql(i, fields)
    return _value_sql(raw, spec.columns[i][1]) or raw


def typed_columns(fields: Column, spec: TableSpec) -> tuple[list[Column], Column]:
    """Typed value columns (named as the table's, unguarded) and the reject reason column.

    ``fields`` must be the column ``_fields`` holding the split line.
    """
    return ([F.expr(value_sql(spec, i)).alias(n) for i, n in enumerate(spec.column_names)],
            F.expr(reason_sql(spec)))


def classify(data: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Split and type the data lines of one feed.

    ``data`` holds ``text`` (as from ``data_lines``).  The result has ``keep``,
    the table's typed columns (null on rejected lines), ``reject_reason`` and
    ``line`` (the text without its carriage return).  Empty fields become
    null as each field is taken from the split line, which keeps the whole
    step free of lambda functions and inside generated code.
    """
    with_fields = data.withColumn("_fields", F.split("text", ",", -1))
    typed, reason = typed_columns(F.col("_fields"), spec)
    names = spec.column_names
    checked = with_fields.select(*keep, *typed, reason.alias("reject_reason"), F.col("text").alias("line"))
    return checked.select(*keep, *[F.when(F.col("reject_reason").isNull(), F.col(n)).alias(n) for n in names],
                          "reject_reason", "line")


def classify_all(data: DataFrame, specs, keep: tuple[str, ...] = ("file_path", "line_no", "feed")) -> DataFrame:
    """Reject reason of every data line of every feed in one pass.

    ``data`` holds ``feed`` and ``text`` (as from ``data_lines``).  Each line
    is checked against the table its file name names; a ``CASE`` on the feed
    evaluates only that table's checks.  Lines of unknown feeds get a null
    reason and ``known`` false.
    """
    with_fields = data.withColumn("_fields", F.split("text", ",", -1))
    reason = "CASE feed " + " ".join(f"WHEN '{s.feed}' THEN {reason_sql(s)}" for s in specs) + " END"
    known = F.col("feed").isin([s.feed for s in specs])
    return with_fields.select(*keep, F.expr(reason).alias("reject_reason"), F.col("text").alias("line"),
                              known.alias("known"))


def classify_feeds(data: DataFrame, specs, keep: tuple[str, ...] = ("file_path", "line_no", "feed")) -> DataFrame:
    """Type the data lines of several feeds in one pass.

    The result holds the union of the tables' columns (a column shared by two
    tables has one type in both), each filled only on lines of a feed whose
    table has it and that pass every check, plus ``reject_reason``, ``line``
    and ``known`` as in ``classify_all``.
    """
    with_fields = data.withColumn("_fields", F.split("text", ",", -1))
    reason = "CASE feed " + " ".join(f"WHEN '{s.feed}' THEN {reason_sql(s)}" for s in specs) + " END"
    values: dict[str, list[str]] = {}
    types: dict[str, str] = {}
    for spec in specs:
        for i, (name, sql_type) in enumerate(spec.columns):
            if types.setdefault(name, sql_type) != sql_type:
                raise ValueError(f"column {name} has two types")
            values.setdefault(name, []).append(f"WHEN '{spec.feed}' THEN {value_sql(spec, i)}")
    known = F.col("feed").isin([s.feed for s in specs])
    checked = with_fields.select(*keep, "_fields", F.expr(reason).alias("reject_reason"),
                                 F.col("text").alias("line"), known.alias("known"))
    out = [F.expr(f"CASE WHEN reject_reason IS NULL THEN CASE feed {' '.join(v)} END END").alias(n)
           for n, v in values.items()]
    return checked.select(*keep, *out, "reject_reason", "line", "known")
