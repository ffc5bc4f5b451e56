"""Reading, typing and loading the landed feed files into the raw tables.

Jobs that load a table build a private warehouse (``open_warehouse``) in the
session's shared folder, run the real load into it, and return the table as
read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.timing import elapsed_seconds_utc, timer_message
from layerhouse.operators import files
from layerhouse.plans import bronze
from layerhouse.session import new_work_dir
from layerhouse.sources.conform import classify, classify_all
from layerhouse.sources.landed import data_lines, for_feed, split_fields
from layerhouse.sources.tables import read_table
from layerhouse.specs import TABLES, feed_spec
from layerhouse.warehouse import Warehouse

# Batch start for the delivery timer report, an instant in UTC.
DELIVERY_TIMER_START = dt.datetime(2026, 1, 1, 0, 0, 0, 900000, tzinfo=dt.timezone.utc)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def open_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse with its own namespaces under the shared folder."""
    wh = Warehouse(spark, new_work_dir(spark, label), prefix=f"lh{uuid.uuid4().hex[:10]}_")
    wh.reset()
    wh.create_tables("bronze")
    wh.create_tables("silver")
    wh.ensure_ops()
    return wh


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of how a landed line is read: header skipped, one trailing
# carriage return dropped, blank lines skipped, split at every comma with
# empty fields as null.
DATA_LINES_CTE = r"""
lines AS (
  SELECT file_path, line_no, arrived_at,
         regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS feed,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM feed_lines WHERE line_no > 1),
d AS (SELECT *, list_transform(string_split(text, ','), lambda x: nullif(x, '')) AS f
      FROM lines WHERE text <> '')"""


def _sql_field_ok(e: str, sql_type: str) -> str:
    t = f"trim({e}, ' ')"
    if sql_type in ("bigint", "int"):
        cast = "BIGINT" if sql_type == "bigint" else "INTEGER"
        return f"({e} IS NULL OR (regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS {cast}) IS NOT NULL))"
    if sql_type == "date":
        return (f"({e} IS NULL OR (regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL))")
    return (f"({e} IS NULL OR (regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
            f"AND try_strptime(left({t}, 10), '%Y-%m-%d') IS NOT NULL AND TRY_CAST({t} AS TIMESTAMP) IS NOT NULL))")


def _sql_value(e: str, sql_type: str) -> str:
    t = f"trim({e}, ' ')"
    return {"bigint": f"TRY_CAST({t} AS BIGINT)", "int": f"TRY_CAST({t} AS INTEGER)",
            "date": f"CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)",
            "timestamp_ntz": f"TRY_CAST({t} AS TIMESTAMP)", "string": e}[sql_type]


def _sql_reason(feed: str) -> str:
    spec = feed_spec(feed)
    typed = [_sql_field_ok(f"f[{i}]", t) for i, (_, t) in enumerate(spec.columns, 1) if t != "string"]
    longs = [f"coalesce(length(f[{i}]) > 50, false)" for i, (_, t) in enumerate(spec.columns, 1) if t == "string"]
    return (f"CASE WHEN len(f) <> {len(spec.columns)} THEN 'field_count' "
            f"WHEN NOT ({' AND '.join(typed) or 'true'}) THEN 'type' "
            f"WHEN {' OR '.join(longs) or 'false'} THEN 'length' END")


CLASSIFIED_LINES_CTE = DATA_LINES_CTE + ",\nc AS (SELECT *, CASE feed " + " ".join(
    f"WHEN '{s.feed}' THEN {_sql_reason(s.feed)}" for s in TABLES) + " END AS reject_reason FROM d)"


def _sql_accepted(feed: str) -> str:
    spec = feed_spec(feed)
    cols = ", ".join(f"{_sql_value(f'f[{i}]', t)} AS {n}" for i, (n, t) in enumerate(spec.columns, 1))
    return f"WITH {CLASSIFIED_LINES_CTE}\nSELECT {cols} FROM c WHERE feed = '{feed}' AND reject_reason IS NULL"


# ---------------------------------------------------------------- jobs
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed data line split into positional text fields, unchecked."""
    data = data_lines(landed_lines(spark, data_dir))
    return data.select("file_path", "line_no", "feed", split_fields("text").alias("fields"))


CSV_SCAN_SQL = f"WITH {DATA_LINES_CTE}\nSELECT file_path, line_no, feed, f AS fields FROM d"


def typed_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-feed lines typed by the raw customer schema, with the first rule each breaks."""
    spec = feed_spec("cust_info")
    data = data_lines(for_feed(landed_lines(spark, data_dir), "cust_info"))
    return classify(data, spec).drop("line")


TYPED_CONFORM_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT file_path, line_no, """ + ", ".join(
    f"CASE WHEN reject_reason IS NULL THEN {_sql_value(f'f[{i}]', t)} END AS {n}"
    for i, (n, t) in enumerate(feed_spec("cust_info").columns, 1)) + """, reject_reason
FROM c WHERE feed = 'cust_info'"""


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line that does not fit its raw table, with the reason, in one pass."""
    c = classify_all(data_lines(landed_lines(spark, data_dir)), TABLES)
    return (c.where(F.col("reject_reason").isNotNull())
            .select("file_path", "line_no", "feed", "reject_reason", "line"))


LOAD_REJECTS_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT file_path, line_no, feed, reject_reason, text AS line FROM c WHERE reject_reason IS NOT NULL"""


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines and files per feed and outcome: accepted or the reject reason."""
    c = classify_all(data_lines(landed_lines(spark, data_dir)), TABLES).where("known")
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return (c.groupBy("feed", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files")))


FEED_REJECT_SUMMARY_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT feed, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS lines,
       count(DISTINCT file_path) AS files
FROM c WHERE feed IN ({", ".join(repr(s.feed) for s in TABLES)}) GROUP BY 1, 2"""


def _load_one(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    wh = open_warehouse(spark, f"load-{feed}")
    bronze.load_feed(wh, landed_lines(spark, data_dir), feed, max_errors=None)
    return wh.table("bronze", feed_spec(feed).name)


def load_customers_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crm_cust_info after a full reload from all landed cust_info.csv files."""
    return _load_one(spark, data_dir, "cust_info")


def load_products_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crm_prd_info after a full reload from all landed prd_info.csv files."""
    return _load_one(spark, data_dir, "prd_info")


def load_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crm_sales_details after a full reload from all landed sales_details.csv files."""
    return _load_one(spark, data_dir, "sales_details")


def load_demographics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw erp_cust_az12 after a full reload from all landed cust_az12.csv files."""
    return _load_one(spark, data_dir, "cust_az12")


def load_locations_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw erp_loc_a101 after a full reload from all landed loc_a101.csv files."""
    return _load_one(spark, data_dir, "loc_a101")


def load_categories_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw erp_px_cat_g1v2 after a full reload from all landed px_cat_g1v2.csv files."""
    return _load_one(spark, data_dir, "px_cat_g1v2")


LOAD_CUSTOMERS_FEED_SQL = _sql_accepted("cust_info")
LOAD_PRODUCTS_FEED_SQL = _sql_accepted("prd_info")
LOAD_SALES_FEED_SQL = _sql_accepted("sales_details")
LOAD_DEMOGRAPHICS_FEED_SQL = _sql_accepted("cust_az12")
LOAD_LOCATIONS_FEED_SQL = _sql_accepted("loc_a101")
LOAD_CATEGORIES_FEED_SQL = _sql_accepted("px_cat_g1v2")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw-layer run with the default reject limit, reported step by step."""
    wh = open_warehouse(spark, "load-bronze")
    log = bronze.load_bronze(wh, landed_lines(spark, data_dir), on_error="report")
    return log.select("step", "source_system", "table_name", "status", "rows_loaded", "rows_rejected")


LOAD_BRONZE_SQL = f"""WITH {CLASSIFIED_LINES_CTE},
steps AS (SELECT * FROM (VALUES {", ".join(
    f"({i}, '{s.source_system}', '{s.name}', '{s.feed}')" for i, s in enumerate(TABLES, 1))})
    AS t(step, source_system, table_name, feed)),
files AS (SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '\\.csv$', '') AS feed,
                 count(*) AS n FROM feed_lines GROUP BY 1),
counts AS (SELECT feed, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
                  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected FROM c GROUP BY 1),
s AS (SELECT steps.*, coalesce(accepted, 0) AS accepted, coalesce(rejected, 0) AS rejected,
             (files.n IS NULL OR coalesce(rejected, 0) > 10) AS fails
      FROM steps LEFT JOIN counts USING (feed) LEFT JOIN files USING (feed)),
f AS (SELECT coalesce(min(step) FILTER (WHERE fails), 99) AS first_fail FROM s)
SELECT CAST(step AS INTEGER) AS step, source_system, table_name,
       CASE WHEN step < first_fail THEN 'ok' WHEN step = first_fail THEN 'failed' ELSE 'skipped' END AS status,
       CAST(CASE WHEN step < first_fail THEN accepted WHEN step = first_fail THEN 0 END AS BIGINT) AS rows_loaded,
       CAST(CASE WHEN step <= first_fail THEN rejected END AS BIGINT) AS rows_rejected
FROM s, f"""


def bronze_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log of one full raw-layer load without a reject limit, summarised per run."""
    wh = open_warehouse(spark, "load-log")
    bronze.load_bronze(wh, landed_lines(spark, data_dir), max_errors=None, on_error="report")
    return bronze.run_summary(wh.log())


def delivery_elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole seconds from the batch start to each landed file's arrival, with the timer message."""
    per_file = files.landed_files(landed_lines(spark, data_dir))
    secs = elapsed_seconds_utc(F.lit(DELIVERY_TIMER_START), F.col("arrived_at"))
    return per_file.select("file_path", "arrived_at", secs.alias("elapsed_seconds"),
                           timer_message(secs).alias("message"))


DELIVERY_ELAPSED_SECONDS_SQL = """
SELECT file_path, arrived_at,
       CAST(floor(epoch_us(arrived_at) / 1000000) - floor(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00.9+00') / 1000000) AS BIGINT) AS elapsed_seconds,
       'Loading Table: ' || CAST(CAST(floor(epoch_us(arrived_at) / 1000000) - floor(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00.9+00') / 1000000) AS BIGINT) AS VARCHAR) || ' seconds' AS message
FROM (SELECT file_path, min(arrived_at) AS arrived_at FROM feed_lines GROUP BY file_path)
"""


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived a day or more after the drop date in their path."""
    return files.late_files(landed_lines(spark, data_dir))


LATE_DELIVERIES_SQL = """
WITH f AS (SELECT file_path, min(arrived_at) AS arrived_at FROM feed_lines GROUP BY file_path),
d AS (SELECT *, CAST(regexp_extract(file_path, '(^|/)source_(crm|erp)/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 3) AS DATE) AS drop_date,
             CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date FROM f)
SELECT file_path, drop_date, arrived_at, CAST(arrival_date - drop_date AS INTEGER) AS days_late
FROM d WHERE arrival_date - drop_date >= 1
"""


def detect_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that repeat an earlier delivery of the same feed line for line."""
    return files.resent_files(landed_lines(spark, data_dir))


DETECT_RESENT_FILES_SQL = """
WITH f AS (SELECT file_path, min(arrived_at) AS arrived_at,
                  regexp_extract(file_path, '[^/]*$') AS feed, count(*) AS n,
                  string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
           FROM feed_lines GROUP BY file_path),
r AS (SELECT file_path, arrived_at,
             first_value(file_path) OVER (PARTITION BY feed, n, body ORDER BY arrived_at, file_path) AS original_path
      FROM f)
SELECT file_path, original_path, arrived_at FROM r WHERE file_path <> original_path
"""
