"""Whole-warehouse jobs: creating the layers, loading them and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.dates import yyyymmdd_to_date
from layerhouse.jobs.checks import BIRTHDATE_AS_OF
from layerhouse.jobs.ingest import CLASSIFIED_LINES_CTE, landed_lines, open_warehouse
from layerhouse.operators.cleanse import category_id
from layerhouse.plans import bronze, refresh, silver
from layerhouse.sources.tables import read_table
from layerhouse.specs import TABLES
from layerhouse.warehouse import Warehouse


def fill_bronze_from_tables(wh: Warehouse, spark: SparkSession, data_dir: str, names=None) -> None:
    """Overwrite raw tables with the parquet tables of the same name in ``data_dir``."""
    for spec in TABLES:
        if names is None or spec.name in names:
            wh.overwrite(read_table(spark, data_dir, spec.name), "bronze", spec.name)


def create_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog description of the six raw tables, dropped if present and created empty."""
    wh = open_warehouse(spark, "create-bronze")
    wh.create_tables("bronze")
    return wh.describe_columns("bronze")


def create_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog description of the six cleaned tables, each its raw twin plus the audit column."""
    wh = open_warehouse(spark, "create-silver")
    wh.create_tables("silver")
    return wh.describe_columns("silver")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, create both layers, load raw tables from landed files, clean customers.

    Returns the rows of every table afterwards.  Every step replaces what it
    writes, so running the build again gives the same rows.
    """
    wh = open_warehouse(spark, "build")
    return build(wh, landed_lines(spark, data_dir))


def build(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """The warehouse build on landed ``lines``: reset, create, load raw, clean customers."""
    wh.reset()
    wh.create_tables("bronze")
    wh.create_tables("silver")
    bronze.load_bronze(wh, lines, max_errors=None)
    silver.load_silver_customers(wh, mode="overwrite")
    return wh.table_counts()


BUILD_WAREHOUSE_SQL = f"""WITH {CLASSIFIED_LINES_CTE},
steps AS (SELECT * FROM (VALUES {", ".join(f"('{s.name}', '{s.feed}')" for s in TABLES)})
          AS t(table_name, feed)),
acc AS (SELECT feed, count(*) AS n FROM c WHERE reject_reason IS NULL GROUP BY feed),
cust AS (SELECT count(DISTINCT TRY_CAST(trim(f[1], ' ') AS BIGINT)) AS n FROM c
         WHERE feed = 'cust_info' AND reject_reason IS NULL)
SELECT 'bronze' AS layer, table_name, CAST(coalesce(acc.n, 0) AS BIGINT) AS rows
FROM steps LEFT JOIN acc USING (feed)
UNION ALL
SELECT 'silver', table_name, CAST(CASE WHEN table_name = 'crm_cust_info' THEN (SELECT n FROM cust) ELSE 0 END AS BIGINT)
FROM steps"""


def _silver_from_raw_customers(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = open_warehouse(spark, label)
    silver.load_silver_customers(wh, "append", read_table(spark, data_dir, "crm_cust_info"))
    return wh


def load_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers built from raw crm_cust_info, stamped and read back from silver."""
    return _silver_from_raw_customers(spark, data_dir, "silver-customers").table("silver", "crm_cust_info")


LOAD_SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(rtrim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
        cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""


def load_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the six cleaned tables after overwriting them from the raw tables."""
    wh = open_warehouse(spark, "silver-layer")
    return silver.load_silver_layer(wh, {s.name: read_table(spark, data_dir, s.name) for s in TABLES})


LOAD_SILVER_LAYER_SQL = """
SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id) AS rows FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
"""


def load_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned products read back from silver, with the category id held in their key."""
    wh = open_warehouse(spark, "silver-products")
    rows = silver.load_silver_products(wh, read_table(spark, data_dir, "crm_prd_info"))
    return rows.select("prd_id", category_id("prd_key").alias("cat_id"), *rows.columns[1:])


LOAD_SILVER_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM crm_prd_info WHERE prd_key IS NOT NULL)
SELECT prd_id, CASE WHEN length(prd_key) >= 4 THEN prd_key[1:2] || '_' || prd_key[3:4] END AS cat_id, prd_key,
       trim(prd_nm, ' ') AS prd_nm, prd_cost,
       CASE WHEN upper(trim(prd_line, ' ')) IN ('M', 'MOUNTAIN') THEN 'Mountain'
            WHEN upper(trim(prd_line, ' ')) IN ('R', 'ROAD') THEN 'Road'
            WHEN upper(trim(prd_line, ' ')) IN ('S', 'STANDARD') THEN 'Standard'
            WHEN upper(trim(prd_line, ' ')) IN ('T', 'TOURING') THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt, (SELECT min(q.prd_start_dt) FROM crm_prd_info q
                      WHERE q.prd_key = p.prd_key AND q.prd_start_dt > p.prd_start_dt) AS prd_end_dt,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM p
"""


def load_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines read back from silver, their integer dates shown as dates."""
    wh = open_warehouse(spark, "silver-sales")
    rows = silver.load_silver_sales(wh, read_table(spark, data_dir, "crm_sales_details"))
    return rows.withColumns({c: yyyymmdd_to_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")})


LOAD_SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       CAST(CASE WHEN q * p <= 2147483647 THEN q * p WHEN sls_sales > 0 THEN sls_sales END AS INTEGER) AS sls_sales,
       CAST(q AS INTEGER) AS sls_quantity, CAST(p AS INTEGER) AS sls_price, CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM (SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales,
             """ + ", ".join(
    f"CASE WHEN {c} BETWEEN 19000101 AND 20501231 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END AS {c}"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")) + """,
             CASE WHEN sls_quantity > 0 THEN CAST(sls_quantity AS HUGEINT) END AS q,
             CASE WHEN sls_price <> 0 AND sls_price > -2147483648 THEN abs(CAST(sls_price AS HUGEINT)) END AS p
      FROM (SELECT DISTINCT * FROM crm_sales_details))
"""


def load_silver_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the three cleaned ERP tables, one under the other; columns a table lacks are null."""
    wh = open_warehouse(spark, "silver-erp")
    specs = [s for s in TABLES if s.source_system == "erp"]
    silver.load_silver_erp(wh, BIRTHDATE_AS_OF, {s.name: read_table(spark, data_dir, s.name) for s in specs})
    columns = ["bdate", "gen", "cntry", "cat", "subcat", "maintenance"]
    parts = [wh.table("silver", s.name).select(F.lit(s.name).alias("table_name"), F.col(s.column_names[0]).alias("id"),
                                               *s.column_names[1:]) for s in specs]
    first, second, third = parts
    rows = first.unionByName(second, allowMissingColumns=True).unionByName(third, allowMissingColumns=True)
    return rows.select("table_name", "id", *columns)


LOAD_SILVER_ERP_SQL = r"""
SELECT 'erp_cust_az12' AS table_name, regexp_replace(replace(upper(trim(cid, ' ')), '-', ''), '^LGC', '') AS id,
       CASE WHEN bdate BETWEEN DATE '1900-01-01' AND DATE '2026-07-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       NULL AS cntry, NULL AS cat, NULL AS subcat, NULL AS maintenance
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', regexp_replace(replace(upper(trim(cid, ' ')), '-', ''), '^LGC', ''), NULL, NULL,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY', 'FEDERAL REPUBLIC OF GERMANY (BUNDESREPUBLIK)') THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('FR', 'FRANCE') THEN 'France'
            WHEN upper(trim(cntry, ' ')) IN ('UK', 'UNITED KINGDOM') THEN 'United Kingdom'
            WHEN coalesce(trim(cntry, ' '), '') = '' THEN 'n/a' ELSE trim(cntry, ' ') END, NULL, NULL, NULL
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2', trim(id, ' '), NULL, NULL, NULL, trim(cat, ' '), trim(subcat, ' '), trim(maintenance, ' ')
FROM erp_px_cat_g1v2
"""


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files to raw, cleaned and presentation tables; rows of each afterwards."""
    return refresh.refresh_warehouse(open_warehouse(spark, "refresh"), landed_lines(spark, data_dir), BIRTHDATE_AS_OF)


def reconcile_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the cleaned customers just written against the raw customers."""
    wh = _silver_from_raw_customers(spark, data_dir, "reconcile")
    return silver.reconcile_customers(read_table(spark, data_dir, "crm_cust_info"), wh.table("silver", "crm_cust_info"))


RECONCILE_SILVER_CUSTOMERS_SQL = """
SELECT check_name, CAST(0 AS BIGINT) AS violations,
       (SELECT count(DISTINCT cst_id) FROM crm_cust_info) AS raw_ids
FROM (VALUES ('missing_id'), ('extra_id'), ('repeated_id'), ('null_id'), ('bad_marital'),
             ('bad_gender'), ('untrimmed_name')) AS t(check_name)
"""


def customers_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer files to raw customers to cleaned customers, read back.

    Reloads raw ``crm_cust_info`` from every landed ``cust_info.csv`` without a
    reject limit (rejects quarantined, the step logged), overwrites the
    cleaned customers from it (logged as a second step) and reads the cleaned
    table back from storage.
    """
    wh = open_warehouse(spark, "customers-e2e")
    run_id = bronze.new_run_id()
    bronze.load_feed(wh, landed_lines(spark, data_dir), "cust_info", max_errors=None, run_id=run_id, step=1)
    started = bronze.local_now()
    silver.load_silver_customers(wh, mode="overwrite")
    bronze.append_log(wh, run_id, [bronze.StepResult(
        2, TABLES[0], "ok", started, bronze.local_now(), None, None, message="silver crm_cust_info overwritten")])
    return wh.table("silver", "crm_cust_info")


CUSTOMERS_END_TO_END_SQL = f"""WITH {CLASSIFIED_LINES_CTE},
raw AS (SELECT TRY_CAST(trim(f[1], ' ') AS BIGINT) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname,
               f[4] AS cst_lastname, f[5] AS cst_marital_status, f[6] AS cst_gndr,
               CAST(try_strptime(trim(f[7], ' '), '%Y-%m-%d') AS DATE) AS cst_create_date
        FROM c WHERE feed = 'cust_info' AND reject_reason IS NULL)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(rtrim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
        cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS rn
      FROM raw WHERE cst_id IS NOT NULL)
WHERE rn = 1"""


def upsert_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers kept current by merging every landed customer delivery by id."""
    wh = open_warehouse(spark, "upsert")
    fill_bronze_from_tables(wh, spark, data_dir, names={"crm_cust_info"})
    silver.load_silver_customers(wh, mode="append")
    silver.upsert_customers(wh, landed_lines(spark, data_dir))
    return wh.table("silver", "crm_cust_info")


UPSERT_SILVER_CUSTOMERS_SQL = CUSTOMERS_END_TO_END_SQL.replace(
    "FROM c WHERE feed = 'cust_info' AND reject_reason IS NULL)",
    "FROM c WHERE feed = 'cust_info' AND reject_reason IS NULL\n"
    "        UNION ALL SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,"
    " cst_create_date FROM crm_cust_info)")


# Declared raw columns, as listed for the source extracts.
CREATE_BRONZE_TABLES_SQL = """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
  ('crm_cust_info', 1, 'cst_id', 'bigint'), ('crm_cust_info', 2, 'cst_key', 'string'),
  ('crm_cust_info', 3, 'cst_firstname', 'string'), ('crm_cust_info', 4, 'cst_lastname', 'string'),
  ('crm_cust_info', 5, 'cst_marital_status', 'string'), ('crm_cust_info', 6, 'cst_gndr', 'string'),
  ('crm_cust_info', 7, 'cst_create_date', 'date'),
  ('crm_prd_info', 1, 'prd_id', 'bigint'), ('crm_prd_info', 2, 'prd_key', 'string'),
  ('crm_prd_info', 3, 'prd_nm', 'string'), ('crm_prd_info', 4, 'prd_cost', 'int'),
  ('crm_prd_info', 5, 'prd_line', 'string'), ('crm_prd_info', 6, 'prd_start_dt', 'timestamp_ntz'),
  ('crm_prd_info', 7, 'prd_end_dt', 'timestamp_ntz'),
  ('crm_sales_details', 1, 'sls_ord_num', 'string'), ('crm_sales_details', 2, 'sls_prd_key', 'string'),
  ('crm_sales_details', 3, 'sls_cust_id', 'bigint'), ('crm_sales_details', 4, 'sls_order_dt', 'int'),
  ('crm_sales_details', 5, 'sls_ship_dt', 'int'), ('crm_sales_details', 6, 'sls_due_dt', 'int'),
  ('crm_sales_details', 7, 'sls_sales', 'int'), ('crm_sales_details', 8, 'sls_quantity', 'int'),
  ('crm_sales_details', 9, 'sls_price', 'int'),
  ('erp_cust_az12', 1, 'cid', 'string'), ('erp_cust_az12', 2, 'bdate', 'date'), ('erp_cust_az12', 3, 'gen', 'string'),
  ('erp_loc_a101', 1, 'cid', 'string'), ('erp_loc_a101', 2, 'cntry', 'string'),
  ('erp_px_cat_g1v2', 1, 'id', 'string'), ('erp_px_cat_g1v2', 2, 'cat', 'string'),
  ('erp_px_cat_g1v2', 3, 'subcat', 'string'), ('erp_px_cat_g1v2', 4, 'maintenance', 'string')
) AS t(table_name, position, column_name, data_type)
"""

# Cleaned tables: the raw columns plus the load-time audit column last.
CREATE_SILVER_TABLES_SQL = CREATE_BRONZE_TABLES_SQL.replace(") AS t(table_name, position, column_name, data_type)", """,
  ('crm_cust_info', 8, 'dwh_create_date', 'timestamp_ntz'), ('crm_prd_info', 8, 'dwh_create_date', 'timestamp_ntz'),
  ('crm_sales_details', 10, 'dwh_create_date', 'timestamp_ntz'), ('erp_cust_az12', 4, 'dwh_create_date', 'timestamp_ntz'),
  ('erp_loc_a101', 3, 'dwh_create_date', 'timestamp_ntz'), ('erp_px_cat_g1v2', 5, 'dwh_create_date', 'timestamp_ntz')
) AS t(table_name, position, column_name, data_type)""")
