"""Cleansing steps on raw rows, each usable on its own for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.codes import decode_gender, decode_marital_status
from layerhouse.operators import cleanse, versions
from layerhouse.sources.tables import read_table


def latest_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole raw row per customer id, the newest version, before cleansing."""
    return versions.latest_customer_versions(read_table(spark, data_dir, "crm_cust_info"))


# Newest version per id; ties broken on the raw columns, nulls last.
LATEST_CUSTOMER_VERSIONS_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
        cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""


def customer_version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed raw customer row numbered newest first within its id."""
    return versions.customer_version_rank(read_table(spark, data_dir, "crm_cust_info"))


CUSTOMER_VERSION_RANK_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
        cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS INTEGER) AS version_rank
FROM crm_cust_info WHERE cst_id IS NOT NULL
"""


def trim_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row with outer spaces stripped from both names."""
    return cleanse.trim_customer_names(read_table(spark, data_dir, "crm_cust_info"))


TRIM_CUSTOMER_NAMES_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       cst_marital_status, cst_gndr, cst_create_date
FROM crm_cust_info
"""


def decode_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw marital-status and gender code with its label and row count.

    Counting runs on the raw codes with partial aggregation before the
    shuffle; the label is computed once per distinct code afterwards.
    """
    customers = read_table(spark, data_dir, "crm_cust_info")
    stacked = customers.select(F.explode(F.array(
        F.struct(F.lit("marital_status").alias("code_type"), F.col("cst_marital_status").alias("raw_code")),
        F.struct(F.lit("gender").alias("code_type"), F.col("cst_gndr").alias("raw_code")),
    )).alias("c")).select("c.*")
    counts = stacked.groupBy("code_type", "raw_code").agg(F.count(F.lit(1)).alias("rows"))
    decoded = (F.when(F.col("code_type") == "marital_status", decode_marital_status("raw_code"))
               .otherwise(decode_gender("raw_code")))
    return counts.select("code_type", "raw_code", decoded.alias("decoded"), "rows")


DECODE_CUSTOMER_CODES_SQL = """
SELECT 'marital_status' AS code_type, cst_marital_status AS raw_code,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS decoded, count(*) AS rows
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'gender', cst_gndr,
       CASE upper(rtrim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END,
       count(*)
FROM crm_cust_info GROUP BY cst_gndr
"""


def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each product key, values unchanged."""
    return versions.latest_product_versions(read_table(spark, data_dir, "crm_prd_info"))


LATEST_PRODUCT_VERSIONS_SQL = """
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM (SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST,
        prd_id NULLS LAST, prd_nm NULLS LAST, prd_cost NULLS LAST, prd_line NULLS LAST,
        prd_end_dt NULLS LAST) AS rn
      FROM crm_prd_info WHERE prd_key IS NOT NULL)
WHERE rn = 1
"""


def dedupe_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exact repeats removed; nulls compare equal.

    A distinct over all nine columns: partial aggregation drops repeats
    inside each task before the shuffle, and hashing all columns spreads even
    a hot customer's lines over every reducer.
    """
    return read_table(spark, data_dir, "crm_sales_details").distinct()


DEDUPE_SALES_LINES_SQL = """
SELECT DISTINCT * FROM crm_sales_details
"""


def customers_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer rows that carry a business key, the input of version ranking."""
    return versions.require_keys(read_table(spark, data_dir, "crm_cust_info"), ["cst_id"])


CUSTOMERS_WITH_ID_SQL = """
SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL
"""
