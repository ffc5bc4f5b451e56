"""Data-quality checks on the raw tables, run before cleansing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from layerhouse.operators import checks
from layerhouse.sources.tables import read_table

# Check date for birth dates in the future.
BIRTHDATE_AS_OF = dt.date(2026, 7, 1)


def check_customer_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer ids on more than one row, and the count of rows without an id."""
    return checks.repeated_or_missing_ids(read_table(spark, data_dir, "crm_cust_info").select("cst_id"))


CHECK_CUSTOMER_ID_UNIQUENESS_SQL = """
SELECT cst_id, count(*) AS rows FROM crm_cust_info
GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
"""


def check_name_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer names with leading or trailing spaces, one row per name."""
    return checks.names_with_outer_spaces(read_table(spark, data_dir, "crm_cust_info"))


CHECK_NAME_SPACES_SQL = """
SELECT cst_id, cst_key, 'cst_firstname' AS column_name, cst_firstname AS value
FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ')
UNION ALL
SELECT cst_id, cst_key, 'cst_lastname', cst_lastname
FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ')
"""


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product versions whose cost is missing or negative."""
    return checks.products_with_bad_cost(read_table(spark, data_dir, "crm_prd_info"))


CHECK_PRODUCT_COST_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
"""


def check_product_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product versions that end before they start."""
    return checks.products_ending_before_start(read_table(spark, data_dir, "crm_prd_info"))


CHECK_PRODUCT_DATES_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
"""


def check_sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose amount, quantity or price is missing, not positive or inconsistent."""
    return checks.sales_amount_problems(read_table(spark, data_dir, "crm_sales_details"))


CHECK_SALES_AMOUNTS_SQL = """
WITH s AS (SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM crm_sales_details)
SELECT *, 'sales_invalid' AS problem FROM s WHERE sls_sales IS NULL OR sls_sales <= 0
UNION ALL SELECT *, 'quantity_invalid' FROM s WHERE sls_quantity IS NULL OR sls_quantity <= 0
UNION ALL SELECT *, 'price_invalid' FROM s WHERE sls_price IS NULL OR sls_price <= 0
UNION ALL SELECT *, 'sales_mismatch' FROM s
  WHERE sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0
    AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
"""


def check_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with unusable integer dates or an order date after ship or due."""
    return checks.sales_date_problems(read_table(spark, data_dir, "crm_sales_details"))


CHECK_SALES_DATES_SQL = """
WITH s AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
    coalesce(sls_order_dt BETWEEN 19000101 AND 20501231
             AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NOT NULL, false) AS ok_order,
    coalesce(sls_ship_dt BETWEEN 19000101 AND 20501231
             AND try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NOT NULL, false) AS ok_ship,
    coalesce(sls_due_dt BETWEEN 19000101 AND 20501231
             AND try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NOT NULL, false) AS ok_due
  FROM crm_sales_details)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'invalid_sls_order_dt' AS problem, sls_order_dt AS value
  FROM s WHERE NOT ok_order
UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'invalid_sls_ship_dt', sls_ship_dt FROM s WHERE NOT ok_ship
UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'invalid_sls_due_dt', sls_due_dt FROM s WHERE NOT ok_due
UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'order_after_ship', sls_order_dt
  FROM s WHERE ok_order AND ok_ship AND sls_order_dt > sls_ship_dt
UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'order_after_due', sls_order_dt
  FROM s WHERE ok_order AND ok_due AND sls_order_dt > sls_due_dt
"""


def check_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP birth dates before 1900 or after the check date."""
    return checks.implausible_birthdates(read_table(spark, data_dir, "erp_cust_az12"), BIRTHDATE_AS_OF)


CHECK_BIRTHDATES_SQL = """
SELECT cid, bdate, CASE WHEN bdate < DATE '1900-01-01' THEN 'too_old' ELSE 'in_future' END AS problem
FROM erp_cust_az12 WHERE bdate < DATE '1900-01-01' OR bdate > DATE '2026-07-01'
"""


def check_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct raw country value, to plan the code and spelling mapping."""
    return checks.value_counts(read_table(spark, data_dir, "erp_loc_a101"), "cntry")


CHECK_COUNTRY_VALUES_SQL = """
SELECT cntry, count(*) AS rows FROM erp_loc_a101 GROUP BY cntry
"""


def check_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines pointing at products or customers the raw tables do not hold."""
    return checks.orphan_sales(read_table(spark, data_dir, "crm_sales_details"),
                               read_table(spark, data_dir, "crm_prd_info"),
                               read_table(spark, data_dir, "crm_cust_info"))


CHECK_ORPHAN_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'product' AS missing FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM crm_prd_info p WHERE p.prd_key = s.sls_prd_key)
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'customer' FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id)
"""
