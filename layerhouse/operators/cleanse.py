"""Cleansing of raw rows into the cleaned layout of each table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.codes import UNKNOWN_LABEL, decode_gender, decode_marital_status
from layerhouse.functions.dates import yyyymmdd_is_valid
from layerhouse.functions.text import trim_spaces
from layerhouse.operators.versions import latest_customer_versions
from layerhouse.specs import table_spec

CUSTOMER_COLUMNS = table_spec("crm_cust_info").column_names

# Spellings, upper-cased and without outer spaces, and the label each stands for.
PRODUCT_LINES = {"M": "Mountain", "MOUNTAIN": "Mountain", "R": "Road", "ROAD": "Road",
                 "S": "Standard", "STANDARD": "Standard", "T": "Touring", "TOURING": "Touring"}
GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRIES = {"US": "United States", "USA": "United States", "UNITED STATES": "United States",
             "DE": "Germany", "GERMANY": "Germany", "FEDERAL REPUBLIC OF GERMANY (BUNDESREPUBLIK)": "Germany",
             "FR": "France", "FRANCE": "France", "UK": "United Kingdom", "UNITED KINGDOM": "United Kingdom",
             "": UNKNOWN_LABEL}

# Birth dates before this day are implausible.
FIRST_BIRTHDATE = dt.date(1900, 1, 1)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip outer U+0020 spaces from ``columns``; other columns and the order stay."""
    wanted = set(columns)
    return df.select(*[trim_spaces(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def trim_customer_names(customers: DataFrame) -> DataFrame:
    return trim_columns(customers, ("cst_firstname", "cst_lastname"))


def cleanse_customer_values(customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim names and decode codes on every row; id, key, date and ``keep`` pass unchanged."""
    return customers.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date", *keep,
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Newest version per customer id, then trimmed and decoded.

    Deduplication runs first and cleansing after it, so the per-row work is
    done once per customer rather than once per version.
    """
    return cleanse_customer_values(latest_customer_versions(customers.select(*CUSTOMER_COLUMNS)))


def one_spelling(col: str, labels: Mapping[str, str], other: Column) -> Column:
    """The label of a spelling, compared without outer spaces and case; ``other`` for the rest."""
    pairs = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, F.upper(trim_spaces(col))), other)


def clean_products(products: DataFrame) -> DataFrame:
    """Distinct keyed product rows; each version ends when the key's next one starts.

    The next start is found among a key's distinct starts, so repeated rows of
    a frequent product don't meet in one task.  A row without a start has no end.
    """
    rows = products.where(F.col("prd_key").isNotNull()).distinct()
    starts = rows.where(F.col("prd_start_dt").isNotNull()).select(
        F.col("prd_key").alias("_key"), F.col("prd_start_dt").alias("_start")).distinct()
    ends = starts.withColumn("_next", F.lead("_start").over(Window.partitionBy("_key").orderBy("_start")))
    joined = rows.join(ends, (F.col("prd_key") == F.col("_key")) & (F.col("prd_start_dt") == F.col("_start")), "left")
    return joined.select(
        "prd_id", "prd_key", trim_spaces("prd_nm").alias("prd_nm"), "prd_cost",
        one_spelling("prd_line", PRODUCT_LINES, F.lit(UNKNOWN_LABEL)).alias("prd_line"),
        "prd_start_dt", F.col("_next").alias("prd_end_dt"))


def category_id(prd_key: Column | str) -> Column:
    """Category id from a product key: its first four characters with ``_`` after the second; null if shorter."""
    k = F.col(prd_key) if isinstance(prd_key, str) else prd_key
    return F.when(F.length(k) >= 4, F.concat(F.substring(k, 1, 2), F.lit("_"), F.substring(k, 3, 2)))


def clean_sales(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order lines with usable dates and amounts repaired from quantity and price; ``keep`` passes unchanged.

    Dates stay ``yyyymmdd`` integers and are null if unusable.  The amount is
    quantity times price where both are usable and the product fits 32 bits;
    otherwise a positive raw amount stays and any other is null.
    """
    def fits(c: Column) -> Column:
        return F.when(c.between(1, 2**31 - 1), c.cast("int"))

    dates = [F.when(yyyymmdd_is_valid(c), F.col(c)).alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    quantity, price = fits(F.col("sls_quantity")), fits(F.abs(F.col("sls_price").cast("bigint")))
    amount = F.coalesce(fits(quantity.cast("bigint") * price), fits(F.col("sls_sales")))
    return sales.select(*table_spec("crm_sales_details").column_names, *keep).distinct().select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", *dates, amount.alias("sls_sales"),
        quantity.alias("sls_quantity"), price.alias("sls_price"), *keep)


def customer_key(col: str) -> Column:
    """An ERP customer id in CRM form: upper case, without dashes and one leading ``LGC``."""
    return F.regexp_replace(F.replace(F.upper(trim_spaces(col)), F.lit("-"), F.lit("")), r"\ALGC", "")


def clean_demographics(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer ids in CRM form, birth dates from 1900 to ``as_of`` or null, genders in one spelling."""
    born = F.col("bdate")
    return demographics.select(
        customer_key("cid").alias("cid"), F.when(born.between(F.lit(FIRST_BIRTHDATE), F.lit(as_of)), born).alias("bdate"),
        one_spelling("gen", GENDERS, F.lit(UNKNOWN_LABEL)).alias("gen"))


def clean_locations(locations: DataFrame) -> DataFrame:
    """Customer ids in CRM form and countries in one spelling; unlisted countries stay as they are."""
    other = F.coalesce(trim_spaces("cntry"), F.lit(UNKNOWN_LABEL))
    return locations.select(customer_key("cid").alias("cid"), one_spelling("cntry", COUNTRIES, other).alias("cntry"))


def clean_categories(categories: DataFrame) -> DataFrame:
    """Product categories without outer spaces."""
    return trim_columns(categories, table_spec("erp_px_cat_g1v2").column_names)
