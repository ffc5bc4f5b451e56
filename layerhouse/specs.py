"""Declared tables and feeds of the warehouse.

The six raw tables mirror the source extracts column for column, in file
order, because a feed line binds its fields by position.  The cleaned twin of
each table adds one audit column, ``dwh_create_date``.  Every string column is
limited to ``STRING_LIMIT`` characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Largest string a raw column accepts, counted in code points.
STRING_LIMIT = 50

# Audit column that every cleaned table carries after its raw columns.
AUDIT_COLUMN = "dwh_create_date"

LAYERS = ("bronze", "silver")

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}
OPS = "ops"
GOLD = "gold"


@dataclass(frozen=True)
class TableSpec:
    """One raw table and the feed file that loads it."""

    name: str
    source_system: str
    feed: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def file_name(self) -> str:
        return f"{self.feed}.csv"

    def schema(self, with_audit: bool = False) -> T.StructType:
        fields = [T.StructField(c, _TYPES[t], True) for c, t in self.columns]
        if with_audit:
            fields.append(T.StructField(AUDIT_COLUMN, T.TimestampNTZType(), True))
        return T.StructType(fields)

    def ddl(self, with_audit: bool = False) -> str:
        cols = [f"`{c}` {t.upper()}" for c, t in self.columns]
        if with_audit:
            cols.append(f"`{AUDIT_COLUMN}` TIMESTAMP_NTZ DEFAULT localtimestamp()")
        return ", ".join(cols)


# The six raw tables in load order: CRM first, then ERP.  Column names and
# types follow the source extracts; ids are 64-bit, other integers 32-bit.
TABLES: tuple[TableSpec, ...] = (
    TableSpec("crm_cust_info", "crm", "cust_info", (
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
        ("cst_lastname", "string"), ("cst_marital_status", "string"),
        ("cst_gndr", "string"), ("cst_create_date", "date"))),
    TableSpec("crm_prd_info", "crm", "prd_info", (
        ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"),
        ("prd_cost", "int"), ("prd_line", "string"),
        ("prd_start_dt", "timestamp_ntz"), ("prd_end_dt", "timestamp_ntz"))),
    TableSpec("crm_sales_details", "crm", "sales_details", (
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
        ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"))),
    TableSpec("erp_cust_az12", "erp", "cust_az12", (
        ("cid", "string"), ("bdate", "date"), ("gen", "string"))),
    TableSpec("erp_loc_a101", "erp", "loc_a101", (
        ("cid", "string"), ("cntry", "string"))),
    TableSpec("erp_px_cat_g1v2", "erp", "px_cat_g1v2", (
        ("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string"))),
)

FEEDS: dict[str, TableSpec] = {t.feed: t for t in TABLES}
_BY_NAME: dict[str, TableSpec] = {t.name: t for t in TABLES}


def table_spec(name: str) -> TableSpec:
    return _BY_NAME[name]


def feed_spec(feed: str) -> TableSpec:
    return FEEDS[feed]
