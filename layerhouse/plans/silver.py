"""Building the cleaned (silver) layer from the raw tables.

``load_silver_layer`` cleanses customers only and copies the other five tables
from their raw twins; the loaders of single tables apply each table's own rules.
Every cleaned row carries ``dwh_create_date``, one local load time per table
write.  A loader reads its raw table unless given other rows as ``source``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.operators import cleanse
from layerhouse.operators.cleanse import CUSTOMER_COLUMNS, clean_customers
from layerhouse.specs import AUDIT_COLUMN, TABLES, table_spec
from layerhouse.warehouse import Warehouse


def load_silver_customers(wh: Warehouse, mode: str = "append", source: DataFrame | None = None) -> DataFrame:
    """Write cleaned customers from raw ``crm_cust_info`` and read the table back.

    ``append`` (the default) adds the rows through a column-listed insert, so
    the table's default stamps the load time; ``overwrite`` replaces the
    table's rows, stamping them with the statement's local time.
    """
    cleaned = clean_customers(wh.table("bronze", "crm_cust_info") if source is None else source)
    forget_merges(wh)  # first, so that a load stopped after its write can't be merged onto older versions
    if mode == "append":
        wh.insert_columns(cleaned, "silver", "crm_cust_info", CUSTOMER_COLUMNS)
    elif mode == "overwrite":
        wh.overwrite(cleaned.withColumn(AUDIT_COLUMN, F.localtimestamp()), "silver", "crm_cust_info")
    else:
        raise ValueError("mode must be 'append' or 'overwrite'")
    return wh.table("silver", "crm_cust_info")


def load_silver_layer(wh: Warehouse, sources: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Overwrite all six cleaned tables and return ``table_name, rows``."""
    sources = sources or {spec.name: wh.table("bronze", spec.name) for spec in TABLES}
    load_silver_customers(wh, "overwrite", sources["crm_cust_info"])
    for spec in TABLES:
        if spec.name != "crm_cust_info":
            _overwrite(wh, sources[spec.name].select(*spec.column_names), spec.name)
    counts = wh.table_counts().where(F.col("layer") == "silver")
    return counts.select("table_name", "rows")


def _overwrite(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    wh.overwrite(rows.withColumn(AUDIT_COLUMN, F.localtimestamp()), "silver", name)
    return wh.table("silver", name)


def load_silver_products(wh: Warehouse, source: DataFrame | None = None) -> DataFrame:
    """Overwrite cleaned products and read the table back."""
    raw = wh.table("bronze", "crm_prd_info") if source is None else source
    return _overwrite(wh, cleanse.clean_products(raw), "crm_prd_info")


def load_silver_sales(wh: Warehouse, source: DataFrame | None = None) -> DataFrame:
    """Overwrite cleaned order lines and read the table back; dates stay ``yyyymmdd`` integers."""
    raw = wh.table("bronze", "crm_sales_details") if source is None else source
    return _overwrite(wh, cleanse.clean_sales(raw), "crm_sales_details")


def load_silver_erp(wh: Warehouse, as_of: dt.date, sources: Mapping[str, DataFrame] | None = None) -> None:
    """Overwrite the three cleaned ERP tables; birth dates after ``as_of`` become null."""
    rules = {"erp_cust_az12": lambda rows: cleanse.clean_demographics(rows, as_of),
             "erp_loc_a101": cleanse.clean_locations, "erp_px_cat_g1v2": cleanse.clean_categories}
    for name, clean in rules.items():
        _overwrite(wh, clean(sources[name] if sources else wh.table("bronze", name)), name)


def reconcile_customers(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Seven checks of cleaned customers against raw ones; each is 0 for a correct load.

    Ids are compared after reducing both sides to distinct ids with counts,
    so the joins move one row per id, never one per raw version.
    """
    raw_ids = raw.where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    silver_ids = (silver.where(F.col("cst_id").isNotNull()).groupBy("cst_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    both = raw_ids.withColumn("in_raw", F.lit(True)).join(
        silver_ids.withColumn("in_silver", F.lit(True)), "cst_id", "full_outer")
    id_checks = both.agg(
        F.count_if(F.col("in_raw") & F.col("in_silver").isNull()).alias("missing_id"),
        F.count_if(F.col("in_silver") & F.col("in_raw").isNull()).alias("extra_id"),
        F.count_if(F.col("n") > 1).alias("repeated_id"),
    )
    trimmed = ((F.col("cst_firstname") != F.trim("cst_firstname"))
               | (F.col("cst_lastname") != F.trim("cst_lastname")))
    row_checks = silver.agg(
        F.count_if(F.col("cst_id").isNull()).alias("null_id"),
        F.count_if(~F.coalesce(F.col("cst_marital_status").isin("Single", "Married", "n/a"), F.lit(False)))
        .alias("bad_marital"),
        F.count_if(~F.coalesce(F.col("cst_gndr").isin("Female", "Male", "n/a"), F.lit(False)))
        .alias("bad_gender"),
        F.count_if(F.coalesce(trimmed, F.lit(False))).alias("untrimmed_name"),
    )
    def stacked(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names]
        return df.select(F.explode(F.array(*pairs)).alias("c")).select("c.*")

    raw_ids = raw.select(F.count_distinct("cst_id")).scalar()
    checks = (stacked(id_checks, ["missing_id", "extra_id", "repeated_id"])
              .unionByName(stacked(row_checks, ["null_id", "bad_marital", "bad_gender", "untrimmed_name"])))
    return checks.select("check_name", "violations", raw_ids.cast("bigint").alias("raw_ids"))


# Companion of the cleaned customer table: the raw values of the version each
# cleaned row came from, which the merge order needs for its tie-break.
CURRENT_VERSIONS_TABLE = "crm_cust_info_current"


def forget_merges(wh: Warehouse) -> None:
    """After cleaned customers were rebuilt from raw ones, start later merges from the rebuilt state."""
    if wh.exists("ops", CURRENT_VERSIONS_TABLE):
        wh.spark.sql(f"DROP TABLE {wh.name('ops', CURRENT_VERSIONS_TABLE)}")
    wh.forget_files(["silver.crm_cust_info"])


def _ensure_current_versions(wh: Warehouse) -> None:
    """Seed the raw companion from the cleaned table's source on first use."""
    if wh.exists("ops", CURRENT_VERSIONS_TABLE):
        return
    ddl = table_spec("crm_cust_info").ddl(with_audit=False)
    wh.create_table("ops", CURRENT_VERSIONS_TABLE, f"{ddl}, `{AUDIT_COLUMN}` TIMESTAMP_NTZ")
    from layerhouse.operators.versions import latest_customer_versions
    raw = latest_customer_versions(wh.table("bronze", "crm_cust_info").select(*CUSTOMER_COLUMNS))
    stamps = wh.table("silver", "crm_cust_info").groupBy("cst_id").agg(F.max(AUDIT_COLUMN).alias(AUDIT_COLUMN))
    wh.overwrite(raw.join(stamps, "cst_id", "left"), "ops", CURRENT_VERSIONS_TABLE)


def merge_customer_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Newest raw version per id over stored and incoming rows.

    The order is the cleansing order (newest date, undated last, raw
    columns); an incoming row identical in all ranked columns to the stored
    one loses, so replays change nothing.  The rule is a maximum under a
    total order, hence the result is the same whatever order deliveries
    arrive in or how they are batched.  Only customers named in the delivery
    are re-ranked: the others pass through an anti-join against the
    delivery's ids (broadcast when measured small), so a small delivery does
    not shuffle the whole customer table.
    """
    from layerhouse.operators.joins import StoredTable, join_keys
    from layerhouse.operators.versions import CUSTOMER_KEYS, CUSTOMER_ORDER, latest_per_key

    ids = StoredTable(incoming.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("_id")).distinct())
    on = current["cst_id"] == F.col("_id")
    untouched = join_keys(current, on, ids, "left_anti")
    touched = join_keys(current, on, ids, "left_semi")
    both = (touched.withColumn("_incoming", F.lit(0))
            .unionByName(incoming.withColumn("_incoming", F.lit(1))))
    merged = latest_per_key(both, CUSTOMER_KEYS, (*CUSTOMER_ORDER, "_incoming")).drop("_incoming")
    return untouched.unionByName(merged)


def upsert_customers(wh: Warehouse, lines: DataFrame, run_id: str | None = None) -> DataFrame:
    """Merge every landed customer delivery not merged before into cleaned customers.

    Pending files are the landed ``cust_info.csv`` files missing from the file
    ledger.  Their lines are typed as in the raw load; rejects go to
    quarantine; accepted rows merge by ``cst_id`` into the stored versions,
    new ids are inserted and nothing is deleted.  Changed rows get this
    write's load time.  The merged versions and the cleaned table are written
    as new versions before the ledger records the files, so a run stopped
    part-way is simply repeated.
    """
    from layerhouse.operators.cleanse import cleanse_customer_values
    from layerhouse.plans import bronze

    run_id = run_id or bronze.new_run_id()
    target = "silver.crm_cust_info"
    wh.ensure_ops()
    _ensure_current_versions(wh)
    files = bronze.pending_files(wh, lines, "cust_info", target)
    if files.isEmpty():
        return wh.table("silver", "crm_cust_info")
    classified = bronze.apply_files(wh, lines, "cust_info", target, run_id, files)
    incoming = (classified.where(F.col("reject_reason").isNull()).select(*CUSTOMER_COLUMNS)
                .withColumn(AUDIT_COLUMN, F.localtimestamp()))
    current = wh.table("ops", CURRENT_VERSIONS_TABLE)
    wh.overwrite(merge_customer_versions(current, incoming), "ops", CURRENT_VERSIONS_TABLE)
    stored = wh.table("ops", CURRENT_VERSIONS_TABLE)
    wh.overwrite(cleanse_customer_values(stored, keep=(AUDIT_COLUMN,)), "silver", "crm_cust_info")
    bronze.record_files(wh, files, classified, "cust_info", target, run_id)
    return wh.table("silver", "crm_cust_info")
