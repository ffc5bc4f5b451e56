"""The whole warehouse in one run: landed files to raw, cleaned and presentation tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.joins import StoredTable
from layerhouse.plans import bronze, gold, silver
from layerhouse.specs import GOLD, TABLES, TableSpec, table_spec
from layerhouse.warehouse import Warehouse

PRESENTATION_TABLES = ("dim_customers", "dim_products", "fact_sales")


def refresh_warehouse(wh: Warehouse, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Rebuild every table from landed ``lines`` and return ``layer, table_name, rows``.

    Each table is overwritten and logged under one run id, so a repeated run
    gives the same rows.  A failed raw load raises before any cleaned or
    presentation table changes.
    """
    run_id = bronze.new_run_id()
    bronze.load_bronze(wh, lines, max_errors=None, run_id=run_id)
    step = len(TABLES)

    def logged(layer: str, specs: list[TableSpec], write: Callable[[], object]) -> None:
        nonlocal step
        started = bronze.local_now()
        write()
        ended, results = bronze.local_now(), []
        for spec in specs:
            step += 1
            results.append(bronze.StepResult(step, spec, "ok", started, ended, wh.table(layer, spec.name).count(), None,
                                             message=f"{layer} {spec.name} overwritten"))
        bronze.append_log(wh, run_id, results)

    logged("silver", [table_spec("crm_cust_info")], lambda: silver.load_silver_customers(wh, "overwrite"))
    logged("silver", [table_spec("crm_prd_info")], lambda: silver.load_silver_products(wh))
    logged("silver", [table_spec("crm_sales_details")], lambda: silver.load_silver_sales(wh))
    logged("silver", [s for s in TABLES if s.source_system == "erp"], lambda: silver.load_silver_erp(wh, as_of))

    clean = {s.name: wh.table("silver", s.name) for s in TABLES}
    builders = {
        "dim_customers": lambda: gold.dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"]),
        "fact_sales": lambda: gold.fact_sales(clean["crm_sales_details"], StoredTable(wh.table(GOLD, "dim_customers")),
                                              StoredTable(wh.table(GOLD, "dim_products"))),
    }
    for name, build in builders.items():
        logged(GOLD, [TableSpec(name, GOLD, "", ())], lambda: wh.write_presentation(build(), name))

    counts = wh.table_counts()
    for name in PRESENTATION_TABLES:
        rows = wh.table(GOLD, name).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.unionByName(rows.select(F.lit(GOLD).alias("layer"), F.lit(name).alias("table_name"), "rows"))
    return counts
