"""A stored sales report that takes changes of order lines instead of being rebuilt.

Beside the report stand the order lines of every update as they were given, each
with its signed number of copies.  They tell whether a changed line was there
before, since exact repeats count once, and whether its order or customer still
has other lines in the group, since both are counted once.

Every update writes its lines first and the new report last.  Each names the
report version it leads to; lines whose report never came into use are those
of a stopped update and are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.dates import yyyymmdd_to_date
from layerhouse.operators.cleanse import clean_sales
from layerhouse.operators.joins import join_keys
from layerhouse.session import session_settings
from layerhouse.specs import GOLD, table_spec
from layerhouse.warehouse import Warehouse, version_id

GROUP = ("order_month", "sls_prd_key")
FIGURES = ("lines", "orders", "customers", "revenue")

REPORT, LINES, UPDATES = "sales_report", "sales_report_lines", "sales_report_updates"

_TABLES = {
    REPORT: "order_month date, sls_prd_key string, lines bigint, orders bigint, customers bigint, revenue bigint, "
            "changed boolean",
    LINES: f"{table_spec('crm_sales_details').ddl()}, change bigint, version string",
    UPDATES: "version string, previous string",
}

# With fewer stored lines for each changed one, nearly every group is touched and looking for them doesn't pay.
FEW_CHANGES = 10
# A task counts about so many lines in memory.
LINES_PER_TASK = 200_000
# A task that reads lines holds them all while it deals them out.  Stored lines are many times smaller, so
# reads are split by lines, not by the bytes of their files; row groups, which a task reads whole, are small.
LINES_PER_READ, ROW_GROUP_BYTES = 600_000, 4 << 20


def create_report(wh: Warehouse) -> None:
    """Create the empty report and the tables beside it, replacing any existing ones."""
    wh.ensure_presentation()
    for table, ddl in _TABLES.items():
        wh.create_table(GOLD, table, ddl)


def _versions_in_use(wh: Warehouse) -> list[str]:
    """Versions of the updates that led to the report as it stands."""
    # One row per update.
    previous = {r.version: r.previous for r in wh.table(GOLD, UPDATES).collect()}
    version, versions = version_id(wh.table_location(GOLD, REPORT)), []
    while version in previous:
        versions.append(version)
        version = previous[version]
    return versions


def _lines(wh: Warehouse, versions: list[str]) -> DataFrame:
    return wh.table(GOLD, LINES).where(F.col("version").isin(versions)).drop("version").withColumn(
        "order_month", F.trunc(yyyymmdd_to_date("sls_order_dt"), "month"))


def _steps(lines: DataFrame) -> DataFrame:
    """What the figures of each group rise or fall by.

    ``lines`` holds signed copies, ``stored`` or new, and all those of a group in
    one partition.  No grouping here moves them again.
    """
    copies = lines.groupBy("order_month", *table_spec("crm_sales_details").column_names).agg(
        F.sum(F.when(F.col("stored"), F.col("change")).otherwise(0)).alias("before"), F.sum("change").alias("after"))
    there = copies.select("*", (F.col("before") > 0).alias("had"), (F.col("after") > 0).alias("has")).where("had or has")
    step = F.col("has").cast("int") - F.col("had").cast("int")
    cleaned = clean_sales(there, ("order_month", "had", "has")).withColumn("sales", step * F.coalesce("sls_sales", F.lit(0)))
    # Every line counts once for its order, with its amount, and once for its customer.
    member = F.explode(F.array(
        F.struct(F.lit("orders").alias("kind"), F.col("sls_ord_num").alias("member"), step.alias("lines"), "sales"),
        F.struct(F.lit("customers").alias("kind"), F.col("sls_cust_id").cast("string").alias("member"),
                 F.lit(0).alias("lines"), F.lit(0).alias("sales"))))
    members = cleaned.select(*GROUP, "had", "has", member.alias("m")).groupBy(*GROUP, "m.kind", "m.member").agg(
        F.max("had").alias("had"), F.max("has").alias("has"), F.sum("m.lines").alias("lines"), F.sum("m.sales").alias("revenue"))
    distinct = {k: F.sum(F.when((F.col("kind") == k) & F.col("member").isNotNull(), step).otherwise(0))
                for k in ("orders", "customers")}
    figures = {"lines": F.sum("lines"), **distinct, "revenue": F.sum("revenue")}
    return members.groupBy(*GROUP).agg(*(figures[f].alias(f) for f in FIGURES))


def apply_changes(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Bring the stored report up to date and read it back.

    ``changes`` holds raw order lines with ``change``: 1 for a copy added, -1
    for one removed; a correction is one of each.  In the result, ``changed``
    marks groups whose figures differ from those before the update.  Groups
    left without lines disappear.
    """
    path = wh.new_version(GOLD, REPORT)
    version = F.lit(version_id(path)).alias("version")
    with session_settings(wh.spark, {"parquet.block.size": ROW_GROUP_BYTES}):
        wh.append(changes.select("*", version), GOLD, LINES)
    given, stored = _lines(wh, [version_id(path)]), _lines(wh, _versions_in_use(wh))
    new, old = given.count(), stored.count()
    if new * FEW_CHANGES < old:
        touched = given.select(F.xxhash64(*GROUP).alias("_touched")).distinct()
        stored = join_keys(stored, F.xxhash64(*GROUP) == F.col("_touched"), touched, "left_semi")

    # Lines and report are dealt out alike, so that each is moved once.
    tasks = max(wh.spark.sparkContext.defaultParallelism, (new + old) // LINES_PER_TASK)
    lines = stored.withColumn("stored", F.lit(True)).unionByName(given.withColumn("stored", F.lit(False)))
    steps = _steps(lines.repartition(tasks, *GROUP))
    steps = steps.withColumn("changed", F.greatest(*(F.col(f) != 0 for f in FIGURES)))
    report = wh.table(GOLD, REPORT).withColumn("changed", F.lit(False)).repartition(tasks, *GROUP)
    updated = report.unionByName(steps).groupBy(*GROUP).agg(
        *(F.sum(f).alias(f) for f in FIGURES), F.max("changed").alias("changed")).where(F.col("lines") > 0)

    least = "spark.sql.files.minPartitionNum"
    reads = max(wh.spark.sparkContext.defaultParallelism, int(wh.spark.conf.get(least, None) or 0), (new + old) // LINES_PER_READ)
    with session_settings(wh.spark, {least: reads}):
        updated.write.parquet(path)
    previous = version_id(wh.table_location(GOLD, REPORT))
    wh.append(wh.spark.range(1).select(version, F.lit(previous).alias("previous")), GOLD, UPDATES)
    wh.point_to(GOLD, REPORT, path)
    return wh.table(GOLD, REPORT)
