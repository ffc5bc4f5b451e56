"""The warehouse: layers as catalog namespaces, tables as parquet folders.

``Warehouse(spark, location, prefix)`` owns the namespaces ``bronze``,
``silver`` and ``ops`` (run log, quarantine and file ledger), each named
``<prefix><layer>`` in the session catalog so that several warehouses can
share one catalog.  Presentation tables go to ``gold``, which a reset leaves
as it is.  Tables are external parquet tables whose data lives under
``location``.

A full overwrite never deletes the rows it replaces before the new ones are
safe: the new rows are written to a fresh version folder and the table is
then pointed at it with ``ALTER TABLE ... SET LOCATION``, a catalog-only
change.  A write that fails part-way leaves the table on its old rows, and a
table can be rebuilt from a query that reads it.  Superseded version folders
are left in place for a retention job; the library never deletes data.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.operators.joins import join_keys
from layerhouse.specs import GOLD, LAYERS, OPS, TABLES

LOG_TABLE = "load_log"
REJECTS_TABLE = "load_rejects"
LEDGER_TABLE = "loaded_files"

# One row per attempted feed step of a load run.
LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("source_system", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()), T.StructField("elapsed_seconds", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    T.StructField("error_condition", T.StringType()), T.StructField("error_state", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Quarantined feed lines with the first rule each one breaks.
REJECTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("reject_reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Landed files applied to a table (``target``).  An entry with a ``version`` counts only while the
# table stands on that version of its rows, so it takes effect with the switch of the table itself.
LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("file_path", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("rows_accepted", T.LongType()), T.StructField("rows_rejected", T.LongType()),
])

OPS_TABLES = {LOG_TABLE: LOG_SCHEMA, REJECTS_TABLE: REJECTS_SCHEMA, LEDGER_TABLE: LEDGER_SCHEMA}


def version_id(path: str) -> str:
    """The name of the version folder that ``path`` lies in."""
    return re.findall(r"/(v\d{8}T\d{6}-[0-9a-f]{8})(?=/|$)", path)[-1]


def landed_key(*columns: str) -> Column:
    """Name of the folder that holds one landed file's rows."""
    return F.sha2(F.concat_ws("\u0001", *columns), 256)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


class Warehouse:
    """Bronze, silver and ops namespaces of one warehouse."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix

    # ----- names ---------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def new_version(self, layer: str, table: str) -> str:
        """A fresh folder for a new version of the table's rows."""
        return self._new_version(layer, table)

    def point_to(self, layer: str, table: str, path: str) -> None:
        """Switch the table to the rows stored at ``path`` (a catalog-only change)."""
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")

    def _new_version(self, layer: str, table: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.location}/{self.namespace(layer)}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"

    # ----- catalog -------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}")

    def reset(self) -> None:
        """Drop this warehouse's bronze, silver and ops namespaces and recreate them empty.

        Only the three namespaces named with this warehouse's prefix are
        touched; any other namespace in the catalog is left as it is.
        """
        for layer in (*LAYERS, OPS):
            self.spark.sql(f"DROP NAMESPACE IF EXISTS `{self.namespace(layer)}` CASCADE")
        self.ensure_namespaces()

    def ensure_namespaces(self) -> None:
        for layer in (*LAYERS, OPS):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(layer)}` "
                           f"LOCATION '{self.location}/{self.namespace(layer)}'")

    def create_table(self, layer: str, table: str, ddl: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({ddl}) USING parquet "
                       f"OPTIONS (recursiveFileLookup 'true') "
                       f"LOCATION '{self._new_version(layer, table)}'")

    def create_tables(self, layer: str) -> None:
        """Drop and recreate the six tables of ``layer`` empty.

        Cleaned tables carry the audit column last, defaulting to the local
        load time when an insert leaves it out.
        """
        self.ensure_namespaces()
        if layer == "silver":
            self.forget_files([f"silver.{spec.name}" for spec in TABLES])
        for spec in TABLES:
            self.create_table(layer, spec.name, spec.ddl(with_audit=(layer == "silver")))

    def forget_files(self, targets: Sequence[str]) -> None:
        """Drop the ledger's entries for tables whose rows no longer come from them, and outdated ones."""
        if not self.exists(OPS, LEDGER_TABLE):
            return
        gone = F.col("target").isin(*targets)
        if not self.ledger().where(gone).isEmpty():
            self.overwrite(self.ledger().where(~gone), OPS, LEDGER_TABLE)

    def ensure_ops(self) -> None:
        """Create the run log, quarantine and ledger tables unless present."""
        self.ensure_namespaces()
        for table, schema in OPS_TABLES.items():
            if not self.exists(OPS, table):
                self.create_table(OPS, table, _ddl(schema))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    # ----- writes --------------------------------------------------------
    def _conformed(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        schema = self.table(layer, table).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def overwrite(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the table's rows with ``df``, keeping its schema; safe to repeat.

        Columns bind by name and are cast to the table's types.  The rows are
        written to a new version folder first; only a finished write moves the
        table to it.
        """
        path = self._new_version(layer, table)
        self._conformed(df, layer, table).write.mode("errorifexists").parquet(path)
        self.point_to(layer, table, path)

    def ensure_presentation(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(GOLD)}` "
                       f"LOCATION '{self.location}/{self.namespace(GOLD)}'")

    def write_presentation(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a presentation table, created with the columns of ``df``, and read it back."""
        self.ensure_presentation()
        if not self.exists(GOLD, table):
            self.create_table(GOLD, table, _ddl(df.schema))
        self.overwrite(df, GOLD, table)
        return self.table(GOLD, table)

    def table_location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def write_per_file(self, df: DataFrame, layer: str, table: str, key: Sequence[str]) -> None:
        """Store ``df`` under one folder per landed file, replacing that file's earlier rows.

        ``key`` names the columns identifying the landed file (and, where the
        table is shared, the target).  Writing the same file again replaces
        its folder instead of adding rows, so a repeated or resumed load of a
        file is exactly-once.  The table reads all folders as one, with its
        declared columns only.
        """
        file_key = landed_key(*key)
        schema = self.table(layer, table).schema
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                        file_key.alias("landed_file"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landed_file").parquet(self.table_location(layer, table)))
        self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")

    def compact(self, layer: str, table: str, files: int | None = None) -> None:
        """Rewrite a table's rows as a new version with fewer, larger files.

        File-by-file loads leave one folder per landed file; compacting between
        runs keeps reads fast.  A file's rows move only if the ledger lists the
        file: those of a load stopped before that are left to its next run.
        The ledger names the same files for the new version before the table
        is switched to it.
        """
        rows, path, target = self.table(layer, table), self._new_version(layer, table), f"{layer}.{table}"
        names = rows.columns
        if layer == "bronze" or table == REJECTS_TABLE:
            listed = self.ledger(target if layer == "bronze" else None)
            keys = listed.select(landed_key(*(["file_path"] if layer == "bronze" else ["target", "file_path"]))
                                 .alias("_listed")).distinct()
            rows = rows.withColumn("_file", F.regexp_extract("_metadata.file_path", "/landed_file=([0-9a-f]{64})/", 1))
            whole = rows.where(F.col("_file") == "")
            rows = whole.unionByName(join_keys(rows.where(F.col("_file") != ""), F.col("_file") == F.col("_listed"),
                                               keys, "left_semi")).select(*names)
        rows = self._conformed(rows, layer, table)
        (rows.repartition(files) if files else rows).write.mode("errorifexists").parquet(path)
        if layer == "bronze":
            self.append(listed.withColumn("version", F.lit(version_id(path))), OPS, LEDGER_TABLE)
        self.point_to(layer, table, path)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Append ``df``; columns bind by name and existing rows stay."""
        self._conformed(df, layer, table).write.insertInto(f"{self.namespace(layer)}.{table}")

    def insert_columns(self, df: DataFrame, layer: str, table: str,
                       columns: Sequence[str] | None = None) -> None:
        """``INSERT INTO t (columns) SELECT ...``: omitted columns take their defaults.

        This is how cleaned rows get their load-time stamp: one value of
        ``localtimestamp()`` per statement.
        """
        columns = list(columns or df.columns)
        view = f"_insert_{uuid.uuid4().hex[:12]}"
        df.select(*columns).createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(f"INSERT INTO {self.name(layer, table)} ({cols}) SELECT {cols} FROM `{view}`")
        finally:
            self.spark.catalog.dropTempView(view)

    # ----- ops tables ----------------------------------------------------
    def log(self) -> DataFrame:
        self.ensure_ops()
        return self.table(OPS, LOG_TABLE)

    def rejects(self) -> DataFrame:
        self.ensure_ops()
        return self.table(OPS, REJECTS_TABLE)

    def ledger(self, target: str | None = None) -> DataFrame:
        """Landed files whose rows stand in their table now, for one ``target`` such as ``bronze.crm_cust_info`` or all."""
        self.ensure_ops()
        entries = self.table(OPS, LEDGER_TABLE)
        targets = [target] if target else [f"bronze.{s.name}" for s in TABLES]
        now = F.col("version").isNull()
        for name in targets:
            layer, table = name.split(".")
            if layer == "bronze" and self.exists(layer, table):
                now |= (F.col("target") == name) & (F.col("version") == version_id(self.table_location(layer, table)))
        return entries.where(now & (F.col("target") == target if target else F.lit(True)))

    def table_counts(self) -> DataFrame:
        """Rows of every raw and cleaned table: ``layer, table_name, rows``."""
        parts = [self.table(layer, spec.name).groupBy().count()
                 .select(F.lit(layer).alias("layer"), F.lit(spec.name).alias("table_name"),
                         F.col("count").alias("rows"))
                 for layer in LAYERS for spec in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def describe_columns(self, layer: str) -> DataFrame:
        """Catalog view of a layer: ``table_name, position, column_name, data_type``."""
        rows = []
        for spec in TABLES:
            for i, f in enumerate(self.table(layer, spec.name).schema.fields, start=1):
                rows.append((spec.name, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string")

