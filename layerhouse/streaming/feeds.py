"""Streams of landed feed lines into the raw and cleaned tables.

The source is a landing folder of parquet line files (``file_path, line_no,
line, arrived_at``), each landed CSV file arriving whole within one of them.
Spark's file source hands new files to micro-batches oldest first and records
which files each batch held in the query's checkpoint, so a restarted query
resumes where it stopped.  Every micro-batch is applied file by file: rows
are stored under one folder per landed file and the file is recorded in the
ledger last, so a replayed batch rewrites the same folders and skips files
already recorded.  The combination is exactly-once per landed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from layerhouse.plans import bronze, silver
from layerhouse.warehouse import Warehouse

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
])


def landed_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the line files dropped into ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, each_batch, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _as_lines(batch: DataFrame) -> DataFrame:
    """Micro-batches of raw CSV text are numbered first; line-table batches pass as they are."""
    from layerhouse.sources.landed import number_lines

    return number_lines(batch) if "_block" in batch.columns else batch


def start_feed_ingest(wh: Warehouse, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every landed file of the stream to its raw table, quarantining bad lines.

    ``stream`` is ``landed_line_stream`` (line files) or
    ``sources.landed.landed_file_stream`` (CSV files).  No reject limit
    applies.  A re-sent file is a new file and is loaded again; the same file
    replayed is not.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.load_new_files(wh, _as_lines(batch), run_id=f"stream-batch-{batch_id}")

    return _start(stream, each_batch, checkpoint, f"feed_ingest_{wh.prefix}".rstrip("_"), available_now)


def start_customer_upsert(wh: Warehouse, stream: DataFrame, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Merge every landed customer delivery of the stream into the cleaned customers."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        silver.upsert_customers(wh, _as_lines(batch), run_id=f"stream-batch-{batch_id}")

    return _start(stream, each_batch, checkpoint, f"customer_upsert_{wh.prefix}".rstrip("_"), available_now)


def file_outcomes(wh: Warehouse) -> DataFrame:
    """Per landed file loaded into a raw table: feed, arrival, data lines and outcomes."""
    from pyspark.sql import functions as F

    led = wh.ledger().where(F.col("target").startswith("bronze."))
    return led.select("file_path", "feed", "arrived_at",
                      (F.col("rows_accepted") + F.col("rows_rejected")).alias("data_lines"),
                      "rows_accepted", "rows_rejected")
