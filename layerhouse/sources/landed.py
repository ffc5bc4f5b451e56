"""Landed CSV files held line by line.

A landed line table has one row per physical line:
``file_path STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP``, with
``line_no`` counting from 1 within its file.  The loaders read it the way a
positional bulk CSV load reads a file: line 1 is a header and is skipped
whatever it says, one trailing carriage return is dropped, blank lines are
skipped, and a line splits at every comma with quotes, spaces and tabs kept
as data.  Every step is a per-row expression, so parsing never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feed_name(file_path: Column | str) -> Column:
    """File name without folders and without ``.csv``: the feed it belongs to."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    name = F.substring_index(p, "/", -1)
    return F.when(name.endswith(".csv"), F.substring(name, F.lit(1), F.length(name) - 4)).otherwise(name)


def for_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of the files named ``<feed>.csv``; the predicate reaches the parquet scan."""
    name = f"{feed}.csv"
    return lines.where((F.col("file_path") == name) | F.col("file_path").endswith("/" + name))


def with_text(lines: DataFrame) -> DataFrame:
    """Every landed line with ``feed`` and ``text``, the line without one trailing carriage return."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return lines.withColumn("text", text).withColumn("feed", feed_name("file_path"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of landed files with ``feed`` and ``text`` added.

    ``text`` is the line without one trailing carriage return; headers
    (``line_no`` 1) and lines empty after that are dropped.
    """
    return with_text(lines.where(F.col("line_no") > 1)).where(F.col("text") != "")


def split_fields(text: Column | str) -> Column:
    """Split at every comma, keeping empty trailing fields; an empty field is null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(t, ",", -1), lambda x: F.nullif(x, F.lit("")))


def _text_reader(reader, recursive: bool):
    reader = reader.option("lineSep", "\n")
    return reader.option("recursiveFileLookup", "true") if recursive else reader


def _with_positions(text: DataFrame, row_ids: bool = True) -> DataFrame:
    cols = [F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line")]
    if row_ids:
        cols.append(F.monotonically_increasing_id().alias("_row"))
    return text.select(*cols)


def number_lines(raw: DataFrame) -> DataFrame:
    """Give lines read as text their exact line number within their file.

    ``raw`` holds ``file_path``, ``_block`` (start of the file split the line
    came from), ``arrived_at``, ``line`` and ``_row`` (a row id increasing
    in reading order within a task), which is added here when missing; it
    must then be taken right on the scan, as for a micro-batch.  A line's number is its position within
    its split plus the number of lines in the file's earlier splits: lines
    are counted per split (one row per split), summed in split order per
    file, and added back through a size-checked join.
    """
    from pyspark.sql import Window

    from layerhouse.operators.joins import lookup_join, materialize

    if "_row" not in raw.columns:
        raw = raw.withColumn("_row", F.monotonically_increasing_id())
    # Stored once: a second read of the files might split them elsewhere.
    raw = materialize(raw)
    blocks = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = lookup_join(raw, blocks.select("file_path", "_block", "_first", "_offset"),
                           ["file_path", "_block"], "inner")
    return numbered.select("file_path",
                           (F.col("_row") - F.col("_first") + F.col("_offset") + 1).alias("line_no"),
                           "line", "arrived_at")


def read_landed_files(spark, path: str, recursive: bool = True) -> DataFrame:
    """Landed CSV files under ``path`` as a line table with exact line numbers.

    Files are read as splittable text (lines end at ``\\n``; a carriage
    return stays part of its line), so a large file is read by many tasks,
    and ``number_lines`` numbers them.  ``arrived_at`` is the file's
    modification time.  A byte-order mark opening a file is dropped by the
    reader; it can only sit on the header line, which loads ignore.
    """
    return number_lines(_with_positions(_text_reader(spark.read, recursive).text(path)))


def landed_file_stream(spark, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw text lines of CSV files dropped under ``path``, oldest first.

    Each file is read whole within one micro-batch; ``number_lines`` applied
    to a micro-batch gives the same line table as ``read_landed_files``.
    """
    reader = _text_reader(spark.readStream, recursive=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_positions(reader.text(path), row_ids=False)
