"""Facts about landed files derived from their lines.

All per-file figures are aggregations with partial aggregation before the
shuffle, so a file holding a third of all lines still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.joins import join_keys, lookup_join, materialize
from layerhouse.sources.landed import feed_name

_DROP_DATE = r"(^|/)source_(crm|erp)/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: ``file_path, arrived_at, feed, line_count``."""
    return (lines.groupBy("file_path")
            .agg(F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("line_count"))
            .withColumn("feed", feed_name("file_path")))


def late_files(lines: DataFrame) -> DataFrame:
    """Files whose UTC arrival date is a day or more after the drop date in their path."""
    f = landed_files(lines)
    drop = F.try_to_date(F.nullif(F.regexp_extract("file_path", _DROP_DATE, 3), F.lit("")), "yyyy-MM-dd")
    days = F.datediff(utc_date(F.col("arrived_at")), F.col("drop_date"))
    return (f.select("file_path", drop.alias("drop_date"), "arrived_at")
            .withColumn("days_late", days.cast("int"))
            .where(F.col("days_late") >= 1))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: feed file name, line count and two independent 64-bit content hashes.

    Each line contributes hashes of ``(line_no, line)``, combined by XOR,
    which is independent of row order; a ``(file_path, line_no)`` pair occurs
    once, so no line cancels another.
    """
    h1 = F.xxhash64(F.lit("fp-1"), "line_no", "line")
    h2 = F.xxhash64(F.lit("fp-2"), "line_no", "line")
    return (lines.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("line_count"),
        F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2"))
        .withColumn("file_name", F.regexp_extract("file_path", r"([^/]*)\z", 1)))


def resent_files(lines: DataFrame) -> DataFrame:
    """Files repeating an earlier delivery of the same feed line for line.

    Files with equal file name, line count and fingerprint form a group whose
    earliest member (by arrival, then path) is the original.  Each later
    member is then compared line by line with its original only, never with
    every other member, and kept when all its lines match exactly.  The
    per-file table is computed once; only the lines of candidate files and
    their originals take part in the comparison, selected through a
    size-checked semi-join rather than a shuffle of all lines.
    """
    fp = materialize(file_fingerprints(lines))
    group = ["file_name", "line_count", "h1", "h2"]
    first = F.min(F.struct("arrived_at", "file_path"))
    originals = fp.groupBy(*group).agg(first.getField("file_path").alias("original_path"))
    candidates = materialize(fp.join(originals, group)
                             .where(F.col("file_path") != F.col("original_path"))
                             .select("file_path", "original_path", "arrived_at", "line_count"))
    mine = join_keys(lines, F.col("file_path") == F.col("_c"),
                     candidates.select(F.col("file_path").alias("_c")), "left_semi")
    theirs = join_keys(lines, F.col("file_path") == F.col("_o"),
                       candidates.select(F.col("original_path").alias("_o")).distinct(), "left_semi")
    pairs = lookup_join(mine.select("file_path", "line_no", F.col("line").alias("_mine")),
                        candidates, "file_path", "inner")
    other = theirs.select(F.col("file_path").alias("original_path"), "line_no", F.col("line").alias("_theirs"))
    matched = (pairs.join(other, ["original_path", "line_no"])
               .where(F.col("_mine") == F.col("_theirs"))
               .groupBy("file_path", "original_path", "arrived_at", "line_count")
               .agg(F.count(F.lit(1)).alias("_same")))
    return (matched.where(F.col("_same") == F.col("line_count"))
            .select("file_path", "original_path", "arrived_at"))
