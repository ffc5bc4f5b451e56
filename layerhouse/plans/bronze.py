"""Loading the raw (bronze) layer from landed feed lines.

A feed load reads the landed lines once and never shuffles: every data
line is split and typed, and the typed lines are written into a new version
folder, split by outcome, while ``DataFrame.observe`` counts lines and
outcomes in the same job.  The rejected part goes to the quarantine table;
the raw table is switched to the accepted part only when the feed has files
and its rejects stay within ``max_errors``.  A feed with too many rejects or
no file fails and its table keeps its old rows.  ``load_bronze`` types all
six feeds in that single pass and commits them in fixed order (CRM, then
ERP), stops at the first failure, marks later feeds skipped and records
every step in the run log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from layerhouse.functions.timing import elapsed_seconds, timer_message
from layerhouse.sources.conform import classify
from layerhouse.sources.landed import data_lines, feed_name, for_feed
from layerhouse.specs import TABLES, TableSpec, feed_spec
from layerhouse.warehouse import LEDGER_TABLE, LOG_SCHEMA, LOG_TABLE, REJECTS_TABLE, Warehouse, version_id

DEFAULT_MAX_ERRORS = 10

# What a failing Spark job or catalog call raises.
SPARK_ERRORS = (PySparkException, Py4JError)


class FeedLoadError(RuntimeError):
    """A feed could not be loaded; carries an error condition and SQL state."""

    def __init__(self, message: str, condition: str, state: str):
        super().__init__(message)
        self.condition = condition
        self.state = state


@dataclass
class StepResult:
    step: int
    spec: TableSpec
    status: str
    started_at: dt.datetime
    ended_at: dt.datetime
    rows_loaded: int | None
    rows_rejected: int | None
    error_condition: str | None = None
    error_state: str | None = None
    message: str | None = None


def local_now() -> dt.datetime:
    """Local wall-clock time without a zone, as the run log stores it."""
    return dt.datetime.now().replace(tzinfo=None)


def classified_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Every data line of ``feed``'s files, typed, with its reject reason."""
    spec = feed_spec(feed)
    return classify(data_lines(for_feed(lines, feed)), spec, keep=("file_path", "line_no", "feed"))


def load_feed(wh: Warehouse, lines: DataFrame, feed: str, max_errors: int | None = DEFAULT_MAX_ERRORS,
              run_id: str | None = None, step: int = 1, log: bool = True) -> StepResult:
    """Fully reload the raw table of ``feed`` from all its landed files.

    One pass types every data line and writes it into a new version folder,
    split by outcome, counting lines and outcomes on the way
    (``stage_feeds``).  The rejected part is appended to the quarantine with
    file, line number and reason.  With more than ``max_errors`` rejects
    (``None``: no limit), or when the feed has no file, the load fails and
    the table keeps its rows; otherwise the table is switched to the accepted
    part (``commit_feed``).  A run-log row is appended either way.  Raises
    ``FeedLoadError`` or the Spark error on failure, after logging it.
    """
    spec = feed_spec(feed)
    run_id = run_id or new_run_id()
    started = local_now()
    wh.ensure_ops()
    try:
        stage, counts = stage_feeds(wh, for_feed(lines, feed), (spec,))
        record_reload(wh, stage, lines, (spec,), run_id)
        result = commit_feed(wh, stage, spec, counts[feed], max_errors, run_id, step, started)
    except SPARK_ERRORS as e:
        if log:
            append_log(wh, run_id, [failed_step(step, spec, started, e)])
        raise
    if log:
        append_log(wh, run_id, [result])
    if result.status == "failed":
        raise FeedLoadError(result.message, result.error_condition, result.error_state)
    return result


def failed_step(step: int, spec: TableSpec, started: dt.datetime, error: Exception) -> StepResult:
    """The log entry of a step that ended in a Spark error."""
    condition, state = ((error.getCondition(), error.getSqlState()) if isinstance(error, PySparkException)
                        else (None, None))
    return StepResult(step, spec, "failed", started, local_now(), 0, 0, condition or "SPARK_ERROR", state, str(error))


def new_run_id() -> str:
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def append_log(wh: Warehouse, run_id: str, results: list[StepResult]) -> None:
    """Append run-log rows; elapsed time counts second boundaries crossed."""
    rows = [(run_id, r.step, r.spec.source_system, r.spec.name, r.status, r.started_at, r.ended_at,
             None, r.rows_loaded, r.rows_rejected, r.error_condition, r.error_state,
             r.message if r.message is not None else None)
            for r in results]
    df = wh.spark.createDataFrame(rows, LOG_SCHEMA)
    secs = elapsed_seconds("started_at", "ended_at")
    df = df.withColumn("elapsed_seconds", secs).withColumn(
        "message", F.coalesce(F.col("message"),
                              F.when(F.col("status") == "ok", timer_message(secs))))
    wh.ensure_ops()
    wh.append(df, "ops", LOG_TABLE)


def load_bronze(wh: Warehouse, lines: DataFrame, max_errors: int | None = DEFAULT_MAX_ERRORS,
                on_error: str = "raise", run_id: str | None = None) -> DataFrame:
    """Reload all six raw tables in fixed order and return this run's log rows.

    All feeds are typed in one pass over the landed lines and staged,
    split by feed and outcome, while their lines and outcomes are counted;
    the first step's time includes that pass.  If the pass itself fails, the
    feeds are typed one by one instead, up to the failing one.  The tables
    are then committed one by one in load order (CRM, then ERP): a feed
    without files or with more than ``max_errors`` rejects, or whose table
    can't be switched, fails and ends the run.  Its table keeps its old rows,
    earlier tables stay loaded, and later ones are logged ``skipped`` and
    left untouched, their staged rows unused.  ``on_error="raise"`` re-raises
    after logging; ``"report"`` returns the log instead.
    """
    if on_error not in ("raise", "report"):
        raise ValueError("on_error must be 'raise' or 'report'")
    run_id = run_id or new_run_id()
    wh.ensure_ops()
    started = local_now()
    failure: Exception | None = None
    try:
        stage, counts = stage_feeds(wh, lines)
        record_reload(wh, stage, lines, TABLES, run_id)
    except SPARK_ERRORS:
        stage, counts = None, {}
    for step, spec in enumerate(TABLES, start=1):
        if failure is not None:
            break
        try:
            if stage is None:
                load_feed(wh, lines, spec.feed, max_errors, run_id, step)
                continue
            result = commit_feed(wh, stage, spec, counts[spec.feed], max_errors, run_id, step, started)
            if result.status == "failed":
                failure = FeedLoadError(result.message, result.error_condition, result.error_state)
        except (*SPARK_ERRORS, FeedLoadError) as e:
            failure = e
            if stage is None:
                continue
            result = failed_step(step, spec, started, e)
        append_log(wh, run_id, [result])
        started = result.ended_at
    if failure is not None:
        now = local_now()
        reached = wh.log().where(F.col("run_id") == run_id).select(F.max("step")).first()[0]
        append_log(wh, run_id, [StepResult(step, spec, "skipped", now, now, None, None)
                                for step, spec in enumerate(TABLES, start=1) if step > reached])
        if on_error == "raise":
            raise failure
    return wh.log().where(F.col("run_id") == run_id)


def stage_feeds(wh: Warehouse, lines: DataFrame, specs=TABLES) -> tuple[str, dict[str, dict[str, int]]]:
    """Type every landed line of the feeds of ``specs`` in one job; return the stage folder and counts.

    Counts per feed: ``lines`` (all lines, headers included), ``accepted``
    and ``rejected`` data lines.
    """
    from layerhouse.sources.conform import classify_feeds
    from layerhouse.sources.landed import with_text

    outcomes = Observation(f"outcomes_{uuid.uuid4().hex[:8]}")
    read = with_text(lines).withColumn("_data", (F.col("line_no") > 1) & (F.col("text") != ""))
    typed = classify_feeds(read, specs, keep=("file_path", "line_no", "feed", "_data"))
    bad = F.col("reject_reason").isNotNull()
    data = F.col("_data")
    metrics = []
    for s in specs:
        mine = F.col("feed") == s.feed
        metrics += [F.count_if(mine).alias(f"{s.feed}.lines"),
                    F.count_if(mine & data & ~bad).alias(f"{s.feed}.accepted"),
                    F.count_if(mine & data & bad).alias(f"{s.feed}.rejected")]
    staged = (typed.observe(outcomes, *metrics)
              .where(data & F.col("known")).drop("_data", "known")
              .withColumn("line", F.when(bad, F.col("line")))
              .withColumn("outcome", F.when(bad, F.lit("rejected")).otherwise(F.lit("accepted"))))
    stage = wh.new_version("bronze", "_feeds")
    staged.write.partitionBy("feed", "outcome").mode("errorifexists").parquet(stage)
    m = outcomes.get
    counts = {s.feed: {k: int(m[f"{s.feed}.{k}"]) for k in ("lines", "accepted", "rejected")} for s in specs}
    return stage, counts


def commit_feed(wh: Warehouse, stage: str, spec: TableSpec, counts: dict[str, int], max_errors: int | None,
                run_id: str, step: int, started: dt.datetime) -> StepResult:
    """Quarantine a staged feed's rejects and switch its table to the accepted rows, if it passes."""
    accepted, rejected = counts["accepted"], counts["rejected"]
    if rejected:
        rows = wh.spark.read.parquet(f"{stage}/feed={spec.feed}/outcome=rejected")
        wh.append(rows.select(F.lit(run_id).alias("run_id"), F.lit(spec.name).alias("table_name"),
                              "file_path", "line_no", F.lit(spec.feed).alias("feed"), "reject_reason", "line"),
                  "ops", REJECTS_TABLE)
    if counts["lines"] == 0:
        return StepResult(step, spec, "failed", started, local_now(), 0, rejected, "FEED_NOT_FOUND", "42K03",
                          f"no landed file named {spec.file_name}")
    if max_errors is not None and rejected > max_errors:
        return StepResult(step, spec, "failed", started, local_now(), 0, rejected, "TOO_MANY_REJECTS", "22000",
                          f"{rejected} rejected lines in {spec.file_name} exceed the limit of {max_errors}")
    # Without an accepted line there is no such folder, and the table is empty.
    wh.point_to("bronze", spec.name, f"{stage}/feed={spec.feed}/outcome=accepted")
    return StepResult(step, spec, "ok", started, local_now(), accepted, rejected)


def record_reload(wh: Warehouse, stage: str, lines: DataFrame, specs: Sequence[TableSpec], run_id: str) -> None:
    """List the files that a staged reload has read, before any table is switched to it.

    The entries name the staged version, so they count for a table from the
    moment it stands on that version, and never if the load stops before.
    """
    names = F.create_map(*(F.lit(x) for s in specs for x in (s.feed, f"bronze.{s.name}")))
    files = lines.withColumn("feed", feed_name("file_path")).groupBy("feed", "file_path").agg(F.min("arrived_at").alias("arrived_at"))
    staged = wh.spark.read.option("basePath", stage).schema("file_path string, feed string, outcome string").parquet(stage)
    counts = staged.groupBy("feed", "file_path").agg(
        F.count_if(F.col("outcome") == "accepted").alias("rows_accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"))
    rows = files.where(F.col("feed").isin(*(s.feed for s in specs))).join(counts, ["feed", "file_path"], "left")
    wh.append(rows.fillna(0, ["rows_accepted", "rows_rejected"]).withColumns(
        {"run_id": F.lit(run_id), "target": names[F.col("feed")], "version": F.lit(version_id(stage))}),
        "ops", LEDGER_TABLE)


def run_summary(log: DataFrame) -> DataFrame:
    """One row per run: steps by status, row totals and the run's elapsed seconds."""
    return (log.groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").cast("int").alias("feeds_ok"),
        F.count_if(F.col("status") == "failed").cast("int").alias("feeds_failed"),
        F.count_if(F.col("status") == "skipped").cast("int").alias("feeds_skipped"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        elapsed_seconds(F.min("started_at"), F.max("ended_at")).alias("elapsed_seconds"),
    ))


def pending_files(wh: Warehouse, lines: DataFrame, feed: str, target: str) -> DataFrame:
    """Landed files of ``feed`` not yet applied to ``target``: ``file_path, arrived_at``.

    One row per file, stored once so that the set stays fixed while the load
    records its own progress in the ledger.
    """
    from layerhouse.operators.joins import materialize

    done = wh.ledger(target).select("file_path").distinct()
    files = for_feed(lines, feed).groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    return materialize(files.join(done, "file_path", "left_anti"))


def apply_files(wh: Warehouse, lines: DataFrame, feed: str, target: str, run_id: str,
                files: DataFrame | None = None) -> DataFrame:
    """Type the lines of the pending files of ``feed``; quarantine their rejects per file.

    Returns the classified lines of those files, typed once and stored; a
    large file is typed by many tasks.  Quarantine rows are written per
    landed file, so repeating the step for a file replaces its rows.
    """
    from layerhouse.operators.joins import join_keys, materialize

    spec = feed_spec(feed)
    if files is None:
        files = pending_files(wh, lines, feed, target)
    file_lines = join_keys(for_feed(lines, feed), F.col("file_path") == F.col("_pending"),
                           files.select(F.col("file_path").alias("_pending")), "left_semi")
    dealt = data_lines(file_lines).repartition(wh.spark.sparkContext.defaultParallelism, "file_path", "line_no")
    classified = materialize(classify(dealt, spec, keep=("file_path", "line_no", "feed")))
    rejected = (classified.where(F.col("reject_reason").isNotNull())
                .select(F.lit(run_id).alias("run_id"), F.lit(target).alias("table_name"),
                        "file_path", "line_no", "feed", "reject_reason", "line"))
    wh.ensure_ops()
    wh.write_per_file(rejected, "ops", REJECTS_TABLE, ["table_name", "file_path"])
    return classified


def record_files(wh: Warehouse, files: DataFrame, classified: DataFrame, feed: str, target: str,
                 run_id: str) -> None:
    """Add the applied files to the ledger with their accepted and rejected line counts."""
    layer, table = target.split(".")
    version = version_id(wh.table_location(layer, table)) if layer == "bronze" else None
    per_file = classified.groupBy("file_path").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("rows_accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"))
    rows = (files.join(per_file, "file_path", "left")
            .select(F.lit(run_id).alias("run_id"), F.lit(target).alias("target"),
                    F.lit(version).cast("string").alias("version"), F.lit(feed).alias("feed"), "file_path", "arrived_at",
                    F.coalesce("rows_accepted", F.lit(0)).cast("bigint").alias("rows_accepted"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))
    wh.write_per_file(rows, "ops", LEDGER_TABLE, ["target", "file_path"])


def load_new_files(wh: Warehouse, lines: DataFrame, feeds=None, run_id: str | None = None) -> DataFrame:
    """Append the landed files not loaded before to their raw tables; return this run's ledger rows.

    For each feed (in load order, or only those in ``feeds``), files missing
    from the ledger are typed, their rejects quarantined and their accepted
    rows stored in the raw table under one folder per file, then recorded in
    the ledger.  A file is never loaded twice: a run stopped after storing a
    file but before recording it rewrites the same folder when resumed.
    There is no reject limit.
    """
    run_id = run_id or new_run_id()
    wh.ensure_ops()
    for step, spec in enumerate(TABLES, start=1):
        if feeds is not None and spec.feed not in feeds:
            continue
        started = local_now()
        target = f"bronze.{spec.name}"
        files = pending_files(wh, lines, spec.feed, target)
        if files.isEmpty():
            continue
        classified = apply_files(wh, lines, spec.feed, target, run_id, files)
        obs = Observation(f"files_{spec.feed}_{uuid.uuid4().hex[:8]}")
        counted = classified.observe(obs, F.count_if(F.col("reject_reason").isNull()).alias("a"),
                                     F.count_if(F.col("reject_reason").isNotNull()).alias("r"))
        wh.write_per_file(counted.where(F.col("reject_reason").isNull()), "bronze", spec.name, ["file_path"])
        record_files(wh, files, classified, spec.feed, target, run_id)
        append_log(wh, run_id, [StepResult(step, spec, "ok", started, local_now(),
                                           int(obs.get["a"]), int(obs.get["r"]))])
    return wh.ledger().where(F.col("run_id") == run_id)
