"""Analyses along time and file order: gaps, sessions, spikes, stack traces, catalogs.

Ordered computations (running maxima, sessions, last-seen values) use the
bucketed scans of :mod:`loglens.operators.scans`, so a busy host or a very long
file never has to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import strip_trailing_ws
from loglens.operators import aggregates as agg
from loglens.operators import filters as flt
from loglens.operators import parse, scans
from loglens.sources import tables

# Lines per bucket of a file's line-number sequence.
LINE_BUCKET = 65_536
# Lines without a line number sort after all numbered lines of their file.
LAST = 9_223_372_036_854_775_807
GIB = 1024**3


def in_file_order(df: DataFrame) -> DataFrame:
    """Add ``_seq``: the line number, unknown numbers last; order is (_seq, line_id)."""
    return df.withColumn("_seq", F.coalesce(F.col("line_no"), F.lit(LAST)))


def line_bucket() -> Column:
    """Bucket of a line in that order; lines without a number are cut by their id."""
    unnumbered = F.when(F.col("line_no").isNull(), F.floor(F.col("line_id") / LINE_BUCKET)).otherwise(0)
    return F.struct(F.floor(F.col("_seq") / LINE_BUCKET).alias("part"), unnumbered.alias("unnumbered"))


def timed_once(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """``cols`` of all well-formed lines with an event time, one row per line."""
    recs = parse.log_records(tables.read_log_lines(spark, tables_dir))
    recs = recs.where(F.col("well_formed") & F.col("event_ts").isNotNull())
    return parse.once(recs.select("line_id", *cols))


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose time is earlier than some line written before them in the same file."""
    recs = parse.log_records(tables.read_log_lines(spark, tables_dir))
    recs = parse.once(
        recs.where(F.col("well_formed") & F.col("file_name").isNotNull()).select("line_id", "file_name", "line_no", "time_ns")
    )
    scanned = scans.running_max_before(in_file_order(recs), ["file_name"], line_bucket(), ["_seq", "line_id"], "time_ns", "_prev_max")
    return scanned.where(F.col("_prev_max") > F.col("time_ns")).select(
        "line_id", "file_name", "line_no", (F.col("_prev_max") - F.col("time_ns")).alias("behind_ns")
    )


def lost_line_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of line numbers that no delivered line of a file has, below the file's greatest one."""
    lines = tables.read_log_lines(spark, tables_dir).where(F.col("file_name").isNotNull() & (F.col("line_no") >= 1))
    numbers = lines.select("file_name", "line_no").distinct()
    scanned = scans.running_max_before(numbers, ["file_name"], F.floor(F.col("line_no") / LINE_BUCKET), ["line_no"], "line_no", "_before")
    before = F.coalesce(F.col("_before"), F.lit(0))
    return scanned.where(F.col("line_no") - before > 1).select("file_name", (before + 1).alias("first_missing"), (F.col("line_no") - 1).alias("last_missing"))


def continuations(lines: DataFrame, *cols: Column) -> DataFrame:
    """``line_id, _seq, head_line_id`` and ``cols`` of each stack-trace line that follows another line of its file.

    The head is the nearest earlier line that is no continuation, well-formed or not.  Files are put in
    order without their texts; ``cols`` should be short.
    """
    value = F.col("value")
    is_cont = (strip_trailing_ws(value) != "") & (value.rlike(r"^\s") | value.startswith("Caused by:"))
    narrow = parse.once(lines.select("line_id", "file_name", "line_no", F.coalesce(is_cont, F.lit(False)).alias("_cont"), *cols))
    head = F.when(~F.col("_cont"), F.col("line_id"))
    anchored = scans.last_value_through(in_file_order(narrow), ["file_name"], line_bucket(), ["_seq", "line_id"], head, "head_line_id")
    return anchored.where(F.col("_cont") & F.col("head_line_id").isNotNull()).drop("_cont", "file_name", "line_no")


def assemble_multiline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack-trace continuation lines joined to the well-formed line they follow."""
    lines = tables.read_log_lines(spark, tables_dir).where(F.col("file_name").isNotNull())
    conts = scans.materialize(continuations(lines))
    heads = conts.select(F.col("head_line_id").alias("line_id"), F.lit(0).cast("long").alias("_seq"), "head_line_id").distinct()
    # Texts are fetched only for lines of records that have continuations.
    recs = parse.log_records(lines.select("line_id", "file_name", "value").join(conts.unionByName(heads), "line_id"))
    is_head = F.col("line_id") == F.col("head_line_id")
    part = F.struct((~is_head).alias("_follows"), "_seq", "line_id", strip_trailing_ws(F.col("value")).alias("_text"))
    # A set, since a line may have been delivered more than once.
    grouped = recs.groupBy("head_line_id", "file_name").agg(
        F.max(is_head & F.col("well_formed")).alias("_sound"), F.array_sort(F.collect_set(part)).alias("_parts")
    )
    return grouped.where("_sound").select(
        "head_line_id", "file_name", F.size("_parts").alias("n_lines"), F.array_join(F.transform("_parts", lambda p: p["_text"]), "\n").alias("text")
    )


def error_incidents(spark: SparkSession, tables_dir: str, gap_seconds: int = 60, min_errors: int = 3) -> DataFrame:
    """Per host, runs of error lines no more than ``gap_seconds`` apart, with at least ``min_errors``."""
    errs = timed_once(spark, tables_dir, "host", "event_ts", "level").where(flt.is_error(F.col("level")))
    labelled = scans.gap_sessions(errs, ["host"], "event_ts", gap_seconds, "line_id", out="start_ts")
    out = labelled.groupBy("host", "start_ts").agg(F.max("event_ts").alias("end_ts"), F.count("*").alias("n_errors"))
    return out.where(F.col("n_errors") >= min_errors)


def thread_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Per host and thread, bursts of lines separated by more than ``gap_seconds`` of event-time silence.

    The whole-table counterpart of the streaming sessions: every well-formed
    dated line counts, however late it arrived.  ``session_end`` is the last
    event time plus the gap.
    """
    recs = timed_once(spark, tables_dir, "host", "thread", "event_ts")
    labelled = scans.gap_sessions(recs, ["host", "thread"], "event_ts", gap_seconds, "line_id", bucket_seconds=600)
    out = labelled.groupBy("host", "thread", "session_start").agg(F.max("event_ts").alias("_last"), F.count("*").alias("n_lines"))
    return out.select(
        "host", "thread", "session_start",
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("_last")).alias("session_end"), "n_lines",
    )


def error_spike_minutes(spark: SparkSession, tables_dir: str, factor: float = 3.0, min_errors: int = 3) -> DataFrame:
    """Host minutes with at least ``min_errors`` errors and ``factor`` times the host's daily mean per minute."""
    errs = timed_once(spark, tables_dir, "host", "event_ts", "event_date", "level").where(flt.is_error(F.col("level")))
    per_minute = errs.groupBy("host", "event_date", agg.truncate_ts("minute", F.col("event_ts")).alias("minute_ts")).agg(
        F.count("*").alias("n_errors")
    )
    # At most 1,440 minute rows per host and day: a bounded window.
    day = Window.partitionBy("host", "event_date")
    per_minute = per_minute.withColumn("day_mean", F.sum("n_errors").over(day) / F.lit(1440.0))
    return per_minute.where(
        (F.col("n_errors") >= min_errors) & (F.col("n_errors") >= F.lit(factor) * F.col("day_mean"))
    ).select("host", "minute_ts", "n_errors", "day_mean")


def minute_features(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Per marked host minute: line, error, WARN and distinct-thread counts of well-formed lines."""
    keys = marks.select("host", "minute_ts").distinct()
    recs = parse.log_records(lines).where(F.col("well_formed") & F.col("event_ts").isNotNull())
    recs = recs.withColumn("minute_ts", agg.truncate_ts("minute", F.col("event_ts")))
    recs = recs.join(keys, ["host", "minute_ts"], "left_semi")
    recs = parse.once(recs.select("line_id", "host", "minute_ts", "level", "thread"))
    feats = recs.groupBy("host", "minute_ts").agg(
        F.count("*").alias("n_lines"),
        F.sum(flt.is_error(F.col("level")).cast("long")).alias("n_errors"),
        F.sum((F.col("level") == "WARN").cast("long")).alias("n_warn"),
        F.count_distinct("thread").alias("n_threads"),
    )
    out = marks.join(feats, ["host", "minute_ts"], "left")
    return out.select(
        "mark_id",
        "host",
        "minute_ts",
        "is_incident",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_lines", "n_errors", "n_warn", "n_threads"]],
    )


def incident_minute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    marks = tables.read_table(spark, tables_dir, "incident_marks")
    return minute_features(tables.read_log_lines(spark, tables_dir), marks)


def file_catalog_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog files against files that delivered lines, with a finding per file."""
    catalog = tables.read_table(spark, tables_dir, "log_files").select(
        "file_name", F.lower(F.trim("status")).alias("status"), F.lit(True).alias("_in")
    )
    delivered = (
        tables.read_log_lines(spark, tables_dir)
        .where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.count_distinct("line_id").alias("_n"))
    )
    joined = catalog.join(delivered, "file_name", "full_outer")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    in_catalog = F.coalesce(F.col("_in"), F.lit(False))
    finding = (
        F.when(~in_catalog, F.lit("missing_from_catalog"))
        .when((F.col("status") == "deleted") & (n > 0), F.lit("deleted_with_lines"))
        .when((F.col("status") != "deleted") & (n == 0), F.lit("no_lines"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("file_name", in_catalog.alias("in_catalog"), n.alias("n_lines"), "status", finding.alias("finding"))


def archive_retention_candidates(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2027, 2, 25), history_days: int = 100, cap_bytes: int = 5 * GIB
) -> DataFrame:
    """Files to delete: older than the history, or beyond the per-host size cap (newest kept first).

    The catalog has one row per file, so a per-host running total over it is a
    small window (a host's files number its days times its rolls).
    """
    files = tables.read_table(spark, tables_dir, "log_files").where(F.lower(F.trim("status")) != "deleted")
    old = F.datediff(F.lit(as_of), F.col("log_date")) > history_days
    aged = files.where(old).select("file_name", "host", "log_date", F.lit("age").alias("reason"))
    kept = files.where(~old)
    w = Window.partitionBy("host").orderBy(F.desc("log_date"), F.desc("roll_index"), F.desc("file_name"))
    running = kept.withColumn(
        "_total", F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    running = running.withColumn("_over", F.max((F.col("_total") > cap_bytes).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sized = running.where(F.col("_over") == 1).select("file_name", "host", "log_date", F.lit("size").alias("reason"))
    return aged.unionByName(sized)
