"""Streams that keep a result table up to date with every micro-batch.

Each micro-batch writes a folder of its own in every table.  A batch that is repeated after a failure
writes the same folder anew and looks at the tables as earlier batches left them, so nothing is lost or
counted twice, and a stopped job goes on where it was.

Repeated deliveries of a line are equal in all columns.  Tables of lines are stored by day of arrival, so
a batch is compared only with the days it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import filters as flt
from loglens.operators import scans
from loglens.session import fresh_path, reliable_checkpoint
from loglens.sources import tables
from loglens.streaming import jobs

OPEN_SCHEMA = "line_id long, host string, window_us long"


def _earlier(spark: SparkSession, path: str, schema: str, number: int) -> DataFrame:
    """The rows of ``path`` that batches before ``number`` wrote."""
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(path).where(F.col("batch") < number)


def _all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _earlier(spark, path, schema, 1 << 62)


def store_new_lines(rows: DataFrame, path: str, number: int) -> DataFrame:
    """Stores the rows (with ``line_id`` and ``ingest_ts``) of lines that no earlier batch has stored, once each, and returns them."""
    spark = rows.sparkSession
    rows = reliable_checkpoint(rows.withColumn("day", F.to_date("ingest_ts")).dropDuplicates(["line_id"]))
    # A batch holds lines of a few days of arrival.
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    known = _earlier(spark, path, "line_id long, day date", number).where(F.col("day").isin(days))
    new = rows.join(known.select("line_id"), "line_id", "left_anti")
    new.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={number}")
    return spark.read.schema(rows.schema).parquet(f"{path}/batch={number}") if days else rows


def _run(spark: SparkSession, tables_dir: str, root: str, handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None) -> None:
    def each(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            handle(batch, number)

    writer = jobs.line_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(each)
    jobs.run_available(writer, f"{root}/checkpoint")


def stream_level_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Lines per level so far.  ``levels`` in ``work_dir`` gets a new version of the counts with every micro-batch."""
    root, schema = work_dir or fresh_path(spark, "stream-level-counts"), "level string, n_lines long"

    def count(batch: DataFrame, number: int) -> None:
        new = store_new_lines(jobs.leveled_lines(batch), f"{root}/lines", number).groupBy("level").agg(F.count("*").alias("n_lines"))
        before = _earlier(spark, f"{root}/levels", schema, number)
        last = before.agg(F.max("batch")).first()[0]
        counts = before.where(F.col("batch") == F.lit(last)).select("level", "n_lines").unionByName(new).groupBy("level").agg(F.sum("n_lines").alias("n_lines"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/levels/batch={number}")

    _run(spark, tables_dir, root, count, max_files_per_trigger)
    versions = _all(spark, f"{root}/levels", schema)
    return versions.where(F.col("batch") == F.lit(versions.agg(F.max("batch")).first()[0])).select("level", "n_lines")


def stream_late_lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Late lines with their delay, from the table ``late`` in ``work_dir`` that each micro-batch adds its own to."""
    root = work_dir or fresh_path(spark, "stream-late-lines")
    _run(spark, tables_dir, root, lambda batch, number: store_new_lines(jobs.late_lines(jobs.timed_rows(batch)), f"{root}/late", number), max_files_per_trigger)
    stored = _all(spark, f"{root}/late", "line_id long, host string, event_ts timestamp_ntz, ingest_ts timestamp_ntz, delay_ms long, day date")
    return stored.select("line_id", "host", "event_ts", "ingest_ts", "delay_ms")


def stream_dedup_lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Each line once with its number of deliveries.

    ``forwarded`` in ``work_dir`` is what goes downstream: each micro-batch adds the lines that are new.
    Deliveries are counted apart, in ``deliveries``, so a repeated one never sends a line again.
    """
    root = work_dir or fresh_path(spark, "stream-dedup-lines")

    def forward(batch: DataFrame, number: int) -> None:
        store_new_lines(batch.select("line_id", "ingest_ts", "value"), f"{root}/forwarded", number)
        batch.groupBy("line_id").agg(F.count("*").alias("n")).write.mode("overwrite").parquet(f"{root}/deliveries/batch={number}")

    _run(spark, tables_dir, root, forward, max_files_per_trigger)
    lines = _all(spark, f"{root}/forwarded", "line_id long, ingest_ts timestamp_ntz, value string, day date")
    counts = _all(spark, f"{root}/deliveries", "line_id long, n long").groupBy("line_id").agg(F.sum("n").alias("n_deliveries"))
    return lines.join(counts, "line_id").select("line_id", F.col("ingest_ts").alias("first_ingest_ts"), "value", "n_deliveries")


def final_errors_per_second(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """On-time error lines per host and second, for lines that arrive in order of ``ingest_ts``.

    A window is final once the time of arrival passes its end by ten minutes: whatever comes later is late.
    It is then written to ``final`` in ``work_dir``, once.  Only the error lines of windows still open are
    kept, ten minutes of them at most.  The result holds the final windows, and the open ones as they stand.
    Where files may arrive in any order, use :func:`loglens.streaming.jobs.stream_errors_per_second_window`.
    """
    root, window_schema = work_dir or fresh_path(spark, "final-errors-per-second"), "host string, window_us long, n_errors long"
    second = 1_000_000

    def windows(rows: DataFrame) -> DataFrame:
        return rows.groupBy("host", "window_us").agg(F.count("*").alias("n_errors"))

    def newest(name: str, schema: str, number: int) -> DataFrame:
        """What the last batch before ``number`` left; batch numbers may skip those without rows."""
        versions = _earlier(spark, f"{root}/{name}", schema, number)
        clocks = _earlier(spark, f"{root}/clock", "until_us long", number)
        return versions.where(F.col("batch") == F.lit(clocks.agg(F.max("batch")).first()[0])).drop("batch")

    def close(batch: DataFrame, number: int) -> None:
        before = newest("clock", "until_us long", number).first()
        passed = before["until_us"] if before else None
        arrived = batch.agg(F.max(scans.ntz_micros(F.col("ingest_ts")))).first()[0]
        until = max(arrived - jobs.LATENESS_MICROS, passed if passed is not None else arrived - jobs.LATENESS_MICROS)
        errors = jobs.timed_rows(batch).where(~F.col("late") & flt.is_error(F.col("level")))
        start = F.floor(scans.ntz_micros(F.col("event_ts")) / second) * second
        rows = errors.select("line_id", "host", start.alias("window_us"))
        ended = lambda at: F.col("window_us") + second <= F.lit(at)
        if passed is not None:
            rows = rows.where(~ended(passed))
        rows = reliable_checkpoint(newest("open", OPEN_SCHEMA, number).unionByName(rows).dropDuplicates(["line_id"]))
        windows(rows.where(ended(until))).write.mode("overwrite").parquet(f"{root}/final/batch={number}")
        rows.where(~ended(until)).write.mode("overwrite").parquet(f"{root}/open/batch={number}")
        # Last, since it tells which version of the open lines counts.
        spark.createDataFrame([(until,)], "until_us long").coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/batch={number}")

    _run(spark, tables_dir, root, close, max_files_per_trigger)
    found = _all(spark, f"{root}/final", window_schema).drop("batch").unionByName(windows(newest("open", OPEN_SCHEMA, 1 << 62)))
    return found.select("host", scans.micros_to_ntz(F.col("window_us")).alias("window_start"), "n_errors")
