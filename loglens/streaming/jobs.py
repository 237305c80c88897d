"""Continuous versions of the log jobs, on Structured Streaming.

The source is a folder of arriving ``log_lines`` Parquet files, read with the
declared schema.  Every job keeps its progress in a checkpoint folder, so a
stopped job resumes from the last committed input without loss or repeats.

Repeated deliveries of a line are identical copies and may arrive at any time, and so may lines of
any event time.  No watermark decides what counts: each micro-batch is parsed and its narrow rows are
appended to a landing table, marked with the batch.  Results are taken from that table with one row
per ``line_id``, so they don't depend on how the input was cut into batches, and a batch that is
repeated after a failure changes nothing.  With a ``work_dir``, a later run goes on where the last
one stopped.

Event time is the file's date plus the line's time of day.  A line is late when it arrives more than
ten minutes after its event time; late lines are diverted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import event_date_from_file
from loglens.operators import filters as flt
from loglens.operators import parse, scans
from loglens.session import fresh_path
from loglens.sources import tables

LATENESS_MICROS = 10 * 60 * 1_000_000
# Stored bytes that a micro-batch of the ingestion takes: each one has fixed costs, so many small files share one.
INGEST_BYTES = 256 * 1024 * 1024


def line_stream(spark: SparkSession, tables_dir: str, name: str = "log_lines", max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """``name`` under ``tables_dir`` as a stream: a folder of files, or one stored file."""
    path = tables.table_path(tables_dir, name)
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_available(writer, checkpoint: str):
    """Runs a stream to the end of the available input."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _delay_micros() -> Column:
    return scans.ntz_micros(F.col("ingest_ts")) - scans.ntz_micros(F.col("event_ts"))


def _zoned(col: str) -> Column:
    """Windows need a zoned timestamp; with the session zone at UTC this is exact."""
    return F.col(col).cast("timestamp")


def _zoneless(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def timed_rows(lines: DataFrame) -> DataFrame:
    """Well-formed deliveries with an event time, with a lateness flag."""
    recs = parse.log_records(lines).where(F.col("well_formed") & F.col("event_ts").isNotNull())
    late = _delay_micros() > LATENESS_MICROS
    return recs.select("line_id", "host", "thread", "level", "event_ts", "ingest_ts", late.alias("late"))


def timed_lines(lines: DataFrame) -> DataFrame:
    return timed_rows(lines).dropDuplicates(["line_id"])


def land(
    spark: SparkSession, tables_dir: str, label: str, rows: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Runs the stream to the end of the available input; returns ``rows`` of all micro-batches so far.

    ``work_dir`` holds the landing table and the checkpoint (default: a new shared folder).  The
    column ``batch`` tells rows that a repeated batch has written twice from repeated deliveries.
    """
    root = work_dir or fresh_path(spark, label)

    def store(batch: DataFrame, number: int) -> None:
        rows(batch).withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{root}/landed")

    run_available(line_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(store), f"{root}/checkpoint")
    schema = rows(spark.createDataFrame([], tables.LOG_LINES)).withColumn("batch", F.lit(0).cast("long")).schema
    return spark.read.schema(schema).parquet(f"{root}/landed") if tables.path_exists(spark, f"{root}/landed") else spark.createDataFrame([], schema)


# --- ingestion ----------------------------------------------------------------------


def _append_new(batch: DataFrame, target: str, key: str, partition: str, values: list) -> None:
    """Append rows whose key is not stored yet; only the partitions the batch touches, ``values``, are read."""
    spark = batch.sparkSession
    rows = batch
    if os.path.exists(target) or tables.path_exists(spark, target):
        # A batch without rows leaves no file to take a schema from.
        stored = spark.read.schema(rows.schema).parquet(target)
        cond = F.col(partition).isin([v for v in values if v is not None])
        if any(v is None for v in values):
            cond = cond | F.col(partition).isNull()
        rows = rows.join(stored.where(cond).select(key), key, "left_anti")
    rows.write.mode("append").partitionBy(partition).parquet(target)


def ingest_batch(batch: DataFrame, parsed_path: str, quarantine_path: str) -> None:
    """Store one batch: parsed rows and malformed lines with their reason, both by their file's date.

    A line that is delivered again, on whatever day, has the same file and so meets its first copy.
    """
    batch = batch.persist()
    try:
        # The dates of one batch: a handful of values, found without parsing its lines.
        dates = [r[0] for r in batch.select(event_date_from_file(F.col("file_name"))).distinct().collect()]
        good = parse.parsed_log_table(batch)
        _append_new(good, parsed_path, "line_id", "event_date", dates)
        bad = parse.quarantine_malformed_lines(batch).withColumn("event_date", event_date_from_file(F.col("file_name")))
        _append_new(bad, quarantine_path, "line_id", "event_date", dates)
    finally:
        batch.unpersist()


def ingest_lines(spark: SparkSession, source: DataFrame, parsed_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Run the ingestion stream to the end of the available input; return the parsed table."""
    writer = source.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, parsed_path, quarantine_path))
    run_available(writer, checkpoint)
    if not tables.path_exists(spark, parsed_path):
        return spark.createDataFrame([], parse_schema(spark))
    return spark.read.schema(parse_schema(spark)).parquet(parsed_path).select(*parse.PARSED_COLUMNS)


def parse_schema(spark: SparkSession):
    empty = spark.createDataFrame([], tables.LOG_LINES)
    return parse.parsed_log_table(empty).schema


def ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumable ingestion of the delivered lines into the typed, de-duplicated log table."""
    root = fresh_path(spark, "ingest")
    return ingest_lines(spark, line_stream(spark, tables_dir), f"{root}/parsed", f"{root}/quarantine", f"{root}/checkpoint")


def stream_ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-ingest")
    source = line_stream(spark, tables_dir, max_bytes_per_trigger=INGEST_BYTES)
    return ingest_lines(spark, source, f"{root}/parsed", f"{root}/quarantine", f"{root}/checkpoint")


# --- results over landed rows ------------------------------------------------------------

# Sliding minutes start every ten seconds.
STEP_MICROS, STEPS, STEPS_PER_DAY = 10_000_000, 6, 8_640


def leveled_lines(lines: DataFrame) -> DataFrame:
    """``line_id, ingest_ts, level`` of all deliveries with three tokens or more."""
    return parse.log_records(lines).where(F.col("n_tokens") >= 3).select("line_id", "ingest_ts", "level")


def _landed_times(spark: SparkSession, tables_dir: str, label: str, max_files_per_trigger: int | None, work_dir: str | None) -> DataFrame:
    return land(spark, tables_dir, label, timed_rows, max_files_per_trigger, work_dir).dropDuplicates(["line_id"])


def errors_per_second(timed: DataFrame) -> DataFrame:
    """Error lines per host and second over one row per line; late ones are left out."""
    errs = timed.where(~F.col("late") & flt.is_error(F.col("level")))
    out = errs.groupBy("host", F.window(_zoned("event_ts"), "1 second")).agg(F.count("*").alias("n_errors"))
    return out.select("host", _zoneless(F.col("window.start")).alias("window_start"), "n_errors")


def sliding_error_rate(timed: DataFrame) -> DataFrame:
    """Lines and errors per host and sliding minute over the deliveries of lines; late ones are left out.

    Lines are counted once for each step of ten seconds.  A minute is put out with its first step that has lines,
    from sums over the steps that follow, so no line is copied into its six minutes.
    """
    step = F.floor(scans.ntz_micros(F.col("event_ts")) / STEP_MICROS)
    lines = timed.where(~F.col("late")).select("line_id", "host", step.alias("step"), flt.is_error(F.col("level")).alias("_err")).distinct()
    # A day's last minutes reach into the next day, whose first steps both days get.
    day = lambda at: F.floor(at / STEPS_PER_DAY)
    days = F.array_distinct(F.array(day(F.col("step")), day(F.col("step") - STEPS + 1)))
    steps = lines.groupBy("host", "step").agg(F.count("*").alias("n"), F.sum(F.col("_err").cast("long")).alias("err")).select("*", F.explode(days).alias("day"))
    own = Window.partitionBy("host", "day").orderBy("step")
    minutes = []
    for back in range(STEPS):
        ahead = own.rangeBetween(0, STEPS - 1 - back)
        minutes.append(F.struct((F.col("step") - back).alias("start"), F.sum("n").over(ahead).alias("n_lines"), F.sum("err").over(ahead).alias("n_errors")))
    found = steps.select("host", "day", F.lag("step").over(own).alias("_before"), F.array(*minutes).alias("minutes"))
    found = found.select("host", "day", "_before", F.inline("minutes")).where((day(F.col("start")) == F.col("day")) & (F.col("_before").isNull() | (F.col("start") > F.col("_before"))))
    rate = F.col("n_errors") / F.col("n_lines")
    return found.select("host", scans.micros_to_ntz(F.col("start") * STEP_MICROS).alias("window_start"), "n_lines", "n_errors", rate.alias("error_rate"))


def late_lines(timed: DataFrame) -> DataFrame:
    """Late lines with their delay."""
    delay = F.floor(_delay_micros() / 1000).cast("long")
    return timed.where("late").select("line_id", "host", "event_ts", "ingest_ts", delay.alias("delay_ms"))


def sessions_of(lines: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Sessions per host and thread over landed on-time lines, with the skew-safe bucketed scan."""
    labelled = scans.gap_sessions(lines, ["host", "thread"], "event_ts", gap_seconds, "line_id", bucket_seconds=600)
    out = labelled.groupBy("host", "thread", "session_start").agg(
        F.max("event_ts").alias("_last"), F.count("*").alias("n_lines")
    )
    return out.select(
        "host", "thread", "session_start",
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("_last")).alias("session_end"), "n_lines",
    )


def stream_errors_per_second_window(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    return errors_per_second(_landed_times(spark, tables_dir, "stream-errors-per-second", max_files_per_trigger, work_dir))


def stream_sliding_error_rate(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    return sliding_error_rate(land(spark, tables_dir, "stream-sliding-error-rate", timed_rows, max_files_per_trigger, work_dir))


def stream_thread_sessions(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    return sessions_of(_landed_times(spark, tables_dir, "stream-thread-sessions", max_files_per_trigger, work_dir).where(~F.col("late")))
