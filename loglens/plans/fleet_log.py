"""One chronological log of all hosts, with stack traces kept behind their line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import event_date_from_file
from loglens.operators import parse, ranking, scans, sinks
from loglens.plans.timelines import in_file_order, line_bucket
from loglens.session import fresh_path
from loglens.sources import tables

# Lines that one task cuts into files.
CHUNK_LINES = 65_536


def merged_positions(lines: DataFrame) -> DataFrame:
    """``line_id, position, event_ts`` of all lines whose file has a date.

    A line without a time of its own has that of the nearest earlier line of its file, or midnight.
    Files are put in order without their texts.
    """
    recs = parse.log_records(lines.where(event_date_from_file(F.col("file_name")).isNotNull()).withColumn("value", F.coalesce("value", F.lit(""))))
    recs = parse.once(recs.select("line_id", "file_name", "line_no", "event_date", F.when(F.col("well_formed"), scans.ntz_micros(F.col("event_ts"))).alias("_us")))
    timed = scans.last_value_through(in_file_order(recs), ["file_name"], line_bucket(), ["_seq", "line_id"], F.col("_us"), "_known")
    event_ts = F.coalesce(scans.micros_to_ntz(F.col("_known")), F.col("event_date").cast("timestamp_ntz"))
    order = [F.col(c) for c in ("event_ts", "file_name", "_seq", "line_id")]
    return ranking.rank_within(timed.select("line_id", "file_name", "_seq", event_ts.alias("event_ts")), [], order, kind="long").select("line_id", "position", "event_ts")


def write_merged(merged: DataFrame, path: str, max_file_bytes: int = 20 * sinks.MIB) -> None:
    """Writes ``value`` in order of ``position`` as text files of at most ``max_file_bytes``.

    Each file has a folder of its own, and the folders' names sort as the log does.  A null value gives an empty line.
    """
    size = F.coalesce(sinks.line_bytes(F.col("value")), F.lit(1))
    longest = merged.agg(F.max(size)).first()[0] or 0
    if longest > max_file_bytes:
        raise ValueError(f"a line of {longest} bytes is longer than a file may be")
    rows = merged.select("position", F.coalesce("value", F.lit("")).alias("value"), size.alias("_bytes"), F.floor(F.col("position") / CHUNK_LINES).alias("_chunk"))
    before = F.coalesce(F.sum("_bytes").over(Window.partitionBy("_chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.concat(F.lpad(F.col("_chunk").cast("string"), 15, "0"), F.lit("-"), F.lpad(F.floor(before / (max_file_bytes - longest + 1)).cast("string"), 6, "0"))
    rows.withColumn("part", part).sortWithinPartitions("part", "position").select("part", "value").write.partitionBy("part").text(path)


def merge_fleet_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every dated line once with its place in the merged log, which is written to ``path`` (default: a new shared folder)."""
    lines = tables.read_log_lines(spark, tables_dir)
    # Dealt and sorted by line_id, texts lose their copies and meet their positions without another shuffle.
    texts = lines.where("file_name IS NOT NULL").select("line_id", "value").repartition("line_id").dropDuplicates(["line_id"])
    merged = merged_positions(lines).join(texts, "line_id").select("line_id", "position", "event_ts", "value")
    # Stored once: the text files and the result are both made from it.
    stored = fresh_path(spark, "merged-lines")
    merged.write.parquet(stored)
    merged = spark.read.schema(merged.schema).parquet(stored)
    write_merged(merged, path or fresh_path(spark, "fleet-log"))
    return merged
