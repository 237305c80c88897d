"""Declared schemas of the log tables and their readers.

Every reader applies a fixed schema: nothing is inferred, so a scan reads only
the projected columns and a schema drift fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

LOG_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("roll_index", T.IntegerType()),
        T.StructField("opened_ts", T.TimestampNTZType()),
        T.StructField("closed_ts", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

INCIDENT_MARKS = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("minute_ts", T.TimestampNTZType()),
        T.StructField("is_incident", T.IntegerType()),
        T.StructField("marked_by", T.StringType()),
        T.StructField("marked_at", T.TimestampNTZType()),
    ]
)

SYNTH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("min_string", T.IntegerType()),
        T.StructField("max_string", T.IntegerType()),
        T.StructField("min_symbol", T.IntegerType()),
        T.StructField("max_symbol", T.IntegerType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("max_count", T.LongType()),
        T.StructField("time_period_ms", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("rand_init", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

LEVEL_RANGES = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

INTERVAL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("start_text", T.StringType()),
        T.StructField("end_text", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("level_text", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)

REPORT_LINES = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "log_lines": LOG_LINES,
    "log_files": LOG_FILES,
    "incident_marks": INCIDENT_MARKS,
    "synth_runs": SYNTH_RUNS,
    "level_ranges": LEVEL_RANGES,
    "interval_requests": INTERVAL_REQUESTS,
    "report_lines": REPORT_LINES,
}

# One raw text line per row, as a line-oriented text source yields it.
TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the log tables stored as Parquet under ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log files (a file, a folder or a glob) as a one-column ``value`` table.

    A line break ends a line; a carriage return before it stays in the value,
    which is harmless because tokenizing drops trailing whitespace.
    """
    return spark.read.schema(TEXT_LINES).option("lineSep", "\n").text(paths)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, host, file_name, line_no, value`` of every line in the raw log files below ``folder``.

    Only a line feed ends a line.  ``file_name`` is the path below ``folder``, ``host`` its part after
    ``logs/``.  Spark may read a file in several pieces: a line's number is its place in the piece plus the
    lines of the pieces before it.  ``line_id`` counts the lines of all files in order of their names, so
    it is the same on every run over the same files.
    """
    text = spark.read.schema(TEXT_LINES).option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = text.select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row"))
    # One row for each piece.  A piece's rows lie one after the other in one partition.
    pieces = lines.groupBy("_path", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = lambda w: F.coalesce(F.sum("_n").over(w.orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("_path", "_start", "_first", before(Window.partitionBy("_path")).alias("_in_file"), before(Window.partitionBy()).alias("_in_all"))
    place = F.col("_row") - F.col("_first") + 1
    # Paths are encoded as in a URL, but for the plus sign.
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    name = F.substring_index(path, root.rstrip("/") + "/", -1)
    # Spark plans the scan from a list as long as that of the pieces, so every task can hold it and no text is shuffled.
    numbered = lines.join(F.broadcast(pieces), ["_path", "_start"]).withColumn("file_name", name)
    host = F.regexp_extract("file_name", "logs/([^/]*)/", 1)
    return numbered.select(
        (F.col("_in_all") + place).alias("line_id"), F.when(F.col("file_name").rlike("logs/[^/]*/"), host).alias("host"), "file_name", (F.col("_in_file") + place).alias("line_no"), "value"
    )


def scan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered source line once, byte for byte.

    Repeated deliveries of a ``line_id`` are identical copies, so removing
    repeated rows keeps exactly one per line (a hash aggregate with map-side
    combining); the value is returned exactly as stored.
    """
    return read_log_lines(spark, tables_dir).select("line_id", "file_name", "line_no", "value").distinct()
