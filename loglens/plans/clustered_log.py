"""A log table clustered by host, time and level at once, so that a filter on any of them leaves files unread.

Sorting by one column helps filters on that column only.  Here each line gets its place in the
distribution of each of the three columns, and the bits of the three places are interleaved to one number.
Lines that are close in it are close in every column, so a file made of neighbours covers little of each.
The least and greatest values of every file are kept beside the lines and tell which files a filter needs.
"""

from __future__ import annotations

from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import aggregates as agg
from loglens.operators import parse
from loglens.session import fresh_path, reliable_checkpoint
from loglens.sources import tables

KEYS = ("host", "event_ts", "level")
# Bits of a line's place in each column.
BITS = 10


class Range(NamedTuple):
    """Values of one of the keys from ``low`` to ``high``, both included."""

    key: str
    low: Any
    high: Any


def _with_place(lines: DataFrame, value: Column, name: str) -> DataFrame:
    """``lines`` with the share of lines that have a smaller ``value``, in steps of 2**-BITS, as ``name``.

    The values are hosts, hours or levels: few enough to be put in order in one task.
    """
    lines = lines.withColumn("_value", value)
    counts = lines.groupBy(F.col("_value").alias("_known")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_known").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("_known", F.floor(before * 2**BITS / F.sum("_n").over(Window.partitionBy())).cast("long").alias(name))
    return lines.join(counts, F.col("_value").eqNullSafe(F.col("_known"))).drop("_value", "_known")


def write_clustered(lines: DataFrame, path: str, lines_per_file: int = 1_000_000, least_files: int = 32) -> None:
    """Stores ``lines``, which have the three keys, below ``path``, with the value ranges of its files.

    Small tables are divided into about ``least_files`` files, too.  A key may be null.
    """
    n_files = max(least_files, 1 + lines.count() // lines_per_file)
    placed = lines
    for key in KEYS:
        placed = _with_place(placed, agg.truncate_ts("hour", F.col(key)) if key == "event_ts" else F.col(key), f"_{key}")
    bits = [F.shiftleft(F.shiftright(f"_{key}", bit).bitwiseAND(F.lit(1)), len(KEYS) * bit + k) for k, key in enumerate(KEYS) for bit in range(BITS)]
    placed = placed.withColumn("_place", reduce(Column.bitwiseOR, bits))
    placed = placed.repartitionByRange(n_files, "_place", "event_ts").sortWithinPartitions("_place", "event_ts")
    placed.select(*lines.columns).write.parquet(f"{path}/lines")
    stored = lines.sparkSession.read.schema(lines.schema).parquet(f"{path}/lines")
    sides = [f(key).alias(f"{side}_{key}") for key in KEYS for side, f in (("low", F.min), ("high", F.max))]
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*sides).coalesce(1).write.parquet(f"{path}/files")


def read_clustered(spark: SparkSession, path: str, *ranges: Range) -> tuple[DataFrame, int, int]:
    """Stored lines within all ``ranges``, the number of files read for them, and that of all files."""
    index = spark.read.parquet(f"{path}/files")
    reached = [(F.col(f"low_{r.key}") <= F.lit(r.high)) & (F.col(f"high_{r.key}") >= F.lit(r.low)) for r in ranges]
    files = [r["file"] for r in index.where(reduce(Column.__and__, reached, F.lit(True))).select("file").collect()]
    schema = spark.read.parquet(f"{path}/lines").schema
    lines = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return lines.where(reduce(Column.__and__, [F.col(r.key).between(F.lit(r.low), F.lit(r.high)) for r in ranges], F.lit(True))), len(files), index.count()


def clustered_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters all well-formed lines and reads those of the busiest host, of the last day, of level ERROR, and of
    all three at once: ``filter, n_lines, n_read, n_files``."""
    recs = parse.log_records(tables.read_log_lines(spark, tables_dir)).where("well_formed")
    recs = reliable_checkpoint(parse.once(recs.select("line_id", "host", "event_ts", "level", "thread", "logger", "message")))
    path = fresh_path(spark, "clustered")
    write_clustered(recs, path)
    host = recs.where("host IS NOT NULL").groupBy("host").count().orderBy(F.desc("count"), "host").first()
    first, last = recs.agg(F.date_trunc("day", F.max("event_ts")).cast("timestamp_ntz"), F.max("event_ts")).first()
    ranges = [Range("level", "ERROR", "ERROR")]
    if host:
        ranges.append(Range("host", host["host"], host["host"]))
    if last:
        ranges.append(Range("event_ts", first, last))
    report = []
    for name, own in [*((r.key, [r]) for r in ranges), ("all", ranges)]:
        lines, n_read, n_files = read_clustered(spark, path, *own)
        report.append((name, lines.count(), n_read, n_files))
    return spark.createDataFrame(report, "filter string, n_lines long, n_read long, n_files long")
