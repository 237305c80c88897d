"""Grouped counts and extremes; every aggregate is algebraic so Spark combines map-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_second(time_text: Column) -> Column:
    """Time text before its first dot: truncates to whole seconds, never rounds."""
    return F.substring_index(time_text, ".", 1)


def count_lines_by(records: DataFrame, *keys: str | Column, name: str = "n_lines") -> DataFrame:
    """Distinct ``line_id`` count per group (repeated deliveries count once)."""
    return records.groupBy(*keys).agg(F.count_distinct("line_id").alias(name))


def count_per_second(records: DataFrame, name: str = "n_lines") -> DataFrame:
    return count_lines_by(records.withColumn("time_second", time_second(F.col("time_text"))), "time_second", name=name)


def code_points(text: Column) -> Column:
    """Length in Unicode code points (a character outside the BMP counts 1)."""
    return F.length(text).cast("long")


_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def truncate_ts(unit: str, ts: Column) -> Column:
    """Truncate a zone-less timestamp to ``unit`` (second, minute or hour), keeping it zone-less.

    Plain arithmetic on microseconds since 1970, so the session time zone plays no part.
    """
    size = _UNIT_MICROS[unit]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.timestamp_add("MICROSECOND", F.floor(micros / F.lit(size)) * F.lit(size), epoch)
