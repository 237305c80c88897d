"""Row filters over typed log records: time-of-day interval, pattern, level."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIME_RE = re.compile(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?$")


def parse_time_of_day(text: str) -> int:
    """Nanoseconds after midnight of a time-of-day parameter such as ``01:53:32.479``.

    Accepts the same forms as the line parser (``HH:mm``, ``HH:mm:ss``,
    ``HH:mm:ss.f`` with 1-9 fraction digits) and raises on anything else.
    """
    if text is None or not _TIME_RE.match(text):
        raise ValueError(f"not a valid time of day: {text!r}")
    hours, minutes = int(text[0:2]), int(text[3:5])
    seconds = int(text[6:8]) if len(text) >= 8 else 0
    fraction = int(text[9:].ljust(9, "0")) if len(text) >= 10 else 0
    return ((hours * 60 + minutes) * 60 + seconds) * 1_000_000_000 + fraction


def in_interval(time_ns: Column, start_ns: int, end_ns: int) -> Column:
    """Strictly inside ``(start, end)``; days are ignored and nothing wraps past midnight."""
    return (time_ns > F.lit(start_ns)) & (time_ns < F.lit(end_ns))


def filter_interval(records: DataFrame, start: str, end: str, column: str = "time_ns") -> DataFrame:
    """Keep rows whose time of day lies strictly between ``start`` and ``end``."""
    return records.where(in_interval(F.col(column), parse_time_of_day(start), parse_time_of_day(end)))


def matches(column: Column, pattern: str) -> Column:
    """The (Java) regular expression occurs somewhere in the column; false on null."""
    return F.coalesce(column.rlike(pattern), F.lit(False))


def filter_pattern(records: DataFrame, pattern: str, column: str = "message_token") -> DataFrame:
    """Keep rows whose ``column`` contains a match of ``pattern``."""
    return records.where(matches(F.col(column), pattern))


def first_match(column: Column, pattern: str) -> Column:
    """The leftmost match of ``pattern`` in ``column``, or null when there is none."""
    return F.when(column.rlike(pattern), F.regexp_extract(column, pattern, 0))


def with_first_match(records: DataFrame, pattern: str, column: str = "message_token", name: str = "first_match") -> DataFrame:
    return records.withColumn(name, first_match(F.col(column), pattern))


def is_error(level: Column, text: str = "ERROR") -> Column:
    """Level field contains ``text``, case-sensitively (FATAL_ERROR yes, error no)."""
    return F.coalesce(level.contains(text), F.lit(False))


def filter_level(records: DataFrame, text: str = "ERROR", column: str = "level") -> DataFrame:
    return records.where(is_error(F.col(column), text))
