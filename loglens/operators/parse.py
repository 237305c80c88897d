"""From delivered raw lines to typed log records.

``log_records`` adds every positional field as a column; Catalyst prunes the
ones a job does not use.  Jobs filter first, project the few columns they need
and only then remove repeated deliveries, so the de-duplicating shuffle
carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.logline import (
    TOKEN_SEP,
    LineFields,
    event_date_from_file,
    event_ts,
    line_fields,
    strip_trailing_ws,
)

# Columns of the typed log table, in order.
PARSED_COLUMNS = [
    "line_id",
    "host",
    "file_name",
    "line_no",
    "ingest_ts",
    "event_date",
    "time_text",
    "time_ns",
    "thread",
    "level",
    "logger",
    "message_token",
    "message",
]


def log_records(lines: DataFrame, value: str = "value", delimiter: str = TOKEN_SEP) -> DataFrame:
    """All positional fields of each non-null line, plus validity flags.

    Output adds: ``n_tokens`` (capped at 6), ``time_text``, ``time_ns``,
    ``thread_raw``, ``thread`` (outer brackets removed), ``level``, ``logger``,
    ``separator``, ``message_token``, ``message``, ``well_formed`` and, when the
    input has ``file_name``, ``event_date`` and ``event_ts``.  Copies of a line
    are not removed here.
    """
    tok_expr, f = line_fields(F.col(value), delimiter)
    # The generator is an optimizer barrier: predicates on the fields are not
    # inlined below it, so the split runs once per row instead of once per use.
    base = lines.where(F.col(value).isNotNull()).select("*", F.explode(F.array(tok_expr)).alias("_tok"))
    cols: list[Column] = [
        f.n_tokens.alias("n_tokens"),
        f.time_text.alias("time_text"),
        f.time_ns.alias("time_ns"),
        f.thread_raw.alias("thread_raw"),
        f.level.alias("level"),
        f.logger.alias("logger"),
        f.separator.alias("separator"),
        f.message.alias("message"),
        f.message_token.alias("message_token"),
        f.well_formed.alias("well_formed"),
    ]
    out = base.select("*", *cols)
    out = out.withColumn(
        "thread",
        F.when(out.well_formed, F.expr("substring(thread_raw, 2, length(thread_raw) - 2)")).otherwise(
            F.regexp_replace("thread_raw", r"^\[|\]\z", "")
        ),
    )
    if "file_name" in lines.columns:
        out = out.withColumn("event_date", event_date_from_file(F.col("file_name")))
        out = out.withColumn("event_ts", event_ts(F.col("event_date"), F.col("time_ns")))
    return out.drop("_tok")


def well_formed(lines: DataFrame) -> DataFrame:
    """Well-formed records only (copies of a line still present)."""
    return log_records(lines).where(F.col("well_formed"))


def with_event_time(lines: DataFrame) -> DataFrame:
    """Well-formed records that have an event time (a dated file name)."""
    return well_formed(lines).where(F.col("event_ts").isNotNull())


def once(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``.

    Repeated deliveries of a line are identical copies, so removing repeated
    rows of the projected columns (which include ``line_id``) keeps exactly one
    row per line.  A plain distinct runs as a hash aggregate with map-side
    combining, which also absorbs copies delivered next to each other.
    """
    if "line_id" not in df.columns:
        raise ValueError("once() needs the line_id column")
    return df.distinct()


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Positional fields of every distinct line with a value; invalid parts are null."""
    recs = log_records(lines)
    return once(
        recs.select(
            "line_id",
            "time_text",
            "time_ns",
            "thread",
            "level",
            "logger",
            "message_token",
            "message",
        )
    )


def parsed_log_table(lines: DataFrame) -> DataFrame:
    """The typed log table: one row per well-formed ``line_id``."""
    return once(well_formed(lines).select(*PARSED_COLUMNS))


# Reasons a line fails to parse, in the order they are checked.
QUARANTINE_REASONS = [
    "null",
    "empty",
    "continuation",
    "short",
    "bad_time",
    "bad_thread",
    "bad_separator",
]


def malformed_reason(value: Column, f: LineFields) -> Column:
    """The first reason the line fails, or null for a well-formed line."""
    trimmed = strip_trailing_ws(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(trimmed.rlike(r"^\s"), F.lit("continuation"))
        .when(f.n_tokens < 6, F.lit("short"))
        .when(~f.has_time, F.lit("bad_time"))
        .when(~f.bracketed_thread, F.lit("bad_thread"))
        .when(~F.coalesce(f.separator == "-", F.lit(False)), F.lit("bad_separator"))
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that does not parse, with the first reason it fails."""
    tok_expr, f = line_fields(F.col("value"))
    tagged = lines.select("*", F.explode(F.array(tok_expr)).alias("_tok")).withColumn("reason", malformed_reason(F.col("value"), f))
    return once(
        tagged.where(F.col("reason").isNotNull()).select(
            "line_id", "host", "file_name", "line_no", "value", "reason"
        )
    )


def render_log_lines(records: DataFrame) -> DataFrame:
    """Text lines in the standard layout from typed records (the inverse of parsing).

    The level is right-padded to five characters; longer levels stay whole.
    """
    level = F.when(F.length("level") < 5, F.rpad("level", 5, " ")).otherwise(F.col("level"))
    line = F.concat_ws(
        " ",
        F.col("time_text"),
        F.concat(F.lit("["), F.col("thread"), F.lit("]")),
        level,
        F.col("logger"),
        F.lit("-"),
        F.col("message"),
    )
    return records.select("line_id", line.alias("line"))
