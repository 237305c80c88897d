"""Tokenizing a delivered log line with built-in expressions only.

A line is laid out as ``HH:mm:ss.SSS [thread] LEVEL logger - message`` with the
level left-justified in five characters.  Fields are read by position after
dropping trailing whitespace and splitting at runs of ASCII whitespace; a
leading blank yields an empty token 0.

Only the first six tokens are ever needed, so the line is split once with a
limit of six: elements 0-4 are tokens 0-4 and element 5 is the message, the
rest of the line from token 5 on.  This keeps the split cost independent of
message length (messages may be tens of thousands of characters).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, the characters Java's \s matches.
ASCII_WS = " \t\n\r\x0b\x0c"
# Separator between tokens.
TOKEN_SEP = r"\s+"
# HH:mm, HH:mm:ss or HH:mm:ss.f with 1-9 fraction digits, hour 00-23.
TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?\z"
# Event date embedded in a rolled file name: app.yyyy-MM-dd.N.log
FILE_DATE_PATTERN = r"app\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.[0-9]+\.log\z"

NANOS_PER_SECOND = 1_000_000_000


def strip_trailing_ws(value: Column) -> Column:
    """The value with trailing ASCII whitespace dropped (CRLF and LF lines agree)."""
    return F.rtrim(value, F.lit(ASCII_WS))


def valid_time(text: Column) -> Column:
    """True when ``text`` is a valid time of day; null when ``text`` is null."""
    return text.rlike(TIME_PATTERN)


def time_ns_of(text: Column) -> Column:
    """Nanoseconds after midnight of a valid time text, else null.

    Parsed by position: ``HH:mm`` has no seconds, the fraction is right-padded to
    nine digits.  Independent of the session time zone.
    """
    hours = F.substring(text, 1, 2).cast("long")
    minutes = F.substring(text, 4, 2).cast("long")
    seconds = F.when(F.length(text) >= 8, F.substring(text, 7, 2).cast("long")).otherwise(F.lit(0))
    fraction = F.when(F.length(text) >= 10, F.rpad(F.substring(text, 10, 9), 9, "0").cast("long")).otherwise(F.lit(0))
    value = ((hours * 60 + minutes) * 60 + seconds) * NANOS_PER_SECOND + fraction
    return F.when(valid_time(text), value)


def event_date_from_file(file_name: Column) -> Column:
    """The date in ``logs/<host>/app.<yyyy-MM-dd>.<roll>.log``; null if absent or invalid."""
    text = F.regexp_extract(file_name, FILE_DATE_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def event_ts(event_date: Column, time_ns: Column) -> Column:
    """Event time as a zone-less timestamp: the date plus the time of day (microseconds)."""
    return F.timestamp_add("MICROSECOND", F.floor(time_ns / 1000), event_date.cast("timestamp_ntz"))


@dataclass(frozen=True)
class LineFields:
    """Positional fields of a line, as columns over a ``_tok`` array column.

    ``_tok`` must hold ``split(rtrim(value), '\\s+', 6)``; build it with
    :func:`line_fields` and keep it as one projected column so that the split
    runs once per row.
    """

    tok: Column

    @property
    def n_tokens(self) -> Column:
        """Number of tokens, capped at 6."""
        return F.size(self.tok)

    def token(self, i: int) -> Column:
        return F.get(self.tok, i)

    @property
    def time_text(self) -> Column:
        return self.token(0)

    @property
    def time_ns(self) -> Column:
        return time_ns_of(self.token(0))

    @property
    def thread_raw(self) -> Column:
        return self.token(1)

    @property
    def thread(self) -> Column:
        """Token 1 with one leading ``[`` and one trailing ``]`` removed where present."""
        return F.regexp_replace(self.token(1), r"^\[|\]\z", "")

    @property
    def level(self) -> Column:
        return self.token(2)

    @property
    def logger(self) -> Column:
        return self.token(3)

    @property
    def separator(self) -> Column:
        return self.token(4)

    @property
    def message(self) -> Column:
        """The line from token 5 on (trailing whitespace already dropped)."""
        return self.token(5)

    @property
    def message_token(self) -> Column:
        """Token 5: the first word of the message."""
        return F.get(F.split(self.token(5), r"\s", 2), 0)

    @property
    def has_time(self) -> Column:
        return F.coalesce(valid_time(self.token(0)), F.lit(False))

    @property
    def bracketed_thread(self) -> Column:
        t = self.token(1)
        return F.coalesce(t.startswith("[") & t.endswith("]"), F.lit(False))

    @property
    def well_formed(self) -> Column:
        """At least 6 tokens, a valid time, a bracketed thread and a ``-`` separator."""
        return (
            (self.n_tokens >= 6)
            & self.has_time
            & self.bracketed_thread
            & F.coalesce(self.token(4) == "-", F.lit(False))
        )


def line_fields(value: Column, delimiter: str = TOKEN_SEP) -> tuple[Column, LineFields]:
    """The token column for ``value`` and the field accessors over it.

    Returns ``(tok_expr, fields)``: project ``tok_expr.alias('_tok')`` first,
    then use ``fields`` (which reads ``_tok``) in later projections.
    ``delimiter`` is the (Java) regular expression between tokens.
    """
    tok_expr = F.split(strip_trailing_ws(value), delimiter, 6)
    return tok_expr, LineFields(F.col("_tok"))
