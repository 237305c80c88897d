"""Column expressions shared by every job: line tokens, times, levels."""

from loglens.functions.logline import (
    LineFields,
    event_date_from_file,
    event_ts,
    line_fields,
    strip_trailing_ws,
    time_ns_of,
    valid_time,
)
