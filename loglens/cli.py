"""Command line: run one of the four reports.

    python -m loglens.cli level-counts   --input PATH --output DIR [--format table|text]
    python -m loglens.cli interval-levels --input PATH --output DIR [--start T] [--end T] [--pattern RE]
    python -m loglens.cli error-seconds  --input PATH --output DIR [--start T] [--end T] [--pattern RE] [--order numeric|text]
    python -m loglens.cli longest-message --input PATH --output DIR [--pattern RE]

``--format table`` reads a Parquet log_lines table (repeated deliveries count
once); ``--format text`` reads raw log files.  The output folder must not exist.
"""

from __future__ import annotations

import argparse
import json

from loglens.plans import reports
from loglens.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="loglens")
    p.add_argument("report", choices=["level-counts", "interval-levels", "error-seconds", "longest-message"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", default="table", choices=["table", "text"])
    p.add_argument("--start", default=reports.DEFAULT_START)
    p.add_argument("--end", default=reports.DEFAULT_END)
    p.add_argument("--pattern", default=reports.DEFAULT_PATTERN)
    p.add_argument("--order", default="numeric", choices=["numeric", "text"])
    p.add_argument("--on-malformed", default="skip", choices=["skip", "fail"])
    p.add_argument("--master", default="local[*]")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    if a.report == "level-counts":
        result = reports.run_level_count_report(spark, a.input, a.output, fmt=a.format, on_malformed=a.on_malformed)
    elif a.report == "interval-levels":
        result = reports.run_interval_level_report(
            spark, a.input, a.output, a.start, a.end, a.pattern, fmt=a.format, on_malformed=a.on_malformed
        )
    elif a.report == "error-seconds":
        result = reports.run_error_seconds_report(
            spark, a.input, a.output, a.start, a.end, a.pattern, fmt=a.format, order=a.order, on_malformed=a.on_malformed
        )
    else:
        result = reports.run_longest_message_report(spark, a.input, a.output, a.pattern, fmt=a.format, on_malformed=a.on_malformed)
    print(json.dumps({"output": result.path, "skipped": result.skipped}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
