"""Parsing, quarantine, rendering and the four reports on small hand-written logs."""

import os
import tempfile

from pyspark.sql import functions as F

from loglens.operators import parse
from loglens.plans import reports
from loglens.sources import tables

# A made-up log covering both exclusive interval bounds, level padding, a
# repeated line, a digit only after the first message word, CSV punctuation
# and a level with no match.
GOLDEN = [
    "01:52:34.402 [main] INFO  app.Gen - Job started...",
    "01:52:34.500 [main] WARN  app.Gen - Limit of 20000 applies",
    "01:53:32.479 [w-1] ERROR app.Gen - start1",
    "01:53:32.480 [w-1] ERROR app.Gen - in2",
    "01:53:49.001 [w-1] ERROR app.Gen - a1",
    '01:53:49.999 [w-2] ERROR app.Gen - b,"2"',
    "01:53:49.500 [w-2] ERROR app.Gen - nodigitsinthismessage",
    "01:54:00.000 [w-1] INFO  app.Gen - xxae0bf1cg2A5fZ9wyy",
    "01:54:00.000 [w-1] INFO  app.Gen - xxae0bf1cg2A5fZ9wyy",
    "01:54:01.250 [w-1] INFO  app.Gen - retry 7",
    "01:54:04.100 [w-2] WARN  app.Gen - w9 a much longer tail",
    "01:54:05.000 [w-2] DEBUG app.Gen - plain",
    "01:55:12.338 [w-1] ERROR app.Gen - z3",
    "01:55:12.339 [w-1] ERROR app.Gen - end45678",
]


def _text_file(lines, crlf=False):
    folder = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(folder, "app.log")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + ("\r\n" if crlf else "\n") for line in lines))
    return path


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="report-"), "out")


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_reports_on_golden_log(spark):
    for crlf in (False, True):
        src = _text_file(GOLDEN, crlf)
        q1 = reports.run_interval_level_report(spark, src, _out(), fmt="text")
        assert sorted(_lines(spark, q1.path)) == ["ERROR,4", "INFO,2", "WARN,1"]
        q2 = reports.run_error_seconds_report(spark, src, _out(), fmt="text")
        assert _lines(spark, q2.path) == ["01:53:49\t2", "01:53:32\t1", "01:55:12\t1"]
        assert [(r.time_second, r.position) for r in q2.rows.orderBy("position").collect()] == [
            ("01:53:49", 1), ("01:53:32", 2), ("01:55:12", 3)]
        q3 = reports.run_level_count_report(spark, src, _out(), fmt="text")
        assert _lines(spark, q3.path) == ["DEBUG\t1", "ERROR\t7", "INFO\t4", "WARN\t2"]
        q4 = reports.run_longest_message_report(spark, src, _out(), fmt="text")
        assert _lines(spark, q4.path) == ["ERROR\t8", "INFO\t19", "WARN\t2"]


def test_report_refuses_existing_folder(spark):
    src = _text_file(GOLDEN)
    out = _out()
    reports.run_level_count_report(spark, src, out, fmt="text")
    try:
        reports.run_level_count_report(spark, src, out, fmt="text")
    except Exception as exc:
        assert "already exists" in str(exc)
    else:
        raise AssertionError("overwrote an existing report")


def test_text_order_of_counts(spark):
    counts = {"01:54:01": 10, "01:54:02": 9, "01:54:03": 2, "01:54:04": 100, "01:54:05": 2}
    src = _text_file([f"{second}.000 [w] ERROR a.B - n1" for second, n in counts.items() for _ in range(n)])
    for order, expected in (("numeric", [100, 10, 9, 2, 2]), ("text", [9, 2, 2, 100, 10])):
        rows = reports.run_error_seconds_report(spark, src, _out(), fmt="text", order=order).rows
        assert [r.n_lines for r in rows.orderBy("position").collect()] == expected


# Made-up odd lines: one per parsing rule.
ODD = [
    (1, "01:54:00.000 [w] INFO app - a1"),
    (2, ""),
    (3, "\tat a.B.c(B.java:1)"),
    (4, "01:54:00.000 [w] INFO"),
    (5, " 01:54:00.000 [w] INFO app - a1"),
    (6, "25:00:00.000 [w] ERROR app - a1"),
    (7, "01:54 [w] ERROR app - a1"),
    (8, "01:53:32.479000001 [w] ERROR app - a1"),
    (9, "01:54:00.000 w ERROR app - a1"),
    (10, "01:54:00.000 [w] ERROR app : a1"),
    (11, None),
    (12, "01:54:00.000 [pool 1] INFO app - a1"),
    (13, "01:54:00.000 [w] INFO  app -   a1😀  tail \r"),
    (1, "01:54:00.000 [w] INFO app - a1"),
]


def _odd_df(spark):
    rows = [(i, "h", "logs/h/app.2026-11-10.0.log", i, None, v) for i, v in ODD]
    df = spark.createDataFrame(rows, tables.LOG_LINES)
    return df.withColumn("ingest_ts", F.lit("2026-11-10 00:00:00").cast("timestamp_ntz"))


def test_parse_fields(spark):
    got = {r.line_id: r for r in parse.parse_log_lines(_odd_df(spark)).collect()}
    assert 11 not in got and len(got) == 12
    assert got[2].time_text == "" and got[2].thread is None
    assert got[5].time_text == "" and got[5].thread == "01:54:00.000" and got[5].message_token == "-"
    assert got[7].time_ns == (1 * 60 + 54) * 60 * 10**9
    assert got[8].time_ns == ((1 * 60 + 53) * 60 + 32) * 10**9 + 479000001
    assert got[6].time_ns is None
    assert got[13].message == "a1😀  tail" and got[13].message_token == "a1😀"


def test_quarantine_reasons_cover_the_rest(spark):
    lines = _odd_df(spark)
    bad = {r.line_id: r.reason for r in parse.quarantine_malformed_lines(lines).collect()}
    assert bad == {
        2: "empty", 3: "continuation", 4: "short", 5: "continuation", 6: "bad_time",
        9: "bad_thread", 10: "bad_separator", 11: "null", 12: "bad_thread",
    }
    good = {r.line_id for r in parse.parsed_log_table(lines).collect()}
    assert good == {1, 7, 8, 13}
    assert good.isdisjoint(bad)


def test_render_inverts_parse(spark):
    lines = _odd_df(spark)
    parsed = parse.parsed_log_table(lines)
    rendered = {r.line_id: r.line for r in parse.render_log_lines(parsed).collect()}
    assert rendered[1] == "01:54:00.000 [w] INFO  app - a1"
    assert rendered[7] == "01:54 [w] ERROR app - a1"


def test_command_line_writes_report(spark, capsys):
    from loglens import cli

    src = _text_file(GOLDEN)
    out = _out()
    assert cli.main(["error-seconds", "--input", src, "--output", out, "--format", "text", "--order", "text"]) == 0
    assert _lines(spark, out) == ["01:53:49\t2", "01:53:32\t1", "01:55:12\t1"]
    assert '"skipped"' in capsys.readouterr().out


def test_fail_on_malformed_lines_is_opt_in(spark):
    # Made-up log: a well-formed line and a stack-trace continuation.
    src = _text_file(["01:54:00.000 [w] ERROR app - a1", "\tat a.B.c(B.java:1)"])
    ok = reports.run_interval_level_report(spark, src, _out(), fmt="text")
    assert ok.skipped.get("short") == 1
    try:
        reports.run_interval_level_report(spark, src, _out(), fmt="text", on_malformed="fail")
    except ValueError as exc:
        assert "malformed" in str(exc)
    else:
        raise AssertionError("a malformed line did not fail the report")


def test_report_files_read_back(spark):
    from loglens.plans import report_sorting

    folder = tempfile.mkdtemp(prefix="stored-reports-")
    # Made-up stored reports: a header, a blank line, a CRLF line, a repeated key and a bad count.
    with open(os.path.join(folder, "a.tsv"), "w", newline="") as fh:
        fh.write("level\tcount\nERROR\t7\r\n\nINFO\t4\nINFO\t5\nWARN\tn/a\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write("DEBUG,1\nERROR , 12\n")
    rows = sorted((os.path.basename(r.report_id), r.line_no, r.key, r.n_lines) for r in report_sorting.read_report_files(spark, folder).collect())
    assert rows == [
        ("a.tsv", 2, "ERROR", 7), ("a.tsv", 4, "INFO", 4), ("a.tsv", 5, "INFO", 5),
        ("b.csv", 1, "DEBUG", 1), ("b.csv", 2, "ERROR ", 12),
    ]
