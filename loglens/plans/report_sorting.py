"""Stored two-column text reports: read them back and rank their rows.

Reports are kept one row per line in ``report_lines``.  A line is
``key<TAB>count`` or ``key,count``; headers, blank lines and non-numeric
counts are skipped (and counted per report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import strip_trailing_ws
from loglens.operators.ranking import rank_within
from loglens.session import fresh_path
from loglens.sources import tables

REPORT_COLUMNS = ["report_id", "line_no", "key", "n_lines"]


def parse_report_lines(report_lines: DataFrame) -> DataFrame:
    """Every stored line with its key, count and a ``skip`` reason (null when parsed).

    Trailing whitespace is dropped; the split is at the first tab, else the
    first comma; the count must be 1 to 18 ASCII digits once blanks are trimmed.
    """
    text = strip_trailing_ws(F.col("value"))
    out = report_lines.select("report_id", "line_no", text.alias("_text")).distinct()
    # Position of the separator: the first tab, else the first comma (0 when neither).
    out = out.withColumn(
        "_at", F.when(F.instr("_text", "\t") > 0, F.instr("_text", "\t")).otherwise(F.instr("_text", ","))
    )
    out = out.withColumn("_key", F.when(F.col("_at") > 0, F.expr("substring(_text, 1, _at - 1)")))
    out = out.withColumn("_rest", F.when(F.col("_at") > 0, F.trim(F.expr("substring(_text, _at + 1)"))))
    ok = F.col("_rest").rlike(r"^[0-9]{1,18}\z")
    skip = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(F.col("_at") == 0, F.lit("no_separator"))
        .when(~ok, F.lit("bad_count"))
    )
    return out.select(
        "report_id",
        "line_no",
        F.col("_key").alias("key"),
        F.when(ok, F.col("_rest").cast("long")).alias("n_lines"),
        skip.alias("skip"),
    )


def scan_report_rows(report_lines: DataFrame) -> DataFrame:
    return parse_report_lines(report_lines).where(F.col("skip").isNull()).select(*REPORT_COLUMNS)


def skipped_per_report(report_lines: DataFrame) -> DataFrame:
    """Lines that are not key-count pairs, counted per report and reason."""
    parsed = parse_report_lines(report_lines).where(F.col("skip").isNotNull())
    return parsed.groupBy("report_id", "skip").agg(F.count("*").alias("n_skipped"))


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored report files (a file, folder or glob) as key-count rows, one report per file.

    ``report_id`` is the file path; ``line_no`` the 1-based line number in it
    (one report file is bounded, so numbering within a file is a small window).
    """
    lines = (
        spark.read.option("lineSep", "\n").text(path)
        .withColumn("report_id", F.input_file_name())
        .withColumn("_i", F.monotonically_increasing_id())
    )
    numbered = lines.withColumn("line_no", F.row_number().over(Window.partitionBy("report_id").orderBy("_i")).cast("int"))
    return parse_report_lines(numbered.select("report_id", "line_no", "value")).where(F.col("skip").isNull()).select(
        *REPORT_COLUMNS
    )


def scan_report(spark: SparkSession, tables_dir: str, skipped_path: str | None = None) -> DataFrame:
    """Key-count rows of all stored reports.

    How many lines each report lost, and why, is written as Parquet to ``skipped_path``, by default a
    new ``skipped-report-lines`` folder in the shared work folder.
    """
    lines = tables.read_table(spark, tables_dir, "report_lines")
    skipped_per_report(lines).write.parquet(skipped_path or fresh_path(spark, "skipped-report-lines"))
    return scan_report_rows(lines)


def _ranked(spark: SparkSession, tables_dir: str, order: list) -> DataFrame:
    rows = scan_report_rows(tables.read_table(spark, tables_dir, "report_lines"))
    return rank_within(rows, ["report_id"], order).select(*REPORT_COLUMNS, "position")


def sort_report_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position by count descending (as numbers), then key (binary order), then line_no."""
    return _ranked(spark, tables_dir, [F.col("n_lines").desc(), F.col("key").asc(), F.col("line_no").asc()])


def sort_report_by_count_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position by the decimal text of the count descending (9 above 10), then key, then line_no."""
    return _ranked(
        spark, tables_dir, [F.col("n_lines").cast("string").desc(), F.col("key").asc(), F.col("line_no").asc()]
    )


def sort_report_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked(spark, tables_dir, [F.col("key").asc(), F.col("line_no").asc()])
