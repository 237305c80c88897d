"""The four classic log reports, as commands that read, count and write.

* level counts over the whole input (tab-separated, sorted by level);
* level counts inside a time-of-day interval for lines whose first message
  word matches a pattern (comma-separated);
* error lines per second of day under the same filters, busiest second first
  (one tab-separated file in rank order);
* the longest first message word containing a pattern match, per level.

Input is either the delivered ``log_lines`` table (repeated deliveries of a
``line_id`` count once) or raw log text files (every line counts).  Each
command refuses to overwrite an existing output folder and reports how many
lines it skipped and why.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import aggregates as agg
from loglens.operators import filters as flt
from loglens.operators import parse, sinks
from loglens.session import fresh_path, reliable_checkpoint
from loglens.sources import tables

DEFAULT_START = "01:53:32.479"
DEFAULT_END = "01:55:12.339"
DEFAULT_PATTERN = r"[\d]+"


@dataclass
class ReportResult:
    """A written report: where it is, its rows read back, and the skipped-line counts."""

    path: str
    rows: DataFrame
    skipped: dict[str, int] = field(default_factory=dict)


def load_input(spark: SparkSession, path: str, fmt: str = "table") -> DataFrame:
    """``fmt='table'``: a Parquet log_lines table; ``fmt='text'``: raw log files."""
    if fmt == "table":
        return spark.read.schema(tables.LOG_LINES).parquet(path)
    if fmt == "text":
        return tables.read_text_lines(spark, path)
    raise ValueError(f"unknown input format {fmt!r}")


def _count(records: DataFrame) -> Column:
    """Lines per group: distinct line_ids when the input has them, else every line."""
    return F.count_distinct("line_id") if "line_id" in records.columns else F.count(F.lit(1))


def _tally(records: DataFrame, malformed: Column, wanted: Column, key: Column, length: Column | None = None) -> DataFrame:
    """One pass over the lines: report rows (``skipped`` is null) and malformed lines per reason.

    Lines that are neither malformed nor wanted end before the shuffle.  With ``length`` a report row
    holds the greatest length; then only malformed lines have to be told apart by their ids.
    """
    by_id = "line_id" in records.columns
    rows = records.withColumn("skipped", malformed).where(F.col("skipped").isNotNull() | wanted)
    line = F.col("line_id") if by_id else F.lit(1)
    rows = rows.select(
        "skipped",
        F.when(F.col("skipped").isNull(), key).alias("key"),
        (line if length is None else F.when(F.col("skipped").isNotNull(), line)).alias("line"),
        *([] if length is None else [length.alias("length")]),
    )
    longest = [] if length is None else [F.max("length").alias("max_length")]
    return rows.groupBy("skipped", "key").agg((F.count_distinct("line") if by_id else F.count("line")).alias("n_lines"), *longest)


def _skipped(tally: DataFrame, on_malformed: str = "skip") -> dict[str, int]:
    """Malformed lines per reason; with ``on_malformed="fail"`` any such line raises."""
    if on_malformed not in ("skip", "fail"):
        raise ValueError(f"on_malformed must be 'skip' or 'fail', not {on_malformed!r}")
    # One row per reason: two at most.
    counts = {r["skipped"]: int(r["n_lines"]) for r in tally.where(F.col("skipped").isNotNull()).collect()}
    if counts and on_malformed == "fail":
        raise ValueError(f"malformed input lines: {counts}")
    return counts


def level_counts(records: DataFrame) -> DataFrame:
    """Lines per level token (token 2 as written) over lines with at least 3 tokens."""
    rec = records.where(F.col("n_tokens") >= 3)
    return rec.groupBy("level").agg(_count(rec).alias("n_lines"))


def _malformed() -> Column:
    return F.when(F.col("n_tokens") < 6, F.lit("short")).when(F.col("time_ns").isNull(), F.lit("bad_time"))


def _asked(start: str, end: str, pattern: str) -> Column:
    inside = flt.in_interval(F.col("time_ns"), flt.parse_time_of_day(start), flt.parse_time_of_day(end))
    return inside & flt.matches(F.col("message_token"), pattern)


def level_tally(records: DataFrame) -> DataFrame:
    return _tally(records, F.when(F.col("n_tokens") < 3, F.lit("short")), F.lit(True), F.col("level"))


def interval_tally(records: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return _tally(records, _malformed(), _asked(start, end, pattern), F.col("level"))


def error_second_tally(records: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    wanted = flt.is_error(F.col("level")) & _asked(start, end, pattern)
    return _tally(records, _malformed(), wanted, agg.time_second(F.col("time_text")))


def longest_word_tally(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per level, the longest first message word (in code points) among those that match."""
    word = F.col("message_token")
    return _tally(records, F.when(F.col("n_tokens") < 6, F.lit("short")), flt.matches(word, pattern), F.col("level"), agg.code_points(word))


# --- reading reports back --------------------------------------------------------

_TSV = T.StructType([T.StructField("value", T.StringType())])


def read_report_text(spark: SparkSession, path: str, key: str, value: str, value_type: str = "long") -> DataFrame:
    """Read a headerless ``key<TAB>value`` report written by this module."""
    lines = spark.read.schema(_TSV).text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias(key),
        F.substring_index("value", "\t", -1).cast(value_type).alias(value),
    )


def read_report_csv(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.LongType())])
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_ranked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a single-file report with their 1-based line numbers (bounded report size)."""
    lines = spark.read.schema(_TSV).text(path).withColumn("_i", F.monotonically_increasing_id())
    return lines.select(F.row_number().over(Window.orderBy("_i")).cast("int").alias("position"), F.col("value").alias("line"))


# --- commands -----------------------------------------------------------------------


def _tallied(tally: DataFrame, on_malformed: str) -> tuple[DataFrame, dict[str, int]]:
    """Report rows and skipped-line counts; the small tally is stored, so the lines are read once."""
    tally = reliable_checkpoint(tally)
    return tally.where(F.col("skipped").isNull()), _skipped(tally, on_malformed)


def run_level_count_report(
    spark: SparkSession, input_path: str, output_path: str, fmt: str = "table", on_malformed: str = "skip", sep: str = "\t"
) -> ReportResult:
    """Level counts sorted by level; ``sep`` is a tab or, for CSV, a comma."""
    rows, skipped = _tallied(level_tally(parse.log_records(load_input(spark, input_path, fmt))), on_malformed)
    sinks.write_report(rows, output_path, "key", "n_lines", sep, order_by=[F.col("key")])
    read = read_report_csv if sep == "," else read_report_text
    return ReportResult(output_path, read(spark, output_path, "level", "n_lines"), skipped)


def run_interval_level_report(
    spark: SparkSession, input_path: str, output_path: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
    pattern: str = DEFAULT_PATTERN, fmt: str = "table", on_malformed: str = "skip",
) -> ReportResult:
    recs = parse.log_records(load_input(spark, input_path, fmt))
    rows, skipped = _tallied(interval_tally(recs, start, end, pattern), on_malformed)
    sinks.write_report(rows, output_path, "key", "n_lines", ",", order_by=[F.col("key")])
    return ReportResult(output_path, read_report_csv(spark, output_path, "level", "n_lines"), skipped)


def run_error_seconds_report(
    spark: SparkSession, input_path: str, output_path: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
    pattern: str = DEFAULT_PATTERN, fmt: str = "table", order: str = "numeric", on_malformed: str = "skip",
) -> ReportResult:
    """One file in rank order: it has a row for each second of a day at most."""
    recs = parse.log_records(load_input(spark, input_path, fmt))
    rows, skipped = _tallied(error_second_tally(recs, start, end, pattern), on_malformed)
    c = F.col("n_lines").cast("string") if order == "text" else F.col("n_lines")
    sinks.write_report(rows, output_path, "key", "n_lines", "\t", order_by=[c.desc(), F.col("key").asc()], one_file=True)
    ranked = read_ranked_lines(spark, output_path)
    back = ranked.select(
        F.substring_index("line", "\t", 1).alias("time_second"),
        F.substring_index("line", "\t", -1).cast("long").alias("n_lines"),
        "position",
    )
    return ReportResult(output_path, back, skipped)


def run_longest_message_report(
    spark: SparkSession, input_path: str, output_path: str, pattern: str = DEFAULT_PATTERN, fmt: str = "table",
    on_malformed: str = "skip",
) -> ReportResult:
    rows, skipped = _tallied(longest_word_tally(parse.log_records(load_input(spark, input_path, fmt)), pattern), on_malformed)
    sinks.write_report(rows, output_path, "key", "max_length", "\t", order_by=[F.col("key")])
    return ReportResult(output_path, read_report_text(spark, output_path, "level", "max_length"), skipped)


# --- jobs over a tables folder ----------------------------------------------------------


def _lines_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "log_lines")


def level_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_level_count_report(spark, _lines_path(tables_dir), fresh_path(spark, "level-count-report")).rows


def interval_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_interval_level_report(spark, _lines_path(tables_dir), fresh_path(spark, "interval-level-report")).rows


def error_seconds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_error_seconds_report(spark, _lines_path(tables_dir), fresh_path(spark, "error-seconds-report")).rows


def longest_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_longest_message_report(spark, _lines_path(tables_dir), fresh_path(spark, "longest-message-report")).rows


def write_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level-count rows written as headerless CSV; returns the written lines."""
    result = run_level_count_report(spark, _lines_path(tables_dir), fresh_path(spark, "level-count-csv"), sep=",")
    return spark.read.schema(_TSV).text(result.path).select(F.col("value").alias("line"))


def write_tsv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked error-seconds report as one TSV file; returns its lines with positions."""
    result = run_error_seconds_report(spark, _lines_path(tables_dir), fresh_path(spark, "error-seconds-tsv"))
    return read_ranked_lines(spark, result.path)
