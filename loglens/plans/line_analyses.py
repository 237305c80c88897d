"""Analyses over the delivered log lines.

Every job reads ``log_lines`` (one Parquet table under ``tables_dir``),
tokenizes each line once, filters, projects the few columns it needs and
counts each ``line_id`` once.  All work is built-in expressions and algebraic
aggregates, so Spark combines map-side before every shuffle; hot keys (a busy
host, the INFO level, a frequent thread or logger) are absorbed by the partial
aggregates instead of landing in one task.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import aggregates as agg
from loglens.operators import filters as flt
from loglens.operators import parse
from loglens.sources import tables

# The interval and pattern of the shipped analysis settings.
DEFAULT_START = "01:53:32.479"
DEFAULT_END = "01:55:12.339"
DEFAULT_PATTERN = r"[\d]+"

# Levels reported side by side by the logger pivot.
STANDARD_LEVELS = ["ERROR", "WARN", "INFO", "DEBUG", "TRACE"]

# Pattern of the synthetic injection: 5 to 15 units of either unit form.
INJECTION_PATTERN = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.log_records(tables.read_log_lines(spark, tables_dir))


def _well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).where(F.col("well_formed"))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines with an event time (lines without a dated file are left out)."""
    return _well_formed(spark, tables_dir).where(F.col("event_ts").isNotNull())


def _error_flag():
    return flt.is_error(F.col("level")).cast("int")


# --- scans and parsing -------------------------------------------------------


def scan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_log_lines(spark, tables_dir)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_log_lines(tables.read_log_lines(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.quarantine_malformed_lines(tables.read_log_lines(spark, tables_dir))


def malformed_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality summary: distinct malformed lines per host and first failing reason."""
    bad = parse.quarantine_malformed_lines(tables.read_log_lines(spark, tables_dir))
    return bad.groupBy("host", "reason").agg(F.count("*").alias("n_lines"))


def render_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse.once(_well_formed(spark, tables_dir).select("line_id", "time_text", "thread", "level", "logger", "message"))
    return parse.render_log_lines(parsed)


# --- filters -------------------------------------------------------------------


def filter_time_interval(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    recs = _records(spark, tables_dir).where(F.col("time_ns").isNotNull())
    return parse.once(flt.filter_interval(recs, start, end).select("line_id", "time_ns"))


def filter_message_pattern(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    recs = _records(spark, tables_dir).where(F.col("n_tokens") >= 6)
    return parse.once(flt.filter_pattern(recs, pattern).select("line_id", "message_token"))


def first_pattern_match(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    recs = _records(spark, tables_dir).where(F.col("n_tokens") >= 6)
    return parse.once(flt.with_first_match(recs, pattern).select("line_id", "message_token", "first_match"))


def filter_error_level(spark: SparkSession, tables_dir: str, text: str = "ERROR") -> DataFrame:
    recs = _records(spark, tables_dir).where(F.col("n_tokens") >= 3)
    return parse.once(flt.filter_level(recs, text).select("line_id", "level"))


# --- counts ----------------------------------------------------------------------


def count_by_thread_logger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.count_lines_by(_well_formed(spark, tables_dir), "thread", "logger")


def count_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir).where(F.col("time_ns").isNotNull())
    return agg.count_per_second(recs)


def max_message_length_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _well_formed(spark, tables_dir).groupBy("level").agg(
        F.count_distinct("line_id").alias("n_lines"),
        F.max(agg.code_points(F.col("message"))).alias("max_length"),
    )


def daily_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _timed(spark, tables_dir).withColumnRenamed("event_date", "log_date")
    return agg.count_lines_by(recs, "log_date", "level")


def host_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.count_lines_by(_well_formed(spark, tables_dir), "host", "level")


def errors_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = parse.once(
        _timed(spark, tables_dir).select(
            "line_id", "host", agg.truncate_ts("minute", F.col("event_ts")).alias("minute_ts"), _error_flag().alias("is_error")
        )
    )
    return recs.groupBy("host", "minute_ts").agg(
        F.count("*").alias("n_lines"), F.sum("is_error").cast("long").alias("n_errors")
    )


def top_error_seconds(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` event seconds with the most error lines; a top-k, planned as a distributed take-ordered."""
    errors = _timed(spark, tables_dir).where(flt.is_error(F.col("level")))
    per_second = agg.count_lines_by(
        errors.withColumn("second_ts", agg.truncate_ts("second", F.col("event_ts"))), "second_ts", name="n_errors"
    )
    top = per_second.orderBy(F.desc("n_errors"), F.asc("second_ts")).limit(k)
    # At most k rows reach this window.
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("n_errors"), F.asc("second_ts"))).cast("int")
    )


def longest_message_per_logger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logger, the longest message and the smallest line_id reaching it.

    Lines are first reduced to one row per logger and length, by hash; only these few are compared."""
    recs = _well_formed(spark, tables_dir).select("logger", "line_id", agg.code_points(F.col("message")).alias("len"))
    firsts = recs.groupBy("logger", "len").agg(F.min("line_id").alias("line_id"))
    best = firsts.groupBy("logger").agg(F.max_by("line_id", "len").alias("line_id"), F.max("len").alias("max_length"))
    return best.select("logger", "line_id", "max_length")


def repeated_line_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts found at two or more distinct line_ids, with their line and file counts.

    Lines can be tens of thousands of characters and almost all texts are
    unique, so the texts are not shuffled wholesale: a first pass counts
    distinct line_ids per 128-bit text hash (narrow rows), and only lines whose
    hash occurs twice or more are grouped by their exact text.  A hash collision
    can only add a candidate, never lose one; the final grouping is exact.
    """
    lines = tables.read_log_lines(spark, tables_dir).where(F.col("value").isNotNull())
    texts = lines.select("line_id", "file_name", parse.strip_trailing_ws(F.col("value")).alias("text")).where(
        F.col("text") != ""
    )
    keyed = texts.withColumn("_h1", F.xxhash64("text")).withColumn("_h2", F.xxhash64(F.lit("second"), F.col("text")))
    per_hash = parse.once(keyed.select("line_id", "_h1", "_h2")).groupBy("_h1", "_h2").agg(F.count("*").alias("_n"))
    candidates = per_hash.where(F.col("_n") >= 2).select("_h1", "_h2")
    repeated = keyed.join(candidates, ["_h1", "_h2"], "left_semi").select("line_id", "file_name", "text")
    per_text = parse.once(repeated).groupBy("text").agg(
        F.count("*").alias("n_lines"), F.count_distinct("file_name").alias("n_files")
    )
    return per_text.where(F.col("n_lines") >= 2)


def delivery_duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.read_log_lines(spark, tables_dir)
    out = lines.groupBy("host", F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("line_id").alias("n_lines")
    )
    return out.withColumn("n_repeats", F.col("n_rows") - F.col("n_lines"))


def pattern_instance_counts(spark: SparkSession, tables_dir: str, pattern: str = INJECTION_PATTERN) -> DataFrame:
    """Instances of the injection pattern per level: left to right, without overlap, greedy.

    Instances are measured per line before repeated deliveries are removed, so
    the de-duplicating exchange carries three small numbers per line, not the
    message text.
    """
    recs = _well_formed(spark, tables_dir).select(
        "line_id", "level", F.regexp_extract_all("message", F.lit(pattern), 0).alias("inst")
    )
    inst = parse.once(
        recs.select(
            "line_id",
            "level",
            F.size("inst").alias("n"),
            F.array_max(F.transform("inst", lambda s: F.length(s))).alias("longest"),
        )
    )
    return inst.groupBy("level").agg(
        F.count("*").alias("n_lines"),
        F.sum((F.col("n") > 0).cast("long")).alias("n_lines_matched"),
        F.sum("n").cast("long").alias("n_instances"),
        F.max("longest").cast("int").alias("max_instance_length"),
    )


def message_length_histogram(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    recs = _well_formed(spark, tables_dir).withColumn(
        "bucket_start", (F.floor(agg.code_points(F.col("message")) / width) * width).cast("int")
    )
    return agg.count_lines_by(recs, "level", "bucket_start")


def thread_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = parse.once(_timed(spark, tables_dir).select("line_id", "host", "thread", "event_ts", _error_flag().alias("is_error")))
    return recs.groupBy("host", "thread").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("n_lines"),
        F.sum("is_error").cast("long").alias("n_errors"),
    )


def logger_level_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per standard level side by side; conditional sums, so no pivot-value scan is needed."""
    recs = parse.once(_well_formed(spark, tables_dir).select("line_id", "logger", "level"))
    cols = [F.sum((F.col("level") == lvl).cast("long")).alias(f"n_{lvl.lower()}") for lvl in STANDARD_LEVELS]
    other = F.sum((~F.col("level").isin(*STANDARD_LEVELS)).cast("long")).alias("n_other")
    return recs.groupBy("logger").agg(*cols, other)


def level_rollup_by_day_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (day, host, level) with subtotals per (day, level), per level and overall."""
    recs = parse.once(_timed(spark, tables_dir).select("line_id", F.col("event_date").alias("log_date"), "host", "level"))
    rolled = recs.rollup("level", "log_date", "host").agg(F.count("*").alias("n_lines"), F.grouping_id().alias("_gid"))
    grouping = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3).cast("int")
    )
    return rolled.select(grouping.alias("grouping"), "log_date", "host", "level", "n_lines")


def logger_hierarchy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and error counts rolled up the dotted logger hierarchy.

    Lines are first counted per full logger name, so the prefix expansion runs
    over the (small) per-logger table, not over every line.
    """
    recs = parse.once(_well_formed(spark, tables_dir).select("line_id", "logger", _error_flag().alias("is_error")))
    per_logger = recs.groupBy("logger").agg(F.count("*").alias("n"), F.sum("is_error").alias("e"))
    parts = F.split(F.col("logger"), r"\.", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda k: F.struct(F.array_join(F.slice(parts, 1, k), ".").alias("p"), k.alias("d")),
    )
    exploded = per_logger.select(F.explode(prefixes).alias("x"), "n", "e")
    return exploded.groupBy(F.col("x.p").alias("logger_prefix")).agg(
        F.first("x.d").cast("int").alias("depth"),
        F.sum("n").cast("long").alias("n_lines"),
        F.sum("e").cast("long").alias("n_errors"),
    )


def distinct_messages_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct messages per level; copies and repeated messages collapse map-side."""
    return _well_formed(spark, tables_dir).groupBy("level").agg(
        F.count_distinct("line_id").alias("n_lines"), F.count_distinct("message").alias("n_distinct_messages")
    )


# --- approximate and sampled ---------------------------------------------------


def approx_distinct_messages(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct messages per level (fixed-size sketches, mergeable).

    Lines are counted apart from the sketches: in one aggregate each line_id would carry a sketch."""
    recs = _well_formed(spark, tables_dir)
    sketched = recs.groupBy("level").agg(F.approx_count_distinct("message", rsd).cast("double").alias("est_distinct"))
    return agg.count_lines_by(recs, "level").join(sketched, "level").select("level", "n_lines", "est_distinct")


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    recs = parse.once(_well_formed(spark, tables_dir).select("line_id", "level", agg.code_points(F.col("message")).alias("len")))
    q = recs.groupBy("level").agg(
        F.count("*").alias("n_lines"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "level",
        "n_lines",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_loggers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Loggers holding at least ``share`` of all well-formed lines, with their counts.

    Counts per logger are exact and cheap (map-side combined); the total is a
    scalar subquery, evaluated once and inlined as a literal.
    """
    per_logger = agg.count_lines_by(_well_formed(spark, tables_dir), "logger", name="n")
    total = per_logger.select(F.sum("n")).scalar()
    return per_logger.where(F.col("n") >= F.lit(share) * total).select(
        "logger", F.col("n").cast("double").alias("est_lines")
    )


def sample_lines_per_level(spark: SparkSession, tables_dir: str, k: int = 100, seed: int | None = None) -> DataFrame:
    """A uniform sample without replacement of ``min(k, n)`` lines per level.

    Each line gets a pseudo-random key hashed from its id and a per-draw seed;
    the k smallest keys per level are kept.  Spark evaluates the rank filter as
    a per-partition group limit before the shuffle, so at most k rows per level
    and partition move, however large a level is.
    """
    seed = random.randrange(1 << 62) if seed is None else seed
    recs = parse.once(_well_formed(spark, tables_dir).select("line_id", "level"))
    keyed = recs.withColumn("_key", F.xxhash64(F.col("line_id"), F.lit(seed)))
    w = Window.partitionBy("level").orderBy("_key", "line_id")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select("level", "line_id")
