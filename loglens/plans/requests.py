"""Many interval analyses in one pass: each stored request has its own interval,
pattern and optional level, host and day filters.

Lines are read once and tried against each distinct pattern where they are read.
Requests are expanded over the minutes of day their interval covers and equi-joined to
the lines on pattern and minute, so each line meets only the requests whose interval can
hold it (a range join by buckets, not a cross product).  Only what qualifies is shuffled,
to count repeated deliveries once.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import time_ns_of
from loglens.operators import aggregates as agg
from loglens.operators import parse
from loglens.session import reliable_checkpoint
from loglens.sources import tables

NANOS_PER_MINUTE = 60 * 1_000_000_000
# Minutes of requests, at about 100 bytes each, that every task may hold.
MOST_BROADCAST = 500_000


def usable_patterns(spark: SparkSession, requests: DataFrame) -> list[str]:
    """The distinct patterns of ``requests`` that are valid regular expressions: short texts that someone wrote as settings."""
    texts = [r[0] for r in requests.select("pattern").where(F.col("pattern").isNotNull()).distinct().collect()]
    return sorted(t for t in texts if _compiles(spark, t))


def numbered(spark: SparkSession, requests: DataFrame, patterns: list[str]) -> DataFrame:
    """``requests`` that have one of ``patterns``, with its number as ``pattern_no``."""
    return requests.join(F.broadcast(spark.createDataFrame(list(enumerate(patterns)), "pattern_no int, pattern string")), "pattern")


def found_patterns(text: Column, patterns: list[str]) -> Column:
    """The numbers of the ``patterns`` that occur in ``text``; each is a literal, so it is compiled once."""
    return F.array_compact(F.array(*[F.when(text.rlike(p), F.lit(k)) for k, p in enumerate(patterns)]).cast("array<int>"))


def _compiles(spark: SparkSession, pattern: str) -> bool:
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except Py4JJavaError as error:
        if "PatternSyntaxException" not in str(error.java_exception.getClass()):
            raise
        return False
    return True


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with both times valid and start before end, with their bounds in nanoseconds."""
    out = requests.withColumn("start_ns", time_ns_of(F.col("start_text"))).withColumn("end_ns", time_ns_of(F.col("end_text")))
    return out.where(F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull() & (F.col("start_ns") < F.col("end_ns")))


def qualifying_lines(spark: SparkSession, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, line_id, level, time_text`` for every line that qualifies for a request.

    Rows that share a request_id are alternatives of one request, so a line counts once for it.
    """
    patterns = usable_patterns(spark, requests)
    covered = F.sequence(F.floor(F.col("start_ns") / NANOS_PER_MINUTE), F.floor(F.col("end_ns") / NANOS_PER_MINUTE))
    settings = [F.col(c).alias(f"_{c}") for c in ("start_ns", "end_ns", "level_text", "host", "log_date")]
    reqs = reliable_checkpoint(numbered(spark, valid_requests(requests), patterns).select("request_id", "pattern_no", *settings, F.explode(covered).alias("minute")))
    # With few requests, lines stay where they are until they qualify.
    reqs = F.broadcast(reqs) if reqs.count() <= MOST_BROADCAST else reqs

    recs = parse.log_records(lines).where((F.col("n_tokens") >= 6) & F.col("time_ns").isNotNull())
    recs = recs.select(
        "line_id", "host", "event_date", "time_ns", "time_text", "level", F.floor(F.col("time_ns") / NANOS_PER_MINUTE).alias("minute"),
        F.explode(found_patterns(F.col("message_token"), patterns)).alias("pattern_no"),
    )
    same = lambda asked, own: F.col(asked).isNull() | F.coalesce(F.col(own) == F.col(asked), F.lit(False))
    level = F.col("_level_text").isNull() | F.coalesce(F.contains("level", "_level_text"), F.lit(False))
    holds = (F.col("time_ns") > F.col("_start_ns")) & (F.col("time_ns") < F.col("_end_ns")) & level & same("_host", "host") & same("_log_date", "event_date")
    return parse.once(recs.join(reqs, ["minute", "pattern_no"]).where(holds).select("request_id", "line_id", "level", "time_text"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "interval_requests")


def multi_interval_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = qualifying_lines(spark, tables.read_log_lines(spark, tables_dir), _requests(spark, tables_dir))
    return pairs.groupBy("request_id", "level").agg(F.count("*").alias("n_lines"))


def multi_interval_error_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = qualifying_lines(spark, tables.read_log_lines(spark, tables_dir), _requests(spark, tables_dir))
    per_second = pairs.groupBy("request_id", agg.time_second(F.col("time_text")).alias("time_second")).agg(
        F.count("*").alias("n_lines")
    )
    # A request has at most one row per distinct second text of a day: a bounded window.
    w = Window.partitionBy("request_id").orderBy(F.desc("n_lines"), F.asc("time_second"))
    return per_second.withColumn("position", F.row_number().over(w).cast("int"))


def multi_pattern_longest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request pattern and level: matching lines and the longest matching first message word.

    Lines are counted per level and word first, so each distinct word is tried once against each
    distinct pattern, whatever the number of its lines.
    """
    requests = _requests(spark, tables_dir)
    patterns = usable_patterns(spark, requests)
    recs = parse.log_records(tables.read_log_lines(spark, tables_dir)).where(F.col("n_tokens") >= 6)
    words = parse.once(recs.select("line_id", "level", "message_token")).groupBy("level", "message_token").agg(F.count("*").alias("n"))
    found = F.explode(found_patterns(F.col("message_token"), patterns)).alias("pattern_no")
    hits = words.select("level", "n", agg.code_points(F.col("message_token")).alias("len"), found)
    per_pattern = hits.groupBy("pattern_no", "level").agg(F.sum("n").alias("n_lines"), F.max("len").alias("max_length"))
    return numbered(spark, requests, patterns).join(per_pattern, "pattern_no").select("request_id", "level", "n_lines", "max_length")
