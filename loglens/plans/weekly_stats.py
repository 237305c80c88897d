"""Daily sketches of messages, kept as a table, and weekly figures from them.

A day's lines are read once.  What stays of them is one row per level: the number of lines, a sketch of
the distinct messages and one of the message lengths.  Sketches can be merged, so the figures of any
range of days come from these rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import aggregates as agg
from loglens.operators import parse
from loglens.session import fresh_path
from loglens.sources import tables

# The number of distinct messages is off by 0.6 % on average, the rank of a quantile by 0.3 %.
DISTINCT_LOG_SLOTS, QUANTILE_ITEMS = 15, 1_000
SCHEMA = "level string, n_lines long, messages binary, lengths binary, event_date date"


def daily_sketches(lines: DataFrame) -> DataFrame:
    """``event_date, level, n_lines, messages, lengths`` from delivered lines; repeated deliveries count once."""
    recs = parse.with_event_time(lines)
    recs = parse.once(recs.select("line_id", "event_date", "level", F.xxhash64("message").alias("message"), agg.code_points(F.col("message")).cast("long").alias("length")))
    return recs.groupBy("event_date", "level").agg(
        F.count("*").alias("n_lines"), F.hll_sketch_agg("message", DISTINCT_LOG_SLOTS).alias("messages"), F.kll_sketch_agg_bigint("length", QUANTILE_ITEMS).alias("lengths")
    )


def store_days(lines: DataFrame, path: str) -> None:
    """Adds the days of ``lines`` to the table at ``path``; a day that is there already is replaced, others stay untouched."""
    days = daily_sketches(lines).repartition("event_date")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def weekly_figures(sketches: DataFrame, days: int = 7) -> DataFrame:
    """For each stored day and level the figures of the ``days`` days that end with it, as far as there are lines."""
    ends = sketches.select(F.col("event_date").alias("_end")).distinct()
    reached = sketches.select("*", F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("_end"))
    weeks = reached.join(ends, "_end").groupBy(F.col("_end").alias("event_date"), "level").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_union_agg("messages").alias("messages"), F.kll_merge_agg_bigint("lengths", QUANTILE_ITEMS).alias("lengths")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).cast("int")
    return weeks.select("event_date", "level", "n_lines", F.hll_sketch_estimate("messages").cast("double").alias("est_distinct"), quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))


def weekly_message_stats(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Stores the daily sketches of all lines at ``path`` (default: a new shared folder) and reports every week from them."""
    path = path or fresh_path(spark, "message-sketches")
    store_days(tables.read_log_lines(spark, tables_dir), path)
    stored = spark.read.schema(SCHEMA).parquet(path) if tables.path_exists(spark, path) else spark.createDataFrame([], SCHEMA)
    return weekly_figures(stored)
