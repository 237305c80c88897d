"""Errors across hosts, loggers and days: outages, cascades and a daily digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import filters as flt
from loglens.operators import parse, scans
from loglens.plans.learning import template_of
from loglens.plans.timelines import continuations, error_incidents, timed_once
from loglens.sources import tables

MINUTE_US = 60_000_000


def fleet_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error incidents that overlap in time, merged over hosts; outages of one host are left out.

    All incidents form one sequence by start time.  It is scanned in buckets of a minute, which hold
    a host's incidents at most a few times, so the fleet's history never meets in one task.
    """
    spans = error_incidents(spark, tables_dir).select(
        "host", scans.ntz_micros(F.col("start_ts")).alias("_from"), scans.ntz_micros(F.col("end_ts")).alias("_to"), "n_errors", F.lit(0).alias("_fleet")
    )
    minute = F.floor(F.col("_from") / MINUTE_US)
    reached = scans.running_max_before(spans, ["_fleet"], minute, ["_from", "host"], "_to", "_reached")
    starts = F.when(F.col("_reached").isNull() | (F.col("_reached") < F.col("_from")), F.col("_from"))
    labelled = scans.last_value_through(reached, ["_fleet"], minute, ["_from", "host"], starts, "_start")
    # An unknown host is a group of its own here, so hosts can be counted as rows.
    per_host = labelled.groupBy("_start", "host").agg(F.max("_to").alias("_to"), F.count("*").alias("_incidents"), F.sum("n_errors").alias("_errors"))
    outages = per_host.groupBy("_start").agg(
        F.max("_to").alias("_end"), F.count("*").alias("n_hosts"), F.sum("_incidents").alias("n_incidents"), F.sum("_errors").alias("n_errors")
    )
    return outages.where(F.col("n_hosts") > 1).select(
        scans.micros_to_ntz(F.col("_start")).alias("start_ts"), scans.micros_to_ntz(F.col("_end")).alias("end_ts"), "n_hosts", "n_incidents", "n_errors"
    )


def error_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many errors of a logger are followed by another logger's on the same host within a minute.

    Lines are never paired with lines.  Whether a logger follows within 60 seconds shows in two times:
    its last error in the same minute of the clock and its first one in the next minute.
    """
    errors = timed_once(spark, tables_dir, "host", "event_ts", "logger", "level").where(flt.is_error(F.col("level")))
    errors = errors.withColumn("_us", scans.ntz_micros(F.col("event_ts"))).withColumn("_minute", F.floor(F.col("_us") / MINUTE_US))
    moments = scans.materialize(errors.groupBy("host", "_minute", "logger", "_us").agg(F.count("*").alias("_n")))

    ends = moments.groupBy("host", "_minute", "logger").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    no_time = F.lit(None).cast("long")
    same = ends.select("host", "_minute", "logger", "_last", no_time.alias("_first"))
    following = ends.select("host", (F.col("_minute") - 1).alias("_minute"), "logger", no_time.alias("_last"), "_first")
    others = same.unionByName(following).groupBy(F.col("host").alias("_host"), F.col("_minute").alias("_at"), F.col("logger").alias("next_logger"))
    others = others.agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))

    met = F.col("host").eqNullSafe(F.col("_host")) & (F.col("_minute") == F.col("_at")) & (F.col("logger") != F.col("next_logger"))
    follows = (F.col("_us") < F.col("_last")) | (F.col("_first") - F.col("_us") <= MINUTE_US)
    followed = moments.join(others, met).where(follows).groupBy("logger", "next_logger").agg(F.sum("_n").alias("n_followed"))
    totals = moments.groupBy("logger").agg(F.sum("_n").alias("n_errors"))
    return followed.join(totals, "logger").select("logger", "next_logger", "n_errors", "n_followed")


def error_group_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, error lines grouped by message template and the code location of their first stack frame.

    ``origin`` is null for errors without a stack.  ``first_date`` is the first day of the group.
    """
    lines = tables.read_log_lines(spark, tables_dir)
    frame = F.when(F.col("value").rlike(r"^\s+at "), F.regexp_extract("value", r"^\s+at ([^(]*)", 1))
    stacked = continuations(lines.where("file_name IS NOT NULL AND line_no IS NOT NULL"), F.rtrim(frame).alias("origin"))
    origins = stacked.where("origin IS NOT NULL").groupBy(F.col("head_line_id").alias("line_id")).agg(F.min_by("origin", F.struct("_seq", "line_id")).alias("origin"))

    errors = parse.with_event_time(lines).where(flt.is_error(F.col("level")))
    errors = parse.once(errors.select("line_id", "host", "event_date", template_of(F.col("message")).alias("template")))
    per_host = errors.join(origins, "line_id", "left").groupBy("event_date", "template", "origin", "host").agg(F.count("*").alias("_n"))
    days = per_host.groupBy("event_date", "template", "origin").agg(F.sum("_n").alias("n_errors"), F.count("*").alias("n_hosts"))
    # One row per group and day.
    return days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("template", "origin")))
