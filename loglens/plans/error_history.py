"""Errors over days and before incidents: rate changes, root loggers of cascades, early warnings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import filters as flt
from loglens.operators import scans
from loglens.plans.error_analyses import error_cascades
from loglens.plans.timelines import timed_once
from loglens.session import reliable_checkpoint
from loglens.sources import tables

LEAD_UP_US = 30 * 60 * 1_000_000


# --- error rates --------------------------------------------------------------------------


def steady_periods(counts: np.ndarray, least_penalty: int = 5) -> list[tuple[int, int]]:
    """First and last day of each period of the cheapest division of ``counts``.

    A period costs the sum of absolute differences from its median, plus the mean of all counts rounded up,
    ``least_penalty`` at least.  On ties the fewest periods win, then the earliest start of the last one,
    then of the one before it, and so on.
    """
    days = len(counts)
    penalty = max(least_penalty, -(-int(counts.sum()) // days))
    best, starts = [(0, 0)], []
    for end in range(1, days + 1):
        options = []
        for start in range(end):
            own = np.sort(counts[start:end])
            spread = int(np.abs(own - own[len(own) // 2]).sum())
            options.append((best[start][0] + spread + penalty, best[start][1] + 1, start))
        cost, periods, start = min(options)
        best.append((cost, periods))
        starts.append(start)
    out, end = [], days
    while end:
        out.append((starts[end - 1], end - 1))
        end = starts[end - 1]
    return out[::-1]


def error_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's periods of steady daily error counts.  A task gets one number per day of a host."""
    recs = timed_once(spark, tables_dir, "host", "event_date", "level")
    daily = recs.groupBy("host", "event_date").agg(F.sum(flt.is_error(F.col("level")).cast("long")).alias("n"))
    daily = reliable_checkpoint(daily)
    first, last = daily.agg(F.min("event_date"), F.max("event_date")).first()

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.set_index("event_date")["n"].reindex(pd.date_range(first, last).date, fill_value=0)
        periods = steady_periods(counts.to_numpy())
        found = [(rows["host"].iloc[0], counts.index[a], counts.index[b], int(counts.iloc[a : b + 1].sum())) for a, b in periods]
        return pd.DataFrame(found, columns=["host", "first_date", "last_date", "n_errors"])

    return daily.groupBy("host").applyInPandas(divide, "host string, first_date date, last_date date, n_errors long")


# --- root loggers -----------------------------------------------------------------------------


def rank_roots(cascades: DataFrame, follow: float = 0.85, tolerance: float = 1e-5, steps: int = 5) -> DataFrame:
    """``logger, root_rank`` from ``logger, next_logger, n_followed``: how much of the errors traces back to each logger.

    A logger passes ``follow`` of its rank to those whose errors came before its own, by their share; one
    that follows none passes it to all alike.  Ranks are passed on until none changes by more than
    ``tolerance`` of itself; ``steps`` steps run as one job.  What is passed to all alike raises all ranks
    by one factor, so it is left to the end, where ranks are scaled to add up to 1.
    """
    total = cascades.groupBy("next_logger").agg(F.sum("n_followed").alias("_all"))
    links = reliable_checkpoint(cascades.join(total, "next_logger").select("logger", "next_logger", (follow * F.col("n_followed") / F.col("_all")).alias("share")))
    names = reliable_checkpoint(links.select(F.explode(F.array("logger", "next_logger")).alias("logger")).distinct())
    ranks = names.withColumn("root_rank", F.lit(1.0))
    while True:
        before = ranks.select("logger", F.col("root_rank").alias("_before"))
        for _ in range(steps):
            passed = links.join(ranks.select(F.col("logger").alias("next_logger"), "root_rank"), "next_logger").select("logger", (F.col("root_rank") * F.col("share")).alias("root_rank"))
            ranks = passed.unionByName(names.withColumn("root_rank", F.lit(1.0))).groupBy("logger").agg(F.sum("root_rank").alias("root_rank"))
        ranks = reliable_checkpoint(ranks)
        change, everything = ranks.join(before, "logger").agg(F.max(F.abs(F.col("root_rank") / F.col("_before") - 1)), F.sum("root_rank")).first()
        if change is None or change <= tolerance:
            return ranks.select("logger", (F.col("root_rank") / F.lit(everything)).alias("root_rank"))


def cascade_root_loggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loggers ranked by how much of the errors that follow one another traces back to them."""
    return rank_roots(error_cascades(spark, tables_dir))


# --- early warnings ---------------------------------------------------------------------------------


def precursor_sequences(events: DataFrame, marks: DataFrame, least_share: float = 0.05) -> DataFrame:
    """``sequence, n_incident, n_normal``: sequences of up to three loggers that more incident marks have than normal ones.

    ``events`` are distinct ``host, us, logger``, ``marks`` are ``mark_id, host, us, is_incident``.  A mark has
    a sequence if its host's lines of the half hour before it hold the loggers at increasing times.  Another
    logger can follow a sequence if its last line comes after the sequence's earliest end, so no lines are
    paired with lines, and no task holds the sequences of many marks.  A sequence that too few incident
    marks have is not continued.
    """
    wanted = marks.where("is_incident IN (0, 1)")
    incidents = marks.where("is_incident = 1").select(F.col("host").alias("_host"), F.col("us").alias("_us"))
    earlier = (F.col("host") == F.col("_host")) & (F.col("_us") < F.col("us")) & (F.col("_us") >= F.col("us") - LEAD_UP_US)
    wanted = reliable_checkpoint(wanted.join(incidents, earlier, "left_anti").select("mark_id", "host", "us", "is_incident"))
    n = {r["is_incident"]: r["count"] for r in wanted.groupBy("is_incident").count().collect()}

    # Lines and marks meet by half hours: a lead-up lies in two of them.
    half_hour = F.floor(F.col("us") / LEAD_UP_US)
    sides = wanted.select("mark_id", "is_incident", F.col("host").alias("_host"), F.col("us").alias("_end"), F.explode(F.array(half_hour, half_hour - 1)).alias("_part"))
    inside = (F.col("us") < F.col("_end")) & (F.col("us") >= F.col("_end") - LEAD_UP_US)
    before = events.withColumn("_at", half_hour).join(sides, (F.col("host") == F.col("_host")) & (F.col("_at") == F.col("_part"))).where(inside)
    # One row for each mark and logger.
    times = [F.min("us").alias("first"), F.max("us").alias("last"), F.collect_list("us").alias("times")]
    heard = before.groupBy("mark_id", "is_incident", "logger").agg(*times)

    def counted(having: DataFrame) -> DataFrame:
        """Sequences that enough incident marks have, from one row for each mark and sequence."""
        of = lambda kind: F.sum((F.col("is_incident") == kind).cast("long"))
        found = having.groupBy("sequence").agg(of(1).alias("n_incident"), of(0).alias("n_normal"))
        return reliable_checkpoint(found.where(F.col("n_incident") >= least_share * n.get(1, 0)))

    heard = reliable_checkpoint(heard.withColumn("sequence", F.array("logger")))
    found = [counted(heard)]
    heard = heard.join(found[0].select("sequence"), "sequence", "left_semi")
    after = heard.select("mark_id", F.col("logger").alias("next"), F.col("last").alias("_last"), F.col("times").alias("_times"))
    follows = F.concat("sequence", F.array("next")).alias("sequence")
    end = F.array_min(F.filter("_times", lambda us: us > F.col("first"))).alias("end")
    pairs = heard.select("mark_id", "is_incident", "sequence", "first").join(after, "mark_id").where("first < _last").select("mark_id", "is_incident", follows, end)
    found.append(counted(pairs))
    pairs = pairs.join(found[1].select("sequence"), "sequence", "left_semi")
    found.append(counted(pairs.join(after.drop("_times"), "mark_id").where("end < _last").select("is_incident", follows)))
    more = F.col("n_incident") * n.get(0, 0) > F.col("n_normal") * n.get(1, 0) if n.get(0) else F.lit(True)
    every = found[0].unionByName(found[1]).unionByName(found[2]).where(more & (F.col("n_incident") > 0))
    return every.select(F.array_join("sequence", " ").alias("sequence"), "n_incident", "n_normal")


def incident_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of loggers that announce the incidents marked by operators."""
    marks = tables.read_table(spark, tables_dir, "incident_marks").select("mark_id", "host", scans.ntz_micros(F.col("minute_ts")).alias("us"), "is_incident")
    lines = timed_once(spark, tables_dir, "host", "logger", "event_ts")
    return precursor_sequences(lines.select("host", scans.ntz_micros(F.col("event_ts")).alias("us"), "logger").distinct(), marks)
