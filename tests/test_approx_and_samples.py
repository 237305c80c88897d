"""Approximate and sampled jobs against exact answers computed with plain aggregates."""

from pyspark.sql import functions as F

from loglens.operators import aggregates as agg
from loglens.operators import parse
from loglens.plans import line_analyses
from loglens.sources import tables


def _well_formed(spark, folder):
    return parse.once(
        parse.log_records(tables.read_log_lines(spark, folder)).where("well_formed").select("line_id", "level", "logger", "message")
    )


def test_approx_distinct_within_five_percent(spark, sf_small):
    est = {r.level: r for r in line_analyses.approx_distinct_messages(spark, sf_small).collect()}
    exact = {r.level: r for r in line_analyses.distinct_messages_per_level(spark, sf_small).collect()}
    assert est.keys() == exact.keys()
    for level, r in exact.items():
        assert est[level].n_lines == r.n_lines
        assert abs(est[level].est_distinct - r.n_distinct_messages) <= 0.05 * r.n_distinct_messages


def test_quantiles_respect_rank_bounds(spark, sf_small):
    lens = _well_formed(spark, sf_small).select("level", agg.code_points(F.col("message")).alias("len"))
    got = line_analyses.approx_message_length_quantiles(spark, sf_small).collect()
    for r in got:
        mine = lens.where(F.col("level") == r.level)
        n = r.n_lines
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            shorter = mine.where(F.col("len") < v).count()
            at_most = mine.where(F.col("len") <= v).count()
            assert shorter <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_top_loggers_bounds(spark, sf_small):
    counts = _well_formed(spark, sf_small).groupBy("logger").count()
    total = counts.agg(F.sum("count")).first()[0]
    exact = {r.logger: r["count"] for r in counts.collect()}
    got = {r.logger: r.est_lines for r in line_analyses.approx_top_loggers(spark, sf_small).collect()}
    for logger, n in exact.items():
        if n >= 0.01 * total:
            assert logger in got
        if n < 0.005 * total:
            assert logger not in got
    for logger, est in got.items():
        assert abs(est - exact[logger]) <= 0.002 * total


def test_sample_sizes_and_membership(spark, sf_small):
    sample = line_analyses.sample_lines_per_level(spark, sf_small, seed=11)
    sizes = {r.level: r["count"] for r in sample.groupBy("level").count().collect()}
    levels = {r.level: r["count"] for r in _well_formed(spark, sf_small).groupBy("level").count().collect()}
    assert sizes == {lvl: min(100, n) for lvl, n in levels.items()}
    assert sample.select("line_id").distinct().count() == sample.count()
    truth = _well_formed(spark, sf_small).select("line_id", F.col("level").alias("true_level"))
    assert sample.join(truth, "line_id").where(F.col("level") != F.col("true_level")).count() == 0


def test_sample_is_uniform_over_draws(spark, sf_tiny):
    # One small level: over many seeds every line should be drawn about equally often.
    seeds = range(40)
    draws = None
    for s in seeds:
        d = line_analyses.sample_lines_per_level(spark, sf_tiny, k=5, seed=s).where("level = 'WARN'").select("line_id")
        draws = d if draws is None else draws.unionByName(d)
    freq = draws.groupBy("line_id").count()
    n = _well_formed(spark, sf_tiny).where("level = 'WARN'").count()
    p = 5 / n
    mean, sd = len(seeds) * p, (len(seeds) * p * (1 - p)) ** 0.5
    worst = freq.agg(F.max("count")).first()[0]
    assert worst <= mean + 6 * sd
