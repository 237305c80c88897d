"""Laws that tie the jobs together, checked on the sf0.01 tables."""

import os
import tempfile

from pyspark.sql import functions as F

from loglens.functions.logline import strip_trailing_ws
from loglens.operators import parse, sinks
from loglens.plans import line_analyses, reports
from loglens.sources import tables


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_report_laws(spark, sf_small):
    levels = _as_dict(reports.level_count_report(spark, sf_small), "level", "n_lines")
    interval = _as_dict(reports.interval_level_report(spark, sf_small), "level", "n_lines")
    seconds = reports.error_seconds_report(spark, sf_small)
    lines = tables.read_log_lines(spark, sf_small)
    recs = parse.log_records(lines)
    assert sum(levels.values()) == recs.where("n_tokens >= 3").select("line_id").distinct().count()
    assert all(n <= levels[lvl] for lvl, n in interval.items())
    assert seconds.agg(F.sum("n_lines")).first()[0] == sum(n for lvl, n in interval.items() if "ERROR" in lvl)
    assert sorted(r.position for r in seconds.collect()) == list(range(1, seconds.count() + 1))


def test_ingest_and_quarantine_partition_the_lines(spark, sf_small):
    lines = tables.read_log_lines(spark, sf_small)
    good = parse.parsed_log_table(lines).select("line_id")
    bad = parse.quarantine_malformed_lines(lines).select("line_id")
    everything = lines.select("line_id").distinct()
    assert good.join(bad, "line_id").count() == 0
    assert good.unionByName(bad).count() == everything.count()


def test_render_returns_single_blank_lines_unchanged(spark, sf_small):
    lines = tables.read_log_lines(spark, sf_small)
    rendered = line_analyses.render_log_lines(spark, sf_small)
    source = parse.once(lines.where("value is not null").select("line_id", strip_trailing_ws(F.col("value")).alias("text")))
    # Lines laid out with single blanks (the level padded to five) render back byte for byte.
    canonical = source.where(
        F.col("text").rlike(r"^\S+ \[[^\s\]]*\] (?:\S{5,}|\S{4} |\S{3}  |\S{2}   |\S    ) \S+ - \S")
        & ~F.col("text").rlike(r"\s{2,}.* - |\t")
    )
    joined = canonical.join(rendered, "line_id")
    assert joined.count() > 0
    assert joined.where(F.col("text") != F.col("line")).count() == 0


def test_csv_report_reads_back_as_level_counts(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    recs = parse.log_records(tables.read_log_lines(spark, sf_small))
    expected = reports.level_counts(recs)
    sinks.write_report(expected, out, "level", "n_lines", ",", order_by=[F.col("level")])
    back = reports.read_report_csv(spark, out, "level", "n_lines")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in expected.collect())


def test_pattern_instances_brute_force(spark, sf_small):
    import re

    got = {r.level: r for r in line_analyses.pattern_instance_counts(spark, sf_small).collect()}
    rows = parse.parsed_log_table(tables.read_log_lines(spark, sf_small)).select("level", "message").collect()
    pattern = re.compile(line_analyses.INJECTION_PATTERN)
    expected = {}
    for r in rows:
        found = [m.group(0) for m in pattern.finditer(r.message)]
        e = expected.setdefault(r.level, [0, 0, 0, None])
        e[0] += 1
        e[1] += 1 if found else 0
        e[2] += len(found)
        if found:
            e[3] = max(e[3] or 0, max(len(x) for x in found))
    assert {k: [g.n_lines, g.n_lines_matched, g.n_instances, g.max_instance_length] for k, g in got.items()} == expected


def test_report_lines_are_parsed_or_counted_as_skipped(spark, sf_small):
    from loglens.plans import report_sorting

    stored = tables.read_table(spark, sf_small, "report_lines")
    parsed = report_sorting.scan_report_rows(stored).count()
    skipped = report_sorting.skipped_per_report(stored).agg(F.sum("n_skipped")).first()[0] or 0
    assert parsed + skipped == stored.select("report_id", "line_no").distinct().count()
    reasons = {r.skip for r in report_sorting.skipped_per_report(stored).select("skip").distinct().collect()}
    assert reasons <= {"blank", "no_separator", "bad_count"}
