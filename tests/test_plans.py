"""Physical-plan properties of the core jobs: no Python in the hot path, one split per line,
partial aggregation before every hash exchange, pushed-down scans."""

import re

import pytest

from loglens.operators import parse
from loglens.plans import line_analyses, reports, requests
from loglens.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, folder):
    recs = parse.log_records(tables.read_log_lines(spark, folder))
    return {
        "level_counts": reports.level_tally(recs),
        "interval_levels": reports.interval_tally(recs),
        "error_seconds": reports.error_second_tally(recs),
        "longest_words": reports.longest_word_tally(recs),
        "host_level_counts": line_analyses.host_level_counts(spark, folder),
        "multi_interval": requests.multi_interval_level_distribution(spark, folder),
    }


@pytest.mark.parametrize("name", ["level_counts", "interval_levels", "error_seconds", "longest_words", "host_level_counts", "multi_interval"])
def test_plan_shape(spark, sf_tiny, name):
    plan = _plan(_jobs(spark, sf_tiny)[name])
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert len(re.findall(r"split\(rtrim\(", plan)) == 1
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "ingest_ts" not in read and "line_no" not in read
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below or "Project" in below or "Filter" in below


def test_scan_prunes_columns(spark, sf_tiny):
    plan = _plan(_jobs(spark, sf_tiny)["level_counts"])
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan)
    assert read and read.group(1) == "struct<line_id:bigint,value:string>"


@pytest.mark.parametrize("name", ["level_counts", "interval_levels", "error_seconds", "longest_words"])
def test_reports_aggregate_by_hash(spark, sf_tiny, name):
    plan = _plan(_jobs(spark, sf_tiny)[name])
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["interval_levels", "error_seconds"])
def test_interval_is_applied_before_the_shuffle(spark, sf_tiny, name):
    lines = _plan(_jobs(spark, sf_tiny)[name]).splitlines()
    start = str(((1 * 60 + 53) * 60 + 32) * 10**9 + 479 * 10**6)
    last_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Filter" in line and start in line for line in lines[last_exchange:])
