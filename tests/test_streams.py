"""Streaming jobs over a line table split into several arriving files."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.plans import reports
from loglens.streaming import jobs, result_tables


def _split_copy(spark, sf_dir, parts=4):
    """A tables folder whose log_lines is a folder of files, cut by arrival time (copies may straddle files)."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    lines = spark.read.parquet(f"{sf_dir}/log_lines.parquet")
    lines.repartitionByRange(parts, "ingest_ts").write.parquet(os.path.join(root, "log_lines.parquet"))
    return root


def _same(a, b):
    rows = lambda df: sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)
    return rows(a) == rows(b)


def test_stream_level_counts_match_batch(spark, sf_tiny):
    src = _split_copy(spark, sf_tiny)
    got = result_tables.stream_level_counts(spark, src)
    assert _same(got, reports.level_counts(reports.parse.log_records(spark.read.parquet(f"{sf_tiny}/log_lines.parquet"))))


def test_stream_ingest_equals_batch_ingest(spark, sf_tiny):
    src = _split_copy(spark, sf_tiny)
    streamed = jobs.stream_ingest_log_lines(spark, src)
    batch = jobs.parse.parsed_log_table(spark.read.parquet(f"{sf_tiny}/log_lines.parquet"))
    assert streamed.count() == streamed.select("line_id").distinct().count()
    assert _same(streamed, batch.select(*streamed.columns))


def test_stream_windows_match_batch(spark, sf_tiny):
    src = _split_copy(spark, sf_tiny)
    lines = spark.read.parquet(f"{sf_tiny}/log_lines.parquet")
    assert _same(jobs.stream_errors_per_second_window(spark, src), jobs.errors_per_second(jobs.timed_lines(lines)))
    assert _same(jobs.stream_thread_sessions(spark, src), jobs.sessions_of(jobs.timed_lines(lines).where(~F.col("late"))))


def test_dedup_counts_deliveries(spark, sf_tiny):
    src = _split_copy(spark, sf_tiny)
    got = result_tables.stream_dedup_lines(spark, src)
    lines = spark.read.parquet(f"{sf_tiny}/log_lines.parquet")
    assert got.count() == lines.select("line_id").distinct().count()
    assert got.agg(F.sum("n_deliveries")).first()[0] == lines.count()


def test_ingest_resumes_after_stop(spark, sf_tiny):
    """Half the files arrive, the job stops; the rest arrive, the job resumes from its checkpoint."""
    lines = spark.read.parquet(f"{sf_tiny}/log_lines.parquet")
    src = os.path.join(tempfile.mkdtemp(prefix="arrivals-"), "log_lines.parquet")
    root = tempfile.mkdtemp(prefix="ingest-")
    parsed, quarantine, checkpoint = f"{root}/parsed", f"{root}/quarantine", f"{root}/checkpoint"
    cut = lines.agg(F.expr("percentile_approx(unix_micros(cast(ingest_ts as timestamp)), 0.5)")).first()[0]
    early = lines.where(F.expr("unix_micros(cast(ingest_ts as timestamp))") <= cut)
    late = lines.where(F.expr("unix_micros(cast(ingest_ts as timestamp))") > cut)
    early.write.parquet(f"{src}/part=1")
    jobs.ingest_lines(spark, jobs.line_stream(spark, os.path.dirname(src)), parsed, quarantine, checkpoint)
    # Redeliver some early lines, and all malformed ones, together with the later ones.
    malformed = early.join(jobs.parse.quarantine_malformed_lines(early).select("line_id"), "line_id", "left_semi")
    late.unionByName(early.limit(50)).unionByName(malformed).write.parquet(f"{src}/part=2")
    result = jobs.ingest_lines(spark, jobs.line_stream(spark, os.path.dirname(src)), parsed, quarantine, checkpoint)
    batch = jobs.parse.parsed_log_table(lines)
    assert result.count() == result.select("line_id").distinct().count()
    assert _same(result, batch.select(*result.columns))
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("line_id").distinct().count() == jobs.parse.quarantine_malformed_lines(lines).count()
    assert bad.join(result, "line_id").count() == 0


def _in_stored_order(spark, sf_dir, parts):
    """log_lines as files in stored order, so event times and copies are scattered over all of them."""
    root = tempfile.mkdtemp(prefix="stream-arrivals-")
    lines = spark.read.parquet(f"{sf_dir}/log_lines.parquet").coalesce(1)
    numbered = lines.withColumn("part", F.monotonically_increasing_id() % parts)
    numbered.write.partitionBy("part").parquet(os.path.join(root, "log_lines.parquet"))
    return root


@pytest.fixture(scope="module", params=[1, 5])
def scattered(request, spark, data_root):
    return _in_stored_order(spark, os.path.join(data_root, "odd"), request.param), os.path.join(data_root, "odd")


def test_results_do_not_depend_on_micro_batches(spark, scattered):
    src, whole = scattered
    lines = spark.read.parquet(f"{whole}/log_lines.parquet")
    timed = jobs.timed_lines(lines).cache()
    on_time = timed.where(~F.col("late"))
    expected = {
        result_tables.stream_level_counts: reports.level_counts(reports.parse.log_records(lines)),
        jobs.stream_errors_per_second_window: jobs.errors_per_second(timed),
        jobs.stream_sliding_error_rate: jobs.sliding_error_rate(timed),
        jobs.stream_thread_sessions: jobs.sessions_of(on_time),
        result_tables.stream_late_lines: jobs.late_lines(timed),
    }
    for job, want in expected.items():
        assert _same(job(spark, src, max_files_per_trigger=1), want), job.__name__
    once = result_tables.stream_dedup_lines(spark, src, max_files_per_trigger=1)
    assert once.count() == lines.select("line_id").distinct().count()
    assert once.agg(F.sum("n_deliveries")).first()[0] == lines.count()


def test_stream_goes_on_where_it_stopped(spark, sf_tiny):
    lines = spark.read.parquet(f"{sf_tiny}/log_lines.parquet")
    root, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="work-")
    half = F.col("line_id") % 2 == 0
    lines.where(half).write.parquet(f"{root}/log_lines.parquet/part=1")
    result_tables.stream_level_counts(spark, root, work_dir=work)
    lines.where(~half).unionByName(lines.where(half).limit(50)).write.parquet(f"{root}/log_lines.parquet/part=2")
    assert _same(result_tables.stream_level_counts(spark, root, work_dir=work), reports.level_counts(reports.parse.log_records(lines)))


def test_ingestion_survives_a_first_batch_of_malformed_lines(spark, sf_tiny):
    lines = spark.read.parquet(f"{sf_tiny}/log_lines.parquet")
    root, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="ingest-")
    paths = f"{out}/parsed", f"{out}/quarantine", f"{out}/checkpoint"
    lines.where("value = ''").write.parquet(f"{root}/log_lines.parquet/part=1")
    assert jobs.ingest_lines(spark, jobs.line_stream(spark, root), *paths).count() == 0
    lines.write.parquet(f"{root}/log_lines.parquet/part=2")
    assert jobs.ingest_lines(spark, jobs.line_stream(spark, root), *paths).count() == jobs.parse.parsed_log_table(lines).count()


@pytest.mark.parametrize(("size", "n_batches"), [(jobs.INGEST_BYTES, 1), (1, 4)])
def test_small_files_are_ingested_together(spark, sf_tiny, monkeypatch, size, n_batches):
    """Four small files make one micro-batch, or four if each file is a batch's worth; the table is the same."""
    batches, ingest = [], jobs.ingest_batch
    monkeypatch.setattr(jobs, "INGEST_BYTES", size)
    monkeypatch.setattr(jobs, "ingest_batch", lambda *args: batches.append(args) or ingest(*args))
    got = jobs.stream_ingest_log_lines(spark, _split_copy(spark, sf_tiny))
    want = jobs.parse.parsed_log_table(spark.read.parquet(f"{sf_tiny}/log_lines.parquet"))
    assert len(batches) == n_batches and _same(got, want.select(*got.columns))


def test_sliding_minutes_reach_across_midnight(spark):
    """Made-up lines around midnight, one of them delivered twice."""
    midnight, draw = dt.datetime(2026, 11, 11), random.Random(3)
    rows = [(k, draw.choice(["a", "b", None]), midnight + dt.timedelta(seconds=draw.randrange(-300, 300)), draw.random() < 0.1, draw.choice(["INFO", "ERROR"])) for k in range(60)]
    want = {}
    for _, host, ts, late, level in rows:
        first = ts - dt.timedelta(seconds=ts.second % 10 + 50)
        for k in range(0 if late else 6):
            n = want.setdefault((host, first + dt.timedelta(seconds=10 * k)), [0, 0])
            n[0], n[1] = n[0] + 1, n[1] + (level == "ERROR")
    got = jobs.sliding_error_rate(spark.createDataFrame([*rows, rows[0]], "line_id long, host string, event_ts timestamp_ntz, late boolean, level string"))
    found = got.collect()
    assert {(r.host, r.window_start): [r.n_lines, r.n_errors] for r in found} == want and len(found) == len(want)
    assert "Expand" not in got._jdf.queryExecution().toString()
