"""Result tables of streams over several micro-batches and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import reports
from loglens.sources import tables
from loglens.streaming import jobs, result_tables

PARTS = 5


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return tables.read_log_lines(spark, os.path.join(data_root, "odd")).cache()


@pytest.fixture(scope="module")
def in_two_goes(spark, lines, tmp_path_factory):
    """Runs a job on the first files, lets the others arrive, and runs it again on the same work folder."""
    bounds = lines.selectExpr(f"percentile(unix_micros(CAST(ingest_ts AS timestamp)), array({', '.join(str(k / PARTS) for k in range(1, PARTS))})) AS p").first()["p"]
    part = sum((F.expr("unix_micros(CAST(ingest_ts AS timestamp))") > b).cast("int") for b in bounds)

    def run(job):
        root, work = (str(tmp_path_factory.mktemp(n)) for n in ("arrivals", "work"))
        arrived = f"{root}/log_lines.parquet"
        for k in range(PARTS):
            # Files are read in order of their age.
            lines.where(part == k).coalesce(1).write.parquet(f"{arrived}/part={k}")
            if k in (1, PARTS - 1):
                result = job(spark, root, max_files_per_trigger=1, work_dir=work)
        return _rows(result), work

    return run


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_each_window_is_written_once_and_state_stays_small(spark, lines, in_two_goes):
    got, work = in_two_goes(result_tables.final_errors_per_second)
    assert got == _rows(jobs.errors_per_second(jobs.timed_lines(lines)))
    final = spark.read.parquet(f"{work}/final")
    assert final.select("batch").distinct().count() == PARTS
    assert final.count() == final.select("host", "window_us").distinct().count() > 0.9 * len(got)
    kept = spark.read.parquet(f"{work}/open").groupBy("batch").agg(F.max("window_us") - F.min("window_us")).collect()
    assert all(r[1] <= jobs.LATENESS_MICROS + 60_000_000 for r in kept)


def test_levels_are_updated_with_every_batch(spark, lines, in_two_goes):
    got, work = in_two_goes(result_tables.stream_level_counts)
    assert got == _rows(reports.level_counts(reports.parse.log_records(lines)))
    totals = [r[1] for r in spark.read.parquet(f"{work}/levels").groupBy("batch").agg(F.sum("n_lines")).orderBy("batch").collect()]
    assert len(totals) == PARTS and totals == sorted(totals) and totals[0] < totals[-1]


def test_late_lines_have_a_table_of_their_own(spark, lines, in_two_goes):
    got, work = in_two_goes(result_tables.stream_late_lines)
    assert got == _rows(jobs.late_lines(jobs.timed_lines(lines)))
    assert spark.read.parquet(f"{work}/late").count() == len(got)


def test_lines_are_forwarded_once(spark, lines, in_two_goes):
    got, work = in_two_goes(result_tables.stream_dedup_lines)
    want = lines.groupBy("line_id").agg(F.min("ingest_ts").alias("first_ingest_ts"), F.first("value").alias("value"), F.count("*").alias("n_deliveries"))
    assert got == _rows(want) and spark.read.parquet(f"{work}/forwarded").count() == len(got)


def test_a_repeated_batch_changes_nothing(spark, lines, tmp_path):
    batch, path = jobs.leveled_lines(lines), str(tmp_path / "lines")
    first = result_tables.store_new_lines(batch, path, 3).count()
    assert result_tables.store_new_lines(batch, path, 3).count() == first and result_tables.store_new_lines(batch, path, 4).count() == 0
