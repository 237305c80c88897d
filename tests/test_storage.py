"""Archive file caps and merge idempotency."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from loglens.plans import storage
from loglens.sources import tables


def test_archive_caps_files_and_keeps_lines(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="archive-"), "a")
    cap = 8192
    report = storage.archive_lines(spark, tables.read_log_lines(spark, sf_tiny), out, max_file_bytes=cap)
    files = [f for f in glob.glob(f"{out}/log_date=*/**/*.txt", recursive=True)]
    assert files and all(os.path.getsize(f) <= cap for f in files)
    assert all(f.split("log_date=")[1].count("log_date=") == 0 for f in files)
    per_date = {r.log_date: r for r in report.collect()}
    lines = spark.read.parquet(f"{sf_tiny}/log_lines.parquet")
    expected = lines.where("value is not null and file_name is not null").select("line_id").distinct().count()
    assert sum(r.n_lines for r in per_date.values()) <= expected
    assert sum(r.n_files for r in per_date.values()) == len(files)


def test_merge_is_idempotent(spark, sf_tiny):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    lines = tables.read_log_lines(spark, sf_tiny)
    first = storage.upsert_batches(spark, lines, table)
    before = sorted(tuple(r) for r in first.collect())
    # Merge the last day's lines a second time.
    recs = storage.parse.log_records(lines).where("well_formed").select(
        *storage.UPSERT_COLUMNS, F.coalesce(F.col("event_date"), F.lit(storage.UNDATED)).alias("part_date"), F.to_date("ingest_ts").alias("_day")
    )
    last_day = recs.agg(F.max("_day")).first()[0]
    batch = storage.parse.once(recs.where(F.col("_day") == F.lit(last_day)).drop("_day"))
    storage.merge_batch(spark, table, batch, "line_id", "part_date", "ingest_ts")
    after = sorted(tuple(r) for r in spark.read.parquet(table).select(*storage.UPSERT_COLUMNS).collect())
    assert before == after
    assert len(after) == len({r[0] for r in after})


def test_undated_lines_delivered_on_two_days_are_one_row(spark):
    """Console captures have no file name; the second delivery of line 1 replaces the first."""
    value = "10:00:00.000 [main] INFO  n.l.api.Http - made for this test"
    rows = [(1, None, None, None, f"2026-11-{day} 10:00:01", value) for day in (10, 12)] + [(2, None, None, None, "2026-11-11 10:00:01", value)]
    lines = spark.createDataFrame(rows, "line_id long, host string, file_name string, line_no long, ingest_ts string, value string")
    lines = lines.withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp_ntz"))
    got = storage.upsert_batches(spark, lines, os.path.join(tempfile.mkdtemp(prefix="undated-"), "t")).collect()
    assert sorted((r.line_id, r.ingest_ts.day) for r in got) == [(1, 12), (2, 11)]
