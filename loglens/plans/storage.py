"""Storing delivered lines: the day-partitioned text archive and the merged parsed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import event_date_from_file
from loglens.operators import parse, scans, sinks
from loglens.session import fresh_path, reliable_checkpoint
from loglens.sources import tables


def archive_lines(spark: SparkSession, lines: DataFrame, path: str, max_file_bytes: int = 20 * sinks.MIB) -> DataFrame:
    """Write distinct dated lines as a text archive and check it by reading it back.

    Returns one row per ``log_date`` as found in the archive: lines and bytes
    (UTF-8 plus one line break each) and the number of files holding them.
    Raises if a date's line count differs from the distinct lines delivered
    for it.  The archive is read back with ``\n`` as the only separator, so a
    trailing carriage return stays part of its line.
    """
    dated = lines.where(F.col("value").isNotNull() & F.col("file_name").isNotNull()).select(
        "line_id", event_date_from_file(F.col("file_name")).alias("log_date"), "value"
    )
    dated = dated.where(F.col("log_date").isNotNull())
    # Sizes, lines and the check below all read this table, so the raw one is parsed once.
    dated = scans.materialize(parse.once(dated))
    sinks.write_log_archive(dated, path, max_file_bytes)
    back = reliable_checkpoint(
        spark.read.option("lineSep", "\n").text(path)
        .withColumn("_file", F.input_file_name())
        .groupBy("log_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(sinks.line_bytes(F.col("value"))).cast("long").alias("n_bytes"),
            F.count_distinct("_file").cast("int").alias("n_files"),
        )
    )
    expected = dated.groupBy("log_date").agg(F.count("*").alias("_expected"))
    # One row per date on each side: the comparison runs on small tables.
    bad = (
        expected.join(back, "log_date", "full_outer")
        .where(~F.coalesce(F.col("_expected") == F.col("n_lines"), F.lit(False)))
        .limit(1)
        .collect()
    )
    if bad:
        raise RuntimeError(f"archive read back differs for {bad[0]['log_date']}")
    return back.select("log_date", "n_lines", "n_bytes", "n_files")


def archive_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_lines(spark, tables.read_log_lines(spark, tables_dir), fresh_path(spark, "log-archive"))


# --- merge by key ---------------------------------------------------------------------

UPSERT_COLUMNS = ["line_id", "ingest_ts", "time_ns", "level", "message"]


# Buckets of line_id inside each date partition: a merge rewrites only the buckets that
# hold keys it replaces.
MERGE_BUCKETS = 16


def merge_batch(
    spark: SparkSession, table: str, batch: DataFrame, key: str, partition: str, version: str, buckets: int = MERGE_BUCKETS
) -> None:
    """Insert or replace ``batch`` rows by ``key`` in a Parquet table partitioned by ``partition`` and a key bucket.

    Keys not stored yet are appended as new files (no rewrite).  Keys already
    stored are replaced by rewriting only the (partition, bucket) folders that
    hold them (dynamic partition overwrite); the row of a key comes from the
    newest ``version``, the batch winning ties, so merging the same batch again
    leaves the table unchanged.  Copies of a line share the partition value, so
    a key never spans partitions.
    """
    batch = batch.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    batch = reliable_checkpoint(batch)
    if not tables.path_exists(spark, table):
        batch.write.mode("append").partitionBy(partition, "_bucket").parquet(table)
        return
    stored = spark.read.parquet(table)
    # The partition values of one batch: a few dates.
    values = [r[0] for r in batch.select(partition).distinct().collect()]
    near = stored.where(F.col(partition).isin(values))
    matched = batch.join(near.select(key), key, "left_semi")
    # Computed before any folder is replaced: it is decided against the table as it was.
    fresh = reliable_checkpoint(batch.join(near.select(key), key, "left_anti"))
    touched = matched.select(partition, "_bucket").distinct()
    if touched.limit(1).count():
        current = near.join(touched, [partition, "_bucket"], "left_semi").withColumn("_rank", F.lit(0))
        incoming = matched.withColumn("_rank", F.lit(1)).unionByName(current)
        w = Window.partitionBy(key).orderBy(F.desc(version), F.desc("_rank"))
        merged = incoming.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "_rank")
        # Cut lineage: the folders being replaced are also being read.
        merged = reliable_checkpoint(merged)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition, "_bucket")
            .parquet(table)
        )
    fresh.write.mode("append").partitionBy(partition, "_bucket").parquet(table)


# Lines without a dated file name share one partition, so that a redelivery on another day finds them.
UNDATED = dt.date(1970, 1, 1)


def upsert_batches(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge the well-formed lines day by day (by arrival day) into ``table``."""
    recs = parse.log_records(lines).where(F.col("well_formed"))
    recs = recs.select(
        *UPSERT_COLUMNS,
        F.coalesce(F.col("event_date"), F.lit(UNDATED)).alias("part_date"),
        F.to_date("ingest_ts").alias("_day"),
    )
    # Parsed once and stored by arrival day, so that each merge reads its own day only.
    arrivals = fresh_path(spark, "arrivals")
    recs.write.partitionBy("_day").parquet(arrivals)
    recs = spark.read.schema(recs.schema).parquet(arrivals)
    days = [r[0] for r in recs.select("_day").distinct().orderBy("_day").collect()]  # arrival days: one per batch
    for day in days:
        batch = parse.once(recs.where(F.col("_day").eqNullSafe(F.lit(day))).drop("_day"))
        merge_batch(spark, table, batch, "line_id", "part_date", "ingest_ts")
    return spark.read.parquet(table).select(*UPSERT_COLUMNS)


def upsert_parsed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_batches(spark, tables.read_log_lines(spark, tables_dir), fresh_path(spark, "parsed-logs"))
