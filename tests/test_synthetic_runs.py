"""The stored generator settings: validation, the shipped run's reports and its archive."""

import glob
import os

from pyspark.sql import functions as F

from loglens.plans import synthetic


def test_shipped_run_reports(spark, sf_small):
    rows = {r.level: r for r in synthetic.generated_level_reports(spark, sf_small).collect()}
    assert set(rows) == {"ERROR", "WARN", "DEBUG", "INFO"}
    assert sum(r.n_lines for r in rows.values()) == 20000
    for level, p in {"ERROR": 0.01, "WARN": 0.19, "DEBUG": 0.1, "INFO": 0.7}.items():
        assert abs(rows[level].n_lines - 20000 * p) <= 4 * (20000 * p * (1 - p)) ** 0.5
        assert rows[level].max_length is None or rows[level].max_length <= 105


def test_invalid_runs_generate_nothing(spark, sf_small):
    settings = synthetic.validate_generator_settings(spark, sf_small)
    reasons = {r.run_id: r.reason for r in settings.collect()}
    assert reasons[1] is None
    assert reasons[6] == "unsupported_pattern"
    assert reasons[7] == "negative_period"
    assert reasons[10] == "missing_seed"
    assert reasons[11] is None
    invalid = [rid for rid, why in reasons.items() if why is not None]
    skeleton = synthetic.generated_skeleton(spark, synthetic.validate_settings(spark.read.parquet(f"{sf_small}/synth_runs.parquet").where(F.col("run_id").isin(invalid + [1]))))
    counts = {r.run_id: r["count"] for r in skeleton.groupBy("run_id").count().collect()}
    assert counts == {1: 20000}


def test_archive_of_shipped_run(spark, sf_small, tmp_path):
    out = str(tmp_path / "archive")
    rows = synthetic.generate_log_archive(spark, sf_small, output=out)
    assert rows.count() == 20000
    files = glob.glob(f"{out}/log_date=*/**/*.txt", recursive=True)
    assert files and all(os.path.getsize(f) <= 20 * 1024 * 1024 for f in files)
    back = spark.read.text(out)
    assert back.count() == 20000
    assert back.join(rows.select(F.col("line").alias("value")), "value", "left_anti").count() == 0
