"""Skew-safe operators against brute-force results on small made-up data with a hot key."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators import generator as gen
from loglens.operators.ranking import rank_within
from loglens.operators.scans import gap_sessions, last_value_through, running_max_before


EPOCH = dt.datetime(1970, 1, 1)


def _hot_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    # Made-up rows: key "hot" holds about half of them.
    return [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(20)}", i, rnd.randrange(50)) for i in range(n)]


def test_rank_within_equals_window(spark):
    df = spark.createDataFrame(_hot_rows(), "g string, id long, v long").repartition(7)
    got = rank_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()])
    ref = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "id")).cast("int"))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_running_max_before_brute_force(spark):
    rows = _hot_rows(800)
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {r.id: r.prev for r in running_max_before(df, ["g"], F.floor(F.col("id") / 37), ["id"], "v", "prev").collect()}
    best = {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        assert got[i] == best.get(g)
        best[g] = max(best.get(g, v), v)


def test_last_value_through_brute_force(spark):
    rows = [(g, i, v if v % 3 == 0 else None) for g, i, v in _hot_rows(600)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {r.id: r.last for r in last_value_through(df, ["g"], F.floor(F.col("id") / 29), ["id"], F.col("v"), "last").collect()}
    seen = {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            seen[g] = v
        assert got[i] == seen.get(g)


def test_gap_sessions_brute_force(spark):
    rnd = random.Random(5)
    base = 1_700_000_000
    rows = []
    for i in range(500):
        rows.append(("h" if i % 2 else "g", i, base + rnd.randrange(0, 20000)))
    df = spark.createDataFrame(rows, "k string, id long, sec long").withColumn(
        "ts", F.timestamp_seconds("sec").cast("timestamp_ntz")
    )
    got = {r.id: r.session_start for r in gap_sessions(df, ["k"], "ts", 60, "id", bucket_seconds=600).collect()}
    for key in ("g", "h"):
        seq = sorted((s, i) for k, i, s in rows if k == key)
        start, prev = None, None
        for s, i in seq:
            if prev is None or s - prev > 60:
                start = s
            prev = s
            assert int((got[i] - EPOCH).total_seconds()) == start


def test_pattern_shapes():
    assert gen.pattern_shape("([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}")["lo"] == 5
    assert gen.pattern_shape("[A-F0-9]{8}")["alts"] == [["ABCDEF0123456789"]]
    for bad in ["(ab)*", "[\\*]+", "(ab){3,1}", None]:
        assert gen.pattern_shape(bad) is None


def test_generated_rows_do_not_depend_on_partitioning(spark):
    runs = spark.createDataFrame([(1, 12345, 250_001)], "run_id long, rand_init long, n_rows long")
    a = gen.expand_rows(runs, partitions=3)
    b = gen.expand_rows(runs, partitions=11)
    msg = lambda df: df.withColumn("k", gen.draw_key(F.col("rand_init"), F.col("seq"), "x")).select(
        "seq", gen.random_text(F.col("k"), F.lit(12)).alias("m")
    )
    assert a.count() == 250_001
    assert msg(a).exceptAll(msg(b)).count() == 0
    chars = msg(a).select(F.explode(F.split("m", "")).alias("c")).groupBy("c").count().collect()
    assert len(chars) == 94
    expected = 250_001 * 12 / 94
    assert all(abs(r["count"] - expected) < 4 * (expected ** 0.5) * 1.5 for r in chars)


def test_generate_from_settings_shares_and_lengths(spark):
    from loglens.plans import synthetic

    rows = synthetic.generate_from_settings(
        spark,
        {"run_id": 9, "min_string": 10, "max_string": 50, "max_count": 20000, "time_period_ms": 10,
         "pattern": "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}", "frequency": 0.07, "rand_init": 192837465,
         "requested_at": dt.datetime(2026, 11, 23, 4, 42)},
        [("ERROR", 0.0, 0.01), ("WARN", 0.01, 0.2), ("DEBUG", 0.2, 0.3), ("INFO", 0.3, 1.0)],
    )
    stats = {r.level: r["count"] for r in rows.groupBy("level").count().collect()}
    assert sum(stats.values()) == 20000
    for level, p in {"ERROR": 0.01, "WARN": 0.19, "DEBUG": 0.1, "INFO": 0.7}.items():
        assert abs(stats[level] - 20000 * p) <= 4 * (20000 * p * (1 - p)) ** 0.5
    lengths = rows.select(F.length("message").alias("n")).agg(F.min("n"), F.max("n")).first()
    assert lengths[0] >= 12 and lengths[1] <= 60 + 45
    assert rows.where(F.col("line").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} \[emit-0\] [A-Z ]{5} n\.l\.sim\.Emitter - \S+$")).count() == 20000


def test_sessions_of_an_unknown_host_cross_bucket_bounds(spark):
    rows = spark.sql("""SELECT id AS line_id, CAST(NULL AS STRING) AS host,
        CAST('2026-11-10 00:59:30' AS TIMESTAMP_NTZ) + id * INTERVAL 20 SECONDS AS event_ts FROM range(6)""")
    labelled = gap_sessions(rows, ["host"], "event_ts", 30, "line_id")
    assert labelled.select("session_start").distinct().count() == 1


@pytest.mark.parametrize("pattern", [r"\s{3}", r"\D\w{2,4}", r"[\d\-x]{5}", r"(a\.|\S){3}", r"\t{2}", "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"])
def test_instances_match_their_whole_pattern(spark, pattern):
    runs = gen.with_pattern_shapes(spark, spark.range(200).select(F.xxhash64("id").alias("key"), F.lit(pattern).alias("pattern")))
    found = runs.select(gen.pattern_instance(F.col("key"), F.col("shape")).alias("text")).collect()
    assert all(re.fullmatch(pattern, r.text) for r in found) and len({r.text for r in found}) > 1 - (pattern == r"\t{2}")


def test_escapes_without_a_character_are_unsupported():
    assert all(gen.pattern_shape(p) is None for p in (r"\b{2}", r"a\1{2}", r"[\p]{3}", r"\Q{2}"))
