"""Synthetic log data sets from stored run settings and level likelihood ranges.

``synth_runs`` holds one row of generator settings per run and
``level_ranges`` the ranges that map a uniform draw to a level.  Settings are
validated and defaulted first; only valid runs generate rows.  Rows are built
in parallel (see :mod:`loglens.operators.generator`), rendered in the standard
line layout and can be stored as a day-partitioned text archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import generator as gen
from loglens.operators import parse, sinks
from loglens.session import fresh_path, reliable_checkpoint
from loglens.sources import tables

# Defaults for settings left unset (null).
DEFAULT_MIN_STRING = 10
DEFAULT_MAX_STRING = 50
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
DEFAULT_FREQUENCY = 0.05
DEFAULT_PERIOD_MS = 1000
# Messages are never shorter than this base length.
MIN_BASE_LENGTH = 10

# Thread and logger names of generated lines.
GENERATED_THREAD = "emit-0"
GENERATED_LOGGER = "n.l.sim.Emitter"

# Shares must stay within this many binomial standard deviations.
TOLERANCE_SD = 4.0






def validate_settings(runs: DataFrame) -> DataFrame:
    """Defaulted settings, effective row count and the first reason a run is invalid."""
    freq = F.col("frequency")
    out = runs.select(
        "run_id",
        "requested_at",
        "rand_init",
        F.greatest(F.coalesce(F.col("min_string"), F.lit(DEFAULT_MIN_STRING)), F.lit(MIN_BASE_LENGTH)).cast("int").alias("min_len"),
        F.coalesce(F.col("max_string"), F.lit(DEFAULT_MAX_STRING)).cast("int").alias("len_span"),
        F.coalesce(F.col("pattern"), F.lit(DEFAULT_PATTERN)).alias("pattern"),
        F.when(freq.isNull() | F.isnan(freq), F.lit(DEFAULT_FREQUENCY)).otherwise(freq).alias("frequency"),
        F.coalesce(F.col("time_period_ms"), F.lit(DEFAULT_PERIOD_MS)).cast("int").alias("period_ms"),
        F.coalesce(F.col("max_count"), F.lit(0)).cast("long").alias("_max_count"),
        F.coalesce(F.col("duration_minutes"), F.lit(0)).cast("long").alias("_duration"),
    )
    out = gen.with_pattern_shapes(runs.sparkSession, out)
    period, count, duration = F.col("period_ms"), F.col("_max_count"), F.col("_duration")
    reason = (
        F.when(period < 0, F.lit("negative_period"))
        .when((period == 0) & (count <= 0) & (duration > 0), F.lit("zero_period"))
        .when(F.col("shape").isNull(), F.lit("unsupported_pattern"))
        .when(F.col("rand_init").isNull(), F.lit("missing_seed"))
    )
    n_rows = (
        F.when(count > 0, count)
        .when((duration > 0) & (period > 0), F.floor(duration * 60000 / period).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )
    out = out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return out.withColumn("n_rows", F.when(F.col("valid"), n_rows)).drop("_max_count", "_duration")


SETTINGS_COLUMNS = ["run_id", "min_len", "len_span", "pattern", "frequency", "period_ms", "n_rows", "valid", "reason"]


def normalized_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with trimmed upper-case level names, ordered bounds, repeated ranges once."""
    lo, hi = F.col("lo"), F.col("hi")
    return ranges.select(
        "run_id",
        F.upper(F.trim(F.col("level"))).alias("level"),
        F.when(hi.isNull(), lo).otherwise(F.least(lo, hi)).alias("lo"),
        F.when(hi.isNull(), hi).otherwise(F.greatest(lo, hi)).alias("hi"),
    ).distinct()


def _furthest_end() -> Column:
    """The furthest end of the earlier ranges, clipped to [0, 1]; 0 before the first."""
    prev = F.col("_prev_hi")
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(F.least(F.greatest(prev, F.lit(0.0)), F.lit(1.0)))


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Per run: distinct range count, covered share of [0, 1], validity and reason.

    Works on the small per-run range lists with a sweep in ``lo`` order: a
    range overlaps an earlier one when it starts before the furthest end seen
    so far (and is longer than a point); the covered length is the part of
    each clipped range beyond that furthest end.
    """
    norm = normalized_ranges(ranges)
    w = Window.partitionBy("run_id").orderBy("lo", "hi", "level").rowsBetween(Window.unboundedPreceding, -1)
    swept = norm.withColumn("_prev_hi", F.max("hi").over(w))
    clipped_lo = F.greatest(F.col("lo"), F.lit(0.0))
    clipped_hi = F.least(F.col("hi"), F.lit(1.0))
    start = F.greatest(clipped_lo, _furthest_end())
    swept = swept.withColumn("_new", F.when(F.col("hi").isNotNull(), F.greatest(clipped_hi - start, F.lit(0.0))))
    swept = swept.withColumn(
        "_overlap", (F.col("lo") < F.col("hi")) & (F.col("lo") < F.col("_prev_hi"))
    )
    per_run = swept.groupBy("run_id").agg(
        F.count("*").cast("int").alias("n_ranges"),
        F.max((F.col("hi").isNull() | F.col("lo").isNull()).cast("int")).alias("_missing"),
        F.max(F.coalesce(F.col("_overlap"), F.lit(False)).cast("int")).alias("_overlaps"),
        F.sum("_new").alias("_covered"),
    )
    reason = F.when(F.col("_missing") == 1, F.lit("missing_bound")).when(F.col("_overlaps") == 1, F.lit("overlap"))
    return per_run.select(
        "run_id",
        "n_ranges",
        F.least(F.coalesce(F.col("_covered"), F.lit(0.0)), F.lit(1.0)).alias("covered"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "synth_runs")


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "level_ranges")


def _partitions(spark: SparkSession) -> int:
    return max(8, spark.sparkContext.defaultParallelism * 4)


def generated_skeleton(spark: SparkSession, settings: DataFrame) -> DataFrame:
    """Rows ``(run, seq, ts)`` of every valid run, with the run's settings carried along."""
    valid = settings.where(F.col("valid"))
    rows = gen.expand_rows(valid, partitions=_partitions(spark))
    ts = F.timestamp_add("MILLISECOND", F.col("seq") * F.col("period_ms"), F.col("requested_at"))
    return rows.withColumn("ts", ts)


def with_messages(rows: DataFrame) -> DataFrame:
    """Random halves plus, with the run's frequency, one pattern instance between them."""
    seed, seq = F.col("rand_init"), F.col("seq")
    rows = gen.with_message_halves(rows, "rand_init", "seq", "min_len", "len_span")
    injected = gen.uniform(seed, seq, "inject") < F.col("frequency")
    rows = rows.withColumn("_key_pattern", gen.draw_key(seed, seq, "pattern"))
    instance = gen.pattern_instance(F.col("_key_pattern"), F.col("shape"))
    rows = rows.withColumn("injected", injected).withColumn(
        "message", F.when(F.col("injected"), F.concat("_left", instance, "_right")).otherwise(F.concat("_left", "_right"))
    )
    return rows.withColumn("plain_message", F.concat("_left", "_right")).drop("_left", "_right", "_key_pattern")


def with_levels(spark: SparkSession, rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Level of the first range (ascending lo) holding a uniform draw; INFO in gaps.

    Range lists are one small row per run; Spark chooses the join by their size.
    """
    lists = normalized_ranges(ranges).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "level"))).alias("_ranges")
    )
    joined = rows.join(lists, "run_id")
    u = gen.uniform(F.col("rand_init"), F.col("seq"), "level")
    hit = F.filter("_ranges", lambda r: (r["lo"] <= u) & (u <= r["hi"]))
    return joined.withColumn("level", F.coalesce(F.get(hit, 0)["level"], F.lit("INFO"))).drop("_ranges")


def render_generated(rows: DataFrame) -> DataFrame:
    """Generated rows as log lines: time, [thread], padded level, logger, -, message."""
    level = F.when(F.length("level") < 5, F.rpad("level", 5, " ")).otherwise(F.col("level"))
    line = F.concat_ws(
        " ",
        F.date_format("ts", "HH:mm:ss.SSS"),
        F.lit(f"[{GENERATED_THREAD}]"),
        level,
        F.lit(GENERATED_LOGGER),
        F.lit("-"),
        F.col("message"),
    )
    return rows.withColumn("line", line)


# --- jobs ------------------------------------------------------------------------


def validate_generator_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_settings(_runs(spark, tables_dir)).select(*SETTINGS_COLUMNS)


def validate_level_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_ranges(_ranges(spark, tables_dir))


def generate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = generated_skeleton(spark, validate_settings(_runs(spark, tables_dir)))
    return rows.select("run_id", "seq", "ts")


def random_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_messages(generated_skeleton(spark, validate_settings(_runs(spark, tables_dir))))
    return rows.select("run_id", "seq", F.col("plain_message").alias("message"))


def inject_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_messages(generated_skeleton(spark, validate_settings(_runs(spark, tables_dir))))
    return rows.select("run_id", "seq", "injected", "message")


def _valid_range_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_ranges(_ranges(spark, tables_dir)).where(F.col("valid")).select("run_id")


def assign_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    settings = validate_settings(_runs(spark, tables_dir)).join(_valid_range_runs(spark, tables_dir), "run_id", "left_semi")
    rows = with_levels(spark, generated_skeleton(spark, settings), _ranges(spark, tables_dir))
    return rows.select("run_id", "seq", "level")


def expected_shares(ranges: DataFrame) -> DataFrame:
    """Per run and level the probability its ranges imply; uncovered length goes to INFO."""
    norm = normalized_ranges(ranges)
    w = Window.partitionBy("run_id").orderBy("lo", "hi", "level").rowsBetween(Window.unboundedPreceding, -1)
    swept = norm.withColumn("_prev_hi", F.max("hi").over(w))
    start = F.greatest(F.greatest(F.col("lo"), F.lit(0.0)), _furthest_end())
    swept = swept.withColumn("_claimed", F.greatest(F.least(F.col("hi"), F.lit(1.0)) - start, F.lit(0.0)))
    per_level = swept.groupBy("run_id", "level").agg(F.sum("_claimed").alias("share"))
    info = per_level.groupBy("run_id").agg(
        (F.lit(1.0) - F.sum("share")).alias("gap"), F.max((F.col("level") == "INFO").cast("int")).alias("has_info")
    )
    add_info = info.where(F.col("has_info") == 0).select("run_id", F.lit("INFO").alias("level"), F.lit(0.0).alias("share"))
    all_levels = per_level.unionByName(add_info).join(info.select("run_id", "gap"), "run_id")
    return all_levels.select(
        "run_id",
        "level",
        (F.col("share") + F.when(F.col("level") == "INFO", F.greatest(F.col("gap"), F.lit(0.0))).otherwise(F.lit(0.0))).alias(
            "expected_share"
        ),
    )


def within_sd(observed: Column, expected: Column, n: Column, k: float = TOLERANCE_SD) -> Column:
    sd = F.sqrt(expected * (F.lit(1.0) - expected) / n)
    return F.abs(observed - expected) <= F.lit(k) * sd + F.lit(1e-12)


def check_generated_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = assign_levels(spark, tables_dir)
    counts = levels.groupBy("run_id", "level").agg(F.count("*").alias("n"))
    totals = counts.groupBy("run_id").agg(F.sum("n").alias("n_rows"))
    expected = expected_shares(_ranges(spark, tables_dir)).join(totals, "run_id")
    out = expected.join(counts, ["run_id", "level"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    out = out.withColumn("observed_share", F.col("n") / F.col("n_rows"))
    return out.select(
        "run_id",
        "level",
        "expected_share",
        "observed_share",
        F.col("n_rows").cast("long").alias("n_rows"),
        within_sd(F.col("observed_share"), F.col("expected_share"), F.col("n_rows")).alias("within"),
    )


def generated_run(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """All rows of one run with message, level and rendered line; invalid settings stop the job."""
    return _generated_run_from(spark, _runs(spark, tables_dir), _ranges(spark, tables_dir), run_id)


def _generated_run_from(spark: SparkSession, runs: DataFrame, ranges: DataFrame, run_id: int) -> DataFrame:
    settings = validate_settings(runs.where(F.col("run_id") == run_id))
    run_ranges = ranges.where(F.col("run_id") == run_id)
    checks = settings.join(
        validate_ranges(run_ranges).withColumnRenamed("valid", "ranges_valid").withColumnRenamed("reason", "ranges_reason"),
        "run_id",
        "left",
    ).select("valid", "reason", "ranges_valid", "ranges_reason").collect()  # one row: the run's verdict
    if not checks:
        raise ValueError(f"run {run_id} is not in synth_runs")
    verdict = checks[0]
    if not verdict["valid"]:
        raise ValueError(f"run {run_id} has invalid settings: {verdict['reason']}")
    if verdict["ranges_valid"] is not True:
        raise ValueError(f"run {run_id} has invalid level ranges: {verdict['ranges_reason'] or 'no ranges'}")
    rows = with_messages(generated_skeleton(spark, settings))
    rows = with_levels(spark, rows, run_ranges)
    return render_generated(rows)


def generate_log_archive(spark: SparkSession, tables_dir: str, run_id: int = 1, output: str | None = None) -> DataFrame:
    """Generate one run, store its lines as a day-partitioned archive, return the rows."""
    rows = reliable_checkpoint(generated_run(spark, tables_dir, run_id).select("seq", "ts", "level", "message", "line"))
    path = output or fresh_path(spark, f"generated-run-{run_id}")
    sinks.write_log_archive(
        rows.select(F.col("seq").alias("line_id"), F.to_date("ts").alias("log_date"), F.col("line").alias("value")),
        path,
    )
    return rows


def generated_level_reports(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Level counts and the longest digit-bearing first message word of a generated run."""
    lines = generated_run(spark, tables_dir, run_id).select(F.col("line").alias("value"))
    recs = parse.log_records(lines).where(F.col("n_tokens") >= 3)
    has_digit = F.coalesce(F.col("message_token").rlike("[0-9]"), F.lit(False)) & (F.col("n_tokens") >= 6)
    return recs.groupBy("level").agg(
        F.count("*").alias("n_lines"),
        F.max(F.when(has_digit, F.length("message_token"))).cast("long").alias("max_length"),
    )


def generate_from_settings(spark: SparkSession, settings: dict, ranges: list[tuple[str, float, float]]) -> DataFrame:
    """Generate one run from a settings dict (``synth_runs`` columns) and ``(level, lo, hi)`` ranges.

    The settings become one-row tables and go through the same validation and
    generation as stored runs; invalid settings or ranges raise.
    """
    run_id = int(settings.get("run_id", 1))
    row = {f.name: settings.get(f.name) for f in tables.SYNTH_RUNS.fields}
    row["run_id"] = run_id
    row["label"] = row.get("label") or f"run-{run_id}"
    row["min_symbol"] = row.get("min_symbol") if row.get("min_symbol") is not None else 32
    row["max_symbol"] = row.get("max_symbol") if row.get("max_symbol") is not None else 126
    runs = spark.createDataFrame([tuple(row[f.name] for f in tables.SYNTH_RUNS.fields)], tables.SYNTH_RUNS)
    rng = spark.createDataFrame(
        [(i + 1, run_id, lvl, float(lo), None if hi is None else float(hi)) for i, (lvl, lo, hi) in enumerate(ranges)],
        tables.LEVEL_RANGES,
    )
    return _generated_run_from(spark, runs, rng, run_id)
