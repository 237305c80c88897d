"""Running values along an ordered sequence, without putting a whole key in one task.

``max(x) over (partition by k order by o rows unbounded preceding)`` needs all
rows of a key in one task; a busy host or a huge file would not fit.  These
helpers cut each key's sequence into buckets (a bucket is a range of the order
key, e.g. an hour of event time or 65,536 line numbers), compute the running
value inside each (key, bucket) window, summarise every bucket in one small
row, carry the summaries forward with a window over the (small) summary table
and combine.  Group sizes are bounded by the bucket width, not by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def _carry(summary: DataFrame, keys: list[str], bucket: str, col: str, how: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    if how == "max":
        carried = F.max(col).over(w)
    elif how == "last":
        carried = F.last(col, ignorenulls=True).over(w)
    else:
        raise ValueError(how)
    return summary.withColumn("_carry", carried).select(*keys, bucket, "_carry")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    A scan reads its input three times (window, bucket summary, join); without
    this each read would re-run the input's plan, raw-log scan included.  The
    reliable checkpoint also survives the loss of an executor.
    """
    return reliable_checkpoint(df)


def _join_carry(local: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Adds each bucket's carried value; a null key (an unknown host) is a key like any other."""
    names = [*keys, "_bucket"]
    carry = carry.select(*[F.col(c).alias(f"_of_{c}") for c in names], "_carry")
    on = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in names]
    return local.join(carry, on, "left").drop(*[f"_of_{c}" for c in names])


def running_max_before(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, out: str) -> DataFrame:
    """``out`` = max of ``value`` over the rows of the same keys strictly before this one.

    ``bucket`` must be non-decreasing along ``order``.
    """
    df = materialize(df.withColumn("_bucket", bucket))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(w))
    # Derived from the windowed rows, so it reuses their exchange: the input is read once.
    summary = local.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    carry = _carry(summary, keys, "_bucket", "_bmax", "max")
    joined = _join_carry(local, carry, keys)
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_bucket", "_local", "_carry")


def last_value_through(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: Column, out: str) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before this row, in ``order`` within the keys."""
    df = materialize(df.withColumn("_bucket", bucket).withColumn("_v", value))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.last("_v", ignorenulls=True).over(w))
    ordered = F.struct(*[F.col(c) for c in order])
    # One row per bucket (empty buckets included, they still need the carry), derived from
    # the windowed rows so that their exchange is reused and the input is read once.
    summary = local.groupBy(*keys, "_bucket").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), ordered)).alias("_blast"))
    w2 = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.last("_blast", ignorenulls=True).over(w2)).select(*keys, "_bucket", "_carry")
    joined = _join_carry(local, carry, keys)
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_bucket", "_v", "_local", "_carry")


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int, tie: str, bucket_seconds: int = 3600, out: str = "session_start") -> DataFrame:
    """Label rows with the start time of their session: a gap over ``gap_seconds`` starts a new one.

    Rows are ordered by (``ts``, ``tie``) within ``keys``.
    """
    micros = ntz_micros(F.col(ts))
    bucket = F.floor(micros / F.lit(bucket_seconds * 1_000_000))
    with_prev = running_max_before(df.withColumn("_us", micros), keys, bucket, ["_us", tie], "_us", "_prev_us")
    starts = F.when(
        F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") > F.lit(gap_seconds * 1_000_000)), F.col("_us")
    )
    labelled = last_value_through(with_prev, keys, bucket, ["_us", tie], starts, "_start_us")
    return labelled.withColumn(out, micros_to_ntz(F.col("_start_us"))).drop("_us", "_prev_us", "_start_us")
