"""Running totals within groups of any size, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loglens.session import reliable_checkpoint

# Rows that one task orders at a time, and rows of a kept table that one task reads.
RANGE_ROWS = 20_000


def kept(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, in as few partitions as its rows need: small tables take few tasks and files."""
    df = reliable_checkpoint(df)
    return df.coalesce(1 + df.count() // RANGE_ROWS)


def with_running_total(df: DataFrame, group: str, order: str, value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before each row of its group, as column ``name``.

    Rows are ordered by ``order``, a number from 0 up to 1 spread about evenly; it is null only by
    mistake.  A group is cut into ranges of ``order``, and the sums of whole ranges, a small table,
    give each range its start, so no task has to hold a large group.
    """
    ranges = df.groupBy(F.col(group).alias("_g")).agg(F.ceil(F.count("*") / RANGE_ROWS).alias("_ranges"))
    rows = df.withColumn("_value", value).join(ranges, F.col(group).eqNullSafe(F.col("_g"))).drop("_g")
    rows = rows.withColumn("_range", F.floor(F.col(order) * F.col("_ranges"))).drop("_ranges")
    before = Window.partitionBy("_g").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(F.col(group).alias("_g"), F.col("_range").alias("_at")).agg(F.sum("_value").alias("_sum"))
    starts = starts.select("_g", "_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    rows = rows.join(starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_at")))
    return rows.withColumn(name, F.col("_start") + F.col("_inside")).drop("_value", "_range", "_g", "_at", "_start", "_inside")


def uniform(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the values only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def broadcast_small(df: DataFrame, limit: int = 128 << 20) -> DataFrame:
    """``df`` marked for broadcast if its rows take at most ``limit`` bytes, else as it is, to be joined by shuffle.

    Columns are numbers, texts or structs of numbers.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    size = df.agg(F.sum(sum(texts, F.lit(_row_bytes(df.schema))))).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df


def _row_bytes(schema: StructType) -> int:
    """Bytes of a row without its texts, as Spark holds it: eight for each value, and each struct's place and marks of nulls."""
    return 16 + sum(_row_bytes(f.dataType) if isinstance(f.dataType, StructType) else 8 for f in schema)
