"""Positions within groups that may be arbitrarily large.

``row_number() over (partition by g order by ...)`` needs every row of a group
in one task, which fails when one group holds a large share of the data.
``rank_within`` computes the same 1-based positions without that limit:

1. a global sort by (group, order keys) range-partitions the rows, splitting a
   hot group over many tasks;
2. the sorted rows are checkpointed (reliably, to the checkpoint folder) with
   their partition index and a per-partition running id, so both uses below
   see identical rows and ids, even after an executor loss;
3. a small table of (group, partition) -> row count and first id gives each
   partition's offset inside its group by a running sum;
4. position = offset + (id - first id) + 1.

The order keys must make the order total (break ties with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    sorted_rows = reliable_checkpoint(
        df.orderBy(*[F.col(c).asc() for c in group_cols], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # One row per (group, partition): at most groups + partitions rows.
    stats = sorted_rows.groupBy(*group_cols, "_pid").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = sorted_rows.join(stats, [*group_cols, "_pid"])
    pos = (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast(kind)
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_first", "_n", "_off")
