"""Writers: headerless delimited reports and day-partitioned text archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIB = 1024 * 1024


def csv_field(value: Column) -> Column:
    """A CSV field: quoted, with inner quotes doubled, when it holds a comma, quote, CR or LF."""
    needs_quotes = value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(value)


def report_line(key: Column, count: Column, sep: str) -> Column:
    """One report line ``key<sep>count``; comma-separated keys are CSV-quoted where needed."""
    field = csv_field(key) if sep == "," else key
    return F.concat(field, F.lit(sep), count.cast("string"))


def write_report(df: DataFrame, path: str, key: str, value: str, sep: str, order_by: list[Column], one_file: bool = False) -> None:
    """Write a headerless two-column report as text, sorted across its files in the order of their names.

    Small reports make one file.  ``one_file`` forces that for reports whose line numbers count; their
    number of rows must be bounded.  Fails if ``path`` exists.
    """
    rows = df.repartition(1).sortWithinPartitions(*order_by) if one_file else df.orderBy(*order_by)
    rows.select(report_line(F.col(key), F.col(value), sep).alias("value")).write.mode("errorifexists").text(path)


def line_bytes(value: Column) -> Column:
    """UTF-8 bytes of a line plus its line break."""
    return F.octet_length(value) + 1


def write_log_archive(lines: DataFrame, path: str, max_file_bytes: int = 20 * MIB) -> None:
    """Store ``(line_id, log_date, value)`` rows as text, one folder per ``log_date``.

    Files never exceed ``max_file_bytes``.  Lines of a date are spread over
    sub-buckets by a hash of ``line_id`` (so no date, however busy, lands in
    one task); inside each bounded sub-bucket a running byte total cuts the
    lines into parts of at most the cap, and every part is its own folder
    ``part=N`` below the date, so no file can mix parts or dates.
    """
    sized = lines.select("line_id", "log_date", "value", line_bytes(F.col("value")).alias("_bytes"))
    per_date = sized.groupBy("log_date").agg(F.sum("_bytes").alias("_date_bytes"), F.max("_bytes").alias("_max_line"))
    per_date = per_date.withColumn(
        "_n_sub", F.greatest(F.lit(1), F.ceil(F.col("_date_bytes") / F.lit(max_file_bytes * 4 // 5))).cast("long")
    )
    # One row per date, so the lines of a busy day stay where they are.
    keyed = sized.join(F.broadcast(per_date), "log_date").withColumn(
        "_sub", F.pmod(F.xxhash64("line_id"), F.col("_n_sub"))
    )
    # Sub-buckets hold about four fifths of the cap each, so this window's groups are bounded.
    w = Window.partitionBy("log_date", "_sub").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    cap = F.greatest(F.lit(max_file_bytes) - F.col("_max_line"), F.lit(1))
    keyed = keyed.withColumn("_before", F.coalesce(F.sum("_bytes").over(w), F.lit(0)))
    keyed = keyed.withColumn("part", F.col("_sub") * 1_000_000 + F.floor(F.col("_before") / cap))
    (
        keyed.select("log_date", "part", "value")
        .write.mode("errorifexists")
        .partitionBy("log_date", "part")
        .text(path)
    )
