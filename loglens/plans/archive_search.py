"""Searching an archive of log lines for texts, with an index that tells which files can't hold them.

The index is a Bloom filter for each file over the sequences of three and of five bytes in its lines.  A file
that lacks one of a text's sequences holds no line with the text and is left unread.  Lines are archived
in order of their message templates, so that lines which are alike lie in few files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parse
from loglens.plans.learning import template_of
from loglens.session import fresh_path
from loglens.sources import tables

SEARCHES = ("no space left", "segment 777", "key k1f", "Zoë")
LINES_SCHEMA, INDEX_SCHEMA = "line_id long, value string", "file string, bucket long, bits binary"
# Bits for each file, in bitmaps of the size that Spark combines.
BITMAP_BITS = 32_768
FILTER_BITS = 32 * BITMAP_BITS
GRAMS = (3, 5)
# Bytes of text whose sequences are looked at together.
PIECE = 1 << 20


def mark_places(values: pa.Array, held: np.ndarray) -> None:
    """Sets the filter's bits in ``held`` for every three and every five bytes of each of the ``values``."""
    values = values.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    ends = bounds[1:] - bounds[0]
    for size in GRAMS:
        # A sequence that starts in the last bytes of a value would run into the next one.
        inside = np.ones(len(data), bool)
        for back in range(1, size):
            inside[ends[ends >= back] - back] = False
        for at in range(0, len(data) - size + 1, PIECE):
            n = min(PIECE, len(data) - size + 1 - at)
            gram = np.full(n, size, np.uint64)
            for k in range(size):
                gram = (gram << np.uint64(8)) | data[at + k : at + k + n]
            # The upper bits of the product depend on all bytes.
            held[(gram[inside[at : at + n]] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)] = True


def _file_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``file, bucket, bits`` of the files that a task reads one after the other, from ``file, value``."""
    def bits(name: str, held: np.ndarray) -> pa.RecordBatch:
        maps = [m.tobytes() for m in np.packbits(held, bitorder="little").reshape(-1, BITMAP_BITS // 8)]
        return pa.RecordBatch.from_arrays([pa.array([name] * len(maps)), pa.array(range(len(maps)), pa.int64()), pa.array(maps, pa.binary())], ["file", "bucket", "bits"])

    current, held = None, np.zeros(FILTER_BITS, bool)
    for rows in batches:
        for name in pc.unique(rows.column(0)).to_pylist():
            if name != current:
                if current is not None:
                    yield bits(current, held)
                current, held = name, np.zeros(FILTER_BITS, bool)
            mark_places(rows.column(1).filter(pc.equal(rows.column(0), name)), held)
    if current is not None:
        yield bits(current, held)


def write_searchable(lines: DataFrame, path: str, lines_per_file: int = 1_000_000) -> None:
    """Stores ``line_id, value`` below ``path`` in files of about ``lines_per_file`` lines, and their index."""
    spark, count = lines.sparkSession, lines.count()
    # Time, thread, level and logger in front would put the lines of a message's template far apart.
    kind = F.substring(template_of(F.regexp_replace("value", r"^(\S+\s+){4}-\s+", "")), 1, 60)
    lines.repartitionByRange(1 + count // lines_per_file, kind, "line_id").write.parquet(f"{path}/lines")
    stored = spark.read.schema(LINES_SCHEMA).parquet(f"{path}/lines")
    bits = stored.select(F.col("_metadata.file_path").alias("file"), "value").mapInArrow(_file_bits, INDEX_SCHEMA)
    # A large file is read by several tasks.
    bits.groupBy("file", "bucket").agg(F.bitmap_or_agg("bits").alias("bits")).write.parquet(f"{path}/index")


def files_with(spark: SparkSession, path: str, text: str) -> list[str]:
    """Files of the archive that the index doesn't rule out for ``text``; all of them if it has under three bytes."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    held = np.zeros(FILTER_BITS, bool)
    mark_places(pa.array([text]), held)
    bits: dict[int, list[int]] = {}
    for place in np.flatnonzero(held).tolist():
        bits.setdefault(place // BITMAP_BITS, []).append(place % BITMAP_BITS)
    if not bits:
        files = spark.read.schema(LINES_SCHEMA).parquet(f"{path}/lines").select(F.col("_metadata.file_path").alias("file")).distinct()
        return sorted(r["file"] for r in files.collect())
    # Bit 0 is the lowest one of the first byte.
    byte = lambda bit: F.conv(F.hex(F.substring("bits", bit // 8 + 1, 1)), 16, 10).cast("int")
    held = [(F.col("bucket") == bucket) & reduce(Column.__and__, [F.getbit(byte(b), F.lit(b % 8)) == 1 for b in own]) for bucket, own in bits.items()]
    files = index.where(reduce(Column.__or__, held)).groupBy("file").count().where(F.col("count") == len(bits))
    return sorted(r["file"] for r in files.collect())


def search_archive(spark: SparkSession, path: str, texts: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``search_text, line_id, value`` of all lines that hold a text, and ``search_text, n_files, n_read``."""
    total = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").select("file").distinct().count()
    found, report = [spark.createDataFrame([], f"search_text string, {LINES_SCHEMA}")], []
    for text in texts:
        files = files_with(spark, path, text)
        report.append((text, total, len(files)))
        if files:
            lines = spark.read.schema(LINES_SCHEMA).parquet(*files).where(F.contains("value", F.lit(text)))
            found.append(lines.select(F.lit(text).alias("search_text"), "line_id", "value"))
    return reduce(DataFrame.unionByName, found), spark.createDataFrame(report, "search_text string, n_files long, n_read long")


def search_log_archive(spark: SparkSession, tables_dir: str, texts: tuple[str, ...] = SEARCHES, lines_per_file: int = 1_000_000) -> DataFrame:
    """Archives all lines and searches them; the numbers of files read are stored as ``searches`` beside the archive."""
    path = fresh_path(spark, "searchable")
    lines = tables.read_log_lines(spark, tables_dir).where("value IS NOT NULL").select("line_id", "value")
    write_searchable(parse.once(lines), path, lines_per_file)
    found, report = search_archive(spark, path, texts)
    report.write.parquet(f"{path}/searches")
    return found
