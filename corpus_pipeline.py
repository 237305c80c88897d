"""From raw documents to token files: quality, near duplicates, benchmark leaks, mix, tokens.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one before it kept.
All but the last return the columns of ``docs``.  Stages decide by doc_id, so rows that share one go
or stay together, and rows without one stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, mixing, near_duplicates, quality, token_files
from loglens.llm.running_totals import broadcast_small, kept
from loglens.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, learned from ``labels``, rejects."""
    model = quality.learn_quality(quality.with_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return _without(docs, quality.score_quality(docs, model).filter(F.col("score") < quality.GOOD_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group linked by a similarity of 0.8 or more on five-word shingles."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs, shingle_words=5).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``."""
    return _without(docs, decontamination.benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source comes near its target share of words."""
    weights = mixing.label_weights(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    copies = mixing.mix_sources(docs, quality=weights).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(broadcast_small(kept(copies.filter("_copies > 0"))), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place, length and checksum in them."""
    return token_files.tokens_through_files(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; what each returns is stored below the shared work folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = kept(dropped.select("doc_id").distinct())
    return docs.join(broadcast_small(ids), "doc_id", "left_anti").select(docs.columns)
