"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words from its weight.  A budget beyond the source's size takes
complete epochs first; the rest is a weighted sample after Efraimidis and Spirakis: a document of
quality weight w draws u ** (1 / w) with u uniform, and the largest draws win until their word
counts fill the budget.  The exponential key -log(u) / w puts documents in the same order, smallest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.running_totals import kept, uniform, with_running_total

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``most_epochs`` times its source's size; the excess goes to the others
    by weight.  Sources with the least size per weight reach that limit first, so running sums over
    sources in this order tell which ones do.  The table has one row per source only.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", cycle[place % len(weights)]).withColumn("most", most_epochs * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    total = F.sum("source_size").over(Window.partitionBy())
    capped_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("total", total).withColumn("full", F.col("most") * weight_left <= F.col("weight") * (total - capped_before))
    full, everyone = F.when(F.col("full"), F.col("most")), Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum(full).over(everyone), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    return rows.select("source", "source_size", F.coalesce(full, left * F.col("weight") / open_weight).alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, quality: DataFrame | None = None, seed: int = 11
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for each row of ``documents``.

    ``quality`` holds a positive ``weight`` by ``doc_id``, at most one each; documents without one weigh 1.
    Size is the number of words, 0 for a null text.  ``copies`` is how often the mix holds the document and
    ``taken`` the words of all copies.  Draws depend on doc_id, text and seed only, so reruns agree.
    Documents are taken whole: a source's sum is off its target by half a document at most.  Equal
    rows are separate documents.  Weights should lie within a few orders of magnitude: a task orders
    more rows, the further they lie apart.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    draw = -F.log(1 - uniform("doc_id", "text", F.lit(seed)))
    # Texts are measured before the join, so that it doesn't move them.
    rows = documents.select("doc_id", "source", size.alias("size"), draw.alias("draw"))
    rows = rows.withColumn("weight", F.lit(1.0)) if quality is None else rows.join(quality.select("doc_id", "weight"), "doc_id", "left")
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(1.0)), F.lit(1e-6))
    rows = kept(rows.select("doc_id", "source", "size", weight.alias("weight"), (F.col("draw") / weight).alias("key")))
    # Scaled by the smallest weight, no weight's keys crowd at the end, so ranges of the order stay small.
    least = rows.agg(F.min("weight")).first()[0] or 1.0
    rows = rows.withColumn("order", F.least(1 - F.exp(-F.col("key") * least), F.lit(1 - 2.0**-53)))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    targets = targets.withColumnRenamed("source", "_source")
    rows = with_running_total(rows, "source", "order", F.col("size"), "before").join(targets, F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (F.col("before") + F.col("size") / 2 < rest).cast("long")
    return rows.withColumn("copies", copies).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def label_weights(labels: DataFrame) -> DataFrame:
    """``doc_id, weight`` from ``labels``: 2 if labelled good, 0.5 if labelled bad, else 1."""
    quality = F.max("quality")
    return labels.groupBy("doc_id").agg(F.when(quality == 1, 2.0).when(quality == 0, 0.5).otherwise(1.0).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a training mix takes each row of ``documents``; labelled quality weighs the sample."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return mix_sources(documents, quality=label_weights(labels))
