"""Quality of texts by a linear classifier on n-gram indicators scaled by class log-count ratios.

Naive Bayes support vectors: Spark counts for every n-gram in how many good and bad labelled texts it
occurs.  The logarithm of the ratio of these shares scales the n-gram's indicator.  On the scaled
indicators of a bounded sample, dual coordinate descent fits a linear model with hinge loss; a
logistic curve fitted on texts that it has not seen turns its margins into probabilities.  N-grams are
the byte sequences of two to four bytes, hashed to a fixed number of features, and runs of one word
two to five times in a row, whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import text_arrays as ta
from loglens.llm.folds import held_out
from loglens.llm.running_totals import broadcast_small

FEATURE_BITS = 18
SIZES = (2, 3, 4)
LONGEST_RUN = 5
GOOD_FROM = 0.7


class QualityModel(NamedTuple):
    """``ratio`` scales indicators, ``weight`` is ratio times the linear weight; ``slope`` and
    ``offset`` are those of the logistic curve."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    offset: float

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        margin, filled = np.zeros(len(bounds) - 1), np.flatnonzero(np.diff(bounds) > 0)
        if len(filled):
            sums = [np.add.reduceat(v[features], bounds[:-1][filled]) for v in (self.weight, self.ratio**2)]
            margin[filled] = sums[0] / np.sqrt(np.maximum(sums[1], 1e-12))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _grams(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size of n-grams the feature at every byte, and whether the n-gram ends inside the text."""
    wide, parts = data.astype(np.uint32), []
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    gram = wide.copy()
    for size in range(2, max(SIZES) + 1):
        gram[: len(data) - size + 1] |= wide[size - 1 :] << np.uint32(8 * (size - 1)) if len(data) >= size else 0
        if size in SIZES:
            hashed = (gram * np.uint32(0x9E3779B1) + np.uint32(size)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - FEATURE_BITS)
            parts.append((hashed, room >= size))
    return parts


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text and their bounds."""
    data, bounds = ta.utf8(texts)
    if len(data) > ta.SLICE_BYTES and len(texts) == 1:
        # Pieces of a long text overlap, so that no n-gram is cut.
        pieces = (data[at : at + ta.SLICE_BYTES + max(SIZES) - 1] for at in range(0, len(data), ta.SLICE_BYTES))
        whole = np.unique(np.concatenate([np.unique(hashed[fits]) for piece in pieces for hashed, fits in _grams(piece, np.array([0, len(piece)]))]))
        parts, gram_bounds = [(whole, np.ones(len(whole), bool))], np.array([0, len(whole)])
    else:
        parts, gram_bounds = _grams(data, bounds), bounds
    starts, ends, words = ta.word_spans(data, bounds)
    hashes, runs = ta.span_hashes(data, starts, ends), []
    again = np.concatenate([hashes[1:] == hashes[:-1], [False]]) if len(hashes) else np.zeros(0, bool)
    run = np.ones(len(hashes), bool)
    for length in range(1, LONGEST_RUN):
        run = again & np.concatenate([run[1:], [False]]) if len(run) else run
        total = np.concatenate([[0], np.cumsum(run)])
        runs.append(total[np.maximum(words[:-1], words[1:] - length)] > total[words[:-1]])
    numbers = np.arange(LONGEST_RUN - 1, dtype=np.uint32)
    out, counts = [], []
    for start, end, *repeats in zip(gram_bounds[:-1], gram_bounds[1:], *runs):
        own = np.concatenate([*(hashed[start:end][fits[start:end]] for hashed, fits in parts), numbers[repeats]])
        own.sort()
        own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
        out.append(own)
        counts.append(len(own))
    return np.concatenate(out) if out else np.zeros(0, np.uint32), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def learn_quality(labelled: DataFrame, sample: int = 8_000, epochs: int = 10, cost: float = 1.0) -> QualityModel:
    """A model from ``labelled`` (``text, good``, 1 or 0; null ones are left out).

    Log-count ratios come from all rows.  The linear model is fitted on about ``sample`` rows drawn by
    a hash of all columns.  With one class or none, every text gets that class's smoothed share.
    """
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.int64)
        texts = np.zeros(2, np.int64)
        for rows in ta.text_slices(batches):
            features, bounds = _features(rows.column(0))
            good = rows.column(1).to_numpy().astype(bool)
            by = np.repeat(good, np.diff(bounds))
            for side in (0, 1):
                total[side] += np.bincount(features[by == side], minlength=size)
                texts[side] += (good == side).sum()
        used = np.flatnonzero(total.any(axis=0))
        columns = [np.append(used, -1), *(np.append(total[k][used], texts[k]) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "bad", "good"])

    # Copies of a text differ in their other columns, such as an id, and are drawn one by one.
    draw = F.xxhash64(*labelled.columns)
    rows = labelled.filter("good IS NOT NULL").select("text", F.col("good").cast("int").alias("good"), draw.alias("version"))
    found = rows.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    counts, texts = np.zeros((2, size)), np.zeros(2)
    feature = found["feature"].to_numpy()
    for k, name in enumerate(("bad", "good")):
        values = found[name].to_numpy()
        counts[k, feature[feature >= 0]] = values[feature >= 0]
        texts[k] = values[feature < 0].sum()
    if not texts.all():
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, float(np.log((texts[1] + 1) / (texts[0] + 1))))
    shares = (counts + 1) / (texts[:, None] + 2)
    ratio = np.log(shares[1] / shares[0])

    # The sample takes as many of the rarer class as of the other, as far as there are.
    share = [min(1.0, sample / 2 / n) for n in texts]
    chosen = rows.filter(F.pmod("version", F.lit(1 << 20)) / float(1 << 20) < F.when(F.col("good") == 1, share[1]).otherwise(share[0]))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ta.text_slices(batches):
            features, bounds = _features(rows.column(0))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), features.astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows.column(2), rows.column(1), lists], ["version", "good", "features"])

    shared = labelled.sparkSession.sparkContext.broadcast(ratio)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, good, examples = shared.value, [], []
        for rows in batches:
            good += rows.column(1).to_pylist()
            examples += [x.values.to_numpy() for x in rows.column(2)]
        signs = np.where(np.array(good) == 1, 1.0, -1.0)
        mixed = np.random.default_rng(3).permutation(len(examples))
        learned, rest = mixed[len(mixed) // 4 :], mixed[: len(mixed) // 4]
        weight = _dual_descent([examples[k] for k in learned], signs[learned], ratio, epochs, cost) * ratio
        margins = np.array([weight[examples[k]].sum() / _length(ratio[examples[k]]) for k in rest])
        slope, offset = _logistic(margins, signs[rest] > 0)
        yield pa.RecordBatch.from_arrays([pa.array([weight.tobytes()], pa.binary()), pa.array([slope]), pa.array([offset])], ["weight", "slope", "offset"])

    # The sample is bounded, so one task can fit it; the driver gets the weights only.
    drawn = chosen.mapInArrow(gather, "version long, good int, features array<int>")
    model = drawn.repartition(1).sortWithinPartitions("version", "good").mapInArrow(fit, "weight binary, slope double, offset double").first()
    # The curve is fitted on the balanced sample, so the classes' true shares are put back.
    offset = model["offset"] + float(np.log(texts[1] * share[0] / (texts[0] * share[1])))
    return QualityModel(ratio, np.frombuffer(model["weight"]), model["slope"], offset)


def _length(values: np.ndarray) -> float:
    return np.sqrt(max(1e-12, (values**2).sum()))


def _dual_descent(examples: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, epochs: int, cost: float) -> np.ndarray:
    """Weights of a linear model with hinge loss on unit-length scaled indicators."""
    values = [ratio[x] / _length(ratio[x]) for x in examples]
    weight, dual, random = np.zeros(len(ratio)), np.zeros(len(examples)), np.random.default_rng(4)
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            slack = 1 - signs[k] * (weight[examples[k]] @ values[k])
            new = min(cost, max(0.0, dual[k] + slack))
            if new != dual[k]:
                weight[examples[k]] += (new - dual[k]) * signs[k] * values[k]
                dual[k] = new
    return weight


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps on slightly softened targets."""
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50 if len(margins) else 0):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * p * (1 - p)) @ x.T + 1e-6 * np.eye(2), x @ (p - targets) + 1e-6 * at)
        at = at - np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``documents``: how likely its whole text is good.

    A null or empty text has no n-gram and gets the score of a text right between the classes."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = QualityModel(*shared.value)
        for rows in ta.text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.scores(*_features(rows.column(1))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, good`` of the labelled documents that models may be fitted on."""
    marks = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("good"))
    return documents.filter(~held_out()).select("doc_id", "text").join(broadcast_small(marks), "doc_id").select("doc_id", "text", "good")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``; a quarter of them is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_quality(with_labels(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
