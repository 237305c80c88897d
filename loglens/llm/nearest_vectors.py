"""Nearest vectors by inner product through low-dimensional stable projections.

Vectors are lengthened by one component to a common norm, so that the largest inner product is the
smallest distance, and projected onto a few random Gaussian directions.  A projected squared distance
divided by the true one follows a chi-square distribution.  That gives a stopping test: once the next
projected distance is so large that a nearer vector than the k-th found would show it with little
probability only, the search ends.

The projections are cut into cells by a kd-tree whose upper levels are fitted on a bounded sample.
Every vector is indexed in its cell.  A query searches its own cell first and then the other cells
that the test leaves, and within a cell the kd-tree's leaves by increasing projected distance.  The
same test is put to each vector of a leaf; exact products are computed only for those that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.running_totals import kept

DIRECTIONS = 16
CELL_VECTORS, LEAF_VECTORS = 8_192, 256
# Vectors that the upper tree levels are fitted on.
SAMPLE = 50_000
QUERIES_AT_A_TIME = 1_024
# The 0.93 quantile of the normal distribution: a true neighbour is missed with a probability of 7 % at most.
CONFIDENCE = 1.48
# Exact products of pairs computed at once.
PAIRS_AT_A_TIME = 65_536


def _chi_square_limit() -> float:
    """Quantile of the chi-square distribution by the cube-root approximation."""
    part = 2 / (9 * DIRECTIONS)
    return DIRECTIONS * (1 - part + CONFIDENCE * part**0.5) ** 3


class Projection(NamedTuple):
    """Random directions, the common squared norm, and a complete tree of split axes and values."""

    directions: np.ndarray
    norm: float
    axes: np.ndarray
    values: np.ndarray

    def of(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        flat = vectors @ self.directions[:-1]
        if stored:
            flat += np.sqrt(np.maximum(0, self.norm - (vectors**2).sum(axis=1)))[:, None] * self.directions[-1]
        return flat

    def cells(self, projected: np.ndarray) -> np.ndarray:
        at = np.zeros(len(projected), np.int64)
        while len(at) and len(self.axes) and at[0] < len(self.axes):
            at = 2 * at + 1 + (projected[np.arange(len(at)), self.axes[at]] > self.values[at])
        return at - len(self.axes)


def _split(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes and values of a complete kd-tree: each node halves its points along their widest axis."""
    nodes, axes, values = [np.arange(len(points))], [], []
    for _ in range(2**levels - 1):
        rows = nodes[len(axes)]
        own = points[rows]
        axis = int(np.argmax(np.ptp(own, axis=0))) if len(rows) else 0
        value = float(np.median(own[:, axis])) if len(rows) else 0.0
        axes.append(axis)
        values.append(value)
        right = own[:, axis] > value
        nodes += [rows[~right], rows[right]]
    return np.array(axes, np.int64), np.array(values)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` from ``vec_id, embedding``: for each vector that ``is_query``
    holds for, the ``k`` others of largest inner product found, ties to the smaller vec_id.

    Vectors that are null or zero, hold a null or non-finite component, or differ in length from most
    take no part, nor do rows without a vec_id.  Repeated rows of a vec_id count once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(sound)
    rows = kept(rows.dropDuplicates(["vec_id"]))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("embedding") == common["size"])
    norm = rows.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest others.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = rows.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)

    directions = np.random.default_rng(5).standard_normal((common["size"] + 1, DIRECTIONS))
    plain = Projection(directions, norm, np.zeros(0, np.int64), np.zeros(0))
    levels = int(np.ceil(np.log2(max(1, common["count"] / CELL_VECTORS))))
    placement = "cell long, vec_id long, embedding array<double>, projected array<double>"
    # Only projections of the sample come to the driver.
    sample = rows.select("vec_id", "embedding").mapInArrow(_placer(plain), placement).select("vec_id", "projected")
    sample = sample.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    index = Projection(directions, norm, *_split(_matrix(sample["projected"].combine_chunks()), levels))

    placed = kept(stored.select("vec_id", "embedding").mapInArrow(_placer(index), placement))
    sides = [f(F.col("projected")[d]) for f in (F.min, F.max) for d in range(DIRECTIONS)]
    boxes = np.array([list(r) for r in placed.groupBy("cell").agg(*sides).collect()])
    asking = rows.filter("asks").select("vec_id", "embedding", F.lit(float("inf")).alias("reach"))
    first = kept(_search(placed, asking, index, boxes, k, home=True))
    found = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    reach = F.when(F.col("n") >= k, norm + length - 2 * F.col("least")).otherwise(float("inf"))
    asking = asking.drop("reach").join(found, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", F.coalesce(reach, F.lit(float("inf"))).alias("reach"))
    both = first.unionByName(_search(placed, asking, index, boxes, k, home=False))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every vector of ``embeddings`` whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _placer(index: Projection):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                projected = index.of(_matrix(rows.column(1)), True)
                yield pa.RecordBatch.from_arrays([pa.array(index.cells(projected)), *rows.columns, _lists(projected)], ["cell", "vec_id", "embedding", "projected"])

    return place


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each box."""
    total = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        at = points[:, d, None]
        total += np.maximum(0, np.maximum(low[:, d] - at, at - high[:, d])) ** 2
    return total


def _search(placed: DataFrame, asking: DataFrame, index: Projection, boxes: np.ndarray, k: int, home: bool) -> DataFrame:
    """The k nearest of each query in its nearest cell (``home``) or in each other cell within reach."""
    limit = _chi_square_limit()
    shared = placed.sparkSession.sparkContext.broadcast(boxes)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, low, high = shared.value[:, 0].astype(np.int64), shared.value[:, 1 : 1 + DIRECTIONS], shared.value[:, 1 + DIRECTIONS :]
        for rows in batches:
            for start in range(0, rows.num_rows, QUERIES_AT_A_TIME):
                some = rows.slice(start, QUERIES_AT_A_TIME)
                far = _box_distances(index.of(_matrix(some.column(1)), False), low, high)
                nearest = np.arange(len(cells)) == far.argmin(axis=1)[:, None]
                query, cell = np.nonzero(nearest if home else ~nearest & (far <= limit * some.column(2).to_numpy()[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array(cells[cell]), *some.take(pa.array(query)).columns], ["cell", "vec_id", "embedding", "reach"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, leaves = None, [], None
        for batch in batches:
            at, reach = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            turns = np.flatnonzero((at[1:] != at[:-1]) | ((reach[1:] < 0) != (reach[:-1] < 0))) + 1
            for start, end in zip([0, *turns], [*turns, len(at)]):
                rows = batch.slice(start, end - start)
                if end > start and at[start] != cell:
                    cell, parts, leaves = at[start], [], None
                if end > start and reach[start] < 0:
                    parts.append((rows.column(1).to_numpy(), _matrix(rows.column(2))))
                elif end > start and parts:
                    leaves = leaves or _Leaves(*map(np.concatenate, zip(*parts)), index)
                    for some in range(0, len(rows), QUERIES_AT_A_TIME):
                        yield leaves.nearest(rows.slice(some, QUERIES_AT_A_TIME), k, limit)

    routed = asking.mapInArrow(route, "cell long, vec_id long, embedding array<double>, reach double")
    # Stored vectors have a negative reach and so come before the queries of their cell.
    together = placed.select("cell", "vec_id", "embedding", F.lit(-1.0).alias("reach")).unionByName(routed)
    return together.repartition("cell").sortWithinPartitions("cell", "reach").mapInArrow(search, "query_id long, vec_id long, score double")


class _Leaves:
    """The lower kd-tree levels of one cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, index: Projection):
        projected = index.of(vectors, True)
        levels = int(np.ceil(np.log2(max(1, len(ids) / LEAF_VECTORS))))
        leaf = Projection(index.directions, index.norm, *_split(projected, levels)).cells(projected)
        self.members = [m for k in range(2**levels) if len(m := np.flatnonzero(leaf == k))]
        self.low, self.high = (np.array([f(projected[m], axis=0) for m in self.members]) for f in (np.min, np.max))
        self.ids, self.vectors, self.projected, self.index = ids, vectors, projected, index

    def _products(self, asks: np.ndarray, members: np.ndarray, passed: np.ndarray) -> np.ndarray:
        """Inner products of the pairs that passed, minus infinity for all others."""
        if passed.mean() > 0.1:
            # One matrix product is faster than that many single ones.
            return np.where(passed, asks @ self.vectors[members].T, -np.inf)
        scores = np.full(passed.shape, -np.inf)
        who, which = np.nonzero(passed)
        for start in range(0, len(who), PAIRS_AT_A_TIME):
            a, b = who[start : start + PAIRS_AT_A_TIME], which[start : start + PAIRS_AT_A_TIME]
            scores[a, b] = np.einsum("ij,ij->i", asks[a], self.vectors[members[b]])
        return scores

    def nearest(self, queries: pa.RecordBatch, k: int, limit: float) -> pa.RecordBatch:
        asks, own, reach = _matrix(queries.column(2)), queries.column(1).to_numpy(), queries.column(3).to_numpy().copy()
        flat = self.index.of(asks, False)
        far = _box_distances(flat, self.low, self.high)
        order = np.argsort(far, axis=1)
        length = self.index.norm + (asks**2).sum(axis=1)
        best, place = np.full((len(own), k), -np.inf), np.full((len(own), k), -1)
        for step in range(order.shape[1]):
            now = order[:, step]
            going = far[np.arange(len(own)), now] <= limit * reach
            if not going.any():
                break
            for leaf in np.unique(now[going]):
                who, members = np.flatnonzero(going & (now == leaf)), self.members[leaf]
                points = self.projected[members]
                apart = (flat[who] ** 2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * flat[who] @ points.T
                passed = (apart <= limit * reach[who, None]) & (self.ids[members] != own[who, None])
                some = passed.any(axis=1)
                if not some.any():
                    continue
                who, scores = who[some], self._products(asks[who[some]], members, passed[some])
                # Equal vectors may differ in the last bits here; they count as equal.
                scores = np.round(scores, 12)
                some = ((scores >= best[who, -1:]) & (scores > -np.inf)).any(axis=1)
                who, scores = who[some], np.concatenate([best[who[some]], scores[some]], axis=1)
                places = np.concatenate([place[who], np.broadcast_to(members, (len(who), len(members)))], axis=1)
                top = np.lexsort((self.ids[places], -scores), axis=1)[:, :k]
                best[who], place[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
                reach[who] = np.minimum(reach[who], length[who] - 2 * best[who, -1])
        query, rank = np.nonzero(best > -np.inf)
        found = place[query, rank]
        exact = (asks[query] * self.vectors[found]).sum(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(self.ids[found]), pa.array(exact)], ["query_id", "vec_id", "score"])
