"""Whitening vectors by the exact characteristic polynomial of their scatter.

Vectors are put on a grid of integers, so that all sums over them are exact.

1. Tasks sum the products of components over the distinct vectors, and Spark adds these sums up: the
   scatter, a matrix of integers of any size.
2. Its characteristic polynomial is computed modulo many primes, each by a reduction to Hessenberg form.
   The primes are dealt over Spark's tasks.  Chinese remaindering gives the exact coefficients.
3. All roots of a scatter are real, so the changes of sign among the coefficients of the shifted polynomial
   tell exactly how many roots lie above a number.  Bisection isolates the largest roots to any precision.
4. For each root, inverse iteration finds the vector that the scatter less the root takes to zero.

What the driver holds depends on the number of components only, not on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from itertools import count, islice
from math import gcd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID = 256
# Components at least this large count as non-finite: on the grid they would not be exact.
TOO_LARGE = 2.0**44
# Bits of the largest root's place: twice those of a double.
ROOT_BITS = 106
PRIMES_AT_A_TIME = 32


class Whitening(NamedTuple):
    """``total`` sums ``n`` distinct vectors; ``directions`` has a unit vector per component, ``variances`` and
    ``explained`` its eigenvalue and share of the trace; ``identity_error`` tells how far the covariance of
    whitened vectors is from the identity."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` from ``vec_id, embedding``: components times 256, rounded down.

    Vectors that are null, empty or hold a null or non-finite component are left out, as are those of another
    length than most (of equally frequent lengths the smallest counts).
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE)) & (F.size("embedding") > 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).filter(sound)
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", F.transform("embedding", lambda c: F.floor(c * GRID)).alias("x"))


def _rows_of(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each entry of the upper half of a task's matrix of products; the vectors get a component 1 in front."""
    total = 0
    for rows in batches:
        if rows.num_rows:
            x = np.insert(_rows_of(rows.column(0)), 0, 1, axis=1)
            largest = int(np.abs(x).max())
            # Products of doubles are exact as long as no sum passes 53 bits.
            exact = largest * largest * len(x) < 1 << 53
            part = (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object) if exact else x.T.astype(object) @ x.astype(object)
            total = total + part
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "v"])


def _scatter(grid: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number and sum of the distinct vectors, and n times the sum of products less the product of sums."""
    found = grid.select("x").distinct().mapInArrow(_sums, "i long, j long, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    size = max((r["j"] for r in found), default=-1) + 1
    products = np.zeros((size, size), object)
    for r in found:
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["v"])
    if not size:
        return 0, np.zeros(0, object), products
    n, total = products[0, 0], products[0, 1:]
    return n, total, n * products[1:, 1:] - np.outer(total, total)


def _is_prime(n: int) -> bool:
    """Exact for numbers below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``prime`` (below 2**31), lowest power first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        if below[0]:
            rows = [m, m + below[0]]
            h[rows] = h[rows[::-1]]
            h[:, rows] = h[:, rows[::-1]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % prime).sum(axis=1)) % prime
    found, chain = np.zeros((size + 1, size + 1), np.int64), np.ones(size, np.int64)
    found[0, 0] = 1
    for m in range(size):
        if m:
            chain[:m] = chain[:m] * h[m, m - 1] % prime
        found[m + 1, 1:] = found[m, :-1]
        weights = h[: m + 1, m] * chain[: m + 1] % prime
        found[m + 1] = (found[m + 1] - (weights[:, None] * found[: m + 1] % prime).sum(axis=0)) % prime
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, for a symmetric matrix of integers without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    # The coefficients' absolute values sum to the product of (1 + eigenvalue), at most the power of the mean.
    bound = 2 * (trace // size + 2) ** size
    needed = bound.bit_length() // 30 + 1
    primes = list(islice((p for p in count((1 << 31) - 1, -2) if _is_prime(p)), needed))
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            own = rows.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([polynomial_modulo(shared.value, p).tolist() for p in own], pa.list_(pa.int64()))], ["prime", "rest"])

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(1 + len(primes) // PRIMES_AT_A_TIME)
    rests = {r["prime"]: r["rest"] for r in dealt.mapInArrow(reduce, "prime long, rest array<long>").collect()}
    product, out = 1, [0] * (size + 1)
    for prime in primes:
        # Each prime fixes the next digit of every coefficient.
        inverse = pow(product, -1, prime)
        out = [c + product * ((r - c) * inverse % prime) for c, r in zip(out, rests[prime])]
        product *= prime
    return [c - product if 2 * c > product else c for c in reversed(out)]


def _roots_above(polynomial: list[int], number: int) -> int:
    """How many roots are greater than ``number``, if all are real: the changes of sign after a shift by it."""
    shifted = list(polynomial)
    for end in range(len(shifted) - 1, 0, -1):
        for k in range(1, end + 1):
            shifted[k] += number * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Fraction]:
    """The ``most`` largest positive roots, falling, each as often as it occurs; all roots must be real and none negative."""
    bits = max(0, ROOT_BITS - abs(polynomial[1]).bit_length())
    scaled = [c << (bits * k) for k, c in enumerate(polynomial)]
    positive = len(polynomial) - 1 - next(k for k, c in enumerate(reversed(polynomial)) if c)
    roots, top = [], -scaled[1]
    for place in range(1, min(most, positive) + 1):
        low, high, above_low, above_high = 0, top, positive, place - 1
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = _roots_above(scaled, middle)
            else:
                value = 0
                for c in scaled:
                    value = value * middle + c
                # One root is left between the ends; the sign tells on which side.
                above = above_high if value == 0 or (value < 0) == (above_high % 2 == 1) else above_low
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(Fraction(high, 1 << bits))
        top = high
    return roots


def _directions(matrix: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """A unit vector for each root that ``matrix`` less the root takes to zero; the matrix has trace 1."""
    size, found = len(matrix), []
    for root in roots:
        # A hair beside the root, so that the system can be solved.
        shifted = (matrix - root * np.eye(size)).astype(float) - 1e-15 * np.eye(size)
        vector = np.random.default_rng(8).standard_normal(size)
        for _ in range(6):
            for other in found:
                vector = vector - (other @ vector) * other
            vector = np.linalg.solve(shifted, (vector / np.linalg.norm(vector)).astype(float))
        vector = (vector / np.linalg.norm(vector)).astype(np.longdouble)
        for other in found:
            vector = vector - (other @ vector) * other
        for _ in range(2):
            # The remainder, known to more digits than a double has, corrects the last digits.
            rest = matrix @ vector - root * vector
            system = np.block([[(matrix - root * np.eye(size)).astype(float), vector[:, None].astype(float)], [vector[None].astype(float), np.zeros((1, 1))]])
            vector = vector - np.linalg.lstsq(system, np.append(rest, 0).astype(float), rcond=1e-12)[0][:size]
            vector = vector / np.sqrt((vector**2).sum())
        found.append(vector)
    return np.array(found, np.longdouble).reshape(-1, size)


def fit_whitening(grid: DataFrame, components: int = 4) -> Whitening:
    """Whitening from the distinct vectors of ``grid`` (``x``); there are fewer components if less varies."""
    n, total, scatter = _scatter(grid)
    trace = int(scatter.trace()) if n else 0
    if not trace:
        return Whitening(n, total, np.zeros((0, len(total))), np.zeros(0), np.zeros(0), 0.0)
    common = gcd(*map(int, scatter.ravel()))
    roots = largest_roots(characteristic_polynomial(grid.sparkSession, scatter // common), components)
    shares = [root * common / trace for root in roots]
    # Scaled to trace 1 by whole numbers of 100 bits, which the wider floating type then rounds once.
    exact = np.array([[np.longdouble(int(v) * (1 << 100) // trace) for v in row] for row in scatter]) / np.longdouble(1 << 100)
    values = np.array([np.longdouble(int(s * (1 << 100))) for s in shares]) / np.longdouble(1 << 100)
    directions = _directions(exact, values)
    whitened = directions @ exact @ directions.T / np.sqrt(np.outer(values, values))
    error = float(np.abs(whitened - np.eye(len(values))).max())
    return Whitening(n, total, directions.astype(float), np.array([float(s * trace / n**2) for s in shares]), np.array([float(s) for s in shares]), error)


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row of ``grid`` and component.

    ``deviation`` is the squared distance from the mean times n squared, null where that passes 63 bits.
    """
    shared = grid.sparkSession.sparkContext.broadcast(tuple(model))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, directions, variances, explained, error = shared.value
        k = len(variances)
        for rows in batches:
            if not rows.num_rows or not k:
                continue
            x = _rows_of(rows.column(1))
            small = int(np.abs(x).max()) * n + max(map(abs, total)) < 1 << 62
            off = x * n - total.astype(np.int64) if small else x.astype(object) * n - total
            wide = (off.astype(float) ** 2).sum(axis=1) >= 2.0**62.99
            squares = [None if w else int(s) for w, s in zip(wide, (np.where(wide[:, None], 0, off) ** 2).sum(axis=1))]
            values = off.astype(float) / n @ directions.T / np.sqrt(variances)
            each, size = np.repeat(np.arange(len(x)), k), len(x) * k
            columns = [
                rows.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(size, n, np.int64)),
                pa.array(squares, pa.int64()).take(pa.array(each)), pa.array(values.ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(apply, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of all ``embeddings``."""
    grid = on_grid(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return whiten(grid, fit_whitening(grid))
