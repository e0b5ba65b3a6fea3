"""Whitening of embeddings: uncorrelated components of unit variance, from exact covariances.

Vectors are read as whole numbers, so their scatter matrix is exact.  Its characteristic polynomial is worked out modulo
many primes, by reduction to Hessenberg form, and put together by the Chinese remainder theorem.  All its roots are real,
so sign changes of the shifted polynomial count the roots above any number, and halving intervals finds each root to
any precision.  Inverse iteration with long decimals then gives the components.  Only sums over the vectors leave the
executors; the primes are shared out as tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.components import stored
from lienspark.llm.texts import share_library
from lienspark.sources.tables import read_table

#: Steps into which one unit of an entry is cut, and the whole number that stands for zero.
STEPS, ZERO = 64, 1_000_000
#: Entries from here on have too many digits for exact steps; their rows are left out like those with infinite ones.
TOO_LARGE = 2.0**46
COMPONENTS = 16
#: Bits to which roots are found, and digits that components are worked out with.
ROOT_BITS, DIGITS = 160, 70
#: Vectors multiplied at once.
LOT = 4096


def whole_numbers(vector: Column) -> Column:
    """The vector in whole steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ZERO)


def usable(vector: Column) -> Column:
    """False for NULL and empty vectors and those with a NULL, infinite or too large entry."""
    fine = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < TOO_LARGE), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def rows_of(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact_sums(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``x``, their sum and the sum of their products, all less ZERO."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            for start in range(0, len(batch), LOT):
                lot = rows_of(batch["x"].slice(start, LOT), dimensions) - ZERO
                lot = np.hstack([lot, np.ones((len(lot), 1), np.int64)])
                # Doubles multiply exactly as long as no sum passes 2 ** 53.
                exact = float(np.abs(lot).max(initial=0)) ** 2 * LOT < 2.0**53
                total += (lot.T.astype(float) @ lot).astype(np.int64) if exact else lot.T.astype(object) @ lot
        row, column = np.triu_indices(dimensions + 1)
        values = pa.array([Decimal(int(v)) for v in total[row, column]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), values], ["i", "j", "value"])

    rows = vectors.select("x").mapInArrow(summed, "i long, j long, value decimal(38, 0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    total = [[0] * (dimensions + 1) for _ in range(dimensions + 1)]
    for i, j, value in rows.collect():
        total[i][j] = total[j][i] = int(value)
    return total[-1][-1], total[-1][:-1], [row[:-1] for row in total[:-1]]


def large_primes(count: int) -> list[int]:
    """The greatest primes below 2 ** 31, whose products fit 64 bits."""
    small = np.ones(46_342, bool)
    small[:2] = False
    for k in range(2, 216):
        small[k * k :: k] = False
    span = 64 * count + 1000
    start, prime = (1 << 31) - span, np.ones(span, bool)
    for k in np.flatnonzero(small):
        prime[-start % k :: k] = False
    return (np.flatnonzero(prime)[::-1][:count] + start).tolist()


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial of a matrix of remainders modulo ``p``."""
    h, size = matrix.copy(), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap, back = [k, k + below[0]], [k + below[0], k]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for m in range(size):  # the polynomial of the first m + 1 rows and columns, from those of fewer
        share, product = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            share[i] = int(h[i, m]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[m + 1, 1:] = found[m, :-1]
        found[m + 1] = (found[m + 1] - (share[:, None] * found[: m + 1] % p).sum(0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix of whole numbers without negative roots."""
    size, trace = len(matrix), sum(matrix[k][k] for k in range(len(matrix)))
    # No coefficient is above (1 + trace) ** size; one bit more tells its sign.
    primes = large_primes(-(-(size * (1 + trace).bit_length() + 1) // 30))
    shared = spark.sparkContext.broadcast(matrix)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                left = np.array([[v % p for v in row] for row in shared.value], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo(left, p).tolist()])], ["p", "found"])

    tasks = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    product, whole = 1, [0] * (size + 1)
    for p, found in tasks.mapInArrow(reduced, "p long, found array<long>").collect():
        inverse = pow(product, -1, p)
        whole = [w + product * ((f - w) * inverse % p) for w, f in zip(whole, found)]
        product *= p
    return [w - product if 2 * w > product else w for w in whole]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots, repeated ones as often as they are, lie above ``place``; all must be real."""
    shifted = polynomial.copy()
    for first in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, first - 1, -1):
            shifted[k] += place * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest positive roots in falling order, ``count`` at most."""
    degree, trace = len(polynomial) - 1, -polynomial[-2]
    scale = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << (scale * (degree - k)) for k, c in enumerate(polynomial)]
    roots, high = [], (trace << scale) + 1
    for rank in range(1, min(count, roots_above(scaled, 0)) + 1):
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            if roots_above(scaled, middle) >= rank:
                low = middle
            else:
                high = middle
        roots.append((Decimal(2 * low + 1)) / (1 << (scale + 1)))
    return roots


def null_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit vector for each root, orthogonal to the others, by inverse iteration."""
    size, found = len(matrix), []
    for rank, root in enumerate(roots):
        lower = np.array([[Decimal(v) for v in row] for row in matrix], object)
        lower[np.diag_indices(size)] -= root
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(lower[k:, k])))
            lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
            lower[k, k] = lower[k, k] or Decimal(10) ** -DIGITS
            lower[k + 1 :, k] /= lower[k, k]
            lower[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k, k + 1 :])
        vector = np.array([Decimal(1 + (k + 1) * (rank + 3) * 37 % 101) for k in range(size)], object)
        for _ in range(3):
            vector = vector[order]
            for k in range(size):
                vector[k + 1 :] -= lower[k + 1 :, k] * vector[k]
            for k in range(size - 1, -1, -1):
                vector[k] /= lower[k, k]
                vector[:k] -= lower[:k, k] * vector[k]
            for _ in range(2):
                vector = vector / (vector @ vector).sqrt()
                for other in found:
                    vector = vector - other * (other @ vector)
            vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return np.array(found, object).reshape(len(roots), size)


@dataclass
class Whitening:
    """Sums over ``n`` distinct vectors, less ZERO, and what turns deviations from them into components."""

    n: int
    sums: list[int]
    components: np.ndarray
    explained: list[float]

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, exactly."""
        large = self.n * float(np.abs(vectors).max(initial=0)) >= 2.0**61
        return (vectors.astype(object) if large else vectors) * self.n - np.array(self.sums, object if large else np.int64)

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(float) @ self.components.T


def fit_whitening(vectors: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Fit on distinct vectors ``x`` of whole numbers; directions without variance give no component."""
    n, sums, products = exact_sums(vectors, dimensions)
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(dimensions)] for i in range(dimensions)]
    trace = sum(scatter[k][k] for k in range(dimensions))
    if not trace:
        return Whitening(n, sums, np.zeros((0, dimensions)), [])
    with localcontext(prec=DIGITS):
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
        scaled = [vector / root.sqrt() for vector, root in zip(null_vectors(scatter, roots), roots)]
        return Whitening(n, sums, np.array(scaled, object).astype(float), [float(root / trace) for root in roots])


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest distance between the covariance of the whitened vectors and the identity matrix."""
    size, dimensions = fitted.components.shape
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = shared.value.whitened(shared.value.deviations(rows_of(batch["x"], dimensions) - ZERO))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.select("x").mapInArrow(multiplied, "place long, value double").groupBy("place").agg(F.sum("value")).toPandas()
    covariance = np.zeros(size * size)
    covariance[rows["place"]] = rows["sum(value)"] / fitted.n
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable row with each of its whitened components, one a row; ``column`` itself goes.

    Rows without a usable vector are dropped, and so are those whose vector hasn't the most frequent length, the longest
    on a tie.  Each distinct vector counts once for the fit.  ``deviation`` is the squared length of ``n`` times the
    distance from the mean, NULL if it passes 64 bits.  If all vectors are equal, nothing is left to return.
    """
    spark = vectors.sparkSession
    share_library(spark)
    others = [c for c in vectors.columns if c != column]
    rows = vectors.filter(usable(vectors[column])).select(
        F.struct(F.lit(0).alias("none"), *[vectors[c] for c in others]).alias("row"), whole_numbers(vectors[column]).alias("x"))
    rows = stored(rows, "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = lengths["length"] if lengths else 1
    rows = rows.filter(F.size("x") == dimensions)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, dimensions, components)
    error = identity_error(distinct, fitted)
    shared = spark.sparkContext.broadcast(fitted)

    def whitened(x: pa.Array) -> pa.Array:
        deviations = shared.value.deviations(rows_of(x, dimensions) - ZERO)
        if float(np.abs(deviations).max(initial=0)) ** 2 * dimensions < 2.0**62:
            squares = (deviations**2).sum(1)
        else:
            squares = [s if s < 1 << 63 else None for s in (deviations.astype(object) ** 2).sum(1)]
        return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), pa.array(list(shared.value.whitened(deviations)), pa.list_(pa.float64()))],
                                          ["deviation", "values"])

    found = rows.select("row", F.arrow_udf(whitened, "struct<deviation: long, values: array<double>>")("x").alias("w"))
    shares = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return found.select("row", "w.deviation", F.posexplode("w.values").alias("place", "whitened")).select(
        *[F.col("row")[c].alias(c) for c in others], (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
