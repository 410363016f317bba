"""Whitening of embeddings with an exact characteristic polynomial.

Vectors are counted in steps of 1/1024, so that their scatter matrix is one of whole numbers,
summed over the cluster without rounding. Its characteristic polynomial follows exactly from
its values modulo many primes. The polynomial has real roots only; they are isolated by
counting sign changes and refined far beyond double precision. A component is the null space
of the matrix less its root, found by inverse iteration in as many digits as that takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.workspace import written

#: Steps per unit, and what is added to every count of steps.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Bits to which roots are found beyond the size of the matrix.
ROOT_BITS = 120


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, which is at most 2**31."""
    sieve = np.ones(isqrt(limit) + 2, dtype=bool)
    sieve[:2] = False
    for i in range(2, isqrt(len(sieve)) + 1):
        if sieve[i]:
            sieve[i * i :: i] = False
    small, found, high = np.flatnonzero(sieve), [], limit
    while len(found) < count:
        low = max(2, high - 65_536)
        open_ = np.ones(high - low, dtype=bool)
        for p in small.tolist():
            open_[max(p * p, -(-low // p) * p) - low :: p] = False
        found += (low + np.flatnonzero(open_)[::-1]).tolist()
        high = low
    return found[:count]


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo each prime; zero stays zero."""
    return np.array([pow(v, -1, p) if v else 0 for v, p in zip(values.tolist(), primes.tolist(), strict=True)], np.int64)


def _hessenberg(a: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Similar matrices without entries below the first subdiagonal, one per prime."""
    each, p, size = np.arange(len(primes)), primes[:, None], a.shape[1]
    for k in range(size - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(1)
        for swap in (a, a.transpose(0, 2, 1)):
            above = swap[each, pivot]
            swap[each, pivot] = swap[:, k + 1]
            swap[:, k + 1] = above
        factors = a[:, k + 2 :, k] * _inverse(a[:, k + 1, k], primes)[:, None] % p
        a[:, k + 2 :] = (a[:, k + 2 :] - factors[:, :, None] * a[:, k + 1, None, :] % p[..., None]) % p[..., None]
        for i in range(size - k - 2):
            a[:, :, k + 1] = (a[:, :, k + 1] + factors[:, i, None] * a[:, :, k + 2 + i]) % p
    return a


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(xI - matrix), highest power first, for a symmetric matrix without negative roots."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient exceeds (1 + trace) ** size.
    primes = np.array(primes_below(2**31, 2 + size * (trace + 1).bit_length() // 30), dtype=np.int64)
    a = np.array([[[x % p for x in row] for row in matrix] for p in primes.tolist()], dtype=np.int64)
    a, p = _hessenberg(a, primes), primes[:, None]
    minors = [np.zeros((len(primes), size + 1), dtype=np.int64)]  # lowest power first
    minors[0][:, 0] = 1
    for k in range(size):
        new = (np.roll(minors[k], 1, 1) - a[:, k, k, None] * minors[k]) % p
        below = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % primes
            new = (new - (below * a[:, i, k] % primes)[:, None] * minors[i]) % p
        minors.append(new)
    product = prod(primes.tolist())
    parts = [(product // q) * pow(product // q, -1, q) for q in primes.tolist()]
    values = [sum(map(int.__mul__, parts, column)) % product for column in minors[size].T.tolist()]
    return [v - product if 2 * v > product else v for v in reversed(values)]


def _roots_above(polynomial: list[int], place: int) -> int:
    """How many roots lie above ``place``: the sign changes of the polynomial moved there, as all roots are real."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += place * moved[i - 1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], place: int) -> int:
    value = 0
    for x in polynomial:
        value = value * place + x
    return value


def largest_roots(polynomial: list[int], count: int, highest: int) -> list[int]:
    """The ``count`` largest roots, rounded up; all roots are real and from 0 to ``highest``."""
    found = []
    for wanted in range(1, count + 1):
        low, high, above_low, above_high = -1, highest, len(polynomial) - 1, 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = _roots_above(polynomial, middle)
            if above >= wanted:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        # Between the two lies one root, and the sign of the polynomial tells on which side.
        while high - low > 1:
            middle = (low + high) // 2
            if _value(polynomial, middle) * (-1) ** wanted > 0:
                low = middle
            else:
                high = middle
        found.append(high)
    return found


def null_vector(matrix: list[list[int]], scale: int, root: int, others: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix - root / scale`` takes to nearly zero, at right angles to ``others``.

    Inverse iteration in decimal arithmetic of the current context: elimination with row swaps,
    then two solutions, each from the one before.
    """
    size = len(matrix)
    a = np.array([[Decimal(x * scale) for x in row] for row in matrix], dtype=object)
    a[np.diag_indices(size)] -= Decimal(root)
    tiny = Decimal(1) / Decimal(10) ** 6
    order, factors = [], []
    for k in range(size):
        best = k + max(range(size - k), key=lambda i, k=k: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or tiny
        order.append(best)
        factors.append(a[k + 1 :, k] / a[k, k])
        a[k + 1 :, k:] -= factors[-1][:, None] * a[k, k:]
    y = np.array([Decimal(1 + i * 7 % 11) for i in range(size)], dtype=object)
    for _ in range(3):
        for other in others:
            y = y - other * (other @ y)
        for k, best in enumerate(order):
            y[[k, best]] = y[[best, k]]
            y[k + 1 :] -= factors[k] * y[k]
        for k in range(size - 1, -1, -1):
            y[k] = (y[k] - (a[k, k + 1 :] @ y[k + 1 :] if k + 1 < size else 0)) / a[k, k]
        for other in others:
            y = y - other * (other @ y)
        y = y / (y @ y).sqrt()
    return y


@dataclass
class Whitening:
    """What a row needs to be whitened: count, sums, components, eigenvalues and their shares."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]


def fit(rows: int, sums: list[int], products: list[list[int]], components: int = COMPONENTS) -> Whitening:
    """The leading components of the covariance, from sums of whole numbers and of their products.

    Components without variance are left out, so equal vectors have none.
    """
    size = len(sums)
    scatter = [[rows * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return Whitening(rows, sums, np.zeros((0, size)), np.zeros(0), [])
    polynomial = characteristic_polynomial(scatter)
    # The roots of the polynomial in x * scale are those of the first one times scale.
    scale = 1 << ROOT_BITS
    finer = [c * scale**power for power, c in enumerate(polynomial)]
    rank = max(power for power, c in enumerate(polynomial) if c)
    roots = largest_roots(finer, min(components, rank), trace * scale)
    vectors: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = 2 * len(str(trace * scale)) + 20
        for root in roots:
            vectors.append(null_vector(scatter, scale, root, vectors))
        variances = [float(Decimal(r) / scale / rows / rows) for r in roots]
        explained = [float(Decimal(r) / scale / trace) for r in roots]
    return Whitening(rows, sums, np.array(vectors, dtype=float), np.array(variances), explained)


def _counted(values: pa.Array, size: int) -> np.ndarray:
    """Vectors as whole steps, without the offset."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).reshape(-1, size)


def _exact_products(x: np.ndarray) -> list[list[int]]:
    """Sums of products of whole numbers, without rounding."""
    most = int(np.abs(x).max(initial=1)) ** 2
    if most >= 2**52:
        big = np.array([[int(v) for v in row] for row in x], dtype=object)
        return (big.T @ big).tolist()
    rows, total = max(1, 2**53 // max(1, most)), 0
    for start in range(0, len(x), rows):
        part = x[start : start + rows]
        total = total + (part.T @ part).astype(np.int64).astype(object)
    return total.tolist()


def _sum_up(usable: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Count, sums and sums of products over all vectors; only ``size`` squared numbers reach the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = np.hstack([np.ones((len(batch), 1)), _counted(batch.column(0), size)])
                part = np.array(_exact_products(x), dtype=object)
                total = part if total is None else total + part
        if total is not None:
            places = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
            columns = [[i for i, _ in places], [j for _, j in places], [str(total[i, j]) for i, j in places]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["i", "j", "part"])

    parts = usable.select("embedding").mapInArrow(partial, "i long, j long, part string")
    found = parts.groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    sums = {(r["i"], r["j"]): int(r["total"]) for r in found}
    rows, plain = sums[0, 0], [sums[0, j + 1] for j in range(size)]
    # Moving all values by the offset moves sums and products like this.
    moved = [s + rows * OFFSET for s in plain]
    products = [
        [sums[min(i, j) + 1, max(i, j) + 1] + OFFSET * (plain[i] + plain[j]) + rows * OFFSET**2 for j in range(size)]
        for i in range(size)
    ]
    return rows, moved, products


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vector is whole and finite, and its length.

    Of vectors of several lengths, those of the commonest one count, the longest if equal.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    return usable.where(F.size("embedding") == size), size


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared; it is NULL
    where it exceeds a long. ``identity_error`` tells how far the covariance of all whitened
    values is from the identity matrix. Vectors that are NULL or hold NULL or non-finite values
    are left out. Repeated rows count as often as they come; ids play no part. Vectors that are all equal
    have no components, so they give no rows, as does an empty table.
    """
    usable, size = usable_vectors(embeddings.select("vec_id", "embedding"))
    nothing = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), [])
    model = fit(*_sum_up(usable, size), components) if size else nothing
    rows = model.rows
    # Near the mean, so that products stay small: n * x - S is n * (x - middle) - rest.
    middle = [s // rows - OFFSET for s in model.sums]
    rest = [s - rows * (m + OFFSET) for s, m in zip(model.sums, middle, strict=True)]
    rest_squares = sum(r * r for r in rest)
    turn = model.components.T / np.sqrt(model.variances)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.array([r / rows for r in rest])
        for batch in batches:
            z = _counted(batch.column(1), size) - np.array(middle, dtype=float)
            exact = z.astype(np.int64).astype(object)
            squares, cross = (exact * exact).sum(1), exact @ np.array(rest, dtype=object)
            deviation = [str(rows * rows * q - 2 * rows * r + rest_squares) for q, r in zip(squares, cross, strict=True)]
            whitened = pa.array(list((z - share) @ turn), pa.list_(pa.float64()))
            columns = [batch.column(0), pa.array(deviation, pa.string()), whitened]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, deviation string, whitened array<double>"
    scored = written(usable.mapInArrow(score, schema), "whitening")
    places = range(len(model.variances))
    pairs = [(i, j) for i in places for j in places if i <= j]
    # covar_pop centres values before it multiplies them.
    found = scored.agg(F.count("*"), *(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True)), default=0.0)
    explained = F.array(*map(F.lit, model.explained)) if pairs else F.array().cast("array<double>")
    placed = scored.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "_place").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole embeddings table, whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
