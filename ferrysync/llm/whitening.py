"""Whitening of vectors along principal components that come from an exact characteristic polynomial.

The components of all vectors become whole numbers, so their scatter matrix is
summed exactly. Its characteristic polynomial is computed modulo many primes,
each in a Spark task of its own, by reduction to Hessenberg form, and put
together by the Chinese remainder theorem. All its roots are real and none is
negative, so the sign changes of the shifted polynomial count the roots above
any point; that isolates the largest roots, and halving refines them. Inverse
iteration in the null space of the matrix less a root gives its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import table
from ferrysync.llm.whole_vectors import SUMS, as_digits, finite_vectors, long_or_none, scaled, summed, widest

#: Whole steps of a component's unit, and components that are kept.
STEPS, COMPONENTS = 64, 32
#: Binary places of the roots, and relative precision at which halving stops.
PLACES, PRECISION = 64, 70


class Whitening(NamedTuple):
    """What turns vectors into whitened values: the mean is ``sums / n``, and each column of ``axes`` a scaled component."""
    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, their sums by component, and the number squared times their covariance, all exact."""
    at = np.triu_indices(width + 1)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), object)
        for rows in batches:
            room = math.sqrt(2**53 / (len(rows) + 1))  # products and their sums are then exact as doubles
            x = scaled(rows["vector"], STEPS, width, room)
            x = np.hstack([np.ones((len(x), 1), x.dtype), x])
            part = x.T @ x if x.dtype == object else (x.T.astype(float) @ x.astype(float)).astype("int64")
            total += part
        yield as_digits(total[at])

    found = summed(vectors.select("vector").mapInPandas(add, SUMS))
    cross = [[0] * (width + 1) for _ in range(width + 1)]
    for cell, (i, j) in enumerate(zip(*(k.tolist() for k in at))):
        cross[i][j] = cross[j][i] = found.get(cell, 0)
    n, sums = cross[0][0], cross[0][1:]
    return n, sums, [[n * x - a * b for x, b in zip(row[1:], sums)] for row, a in zip(cross[1:], sums)]


def primes_below(top: int) -> Iterator[int]:
    """Primes under ``top``, largest first; these bases prove every number below 3,215,031,751."""
    def is_prime(n: int) -> bool:
        odd = (n - 1) // ((n - 1) & (1 - n))
        for base in (2, 3, 5, 7):
            x, power = pow(base, odd, n), odd
            while x not in (1, n - 1) and power < (n - 1) // 2:
                x, power = x * x % n, 2 * power
            if x != n - 1 and not (x == 1 and power == odd):
                return False
        return True

    return (n for n in range(top - 1 - top % 2, 10, -2) if is_prime(n))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p`` below 2**31, lowest power first."""
    h, d = matrix % p, len(matrix)
    for k in range(d - 2):  # to Hessenberg form: only zeros below the first subdiagonal
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        i = k + 1 + pivots[0]
        h[[k + 1, i]] = h[[i, k + 1]]
        h[:, [k + 1, i]] = h[:, [i, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), "int64")  # row k: the polynomial of the leading k rows and columns
    found[0, 0] = 1
    below = np.zeros(0, "int64")  # products of the subdiagonal from each row down to row k
    for k in range(d):
        if k:
            below = np.append(below, 1) * h[k, k - 1] % p
        factors = np.append(h[:k, k] * below % p, h[k, k])
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (factors[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of ``det(x - matrix)``, lowest power first, of a matrix without negative eigenvalues."""
    d, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    # The k-th elementary symmetric function of the roots is largest if all of them are equal.
    bound = max(math.comb(d, k) * trace**k // d**k for k in range(d + 1)) + 1
    primes, product = [], 1
    for p in primes_below(2**31):
        if product > 2 * bound:
            break
        primes.append(p)
        product *= p
    whole = np.array(matrix, object)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"p": rows["p"], "rest": [polynomial_modulo((whole % p).astype("int64"), p) for p in rows["p"].tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInPandas(reduce, "p long, rest array<long>")
    total = [0] * (d + 1)
    for p, rest in rests.collect():
        others = product // p
        others *= pow(others, -1, p)
        total = [t + others * r for t, r in zip(total, rest)]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, each as often as it occurs, if all roots are real: the sign changes once shifted there."""
    c = list(polynomial)
    for k in range(len(c) - 1):
        for i in range(len(c) - 2, k - 1, -1):
            c[i] += at * c[i + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], top: int, wanted: int) -> list[int]:
    """The ``wanted`` largest positive roots, falling, in units of ``2**-PLACES``, if all roots are real and at most ``top``.

    A root that occurs several times is named as often.
    """
    degree = len(polynomial) - 1
    finer = [c << PLACES * (degree - k) for k, c in enumerate(polynomial)]

    def negative(x: int) -> bool | None:
        value = 0
        for c in reversed(finer):
            value = value * x + c
        return value < 0 if value else None

    found, parts = [], [(0, top << PLACES, roots_above(finer, 0), 0)]
    while parts and len(found) < wanted:
        low, high, above_low, above = parts.pop()
        if above_low == above:
            continue
        if above_low - above > 1 and high - low > max(1, low >> PRECISION):
            middle = (low + high) // 2
            count = roots_above(finer, middle)
            parts += [(low, middle, above_low, count), (middle, high, count, above)]
            continue
        while high - low > max(1, low >> PRECISION):  # the sign tells whether an odd number of roots lies above
            middle = (low + high) // 2
            sign = negative(middle)
            if sign is None:
                low = high = middle
            elif sign == (above % 2 == 1):
                high = middle
            else:
                low = middle
        found += [high] * (above_low - above)
    return found[:wanted]


def null_vectors(matrix: np.ndarray, roots: list[float]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix with trace 1 for its eigenvalues ``roots``, as columns."""
    found = np.zeros((len(matrix), 0))
    for k, root in enumerate(roots):
        # A little beside the root the matrix can be inverted, which enlarges what lies in the null space.
        shifted = matrix - (root + 2.0**-46) * np.eye(len(matrix))
        v = np.random.default_rng(k).normal(size=len(matrix))
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v -= found @ (found.T @ v)
                v /= np.linalg.norm(v)
        found = np.column_stack([found, v])
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Principal components of all ``vectors`` (see ``finite_vectors``) that have any variance, ``components`` at most."""
    width = widest(vectors)
    n, sums, matrix = scatter(vectors, width)
    trace = sum(row[i] for i, row in enumerate(matrix))
    if not trace:
        return Whitening(n, sums, np.zeros((width, 0)), [])
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), trace, components)
    unit = np.array([[x / trace for x in row] for row in matrix])
    explained = [root / (trace << PLACES) for root in roots]
    deviation = np.array([math.sqrt(share * (trace / n**2)) for share in explained])
    return Whitening(n, sums, null_vectors(unit, explained) / deviation, explained)


def _differences(vectors: pd.Series, fit: Whitening) -> np.ndarray:
    """``n`` times each vector less the sums of all, exact."""
    most = max(map(abs, fit.sums), default=0)
    room = (math.sqrt(2**62 / (len(fit.sums) + 1)) - most) / fit.n
    x = scaled(vectors, STEPS, len(fit.sums), room)
    return x * fit.n - np.array(fit.sums, x.dtype)


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one value for each component) of all ``vectors``.

    ``deviation`` is the squared length of the vector's difference from the
    mean, times ``n`` squared, in whole steps; null where a long can't hold it.
    """
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = _differences(rows["vector"], fit)
            yield pd.DataFrame({"id": rows["id"], "deviation": pd.array(list(long_or_none((x * x).sum(axis=1))), "Int64"),
                                "whitened": list((x / fit.n).astype(float) @ fit.axes)})

    return vectors.select("id", "vector").mapInPandas(project, f"id {vectors.schema['id'].dataType.simpleString()}, "
                                                               "deviation long, whitened array<double>")


def identity_error(values: DataFrame, components: int) -> float:
    """Largest difference between the covariance of all ``whitened`` values and the identity matrix."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((components + 1, components + 1))
        for rows in batches:
            x = np.hstack([np.ones((len(rows), 1)), np.stack(rows["whitened"])])
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(total.size), "total": total.ravel()})

    sums = np.zeros((components + 1) ** 2)
    for cell, total in values.select("whitened").mapInPandas(add, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    sums = sums.reshape(components + 1, -1)
    mean = sums[0, 1:] / sums[0, 0]  # zero but for rounding, since the vectors are centred before they are projected
    return float(np.abs(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean) - np.eye(components)).max())


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """Whitened values of every vector, one row for each vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation``, ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``; other columns are ignored. Vectors that
    are null or hold null or non-finite components are left out and count
    nowhere. Components that a shorter vector lacks are 0. Repeated rows all
    count and all return. Equal variances share a space of which any basis may
    come out. Components without variance have no whitened value, so there are
    fewer than ``components`` where the vectors span fewer dimensions, and no
    rows at all for an empty table or equal vectors.
    """
    rows = finite_vectors(vectors, id_col, vector_col)
    fit = fit_whitening(rows, components)
    values = whitened(rows, fit)
    error = identity_error(values, len(fit.explained)) if fit.explained else 0.0
    shares = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return (values.select("id", "deviation", F.posexplode("whitened").alias("at", "value"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
                    "deviation", F.col("value").alias("whitened"), F.get(shares, "at").alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors of ``embeddings``, whitened along their 32 largest principal components."""
    return whitened_components(table(spark, tables_dir, "embeddings"))
