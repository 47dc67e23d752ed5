from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrysync.llm.whitening import (PLACES, PRECISION, characteristic_polynomial, largest_roots, polynomial_modulo, primes_below, roots_above,
                                     whitened_components, whitened_embeddings)

ROWS = "vec_id long, embedding array<double>"


def plain_polynomial(m):
    """By the traces of powers, in fractions, lowest power first."""
    d, out, power = len(m), [Fraction(1)], np.eye(len(m), dtype=object)
    for k in range(1, d + 1):
        power = np.array(m, object) @ power if k == 1 else np.array(m, object) @ (power + out[-1] * np.eye(d, dtype=object))
        out.append(-Fraction(int(np.trace(power))) / k if k == 1 else -Fraction(np.trace(power)) / k)
    return [int(c) for c in reversed(out)]


def test_primes_are_the_largest():
    plain = [n for n in range(11, 3000) if all(n % k for k in range(2, int(n**0.5) + 1))]
    assert list(primes_below(3000)) == plain[::-1]


def test_polynomial_matches_plain_arithmetic(spark):
    rng = np.random.default_rng(1)
    for d, rank in ((1, 1), (2, 2), (5, 5), (6, 3), (9, 9)):
        x = rng.integers(-(10**6), 10**6, (d, rank)).astype(object)
        if d == 5:
            x[1] = 0  # no pivot in a column
        m = (x @ x.T).tolist()
        plain = plain_polynomial(m)
        assert characteristic_polynomial(spark, m) == plain
        assert polynomial_modulo(np.array([[v % 101 for v in row] for row in m], "int64"), 101).tolist() == [c % 101 for c in plain]


def test_roots_are_isolated_even_where_they_repeat():
    roots = [0, 0, 3, 3, 3, 7, 8, 10**12, 10**12 + 1]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [roots_above(polynomial, t) for t in (0, 2, 3, 7, 9, 10**12)] == [7, 7, 4, 3, 2, 1]
    found = largest_roots(polynomial, sum(roots), 20)
    assert len(found) == 7
    assert all(abs(f - (r << PLACES)) <= max(1, f >> PRECISION) for f, r in zip(found, reversed(roots)))
    assert largest_roots(polynomial, sum(roots), 4) == found[:4]


def check(rows, vectors):
    """Compare the result with a decomposition of the same covariance by numpy."""
    ids = [i for i, _ in vectors]
    x = np.floor(64 * np.array([v for _, v in vectors])) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    k = min(32, int((variance > 1e-9 * variance[0]).sum()))
    assert len(rows) == n * k
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    deviation = dict(zip(ids, (sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in whole)))
    got = np.zeros((n, k))
    for r in rows:
        got[ids.index(r.vec_id), r.component - 1] = r.whitened
        assert r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.explained / (variance[r.component - 1] / variance.sum()) - 1) < 1e-9
    expected = centred @ axes[:, :k] / np.sqrt(variance[:k])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got - signs * expected).max() < 1e-6


def test_embeddings_match_a_plain_decomposition(spark, tables):
    vectors = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(whitened_embeddings(spark, tables).collect(), vectors)


@pytest.mark.parametrize("size", [1.0, 2e4, 1e11])
def test_odd_rows_are_left_out(spark, size):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 6)) * size * [5, 4, 3, 2, 1, 1]
    x[:, 5] = x[:, 0]  # one dimension too many
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [None] + [1.0] * 5, [float("nan")] * 6, [1.0] * 5 + [float("-inf")]]
    docs = spark.createDataFrame(vectors + [(100 + i, v) for i, v in enumerate(odd)], ROWS).withColumn("n", F.lit("own"))
    rows = whitened_components(docs.repartition(3)).collect()
    if size < 1e6:
        check(rows, vectors)
    else:
        assert len(rows) == 40 * 5 and all(r.identity_error < 1e-9 for r in rows) and all(r.deviation is None for r in rows)


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 2.0])], [(1, [0.5, 2.0])] * 5):
        assert whitened_components(spark.createDataFrame(rows, ROWS)).collect() == []
    rows = whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0]), (3, [])], ROWS)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((i, c) for i in (1, 1, 2, 3) for c in (1, 2))
