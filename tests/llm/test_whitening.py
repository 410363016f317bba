"""Exact whitening against numpy, and its steps against plain arithmetic."""

import itertools

import numpy as np
import pytest

from crashlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string"


def test_characteristic_polynomial_of_small_matrices():
    assert whitening.characteristic_polynomial([[2, 0, 0], [0, 2, 0], [0, 0, 5]]) == [1, -9, 24, -20]
    big = 10**30
    assert whitening.characteristic_polynomial([[big, 1], [1, big]]) == [1, -2 * big, big * big - 1]
    # A zero where the reduction looks for a pivot.
    assert whitening.characteristic_polynomial([[3, 0, 1], [0, 3, 0], [1, 0, 3]]) == [1, -9, 26, -24]


def test_roots_are_found_with_their_multiplicity():
    for roots in ([7, 7, 3], [5, 5, 5], [9, 8, 0], [1, 0, 0], [6, 4, 4]):
        a, b, c = roots
        polynomial = [1, -(a + b + c), a * b + b * c + a * c, -a * b * c]
        for highest in (roots[0], 100):
            assert whitening.largest_roots(polynomial, 3, highest) == roots


def test_primes():
    assert whitening.primes_below(30, 5) == [29, 23, 19, 17, 13]
    found = whitening.primes_below(2**31, 3000)
    assert found[0] == 2**31 - 1 and len(set(found)) == 3000 and all(p % q for p in found[::97] for q in range(2, 2000))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    return (rng.normal(size=(300, 10)) * rng.uniform(0.2, 3, 10) @ rng.normal(size=(10, 10)) + 4).astype(np.float32)


def test_whitening_equals_numpy(spark, vectors):
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 10, [1.0] * 9 + [float("nan")], [float("-inf")] * 10, [1.0, 2.0]]
    made = spark.createDataFrame([*rows, *((1000 + i, v, 1, "x") for i, v in enumerate(odd)), (None, *rows[0][1:]), rows[0]], SCHEMA)
    got = whitening.whiten(made.repartition(3)).collect()
    x = np.floor(1024.0 * np.vstack([vectors, vectors[:1], vectors[:1]]).astype(float)) + 100_000
    n = len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    sums = [int(s) for s in x.sum(0)]
    deviation = [sum((n * int(c) - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = {(r.vec_id, r.component): r for r in got}
    for component in range(1, 9):
        column = np.array([found[i, component].whitened for i in range(300)])
        expected = want[:300, component - 1]
        assert np.allclose(column * np.sign(column @ expected), expected, atol=1e-9)
        assert found[5, component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        assert found[7, component].deviation == deviation[7] and found[None, component].deviation == deviation[0]
    assert all(r.identity_error < 1e-9 for r in got)


def test_equal_variances_give_separate_components(spark):
    # Corners of a square and a point between them: both directions vary alike.
    corners = [[float(a), float(b), 3.0] for a, b in itertools.product((-1, 1), repeat=2)]
    made = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(corners)], SCHEMA)
    got = whitening.whiten(made).collect()
    assert {r.component for r in got} == {1, 2} and all(r.identity_error < 1e-12 for r in got)


def test_tables_without_variance(spark):
    made = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)
    for rows in (made, made.limit(1), made.limit(0), made.where("embedding IS NULL")):
        found = whitening.whiten(rows)
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert found.count() == 0
