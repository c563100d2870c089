"""Whitening of integer vectors against exact fractions, on rows made up for the tests."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from trendscope.llm.queries import embedding_whitening
from trendscope.llm.vector_whitening import fit_whitening, is_finite, whiten


def _exact_covariance(rows):
    n, d = len(rows), len(rows[0])
    mean = [Fraction(sum(r[a] for r in rows), n) for a in range(d)]
    return [[sum((r[a] - mean[a]) * (r[b] - mean[b]) for r in rows) / n for b in range(d)] for a in range(d)]


@pytest.mark.parametrize("far", [0, 10**6, 10**12])
def test_components_equal_those_of_the_exact_covariance(spark, far):
    rng = random.Random(1)
    rows = [[far + rng.randint(-9, 9) * (k + 1) + i % 7 for k in range(6)] for i in range(300)]
    data = [(i, x, "own") for i, x in enumerate(rows + rows[:50])] + [(900, None, "null"), (901, [], "empty"), (902, [1, 2], "short")]
    vectors = spark.createDataFrame(data, "vec_id int, x array<bigint>, WHITENED string")
    fit = fit_whitening(vectors, components=4)
    distinct = [list(r) for r in {tuple(r) for r in rows}]
    covariance = np.array(_exact_covariance(distinct), float)
    values, directions = np.linalg.eigh(covariance)
    assert fit.n == len(distinct) and fit.identity_error < 1e-9
    assert fit.explained == pytest.approx(list(values[::-1][:4] / np.trace(covariance)))
    got = whiten(vectors, fit).collect()
    assert sorted(r.vec_id for r in got) == list(range(350))
    sums = [sum(r[a] for r in distinct) for a in range(6)]
    for r in got:
        x = data[r.vec_id][1]
        assert int(r.deviation) == sum((fit.n * v - s) ** 2 for v, s in zip(x, sums, strict=True))
        off = np.array([float(v - Fraction(s, fit.n)) for v, s in zip(x, sums, strict=True)])
        expected = off @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(r.whitened) == pytest.approx(np.abs(expected), abs=1e-9)


def test_squares_beyond_64_bits_stay_exact(spark):
    rows = [[3 * 10**15, 0], [0, 10**15], [-(10**15), 5]]
    vectors = spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "vec_id int, x array<bigint>")
    fit = fit_whitening(vectors)
    assert fit.sums == [2 * 10**15, 10**15 + 5] and fit.identity_error < 1e-9
    for r in whiten(vectors, fit).collect():
        assert int(r.deviation) == sum((3 * v - s) ** 2 for v, s in zip(rows[r.vec_id], fit.sums, strict=True))


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id int, x array<bigint>")
    fit = fit_whitening(same)
    assert (fit.n, fit.explained) == (1, [])
    assert [(int(r.deviation), r.whitened) for r in whiten(same, fit).collect()] == [(0, []), (0, [])]
    assert whiten(same, fit_whitening(same.limit(0))).count() == 0


def test_finite_vectors(spark):
    rows = [[1.0, 2.0], [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf], [], None]
    flags = spark.createDataFrame([(r,) for r in rows], "v array<float>").select(is_finite("v")).collect()
    assert [r[0] for r in flags] == [True] + [False] * 6


def test_every_embedding_has_sixteen_components(spark, sf001):
    rows = embedding_whitening(spark, sf001)
    n = spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert rows.count() == 16 * n
    first = rows.first()
    assert first.identity_error < 1e-4 and first.n <= n and rows.where("deviation is null or whitened is null").count() == 0
