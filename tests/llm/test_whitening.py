"""Whitening against numpy's eigenvectors, with exact sums in Python integers."""

import math

import numpy as np
import pytest
from bronzeflow.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int, deviation string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)


def usable(vector):
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


def check(rows, model, got, components=16):
    """``got`` holds (vec_id, deviation, whitened) for every usable row."""
    points = [(i, [math.floor(64 * float(c)) + 1_000_000 for c in v]) for i, v in rows if usable(v)]
    distinct = sorted({tuple(p) for _, p in points})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    assert model.count == n and model.sums.tolist() == sums
    centred = np.array(distinct) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1][:components]
    assert np.allclose(model.explained, (values / np.trace(covariance))[: len(model.explained)], rtol=1e-8)
    assert model.identity_error < 1e-8
    assert sorted((i, int(d)) for i, d, _ in got) == sorted((i, sum((n * c - s) ** 2 for c, s in zip(p, sums))) for i, p in points)
    by_point = {tuple(p): w for (_, p), (_, _, w) in zip(sorted(points), sorted(got))}
    white = np.array([by_point[p] for p in distinct])
    assert np.allclose(white.T @ white / n, np.eye(white.shape[1]), atol=1e-8)
    # Each component follows an eigenvector: the covariance only stretches it.
    for k in range(white.shape[1]):
        axis = model.axes[:, k]
        assert np.allclose(covariance @ axis, values[k] * axis, atol=1e-7 * values[0])


def run(spark, rows, **options):
    vectors = table(spark, rows)
    model = whitening.fit_whitening(vectors, **options)
    return model, [tuple(r) for r in whitening.whiten_embeddings(vectors, model).collect()]


def test_odd_rows(spark):
    random = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(60, 5)) * [5, 3, 2, 1, 0.5])]
    rows += [(i + 100, v) for i, v in rows[:20]] + [(1, rows[0][1])]
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [math.nan] * 5), (203, [math.inf, 0.0, 0.0, 0.0, 0.0])]
    model, got = run(spark, rows + odd)
    assert len(model.explained) == 5
    check(rows, model, got)
    # Vectors of another length are left out.
    assert len(run(spark, rows + [(300, [1.0]), (301, [])])[1]) == len(rows)


def test_few_directions(spark):
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(10)]
    model, got = run(spark, line)
    assert len(model.explained) == 1
    check(line, model, got)
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3):
        model, got = run(spark, rows)
        assert len(model.explained) == 0 and [w for *_, w in got] == [[]] * sum(usable(v) for _, v in rows)


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_principal_axes(size):
    factor = np.random.default_rng(size).normal(size=(size, size)) * 2.0 ** -np.arange(size)
    values, axes = whitening.principal_axes(factor @ factor.T)
    assert np.allclose(values, np.linalg.eigvalsh(factor @ factor.T)[::-1][: len(values)], rtol=1e-6, atol=1e-13 * values[0])
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)


def test_large_counts_stay_exact():
    model = whitening.Whitening(10**13, np.array([10**19 // 10], np.int64), np.ones((1, 1)), np.ones(1), 0.0)
    assert model.offsets(np.array([[2_000_000]])).tolist() == [[2 * 10**19 - 10**18]]


def test_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    model, got = run(spark, rows)
    check(rows, model, got)
    listed = queries.whitened_embeddings(spark, sf001).collect()
    assert len(listed) == 16 * len(rows) and {r.component for r in listed} == set(range(1, 17))
    deviations = {i: int(d) for i, d, _ in got}
    assert all(r.deviation == deviations[r.vec_id] for r in listed)
