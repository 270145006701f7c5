"""Whitening against numpy's eigenvalues and exact integers."""

import numpy as np
import pytest

from datacollab.llm.whitening import exact_deviations, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"  # the last two clash with names used inside


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (16, 5), (64, 64), (3, 0)])
def test_components_equal_eigenvectors(size, rank):
    x = np.random.default_rng(size).standard_normal((rank, size)) * np.logspace(0, -3, size)
    matrix = x.T @ x
    values, vectors = principal_components(matrix)
    assert len(values) == rank
    expected = np.linalg.eigvalsh(matrix)[::-1][:rank]
    np.testing.assert_allclose(values, expected, rtol=1e-9, atol=1e-13 * max(1, expected.max(initial=0)))
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(rank), atol=1e-7)
    np.testing.assert_allclose((vectors.T * values) @ vectors, matrix, atol=1e-12 * max(1, matrix.max()))


def test_deviations_are_exact():
    assert exact_deviations(np.array([[3, -1], [0, 0]]), 10 ** 8, [5, 7]) == [(3 * 10 ** 8 - 5) ** 2 + (10 ** 8 + 7) ** 2, 74]
    assert exact_deviations(np.array([[10 ** 9]]), 10 ** 3, [0]) == [None]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    sound = (rng.standard_normal((300, 6)) * [3, 1, 2, .5, .1, .2]).astype("f4").tolist()
    rows = [(i, v) for i, v in enumerate(sound + sound[:40])] + [(0, sound[0])]
    odd = [None, [], [None] * 6, [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    df = spark.createDataFrame([(*r, "x", 3) for r in rows + [(1000 + i, v) for i, v in enumerate(odd)]], SCHEMA).repartition(4)
    got = whiten(df).collect()
    assert len(got) == 4 * len(rows)  # the only vector of its length has no variance
    x = np.floor(np.array(sound, dtype="f8") * 256)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    for r in got:
        at = x[r.vec_id % 300]
        component = vectors[:, -r.component]
        assert r.n == len(fit) and r.deviation == int(((len(fit) * at - fit.sum(0)) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs((at - fit.mean(0)) @ component) / values[-r.component] ** .5, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9
    assert whiten(df.limit(0)).count() == 0
