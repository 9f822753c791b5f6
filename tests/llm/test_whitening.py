"""Whitened embeddings against a dense eigendecomposition."""

import numpy as np
import pytest

from linetally.llm import whitening

ROWS = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, ROWS)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    return rng.standard_normal((300, 40)) * np.linspace(2, 0.4, 40) + rng.standard_normal(40)


def test_components_match_a_dense_solution(spark, vectors):
    odd = [None, [], [1.0] * 39, [*vectors[0][:-1], None], [*vectors[0][:-1], np.nan], [*vectors[0][:-1], np.inf]]
    got = whitening.whiten(table(spark, [*vectors, vectors[0], *odd])).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n and set(got.n) == {n}
    for component, rows in got.groupby("component"):
        rows = rows.sort_values("vec_id")
        assert list(rows.vec_id) == list(range(n))
        assert list(rows.deviation.astype(int)) == ((n * x - sums) ** 2).sum(axis=1).tolist()
        mine, right = rows.whitened.to_numpy(), want[:, component - 1]
        assert np.abs(mine * np.sign(mine @ right) - right).max() < 1e-9
        assert np.allclose(rows.explained, values[-component] / values.sum(), rtol=1e-12)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10


def test_one_strong_direction_does_not_hide_the_weak_ones(spark, vectors):
    far = vectors + 300 * np.outer(np.arange(300) % 7, np.ones(40))
    got = whitening.whiten(table(spark, far), components=5)
    spread = got.groupBy("component").agg({"whitened": "var_pop"}).toPandas()
    assert len(spread) == 5 and np.allclose(spread["var_pop(whitened)"], 1)
    assert got.first().identity_error < 1e-6


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [np.nan]])).count() == 0
    assert whitening.whiten(table(spark, [[1, 2, 3]] * 4)).count() == 0
    # On a line there is one component, however many are asked for.
    line = whitening.whiten(table(spark, [[i, 2 * i, 0] for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5
