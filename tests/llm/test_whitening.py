"""Whitening: equal to a dense eigendecomposition, and defined for odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tripscope.llm import whitening
from tripscope.sources.tables import read_table


def table(spark, rows):
    return spark.createDataFrame([(i, v, "other") for i, v in rows], "vec_id long, embedding array<float>, component string")


def check(embeddings, components=16) -> int:
    """Compare all results with numpy's, component by component and up to its sign."""
    usable = [r for r in embeddings.collect() if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(64 * np.array([r.embedding for r in usable], dtype=float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    real = min(components, int((values > 1e-9 * values[-1]).sum()))
    values, vectors = values[::-1][:real], vectors[:, ::-1][:, :real]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    found = whitening.whitened_embeddings(embeddings).toPandas()
    assert sorted(found.vec_id) == sorted(np.repeat([r.vec_id for r in usable], real))
    assert (found.n == n).all() and (found.identity_error < 1e-9).all()
    trace = np.trace(centred.T @ centred / n)
    deviation = {r.vec_id: int(((n * v.astype(object) - sums) ** 2).sum()) for r, v in zip(usable, x)}
    assert all(found.deviation == found.vec_id.map(deviation))
    for k in range(real):
        mine = found[found.component == k + 1].groupby("vec_id").whitened.first()
        theirs = {r.vec_id: v for r, v in zip(usable, expected[:, k])}
        both = np.array([[mine[i], theirs[i]] for i in theirs])
        sign = np.sign((both[:, 0] * both[:, 1]).sum())
        assert np.allclose(both[:, 0] * sign, both[:, 1], atol=1e-8)
        assert np.allclose(found[found.component == k + 1].explained, values[k] / trace, rtol=1e-9)
    return len(found)


def test_stored_embeddings(spark, small_dir):
    assert check(read_table(spark, small_dir, "embeddings")) > 0


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(5) * [9, 5, 3, 2, 1]).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(50)] + [(5, rows[5][1])]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("inf"), 0.0, 0.0, 0.0, 0.0])]
    assert check(table(spark, rows)) == 111 * 5
    other_lengths = table(spark, [*rows, (300, []), (301, [1.0]), (302, [1e30] * 5)])
    assert whitening.whitened_embeddings(other_lengths).count() == 111 * 5


def test_no_variance_in_some_or_all_directions(spark):
    flat = [(i, [float(i % 7), float(i % 3), 2.0, float(i % 7)]) for i in range(40)]
    assert check(table(spark, flat)) == 40 * 2
    assert whitening.whitened_embeddings(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whitened_embeddings(table(spark, [])).count() == 0
    assert whitening.whitened_embeddings(table(spark, [(1, []), (2, None)])).count() == 0


def test_exact_deviation_beyond_small_numbers():
    x = np.array([[1, 2], [3_000_000, 5]])
    assert whitening._deviations(x, 1000, np.array([10, 20])) == [(1000 - 10) ** 2 + (2000 - 20) ** 2, (3_000_000_000 - 10) ** 2 + (5000 - 20) ** 2]
    assert whitening._deviations(x, 10**7, np.array([0, 0]))[1] is None


@pytest.mark.parametrize("partitions", [3, 50])
def test_sums_over_any_number_of_tasks(spark, partitions):
    rows = spark.range(1000).selectExpr("array(id, id * id) AS x").repartition(partitions)
    total = whitening._summed(rows, lambda x: x.T @ x.astype(float), (2, 2))
    i = np.arange(1000.0)
    assert np.allclose(total, [[(i**2).sum(), (i**3).sum()], [(i**3).sum(), (i**4).sum()]])
