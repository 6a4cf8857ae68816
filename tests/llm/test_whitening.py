from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckhand.llm.spectrum import count_above, leading_eigenvectors
from deckhand.llm.whitening import fit_whitening, whiten, whiten_scaled


def matrix(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = {"spread": np.linspace(1, 90, 40), "repeated": np.repeat([7.0, 5, 2, 0], 10),
              "close": 100 + np.arange(40) * 1e-9, "signed": np.linspace(-5, 5, 40), "zero": np.zeros(40)}[kind]
    found = (turn * values) @ turn.T
    return (found + found.T) / 2


@pytest.mark.parametrize("kind", ["spread", "repeated", "close", "signed", "zero"])
def test_eigenvectors_are_exact_and_in_order(kind):
    given = matrix(kind)
    values, vectors = leading_eigenvectors(given, 25)
    reach = np.abs(given).sum(axis=1).max() or 1
    assert np.abs(values - np.linalg.eigvalsh(given)[::-1][:25]).max() < 1e-14 * reach
    assert np.abs(given @ vectors - vectors * values).max() < 1e-13 * reach
    assert np.abs(vectors.T @ vectors - np.eye(25)).max() < 1e-14


def test_eigenvalues_are_counted_without_a_diagonal():
    # No row alone can serve as a pivot here.
    assert count_above(np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]]), 0.0) == 1
    assert [count_above(np.diag([3.0, 1, 2]), s) for s in (0, 1.5, 2.5, 4)] == [3, 2, 1, 0]


def test_whitened_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    grid = rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6)) + 20
    grid[7] = grid[8]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(grid)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    rows.append(rows[3])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    found = whiten_scaled(table.repartition(7), most=4).toPandas()
    found["copy"] = found.groupby(["vec_id", "component"]).cumcount()
    found = found.sort_values(["vec_id", "copy", "component"])
    x = np.floor(np.vstack([grid, grid[3]]) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    order = np.argsort([*range(300), 3], kind="stable")
    got = found.whitened.to_numpy().reshape(-1, 4)
    sign = np.sign((got * want[order]).sum(axis=0))
    assert np.abs(got - want[order] * sign).max() < 1e-8
    assert (found.deviation.to_numpy().reshape(-1, 4) == ((n * x - sums)**2).sum(axis=1)[order][:, None]).all()
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-10)
    assert (found.n == n).all() and found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-9


def test_few_and_constant_vectors_have_fewer_components(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(4)], "vec_id long, embedding array<float>")
    assert whiten(table, fit_whitening(table)).select(F.size("whitened")).distinct().collect() == [(1,)]
    for same in (table.limit(0), table.where("vec_id = 1"), table.withColumn("embedding", F.lit(None).cast("array<float>"))):
        assert whiten_scaled(same).count() == 0
        assert {len(r.whitened) for r in whiten(same, fit_whitening(same)).collect()} <= {0}


def test_a_distance_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([(0, [0.0]), (1, [1e9])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whiten_scaled(table).collect()} == {None}
