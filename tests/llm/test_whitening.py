"""Whitened vectors, held against a dense eigenvalue solver and exact whole-number sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.whitening import principal_components, whitened


def places(frame, n_components):
    rows = frame.collect()
    table = {}
    for row in rows:
        table.setdefault(row[0], [None] * n_components)[row.component - 1] = row
    return table


def test_components_deviations_and_identity(spark):
    draw = np.random.default_rng(3)
    x = (draw.standard_normal((400, 12)) @ draw.standard_normal((12, 12)) * 300).astype(int) + 100_000
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, v array<long>").repartition(5)
    found = places(whitened(frame, "id", F.col("v"), 8), 8)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    scores = np.array([[c.whitened for c in found[i]] for i in range(len(x))])
    exact = centred @ vectors / np.sqrt(values)
    exact *= np.sign((exact * scores).sum(axis=0))
    assert np.abs(scores - exact).max() < 1e-9
    assert np.abs(scores.T @ scores / len(x) - np.eye(8)).max() < 1e-10
    sums = x.sum(axis=0)
    for i, row in enumerate(x):
        assert found[i][0].deviation == sum(int(d) ** 2 for d in len(x) * row - sums) and found[i][0].n == len(x)
    shares = [c.explained for c in found[0]]
    assert np.allclose(shares, values / (centred**2).sum(axis=1).mean()) and found[0][0].identity_error < 1e-10


@pytest.mark.parametrize("spectrum", [np.arange(1, 41.0), 10.0 ** -np.arange(40), np.ones(40), np.r_[5.0, np.ones(20), np.zeros(19)], np.r_[1e9, np.ones(39)]])
def test_no_component_is_missed(spectrum):
    """Also where eigenvalues are equal, or spread over many orders of magnitude."""
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((40, 40)))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = principal_components(matrix, 8)
    top = np.sort(spectrum)[::-1][:8]
    assert np.abs(values - top).max() < 1e-13 * top[0] and np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-5
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * top[0]


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, None), (4, [5, None]), (5, []), (6, [1, 2, 3]), (7, [2, 9]), (7, [2, 9])]
    frame = spark.createDataFrame(rows, "id long, v array<long>")
    found = whitened(frame, "id", F.col("v")).collect()
    assert sorted({(r.id, r.n) for r in found}) == [(1, 4), (2, 4), (7, 4)] and {r.component for r in found} == {1, 2} and len(found) == 8


def test_vectors_that_do_not_vary_or_do_not_exist(spark):
    frame = spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "id long, v array<long>")
    assert whitened(frame, "id", F.col("v")).collect() == [] and whitened(frame.limit(0), "id", F.col("v")).collect() == []
