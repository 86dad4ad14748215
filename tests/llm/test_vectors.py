"""Whitening and hard negatives against dense versions, on random vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, whitening

SCHEMA = "vec_id bigint, label int, embedding array<double>, n string, rank int, score string"


def vectors(seed: int, n: int, width: int) -> np.ndarray:
    """Random vectors in clusters of very different spread."""
    rng = np.random.default_rng(seed)
    return rng.standard_normal((9, width))[rng.integers(0, 9, n)] * 0.7 + rng.standard_normal((n, width)) * np.linspace(0.5, 0.01, width)


def frame(spark, rows):
    return spark.createDataFrame([(i, label, v, "x", 1, "y") for i, label, v in rows], SCHEMA)


@pytest.mark.parametrize("width", [3, 40])
def test_whitening_equals_a_dense_solution(spark, width):
    points = vectors(1, 400, width)
    rows = [(i, None, v.tolist()) for i, v in enumerate(points)]
    odd = [(900, 1, None), (901, 1, [None] * width), (902, 1, [float("nan")] * width), (903, 1, [float("inf")] * width), (904, 1, [])]
    table = frame(spark, rows + odd + [(None, 1, points[0].tolist())])
    got = whitening.whitened(table, whitening.fit_whitening(table)).toPandas()
    x = np.floor(np.vstack([points, points[:1]]) * 1024).astype(int) + 100000
    n, k = len(x), min(width, 8)
    apart = n * x - x.sum(0)
    values, directions = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    got["vec_id"] = got["vec_id"].fillna(400)
    assert len(got) == n * k and set(got.n) == {n}
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = apart / n @ directions / np.sqrt(values)
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-9)
    assert got.groupby("vec_id").deviation.first().tolist() == np.square(apart).sum(1).tolist()
    assert np.allclose(got.explained[:k], values / np.square(apart / n).sum() * n) and got.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, 1, None)], [(i, 1, [0.5, -0.5]) for i in range(3)]):
        table = frame(spark, rows)
        assert whitening.whitened(table, whitening.fit_whitening(table)).count() == 0
    line = frame(spark, [(i, 1, [i / 4, 0.5, -i / 4]) for i in range(5)])
    got = whitening.whitened(line, whitening.fit_whitening(line))
    assert got.count() == 5 and abs(got.first().explained - 1) < 1e-9


def test_eigenvectors_that_share_a_value():
    values = np.array([5.0, 5, 5, 4, 4] + [1.0] * 55)
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((60, 60)))[0]
    matrix = turn * values @ turn.T
    found, directions = whitening.leading_eigenvectors(lambda x: matrix @ x, 60, 5)
    assert np.allclose(found, values[:5]) and np.allclose(matrix @ directions, directions * found)
    assert np.allclose(directions.T @ directions, np.eye(5))


def test_cover_tree_bounds_hold():
    points = np.floor(vectors(3, 3000, 6) * 256).astype(np.int64)
    square = np.square(points).sum(1)
    order, nodes = hard_negatives.cover_tree(np.column_stack([points, np.sqrt(square.max() - square)]))
    assert sorted(order) == list(range(3000)) and len(nodes) > 20
    tree = hard_negatives.Tree(order, order % 5, points[order], nodes)
    below = [np.arange(int(a), int(b)) for a, b in nodes[:, 2:4]]
    for node in range(len(nodes) - 1, -1, -1):
        below[node] = np.concatenate([below[node], *below[int(nodes[node, 4]) : int(nodes[node, 5])]])
    for query in points[:20]:
        lower, upper = tree.bounds(slice(0, len(nodes)), query.astype(float))
        for node, held in enumerate(below):
            scores = points[order][held] @ query
            assert lower[node] <= scores.min() and scores.max() <= upper[node]


@pytest.mark.parametrize("width,n", [(4, 1500), (32, 400)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width, n):
    monkeypatch.setattr(hard_negatives, "PER_TREE", 300)
    points = vectors(2, n, width)
    points[n // 2 :: 7] = points[3]
    labels = np.random.default_rng(2).integers(0, 4, n)
    rows = [(i, int(labels[i]), v.tolist()) for i, v in enumerate(points)]
    odd = [(9000, None, points[0].tolist()), (None, 1, points[0].tolist()), (9010, 1, None), (9020, 1, [float("nan")] * width)]
    table = frame(spark, rows + rows[:5] + odd)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=2)
    x, expected = np.floor(points * 256).astype(int), set()
    for anchor in range(0, n, 10):
        score = x @ x[anchor]
        best = [i for i in np.lexsort((np.arange(n), -score)) if i != anchor]
        others = [i for i in best if labels[i] != labels[anchor]]
        for positive in [i for i in best if labels[i] == labels[anchor]][:4]:
            inside = [i for i in others if 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:2]
            expected |= {(anchor, positive, r, i, score[positive], score[i]) for r, i in enumerate(inside, 1)}
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(expected) and set(rows) == expected


def test_hard_negatives_of_few_rows(spark):
    for rows in ([], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 2, [1.0])], [(0, 1, [1.0]), (1, 1, [-1.0]), (2, 2, [-0.6])]):
        assert hard_negatives.hard_negatives(frame(spark, rows), F.lit(True)).count() == 0
