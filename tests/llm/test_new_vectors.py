"""Whitening and clustering of vectors against plain numpy, on vectors made up here."""

import hashlib

import numpy as np
import pytest

from postaudit.llm.clustering import approach, cluster_points, hashed_starts, whole_steps
from postaudit.llm.whitening import whiten

ODD = [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 12), (903, [float("-inf")] * 12)]
SCHEMA = "vec_id long, embedding array<double>, cluster string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if c is None else float(c) for c in v], "kept", "") for i, v in vectors], SCHEMA)


def made_up(rows=300, width=12, same=0.4):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(rows, width)) @ rng.normal(size=(width, width))
    x[: int(rows * same)] = x[0]
    return x


@pytest.mark.parametrize("repeats", [True, False])
def test_whitened_vectors_equal_numpy(spark, repeats):
    x = made_up()
    got = whiten(table(spark, [*enumerate(x), (0, x[0]), *ODD]), repeats=repeats).toPandas().sort_values("vec_id", kind="stable")
    steps = np.floor(1024 * np.vstack([x[:1], x])).astype(int)
    fit = steps if repeats else np.unique(steps, axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, axes = variance[::-1][:8], axes[:, ::-1][:, :8]
    want = (steps - fit.mean(0)) @ axes / np.sqrt(variance)
    have = np.array(got.whitened.tolist())
    assert len(got) == len(steps) and set(got.n) == {len(fit)}
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-8)
    assert np.allclose(have * np.sign(have[5]), want * np.sign(want[5]), atol=1e-8)
    assert got.deviation.tolist() == [int(d) for d in ((len(fit) * steps - fit.sum(0)) ** 2).sum(1)]
    assert np.allclose(got.explained.iloc[0], variance / np.trace(np.cov(fit.T, bias=True)))
    assert got.identity_error.max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    flat = whiten(table(spark, [(1, [1, 2]), (2, [1, 2]), (3, [1])])).toPandas().set_index("vec_id")
    assert flat.whitened[3][1] is None or np.isnan(flat.whitened[3][1])
    assert flat.whitened[1][0] == pytest.approx(-flat.whitened[3][0] / 2) and flat.explained[1].tolist() == pytest.approx([1, 0])
    alone = whiten(table(spark, [(1, [1, 2])])).first()
    assert list(alone.whitened) == [None, None] and alone.deviation == 0
    assert whiten(table(spark, ODD[:1])).isEmpty() and whiten(table(spark, [])).isEmpty()


def lloyd(x, centroids, rounds):
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        if turn < rounds:
            centroids = np.array([x[cluster == k].sum(0) // max(1, (cluster == k).sum()) if (cluster == k).any() else c for k, c in enumerate(centroids)])
    return cluster, distance.min(1), centroids


def test_clusters_equal_plain_rounds(spark):
    x = made_up(600, same=0.1)
    df = table(spark, [*enumerate(x), *ODD, (950, x[0][:5])])
    points = whole_steps(df, 12, 64)
    starts = hashed_starts(points, 9)
    first = sorted(range(600), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:9]
    steps = np.floor(64 * x).astype(int)
    assert starts == steps[first].tolist()
    for rounds in (0, 1, 6):
        cluster, distance, centroids = lloyd(steps, steps[first], rounds)
        placed, found = cluster_points(points, starts, rounds)
        got = placed.toPandas().sort_values("id")
        assert found == centroids.tolist()
        assert got.cluster.tolist() == cluster.tolist() and got.distance.tolist() == distance.tolist()


def test_clusters_of_ties_few_and_no_vectors(spark):
    points = whole_steps(table(spark, [(1, [0, 0]), (1, [0, 0]), (2, [2, 0]), (None, [1, 0])]), 2, 1)
    placed, centroids = cluster_points(points, [[0, 0], [2, 0], [2, 0]], 1)
    assert sorted((r.id or 0, r.cluster, r.distance) for r in placed.collect()) == [(0, 0, 1), (1, 0, 0), (1, 0, 0), (2, 1, 0)]
    assert centroids == [[0, 0], [2, 0], [2, 0]]
    assert len(hashed_starts(points, 16)) == 4
    nothing = points.limit(0)
    assert cluster_points(nothing, hashed_starts(nothing, 16))[0].isEmpty()


def test_no_point_of_a_sphere_comes_closer_than_the_bound():
    rng = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        centre, old, new = rng.normal(size=(3, 4)) * 3
        radius = rng.uniform(0, 4)
        ray = rng.normal(size=(400, 4))
        inside = centre + radius * ray / np.linalg.norm(ray, axis=1)[:, None] * rng.uniform(0, 1, (400, 1)) ** 0.1
        closer = (np.linalg.norm(inside - old, axis=1) - np.linalg.norm(inside - new, axis=1)).max()
        bound = approach(centre, radius, old, new)
        assert closer <= bound + 1e-9 <= np.linalg.norm(new - old) + 2e-9
        tighter += bound < 0.9 * np.linalg.norm(new - old)
    assert tighter > 100
