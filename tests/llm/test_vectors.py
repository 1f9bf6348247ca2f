"""Clustering and whitening of small made-up vectors against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchtower.llm import centroid_clustering, whitening
from watchtower.llm.vectors import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, x string, cluster string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "own", "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few places, copies, a constant entry, and rows that can't be used."""
    rng = np.random.default_rng(4)
    places = rng.normal(size=(5, 64))
    usual = (places[rng.integers(0, 5, 300)] + rng.normal(scale=0.3, size=(300, 64))).astype(np.float32)
    usual[:, 7] = 0.5
    odd = [None, [None] * 64, [float("nan")] * 64, [float("inf"), *[0.0] * 63], [1.0] * 3, []]
    return [*usual.tolist(), *[usual[0].tolist()] * 50, *odd]


def brute_force(x, k, rounds, ids):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    for step in range(rounds + 1):
        away = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if step < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return centroids, nearest, away.min(axis=1)


@pytest.mark.parametrize(("k", "rounds"), [(8, 10), (1, 2), (40, 3)])
def test_clusters_equal_comparing_with_every_centroid(spark, vectors, k, rounds):
    whole = whole_numbers(table(spark, vectors).where(F.size("embedding") == 64), 1024, 2**27)
    found = centroid_clustering.fit(whole, centroid_clustering.starting_centroids(whole, k), rounds)
    x = np.floor(np.array(vectors[:350]) * 1024).astype(np.int64)
    centroids, nearest, distance = brute_force(x, k, rounds, range(350))
    assert np.array_equal(found, centroids)
    got = {r.vec_id: (r.cluster, r.distance) for r in centroid_clustering.assigned(whole, found).collect()}
    assert got == {i: (nearest[i], distance[i]) for i in range(350)}


def test_search_settles_ties_by_number():
    """On a grid many centroids are equally near, some of them are equal, and the numbers are near the largest allowed."""
    rng = np.random.default_rng(2)
    for scale in (1, 2**27 // 4):
        centroids = rng.integers(-2, 3, (60, 3)) * scale
        rows = rng.integers(-4, 5, (500, 3)) * scale
        number, distance = centroid_clustering.Tree(centroids).search(rows)
        away = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        assert np.array_equal(number, away.argmin(axis=1)) and np.array_equal(distance, away.min(axis=1))


def test_cluster_query_on_odd_tables(spark, vectors, tmp_path):
    for name, rows, clusters in (("few", vectors[:3], 3), ("none", vectors[350:], 0)):
        table(spark, rows).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = centroid_clustering.vector_clusters(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == clusters == len({r.cluster for r in got}) and all(r.distance == r.inertia == 0 for r in got)


def test_whitening_equals_eigenvectors(spark, vectors, tmp_path):
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array(vectors[:350]) * 64).astype(np.int64) + 1_000_000
    unique = np.unique(x, axis=0)
    n, sums = len(unique), unique.sum(axis=0)
    centred = (n * unique - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (n * x - sums) / n @ axes[:, :16] / np.sqrt(values[:16])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    first = rows[rows.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert rows.groupby("component").explained.first().to_numpy() == pytest.approx(values[:16] / values.sum(), rel=1e-9)
    assert rows.identity_error.max() < 1e-9 and set(rows.n) == {n}


@pytest.mark.parametrize("distinct", [0, 1, 2, 5])
def test_directions_without_variance_are_zero(spark, tmp_path, distinct):
    """Few distinct vectors span fewer directions than there are components."""
    rng = np.random.default_rng(3)
    table(spark, [v for v in rng.normal(size=(distinct, 20)).tolist() for _ in range(2)] or [None]).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(rows) == distinct * 2 * 16
    varied = rows[rows.explained > 0]
    assert set(varied.component) == set(range(1, distinct)) and (rows[rows.explained == 0].whitened == 0).all()
    assert distinct < 2 or rows.identity_error.max() < 1e-6


def test_deviation_beyond_64_bits():
    """Exact in the operator for any number of rows."""
    found = whitening.Whitening(3 * 10**9, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    assert found.deviations(np.array([[5, 7]])).tolist() == [[15 * 10**9, 21 * 10**9]]
