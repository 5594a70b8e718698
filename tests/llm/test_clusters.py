"""Clusters of embeddings against a plain computation in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from roadlens.llm import clusters
from roadlens.llm.jobs import embedding_clusters

ROWS = "vec_id long, embedding array<float>, cluster string, id long"


def plain(rows: list[tuple], k: int, rounds: int) -> tuple[list[tuple], list[list[int]]]:
    """(key, cluster, distance) of every usable vector, and the final centroids."""
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(good, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in good:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return [(i, *reversed(nearest(v))) for i, v in good], centres


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    spread = np.float32(rng.normal(size=(6, 64))[rng.integers(0, 6, 300)] + rng.normal(size=(300, 64)) * 0.4)
    rows = [(i, v.tolist()) for i, v in enumerate(spread)]
    flat = [0.25] * 64
    odd = [[1.0] * 63, [1.0] * 65, [], None, [None] + flat[1:], [math.nan] + flat[1:], [math.inf] + flat[1:], [-math.inf] + flat[1:]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    return rows + [(2000, flat), (2000, flat), (2000, [-0.25] * 64), (None, flat), (2001, [-7e3, 7e3] * 32)]


@pytest.mark.parametrize(("k", "rounds"), [(8, 10), (3, 1), (1, 2), (5, 0)])
def test_clusters_match_plain_integers(spark, vectors, k, rounds):
    df = spark.createDataFrame([(*r, "x", 1) for r in vectors], ROWS).repartition(5)
    found = clusters.cluster(df, clusters=k, rounds=rounds)
    members, centres = plain(vectors, k, rounds)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found.members.collect()), key=key) == sorted(members, key=key)
    assert found.centroids.tolist() == centres


def test_fewer_vectors_than_clusters_and_none(spark, vectors):
    few = vectors[:3] + vectors[300:305]
    found = clusters.cluster(spark.createDataFrame([(*r, "x", 1) for r in few], ROWS))
    assert sorted(map(tuple, found.members.collect())) == sorted(plain(few, 8, 10)[0])
    assert clusters.cluster(spark.createDataFrame([], ROWS)).members.count() == 0


def test_equally_near_centroids_go_to_the_smallest_number():
    own = np.array([[4] * 64, [0] * 64, [2] * 64, [0] * 64]) @ clusters.SIGNS.T
    number, distance = clusters.nearest(np.array([[1] * 64, [0] * 64, [3] * 64]) @ clusters.SIGNS.T, own)
    assert number.tolist() == [1, 1, 0] and distance.tolist() == [64, 0, 64]


def test_inertia_and_centroids_of_the_stored_embeddings(spark, sf_small):
    rows = embedding_clusters(spark, sf_small).collect()
    assert len(rows) == len({r["vec_id"] for r in rows}) > 8
    for r in rows:
        assert r["inertia"] == sum(x["distance"] for x in rows)
        assert r["cluster_inertia"] == sum(x["distance"] for x in rows if x["cluster"] == r["cluster"])
    assert len({(r["cluster"], r["centroid_sha256"]) for r in rows}) == len({r["cluster"] for r in rows})
