"""Clusters of vectors against an exhaustive search. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from optscreen.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, k, rounds, size):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    middle = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]
    for left in range(rounds, -1, -1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for i, v in whole.items()}
        if left:
            for j in range(len(middle)):
                own = [whole[i] for i, (_, c) in near.items() if c == j]
                middle[j] = [sum(x) // len(own) for x in zip(*own)] if own else middle[j]
    tight = {j: sum(d for d, c in near.values() if c == j) for j in range(len(middle))}
    return {(i, j, d, tight[j], sum(tight.values()), hashlib.sha256(",".join(map(str, middle[j])).encode()).hexdigest()) for i, (d, j) in near.items()}


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(1)
    vectors = [[float(np.float32(x)) for x in pick.normal(size=8) + 3 * (i % 5)] for i in range(120)]
    vectors += [vectors[0]] * 9 + [[0.0] * 8] * 3 + [None, [], [1.0] * 7, [1.0] * 9, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]
    return list(enumerate(vectors))


@pytest.mark.parametrize("k, rounds, large", [(12, 5, False), (12, 3, True), (500, 2, False), (1, 1, False)])
def test_clusters_match_exhaustive_search(spark, rows, k, rounds, large):
    rows = rows + [(900, [3e6] * 8), (901, [-3e6] + [0.0] * 7)] if large else rows
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    got = centroids.centroid_clusters(table, k=k, rounds=rounds, size=8)
    assert {tuple(r) for r in got.collect()} == expected(rows, k, rounds, 8)


def test_no_usable_vector(spark):
    assert centroids.centroid_clusters(spark.createDataFrame([(1, [1.0], None)], SCHEMA)).collect() == []


def test_transform_keeps_distances():
    pick = np.random.default_rng(2)
    a, b = pick.integers(-500, 500, (2, 5, 64))
    order = centroids._sequency(64)
    changed = centroids.transform(a, order) - centroids.transform(b, order)
    assert np.array_equal((changed**2).sum(axis=1), 64 * ((a - b) ** 2).sum(axis=1))
