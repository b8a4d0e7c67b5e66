"""Clustering and near duplicates of vectors against brute force, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from tarmac.llm import centroids, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string, cluster string"


def odd_vectors(width):
    good = [0.5] * width
    return [None, [], [0.0] * width, good[:-1], good + [1.0], [None] + good[1:], [float("nan")] + good[1:], [float("inf")] + good[1:]]


@pytest.fixture(scope="module")
def vectors():
    """(vec_id, vector, label): near copies, equal ones, the same under another label, and odd ones."""
    random = np.random.default_rng(5)
    centers = random.normal(size=(120, 64)) / 8
    near = np.repeat(centers[:6], [2, 3, 5, 9, 40, 60], axis=0)
    near = near + random.normal(size=near.shape) * 0.022
    rows = [(v, i % 3) for i, v in enumerate(centers)] + [(v, 1) for v in near] + [(near[0], None), (near[1], 2), (near[2], 1), (near[2] * 2, 1)]
    rows = [(i, np.float32(v).tolist(), label) for i, (v, label) in enumerate(rows)]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd_vectors(64))]


def test_clusters_equal_plain_rounds(spark, vectors):
    kept = [(i, v) for i, v, _ in vectors if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    ids, whole = [i for i, _ in kept], np.floor(64 * np.array([v for _, v in kept])).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:16]
    middle = whole[first]
    for _ in range(4):
        distance = ((whole[:, None] - middle) ** 2).sum(axis=2)
        cluster, last = distance.argmin(axis=1), middle
        middle = np.array([whole[cluster == k].sum(axis=0) // max((cluster == k).sum(), 1) if (cluster == k).any() else middle[k] for k in range(16)])
    nearest = distance.min(axis=1)
    found = {r.vec_id: r for r in centroids.cluster_vectors(spark.createDataFrame([(*v, "", "") for v in vectors], SCHEMA)).collect()}
    assert found.keys() == set(ids)
    for i, k, d in zip(ids, cluster, nearest):
        row = found[i]
        sha = hashlib.sha256(",".join(map(str, last[k])).encode()).hexdigest()
        assert (row.cluster, row.distance, row.centroid_sha256) == (k, d, sha)
        assert (row.cluster_inertia, row.inertia) == (nearest[cluster == k].sum(), nearest.sum())


def test_clustering_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 64, 1, "", ""), (1, [0.5] * 64, 1, "", ""), (None, [-0.5] * 64, 1, "", "")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 3 and {r.distance for r in found} == {0}
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def linked(vectors):
    """Per id its links and the smallest id reachable, comparing every pair."""
    usable = {i: (np.array(v), label) for i, v, label in vectors if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}

    def close(a, b):
        (u, x), (v, y) = usable[a], usable[b]
        return x == y and len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= 0.93

    links = {i: {j for j in usable if j != i and close(i, j)} if i in usable else set() for i, _, _ in vectors}
    smallest = {i: i for i in links}
    for _ in links:
        smallest = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), smallest[i], smallest[i] == i) for i in links}


@pytest.mark.parametrize("most", [50_000, 12])
def test_near_duplicates_equal_comparing_all_pairs(spark, vectors, monkeypatch, most):
    monkeypatch.setattr(vector_duplicates, "LIST_ROWS", most)
    monkeypatch.setattr(vector_duplicates, "GROUP_ROWS", most)
    rows = vector_duplicates.near_duplicate_vectors(spark.createDataFrame([(*v, "", "") for v in vectors], SCHEMA)).collect()
    found, expected = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}, linked(vectors)
    assert len(rows) == len(vectors) and found.keys() == expected.keys()
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _, _ in found.values()) >= 0.97 * sum(n for n, _, _ in expected.values())
    assert sum(found[i][1:] != expected[i][1:] for i in found) <= 2


def test_near_duplicates_of_repeated_rows_missing_ids_and_no_rows(spark):
    same, other = [0.5] * 8, [0.5, -0.5] * 4
    rows = [(1, same, 1, "", ""), (1, same, 1, "", ""), (None, same, 1, "", ""), (2, other, 1, "", ""), (3, [x * 3 for x in other], 1, "", "")]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    by_id = sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in found)
    assert by_id == [("1", 2, 1, True), ("1", 2, 1, True), ("2", 1, 2, True), ("3", 1, 2, False), ("None", 2, 1, False)]
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    assert [tuple(r) for r in vector_duplicates.near_duplicate_vectors(alone).collect()] == [(1, 0, 1, True)]
