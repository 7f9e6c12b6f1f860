"""Clusters against a plain search of all centroids in whole numbers."""

import hashlib
import random

import numpy as np

from rxlens.llm import vector_clusters as vc
from rxlens.llm.queries import clustered_embeddings


def lloyd(vectors: dict[int, list[int]], k: int, rounds: int, seed: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:k]]

    def assign():
        out = {}
        for i, v in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out[i] = (distances.index(min(distances)), min(distances))
        return out

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [vectors[i] for i, (cluster, _) in found.items() if cluster == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


def test_transform_keeps_distances_and_can_be_undone():
    rows = np.random.default_rng(1).integers(-1000, 1000, (20, 64))
    points = vc.transform(rows)
    assert (vc.back(points) == rows).all()
    assert (((points[0] - points[1:]) ** 2).sum(axis=1) == 64 * ((rows[0] - rows[1:]) ** 2).sum(axis=1)).all()


def test_ties_go_to_the_smaller_number():
    points = vc.transform(np.array([[0] * 8, [4] + [0] * 7]))
    centroids = vc.transform(np.array([[9] * 8, [2] + [0] * 7, [2] + [0] * 7]))
    number, distance = vc.nearest(points, centroids)
    assert number.tolist() == [1, 1] and distance.tolist() == [4, 4]


def test_embeddings_with_odd_rows(spark, scratch):
    rng = random.Random(5)
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)] + [(400, [0.0] * 64)]
    odd = [(500, None), (501, []), (502, [0.5] * 63), (503, [None] + [0.1] * 63), (504, [float("nan")] * 64), (505, [float("inf")] + [0.1] * 63)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, cluster string")
    table.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")

    stored = {r.vec_id: r.embedding for r in table.collect() if r.vec_id <= 400}
    vectors = {i: [int(np.floor(float(x) * 1024)) for x in v] for i, v in stored.items()}
    found, centroids = lloyd(vectors, 8, 10, 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for c, d in found.values() if c == n) for n in range(8)]
    expected = {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in found.items()}
    got = clustered_embeddings(spark, scratch)
    assert set(map(tuple, got.collect())) == expected and got.count() == len(expected)
    assert dict(got.dtypes) == {
        "vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"
    }


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [5, 5]), (3, [1 << 24, 0]), (None, [1, 1])], "id bigint, vector array<bigint>")
    assigned, clusters = vc.cluster_vectors(rows, k=4, rounds=2, components=2)
    assert sorted(r.distance for r in assigned.collect()) == [0, 0]
    assert sorted((r.centroid, r.size, r.inertia) for r in clusters.collect()) == [([1, 2], 1, 0), ([5, 5], 1, 0)]
    assigned, clusters = vc.cluster_vectors(rows.limit(0), components=2)
    assert assigned.count() == clusters.count() == 0
