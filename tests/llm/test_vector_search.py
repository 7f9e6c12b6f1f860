"""Top-k and nearest-neighbour search against plain comparisons with every vector."""

import math

import numpy as np
import pytest

from rxlens.llm import vector_blocks
from rxlens.llm.nearest_neighbours import nearest_neighbours
from rxlens.llm.top_k_search import top_k_search
from rxlens.llm.vector_blocks import usable


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "SHARD_ROWS", 700)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 40)


def made_up_vectors(whole, rows=1500, width=16):
    """Clustered vectors invented for the test, with many copies of one."""
    rng = np.random.default_rng(1)
    out = rng.normal(size=(12, width))[rng.integers(0, 12, rows)] + rng.normal(size=(rows, width)) / 2
    out[200:500] = out[7]
    return np.floor(out * 8).astype(int) if whole else out


def test_top_k_equals_scoring_every_vector(spark, small_blocks):
    vectors = made_up_vectors(whole=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<bigint>")
    got = {}
    for r in top_k_search(rows, rows.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, len(vectors), 20):
        scores = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:20]
        assert got[q] == [(i, -s) for s, i in best]


def test_neighbours_are_exact_when_all_are_reranked_and_mostly_found_otherwise(spark, small_blocks):
    vectors = made_up_vectors(whole=False)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>")
    truth = {}
    for q in range(0, len(vectors), 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        truth[q] = [i for _, i in sorted((d, i) for i, d in enumerate(distance.tolist()) if i != q)[:10]]
    for share, least in ((1.0, 1.0), (0.2, 0.9)):
        found = {}
        for r in nearest_neighbours(rows, rows.where("id % 50 = 0"), 10, share).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
            assert r.score == pytest.approx(math.dist(vectors[r.query_id], vectors[r.vec_id]))
        assert np.mean([len(set(found[q]) & set(truth[q])) / 10 for q in truth]) >= least
        if share == 1.0:
            assert found == truth


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 0.0]), (5, [0.0, 0.0]), (None, [1.0, 1.0]), (6, [3.0]), (6, [3.0]), (7, [9.0, 9.0])]
    table = usable(spark.createDataFrame(rows, "vec_id int, embedding array<float>"), "vec_id", "embedding")
    near = nearest_neighbours(table, table.where("id in (0, 5)"), 10).collect()
    assert [tuple(r)[:3] for r in near] == [(0, 1, 6), (0, 2, 7)]
    whole = table.selectExpr("id", "transform(vector, x -> floor(x)) vector")
    assert [tuple(r) for r in top_k_search(whole, whole.where("id = 0"), 3).collect()] == [(0, 1, 7, 27), (0, 2, 6, 3), (0, 3, 5, 0)]
    none = table.where("id = 99")
    assert nearest_neighbours(none, none, 3).count() == 0 and top_k_search(none, none, 3).count() == 0


def test_very_large_components_stay_exact(spark):
    rows = spark.createDataFrame([(0, [3_000_000_001]), (1, [3_000_000_002]), (2, [-5])], "id bigint, vector array<bigint>")
    got = top_k_search(rows, rows.where("id = 0"), 1).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3_000_000_001 * 3_000_000_002)]
