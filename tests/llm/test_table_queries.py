"""Queries over whole tables against plain Python on small ones made up for the test."""

import math
import random
import re
import zlib

import numpy as np
import pytest

from rxlens.llm import queries

ODD_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]


@pytest.fixture
def embeddings(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = {i * 10: row.tolist() for i, row in enumerate(rng.normal(size=(90, 6)).astype(np.float32))}
    vectors[110] = vectors[200]
    odd = [(1000 + i, v) for i, v in enumerate(ODD_VECTORS)]
    spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path), vectors


def test_inner_products_of_whole_64ths(spark, embeddings):
    folder, vectors = embeddings
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    got = queries.highest_inner_products(spark, folder)
    assert dict(got.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_nearest_of_every_hundredth_embedding(spark, embeddings):
    folder, vectors = embeddings
    expected = []
    for query in (i for i in vectors if i % 100 == 0):
        near = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)
        expected += [(query, rank, i, pytest.approx(d)) for rank, (d, i) in enumerate(near[:10], 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == expected


def test_languages_are_learnt_from_two_thirds_of_the_documents(spark, tmp_path):
    rng, kinds = random.Random(3), {"en": "the then there weather other", "xx": "quokka zyzzy jiqqa vuxxo qopp"}
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    rows = []
    for i in range(120):
        lang = rng.choice(list(kinds))
        # Labels of held-out documents are wrong here, and must not be learnt.
        rows.append((i, " ".join(rng.choices(kinds[lang].split(), k=30)), "never" if held_out(i) else lang, lang))
    rows += [(200, None, "en", "und"), (201, " 12, 34 ", "en", "und"), (202, "", None, "und")]
    spark.createDataFrame([r[:3] for r in rows], "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.identified_languages(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.held_out, r.lang_pred) for r in got) == [(i, held_out(i), lang) for i, _, _, lang in rows]
    assert all(0 <= r.score <= 1 for r in got)


def test_sources_share_the_mix_by_weight_up_to_three_times_their_size(spark, tmp_path):
    rng = random.Random(6)
    counts = {"a": 20, "b": 300, "c": 150, None: 40}
    rows = [(s, " ".join(["w"] * rng.randrange(1, 60))) for s, n in counts.items() for _ in range(n)] + [("b", None), ("b", " ")]
    rows = [(i, text, source) for i, (source, text) in enumerate(rows)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")

    sizes = {s: sum(len(re.findall(r"\S+", t or "")) for _, t, source in rows if source == s) for s in counts}
    weights, targets, left = dict(zip(sizes, (5, 2, 1, 5))), {}, sum(sizes.values())
    while True:
        open_sources = [s for s in sizes if s not in targets]
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = [s for s in open_sources if share[s] > 3 * sizes[s]]
        if not full:
            targets |= share
            break
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]

    source_of, taken = {i: s for i, _, s in rows}, dict.fromkeys(sizes, 0)
    got = queries.mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(source_of)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert taken == {s: pytest.approx(t, abs=60) for s, t in targets.items()}
