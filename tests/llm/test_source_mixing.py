"""Mixes keep to their targets, their ceiling and their schedule."""

import random

import pytest

from rxlens.llm import source_mixing as sm

DOCS = "doc_id bigint, text string, source string, size string"


@pytest.fixture
def corpus(spark, monkeypatch):
    monkeypatch.setattr(sm, "BUCKET_ROWS", 7)
    rng = random.Random(8)
    # Texts invented for the test; one source holds most of them and one is tiny.
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice("aaaabcde"), "x") for i in range(400)]
    rows += [(900, "one two three", "Z", "x"), (901, None, "b", "x"), (902, " \n", None, "x"), (903, "a b c", None, "x"), (None, "n n", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


def by_resharing(sizes, weights, ceiling=3):
    """Targets found by cutting and sharing out again until none is above its ceiling."""
    target, left, open_ = {}, sum(sizes.values()), set(sizes)
    while True:
        level = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * level > ceiling * sizes[s]}
        if not above:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: ceiling * sizes[s] for s in above}
        left -= sum(ceiling * sizes[s] for s in above)
        open_ -= above


def test_each_source_meets_its_target_and_no_document_exceeds_the_ceiling(corpus):
    rows = sm.plan_mix(corpus, sm.rotating_schedule(corpus)).join(corpus.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and (r.position is None) == (r.taken == 0)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = by_resharing({s: sizes[s] + 2 * (s == "b") for s in order}, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for s in order:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= (1 if s != "b" else 7)


def test_documents_follow_their_source_schedule(spark, corpus):
    schedule = spark.createDataFrame([("a", 0.0, 2.0), ("a", 1.0, 0.0), ("b", 0.0, 0.0), ("b", 1.0, 2.0)], "source string, progress double, weight double")
    rows = sm.plan_mix(corpus.where("source in ('a', 'b', 'c')"), schedule).where("position is not null")
    rows = rows.join(corpus.select("doc_id", "source"), "doc_id").select("source", "position", (sm.F.col("before") / sm.F.col("target")).alias("share")).collect()
    assert {r.source for r in rows} == {"a", "b"}
    for r in rows:
        assert r.share == pytest.approx(2 * r.position - r.position**2 if r.source == "a" else r.position**2, abs=1e-3)


def test_mixed_documents_hold_the_words_taken(corpus):
    plan = sm.plan_mix(corpus, sm.rotating_schedule(corpus)).cache()
    mixed = sm.mixed_documents(corpus, plan)
    assert mixed.columns == corpus.columns
    got = {}
    for r in mixed.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
    assert got == {r.doc_id: r.taken for r in plan.collect() if r.taken}


def test_the_last_reading_is_cut_only_far_from_the_target_and_keeps_its_white_space(spark):
    # Texts made up for the test; sources "a" and "b" are due 5 and 2 of 7 parts of all words.
    text = lambda i, n: "".join(f"\n  {i}.{j}\t" for j in range(n))
    rows = [(i, text(i, 30), "ab"[i % 2], "x") for i in range(101)]
    docs = spark.createDataFrame(rows, DOCS)
    whole = {i: t for i, t, _, _ in rows}
    for slack, cut_short in ((0.0, 2), (0.05, 0)):
        plan = sm.plan_mix(docs, sm.rotating_schedule(docs), slack=slack).cache()
        mixed = sm.mixed_documents(docs, plan).collect()
        assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in plan.collect())
        short = [r for r in mixed if r.text != whole[r.doc_id]]
        assert len(short) == cut_short and all(whole[r.doc_id].startswith(r.text) for r in short)


def test_empty_table_and_texts_without_words(spark):
    for rows in ([], [(1, None, "a", None), (2, "", None, None)]):
        docs = spark.createDataFrame(rows, DOCS)
        plan = sm.plan_mix(docs, sm.rotating_schedule(docs))
        assert [r.taken for r in plan.collect()] == [0] * len(rows) and sm.mixed_documents(docs, plan).count() == 0
