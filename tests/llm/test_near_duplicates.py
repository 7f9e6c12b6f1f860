"""The n-gram join against a comparison of all pairs."""

import random
import re

import pytest

from rxlens.llm import near_duplicates as nd
from rxlens.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return sorted(out, key=str)


def made_up_corpus():
    """Texts invented for the test: copies edited more and more, shared passages, short and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows, passage = [], prose(40)
    for _ in range(12):
        rows.append(" ".join(prose(rng.randint(20, 120))))
        rows.append(" ".join(passage + prose(rng.randint(0, 15))))
    base = prose(90)
    for edits in [0, 0, 1, 2, 3, 3, 4, 5, 6, 8] * 4:
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append(" ".join(words))
    rows += ["", None, " \t\n", "One two", "one TWO", "one  two\tthree", "É a b c d e", "é a b c d e", "z " * 300, "Z " * 200]
    rows = [(i * 3 + 1, text) for i, text in enumerate(rows)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("split_rows", [nd.SPLIT_ROWS, 2])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, split_rows):
    monkeypatch.setattr(nd, "SPLIT_ROWS", split_rows)
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = nd.near_duplicate_components(docs).collect()
    assert sorted(map(tuple, got), key=str) == by_all_pairs(rows)


def test_null_and_repeated_ids_and_clashing_columns(spark):
    text = "a b c d e f g h"
    rows = [(None, text, 1), (7, text, 2), (7, text, 2), (7, "other words", 3), (None, None, None), (None, "alone", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, set_id int")
    got = nd.near_duplicate_components(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 4, 7), (7, 4, 7), (7, 4, 7), (7, 1, 7), (None, 0, None), (None, 1, None)], key=str
    )


def test_one_row_of_each_component_stays(spark):
    text = "a b c d e f g h"
    rows = [
        (None, text, 1), (7, text, 2), (7, text, 2), (9, text.upper(), 2), (7, "other words", 3), (None, None, None), (8, " ", 4),
        (None, "alone", 1), (None, "Alone", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, version int")
    got = [tuple(r) for r in nd.without_near_duplicates(docs).collect()]
    alone = [r for r in got if r[1] in ("alone", "Alone")]
    assert len(alone) == 1
    expected = [(7, text, 2), (7, "other words", 3), (None, None, None), (8, " ", 4), *alone]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicate_components(docs).columns == ["doc_id", "n_shingles", "component_id"]
    assert nd.near_duplicate_components(docs).count() == 0
    assert nd.without_near_duplicates(docs).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(40, 30 + i) for i in range(6)] + [(50, 51), (51, 52), (52, 50), (60, 60), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = {i: 1 for i in range(1, 21)} | {i: 30 for i in (*range(30, 36), 40)} | {50: 50, 51: 50, 52: 50}
    assert dict(map(tuple, got)) == expected and len(got) == len(expected)
