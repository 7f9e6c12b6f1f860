"""Removal of repeated passages against a walk over all windows."""

import hashlib
import random
import re

import pyarrow as pa

from rxlens.llm.repeated_passages import without_repeated_passages
from rxlens.llm.words import words_of

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_all_windows(rows, window=20):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORDS.findall(text or "")
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                removed[i : i + window] = [True] * window
            seen.add(key)
        out.append((doc_id, len(words), sum(removed), " ".join(w for w, r in zip(words, removed) if not r)))
    return out


def made_up_corpus():
    """Texts invented for the test: shared passages of many lengths, copies, loops of words and odd white space."""
    rng = random.Random(5)
    prose = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randrange(30)) for _ in range(n)]
    passages = [prose(n) for n in (15, 19, 20, 21, 25, 33, 60, 200)]
    rows = []
    for _ in range(60):
        words = prose(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += passage[cut:] + prose(rng.randrange(12)) if rng.random() < 0.3 else passage + prose(rng.randrange(3))
        rows.append("".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words))
    rows += [rows[3], rows[3], "", None, "  \n", "é " * 70, "é " * 25, "x y " * 40, " ".join(prose(19)), " ".join(passages[2])]
    rows = [(i * 7 % 101, text) for i, text in enumerate(rows)]
    rng.shuffle(rows)
    return rows


def test_equals_walk_over_all_windows(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(WORDS.findall(r.text or ""))) for r in without_repeated_passages(docs).collect()]
    assert sorted(got) == by_all_windows(rows)


def test_windows_with_equal_first_hashes_are_told_apart(monkeypatch):
    # All windows share one 64-bit hash here; the other one alone has to keep different passages apart.
    from rxlens.llm import repeated_passages

    class Words:
        def __init__(self, column):
            self.words = words_of(column)

        def __getattr__(self, name):
            return getattr(self.words, name)

        def twin_grams(self, n):
            first, second = self.words.twin_grams(n)
            return first * 0 + 1, second

    text = pa.array([" ".join(f"{a}{i}" for i in range(20)) for a in "abca"])
    monkeypatch.setattr(repeated_passages, "words_of", Words)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2, 3, 4]), pa.array([0] * 4, pa.int32()), text], names=["doc", "version", "text"]
    )
    edges = pa.Table.from_batches(repeated_passages._edges(20, 8)(iter([batch]))).to_pylist()
    assert [e["doc"] for e in edges if e["state"] == repeated_passages._REPEATS] == [4]


def test_clean_texts_stay_as_they_are_and_other_columns_survive(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, f"  {passage}\n\nfin ", "a", 9), (2, f"start\n{passage}  end\n", "b", 9), (3, None, None, 9), (4, "\n ", "c", 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, home string, n_words int")
    got = without_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "home", "n_words", "n_removed"]
    assert sorted(map(tuple, got.collect())) == [
        (1, f"  {passage}\n\nfin ", "a", 31, 0), (2, "start\nend\n", "b", 32, 30), (3, None, None, 0, 0), (4, "\n ", "c", 0, 0),
    ]


def test_null_and_repeated_ids(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(None, passage), (5, passage), (5, passage), (None, "few words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id or -1), r.n_words, r.n_removed) for r in without_repeated_passages(docs).collect())
    assert got == [(-1, 2, 0), (-1, 25, 25), (5, 25, 0), (5, 25, 0)]


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_digest_matches_words_joined_by_single_spaces(spark, tmp_path):
    from rxlens.llm import queries

    rows = made_up_corpus()
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, queries.repeated_passages(spark, str(tmp_path)).collect()))
    assert got == [(d, n, r, hashlib.sha256(t.encode()).hexdigest()) for d, n, r, t in by_all_windows(rows)]
