"""The corpus pipeline over small documents made up for the test."""

import os
import random
from array import array

import pytest

import corpus_pipeline
from rxlens.llm.tokens import TextEncoder, read_tokenizer

SCHEMA = "doc_id bigint, source string, lang string, text string, score int, copy string"


def made_up_documents():
    """Prose with copies, a shared passage, a very long text, odd rows and columns that the stages use themselves."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(60)
    texts = {i: prose(rng.randint(30, 150)) for i in range(40)}
    texts |= {40: texts[3], 41: texts[3] + " end", 42: prose(30) + " " + passage, 43: passage + " " + prose(30), 44: prose(30_000)}
    rows = [(i, None if i % 5 == 4 else "big" if i % 3 else "small", "xx", text, i, None) for i, text in texts.items()]
    odd = [(50, "big", None, None, 1, "a"), (51, None, "xx", "", 2, "b"), (52, "small", "xx", "1234 !", 3, "c"), (None, "big", None, texts[3], 4, "d")]
    return rows + odd + rows[:1] * 3, passage


def test_each_stage_takes_effect_and_keeps_the_rest(spark):
    rows, passage = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    (_, language), (_, duplicates), (_, passages), (_, mixing), (_, packing) = corpus_pipeline.STAGES
    ids = lambda df: sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=str)

    docs = language(spark, docs, "")
    assert ids(docs) == sorted([*range(45), 0, 0, 0, None], key=str)
    docs = duplicates(spark, docs, "")
    assert ids(docs) == sorted([i for i in range(45) if i not in (40, 41)], key=str)
    docs = passages(spark, docs, "")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(texts) == 43 and [i for i, t in texts.items() if passage in t] == [42]
    docs = mixing(spark, docs, "")
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert set(ids(docs)) <= set(texts) and {r["source"] for r in docs.collect()} == {"big", "small", None}
    places = pieces_of(packing(spark, docs, "").collect())
    assert {r["doc_id"] for r in places} == set(ids(docs))
    ends = {}
    for r in sorted(places, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024


def test_missing_labels_are_filled_in_and_texts_without_letters_go(spark):
    # Texts made up for the test.
    english, german = "the cat and the dog went to the house", "der Hund und die Katze gingen in das Haus"
    rows = [(1, "en", english, 7), (2, "de", german, 8), (3, None, english + " then", 9), (4, None, german + " dann", 10), (5, "en", "12 !", 11), (6, None, None, 12)]
    for labelled, expected in ((True, ["en", "de", "en", "de"]), (False, [None] * 4)):
        docs = spark.createDataFrame([(i, lang if labelled else None, text, score) for i, lang, text, score in rows], "doc_id int, lang string, text string, score int")
        kept = corpus_pipeline.STAGES[0][1](spark, docs, "")
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.orderBy("doc_id").collect()] == [(i, lang, text, score) for (i, _, text, score), lang in zip(rows, expected)]


def test_identified_languages_decide_the_mix(spark):
    # Texts made up for the test; two German ones are labelled, the third is not.
    english, german = "the cat and the dog went to the house", "der Hund und die Katze gingen in das Haus"
    rows = [(i, "en", f"{english} {i}", "web") for i in range(30)] + [(i, None if i == 32 else "de", f"{german} {i}", "web") for i in range(30, 33)]
    docs = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, "doc_id int, lang string, text string, source string"), "")
    read = [r["doc_id"] for r in corpus_pipeline.mixed_by_source(spark, docs, "").collect()]
    assert [read.count(i) for i in (30, 31, 32)] == [3, 3, 3]
    assert 20 <= sum(i < 30 for i in read) < 30


def pieces_of(sequences):
    return [{"sequence_id": s["sequence_id"], **piece.asDict()} for s in sequences for piece in s["pieces"]]


def test_sequences_hold_the_ids_of_every_reading(spark):
    encode = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    # Made up for the test: one document read whole, read again and cut, and one without an id.
    texts = [(1, "one two three " * 900), (2, "four"), (1, "one two three " * 900), (1, "one two"), (None, "five")]
    rows = corpus_pipeline.STAGES[-1][1](spark, spark.createDataFrame(texts, "doc_id bigint, text string"), "").collect()
    found = []
    for r in rows:
        ids = array("I", bytes(r["ids"])).tolist()
        assert len(ids) == r["length"] == sum(p["length"] for p in r["pieces"])
        found += [(p["doc_id"], p["piece"], p["start"], ids[p["offset"] : p["offset"] + p["length"]]) for p in r["pieces"]]
    expected = []
    for doc_id, text in texts:
        ids = [*encode(text), 2]
        ends = [*range(len(ids), 0, -1024), 0][::-1]
        expected += [(doc_id, piece, start, ids[start:end]) for piece, (start, end) in enumerate(zip(ends, ends[1:]))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_packing_keeps_the_stored_order(spark, scratch):
    rng = random.Random(6)
    due = rng.sample(range(600), 600)
    # Texts made up for the test; every document is read twice, at different times.
    docs = spark.createDataFrame([(at % 300, "word " * rng.randint(50, 900), at) for at in due], "doc_id bigint, text string, due int")
    docs.repartitionByRange(12, "due").sortWithinPartitions("due").drop("due").write.parquet(f"{scratch}/mix")
    places = corpus_pipeline.STAGES[-1][1](spark, spark.read.parquet(f"{scratch}/mix"), "").collect()
    places = pieces_of(places)
    begun = [r["doc_id"] for r in sorted(places, key=lambda r: r["sequence_id"]) if r["offset"] == 0]
    falls = sum(a > b for a, b in zip(begun, begun[1:]))
    assert len(begun) > 200 and falls == 1


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None)]])
def test_tables_without_content_give_no_pieces(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
