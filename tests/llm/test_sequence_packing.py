"""Packed sequences: token ids as the tokenizer gives them, whole documents, no gaps, few sequences."""

import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from rxlens.llm import sequence_packing as sp
from rxlens.llm.queries import packed_documents
from rxlens.llm.tokens import TextEncoder, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer(tokenizer_path):
    encode, whole, rng = TextEncoder(read_tokenizer(tokenizer_path)), Tokenizer.from_file(tokenizer_path), random.Random(2)
    # Made up for the test: white space, contractions, accents, digits and a special token in every mixture.
    parts = ["a", "b'll", " ", "\n", "é", "Straße", ".", "\t", " x", "\r", "12", "<|endoftext|>", " ", "漢字", "😀"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert list(encode(text)) == whole.encode(text, add_special_tokens=False).ids


def test_both_file_formats_of_a_vocabulary_give_the_same_ids(tokenizer_path):
    one, other = (TextEncoder(read_tokenizer(path)) for path in (tokenizer_path, tokenizer_path.replace(".json", ".tiktoken")))
    for text in ("", "Two words, it's 12 o'clock.\n\n  Straße 漢字 😀"):
        assert one(text) == other(text)


@pytest.mark.parametrize("task_pieces", [sp.TASK_PIECES, 60])
def test_packing_is_whole_gapless_and_tight(spark, tokenizer_path, monkeypatch, task_pieces):
    monkeypatch.setattr(sp, "TASK_PIECES", task_pieces)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.choice([3, 40, 90, 130, 700])))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " one" * 99), (203, " one" * 199), (None, "one"), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, sequence_id string")
    pieces = sp.token_pieces(docs, read_tokenizer(tokenizer_path), end_id=2, capacity=100).cache()
    places = sp.pack(pieces.drop("ids"), capacity=100, open_sequences=30).collect()

    encode, by_doc = TextEncoder(read_tokenizer(tokenizer_path)), {}
    for r in pieces.collect():
        assert r.length * 4 == len(r.ids) and (r.piece == 0 or r.length == 100)
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, array("I", bytes(r.ids)).tolist()))
    for doc_id, text in rows[:204]:
        if doc_id != 5:
            found, joined = sorted(by_doc[doc_id]), []
            for number, (piece, start, ids) in enumerate(found):
                assert (piece, start) == (number, len(joined))
                joined += ids
            assert joined == [*encode(text or ""), 2]

    assert len(places) == sum(map(len, by_doc.values()))
    sequences = {}
    for r in places:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    total = sum(r.length for r in places)
    assert len(sequences) <= (1.05 if task_pieces > 60 else 1.2) * total / 100 + 1


def test_ordered_pieces_stay_near_their_training_position():
    rng = random.Random(7)
    opened, ends, begun, total = sp.OpenSequences(100, 16, in_order=True), {}, [], 0
    for _ in range(2000):
        size = rng.randint(1, 100)
        number, offset = opened.place(size)
        assert offset == ends.get(number, 0) and number not in opened.closed[:-1]
        if offset == 0:
            begun.append(number)
        assert number in begun[-16:]
        ends[number], total = offset + size, total + size
    assert begun == sorted(begun) and max(ends.values()) <= 100 and len(ends) <= 1.15 * total / 100
    assert len(set(opened.closed)) == len(opened.closed) >= len(ends) - 16


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_very_long_white_space(tokenizer_path, file):
    encode, whole = TextEncoder(read_tokenizer(os.path.join(os.path.dirname(tokenizer_path), file))), Tokenizer.from_file(tokenizer_path)
    for blank in (" ", "\t", "\n", "\u2003"):
        for text in (blank * 1_000_000, f"a{blank * 1_000_000}b", f"{blank * 1_000_000} 'll {blank * 1500}\n"):
            assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_vocabularies_with_other_splits_are_refused(tokenizer_path):
    with pytest.raises(ValueError):
        TextEncoder(read_tokenizer(tokenizer_path.replace("byte_bpe_50k", "word_bpe_49k")))


def test_registered_columns_and_digests(spark, tokenizer_path, scratch):
    texts = [(1, "one two three " * 900), (2, None), (3, "four")]
    spark.createDataFrame(texts, "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    got = packed_documents(spark, scratch)
    types = dict(got.dtypes)
    assert types == {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "sequence_id": "bigint", "offset": "bigint"
    }
    whole, expected = Tokenizer.from_file(tokenizer_path), set()
    for doc_id, text in texts:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        ends = [*range(len(ids), 0, -1024), 0][::-1]
        for piece, (start, end) in enumerate(zip(ends, ends[1:])):
            expected.add((doc_id, piece, start, end - start, zlib.crc32(array("I", ids[start:end]).tobytes())))
    assert {tuple(r)[:5] for r in got.collect()} == expected


def test_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert sp.pack(sp.token_pieces(docs, read_tokenizer(tokenizer_path), end_id=2)).count() == 0
