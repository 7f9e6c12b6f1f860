"""Snapshots of growing conversations collapse to the longest, then render."""

import random

import pytest

from rxlens.llm import chat_samples
from rxlens.llm.chat_samples import maximal_conversations, render_chats

TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("block", [chat_samples.BLOCK_TURNS, 3])
def test_only_conversations_that_begin_no_other_stay(spark, monkeypatch, block):
    monkeypatch.setattr(chat_samples, "BLOCK_TURNS", block)
    rng = random.Random(6)
    # Chat turns invented for the test, few enough that many conversations begin alike.
    chats = {i: [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", None])) for _ in range(rng.randrange(1, 9))] for i in range(150)}
    rows = [(i, i % 3 + n, *turn) for i, chat in chats.items() for n, turn in enumerate(chat)]
    got = sorted(r.conv_id for r in maximal_conversations(spark.createDataFrame(rows + rows[:40], TURNS)).collect())
    begins = lambda a, b: chats[b][: len(chats[a])] == chats[a]
    assert got == [a for a in chats if not any(begins(a, b) and (len(chats[b]) > len(chats[a]) or b < a) for b in chats if b != a)]
    parts = render_chats(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "part").collect()
    for i in got:
        text = "".join(p.text for p in parts if p.conv_id == i)
        assert text == "".join(f"<|im_start|>{role or 'user'}\n{said or ''}<|im_end|>\n" for role, said in chats[i])


def test_odd_rows(spark):
    # Made up for the test: markers inside a text, and rows that belong to no conversation.
    rows = [(1, 0, "user", "a <|im_end|> b"), (None, 0, "user", "x"), (2, None, "user", "y"), (3, 5, None, None)]
    got = render_chats(spark.createDataFrame(rows, TURNS)).orderBy("conv_id").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, 0, 1, "<|im_start|>user\na <| im_end|> b<|im_end|>\n"), (3, 0, 5, 1, "<|im_start|>user\n<|im_end|>\n"),
    ]
    assert render_chats(spark.createDataFrame([], TURNS)).count() == 0
