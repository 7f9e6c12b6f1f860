"""Token totals after signed batches against counting what is left."""

import os

import pytest
from tokenizers import Tokenizer

from rxlens.llm.token_counts import commit_batch, signed_counts, token_totals
from rxlens.llm.tokens import read_tokenizer

CHANGES = "source string, lang string, text string, sign int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_totals_follow_inserts_deletes_revisions_and_resent_batches(spark, scratch, path):
    tokenizers = {"v1": read_tokenizer(path)}
    batches = {
        "one": [("a", "en", "The first text.", 1), ("a", "en", "Another", 1), (None, None, None, 1), ("b", "de", "Straße", 1)],
        "two": [("a", "en", "Another", -1), ("a", "en", "Another one entirely", 1), ("b", "de", "Straße", -1), ("a", "en", "ignored", None)],
    }
    assert token_totals(spark, scratch).count() == 0
    for name, new in (("one", True), ("two", True), ("two", False), ("one", False)):
        counts = signed_counts(spark.createDataFrame(batches[name], CHANGES), tokenizers)
        assert commit_batch(counts, scratch, name) == new
    size = lambda *texts: sum(len(Tokenizer.from_file(path).encode(t).ids) for t in texts)
    got = {tuple(r) for r in token_totals(spark, scratch).collect()}
    assert got == {("a", "en", "v1", 2, size("The first text.", "Another one entirely")), (None, None, "v1", 1, 0)}


def test_an_attempt_that_was_never_recorded_or_recorded_twice_counts_once(spark, scratch, path):
    counts = signed_counts(spark.createDataFrame([("a", "en", "text", 1)], CHANGES), {"v1": read_tokenizer(path)})
    counts.write.parquet(f"{scratch}/counts/attempt=lost")
    commit_batch(counts, scratch, "one")
    counts.write.parquet(f"{scratch}/counts/attempt=twin")
    spark.createDataFrame([("one", "twin")], "batch string, attempt string").write.mode("append").parquet(f"{scratch}/commits")
    assert [tuple(r)[:4] for r in token_totals(spark, scratch).collect()] == [("a", "en", "v1", 1)]
