"""Chains of links are followed exactly, cycles included, against a direct walk."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rxlens.plans.graph import follow_links


def walk(links: dict, start: str):
    seen = [start]
    node = start
    while True:
        nxt = links.get(node)
        if nxt is None:
            return node, len(seen) - 1, False
        if nxt in seen:
            return None, len(seen), True
        seen.append(nxt)
        node = nxt


def run(spark, links: dict):
    df = spark.createDataFrame(sorted(links.items()), "src string, dst string")
    return {r["start"]: (r["final"], r["hops"], r["cyclic"]) for r in follow_links(df).collect()}


def test_chains_cycles_and_self_links(spark):
    links = {"a": "b", "b": "c", "x": "y", "y": "x", "s": "s", "p": "q", "q": "r", "r": "q"}
    assert run(spark, links) == {k: walk(links, k) for k in links}


def test_long_chain_needs_many_rounds(spark):
    links = {f"n{i:02d}": f"n{i + 1:02d}" for i in range(12)}
    got = run(spark, links)
    assert got["n00"] == ("n12", 12, False)
    assert got["n11"] == ("n12", 1, False)


@settings(max_examples=5, deadline=None)
@given(st.dictionaries(st.sampled_from("abcdefgh"), st.sampled_from("abcdefghij"), min_size=1, max_size=8))
def test_random_graphs(spark, links):
    assert run(spark, links) == {k: walk(links, k) for k in links}
