"""Repeated passages: a compacted de Bruijn graph of word k-mers finds and removes later copies.

A word is removed when it lies in a window of ``window`` words whose sequence
also starts earlier in the corpus. Listing every window of a large corpus would
cost far more than the corpus itself, so windows are handled as paths in a
de Bruijn graph whose nodes are a fixed choice of ``anchor``-word k-mers: each
window belongs to the k-mer of lowest hash within it, and successive windows
with the same k-mer are compacted into one edge. Equal windows always have
their k-mer at the same place, so copies meet at the same node.

1. Edges are shuffled to their nodes. Where an edge occurs again, all its
   windows are repeats: the unbranched stretches inside a copied passage.
2. Where a node branches, that is, where passages begin, end or differ, the
   source coordinates of its edges are joined back to the texts and single
   windows are compared.
3. The repeated stretches are joined to their texts and cut out.

Windows are compared by 128 bits, an edge's hash and its twin: among the windows
of a very large corpus, 64 bits alone would make some of them equal by chance.

Copies within one slice of texts are recognised before the shuffle, and a node
that branches within a slice spreads its edges by their own hash, so a passage
that a third of all texts share sends one row per slice to its node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.words import mix, slices, words_of
from rxlens.plans.broadcast import settle

# Rows without an id count as last.
_LAST = (1 << 63) - 1
_OPEN, _BRANCHES, _REPEATS = 0, 1, 2
_EDGE = "home bigint, edge bigint, twin bigint, doc bigint, version int, start int, length int, state tinyint"
_STRETCH = "doc bigint, version int, start int, length int, branches boolean"
_NAMES = ["home", "edge", "twin", "doc", "version", "start", "length", "state"]


def without_repeated_passages(documents: DataFrame, window: int = 20, anchor: int = 8) -> DataFrame:
    """``documents`` with later copies of passages cut from ``text``, and ``n_words`` and ``n_removed``.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start; a null ``doc_id`` comes last. Words are maximal runs without white
    space. A text that repeats nothing stays as it is, and so do null and blank
    ones; otherwise each removed word goes with the white space after it. Rows
    with the same ``doc_id`` and text count as one document, and rows that share
    only the ``doc_id`` as successive ones. Input columns named like the two
    counts are replaced by them.
    """
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc"),
        F.hash(F.col("text")).alias("version"),
        F.col("text").cast("string").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"),
    )
    texts = rows.drop("others")

    edges = texts.mapInArrow(_edges(window, anchor), _EDGE)
    stretches = settle(_meet(edges))
    branches = _by_document(stretches.where("branches"))
    windows = texts.join(branches, ["doc", "version"]).mapInArrow(_windows(window), _EDGE)
    repeats = stretches.where("not branches").unionByName(_meet(windows).where("not branches"))

    schema = rows.select("others", "text").schema.add("n_words", "long").add("n_removed", "long")
    cut = rows.join(_by_document(repeats), ["doc", "version"], "left").mapInArrow(_cut(window), schema)
    kept = {c: F.col("others").getField(c) for c in others} | {"text": F.col("text")}
    columns = [kept[c].alias(c) for c in documents.columns if c in kept]
    return cut.select(*columns, "n_words", "n_removed")


def _meet(edges: DataFrame) -> DataFrame:
    order = ["home", "edge", "twin", "doc", "version", "start"]
    return edges.repartition("home").sortWithinPartitions(*order).mapInArrow(_compare, _STRETCH)


def _by_document(stretches: DataFrame) -> DataFrame:
    """The stretches of each document; there are never more of them than it has words."""
    return stretches.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length")).alias("stretches"))


def _edges(window: int, anchor: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The edges of each text: stretches of windows that share their lowest k-mer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            at = np.flatnonzero(words.inside(window))
            node = words.grams(anchor)
            lowest, place = node[at], at.copy()
            for step in range(1, window - anchor + 1):
                ahead = node[at + step]
                lower = ahead < lowest
                lowest[lower] = ahead[lower]
                place[lower] = at[lower] + step
            first = np.flatnonzero(np.diff(place, prepend=-1) | (np.diff(at, prepend=-1) != 1))
            length = np.diff(first, append=len(at))
            begin = at[first]
            # The first and the last window overlap, so together they fix every word of the stretch.
            edge, twin = (
                mix(x[begin] + mix(x[begin + length - 1] + length.astype(np.uint64))) for x in words.twin_grams(window)
            )
            yield _posted(batch, words, lowest[first], edge, twin, begin, length)

    return run


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Single windows at the given stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            text, start, length = _stretches(batch)
            begin = words.first[text] + start
            at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
            sequence, twin = (x[at] for x in words.twin_grams(window))
            yield _posted(batch, words, sequence, sequence, twin, at, np.ones(len(at), dtype=np.int64))

    return run


def _stretches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and length of each stretch of a batch."""
    lists = batch.column("stretches")
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    start, length = (flat.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1))
    return np.repeat(np.arange(len(sizes)), sizes), start, length


def _posted(batch, words, node, edge, twin, begin, length) -> pa.RecordBatch:
    """Rows that bring edges to their nodes, less what this slice alone decides."""
    doc = batch.column("doc").to_numpy(zero_copy_only=False)
    version = batch.column("version").to_numpy(zero_copy_only=False)
    text = np.searchsorted(words.first, begin, side="right") - 1
    start = begin - words.first[text]
    order = np.lexsort((start, version[text], doc[text], twin, edge, node))
    node, edge, twin, start, length, text = (x[order] for x in (node, edge, twin, start, length, text))
    doc, version = doc[text], version[text]

    changed = lambda *columns: np.concatenate(([True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])))[: len(node)]
    new_node, new_edge = changed(node), changed(node, edge, twin)
    once = new_edge | changed(doc, version, start)
    group = np.cumsum(new_node) - 1
    branching = (np.bincount(group, weights=new_edge) > 1) if len(node) else np.zeros(0, dtype=bool)
    branches = branching[group]
    spread = mix(doc.view(np.uint64) + mix(start.astype(np.uint64)))
    home = np.where(new_edge, np.where(branches, edge, node), spread)
    state = np.where(new_edge, np.where(branches, _BRANCHES, _OPEN), _REPEATS)

    # A row without length tells the node that it branches; it sorts before all edges.
    marks = node[new_node][branching]
    none = np.zeros(len(marks), dtype=np.int64)
    columns = [
        np.concatenate((home[once], marks)).view(np.int64),
        np.concatenate((edge[once].view(np.int64), none + np.iinfo(np.int64).min)),
        np.concatenate((twin[once].view(np.int64), none)),
        np.concatenate((doc[once], none)),
        np.concatenate((version[once], none)).astype(np.int32),
        np.concatenate((start[once], none)).astype(np.int32),
        np.concatenate((length[once], none)).astype(np.int32),
        np.concatenate((state[once], none)).astype(np.int8),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_NAMES)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From edges in order, the repeats and the first copies that meet other edges at their node.

    Reads a stream: however many edges a node has, only the last row and one
    undecided first copy are held back.
    """
    last, waiting = None, None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in _NAMES]
        known = rows[-1] == _REPEATS
        yield _found([x[known] for x in rows], np.zeros(int(known.sum()), dtype=bool))
        rows = [x[~known] for x in rows]
        if not len(rows[0]):
            continue
        before = [np.concatenate((x[:1] if last is None else l, x[:-1])) for x, l in zip(rows, last or rows)]
        home, edge, twin, doc, version, start, length, state = rows
        new = (edge != before[1]) | (twin != before[2]) | (home != before[0])
        new[0] |= last is None
        same = ~new & (doc == before[3]) & (version == before[4]) & (start == before[5])
        first = np.flatnonzero(new)
        yield _found([x[~new & ~same] for x in rows], np.zeros(int((~new & ~same).sum()), dtype=bool))
        if len(first):
            old_node = home[first] == before[0][first]
            old_node[0] &= last is not None
            if waiting is not None and old_node[0]:
                yield _found(waiting, np.ones(1, dtype=bool))
            branches = old_node | (state[first] == _BRANCHES)
            branches[:-1] |= old_node[1:]
            chosen = first[branches]
            yield _found([x[chosen] for x in rows], np.ones(len(chosen), dtype=bool))
            waiting = None if branches[-1] else [x[first[-1:]] for x in rows]
        last = [x[-1:] for x in rows]


def _found(rows: list[np.ndarray], branches: np.ndarray) -> pa.RecordBatch:
    real = rows[6] > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(x[real]) for x in (*rows[3:7], branches)], names=["doc", "version", "start", "length", "branches"]
    )


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words that the given stretches of windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            text, start, length = _stretches(batch)
            depth = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(depth, words.first[text] + start, 1)
            np.add.at(depth, words.first[text] + start + length - 1 + window, -1)
            covered = np.cumsum(depth)[:-1] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[words.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), words.without(covered, batch.column("text")), pa.array(words.counts), pa.array(removed)],
                names=["others", "text", "n_words", "n_removed"],
            )

    return run
