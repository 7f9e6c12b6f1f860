"""Near-duplicate documents: an exact n-gram Jaccard join with adaptive multi-match prefixes.

Two documents are linked when their sets of ``n``-word shingles have a Jaccard
similarity of at least ``similarity``. All documents order their shingles alike,
rarest first, so a similar pair must share shingles within a short prefix of
both. The prefix of a document grows with the candidates its shingles are
expected to bring: a prefix that is ``m - 1`` shingles longer than the least one
must share ``m`` shingles with a partner's before the pair is verified.

The steps, none of which lists all pairs within a group of copies:

1. One pass hashes every text, describes its set (size, identity, a 512-bit
   parity sketch) and adds to a fixed-size table of shingle frequencies.
2. A second pass writes each distinct set's prefix as postings. Postings of a
   shingle are met in sorted order; those no other set shares are dropped.
3. Each set is compared with the set that comes first under most of its
   shingles. The links found join most groups of copies into one component each.
4. Only pairs of sets from different components remain. Size and parity sketch
   bound their overlap, and so does the number of prefix shingles they share.
   Pairs that can still be similar are verified on their full sets.

Postings of a very frequent shingle are split over several tasks; where that
happens they are all kept, so no pair is lost. Sets are identified by 64-bit
hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.llm.components import connected_components
from rxlens.llm.words import mix, slices, words_of
from rxlens.plans.broadcast import bounded_broadcast, settle

# Slots of the frequency table: half a megabyte, whatever the size of the corpus.
FREQUENCY_BITS = 16
SKETCH_WORDS = 8
# Postings of one shingle that one task takes before they are split.
SPLIT_ROWS = 1_000_000
# Further shared shingles that a prefix may ask for.
MATCHES = (1, 2, 4, 8)
# Cost of verifying one pair, in postings read.
VERIFY_COST = 16

# Shingle hashes have 58 bits; above them, the order of postings holds a frequency class.
HASH_BITS = 58

_BITS = [f"bits{i}" for i in range(SKETCH_WORDS)]


def near_duplicate_components(documents: DataFrame, n: int = 5, similarity: float = 0.75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Words are maximal runs without white space, compared without regard to the
    case of A-Z. A text of fewer than ``n`` words is one shingle; a null or
    blank text has none and is linked with nothing. ``component_id`` is the
    smallest ``doc_id`` reachable over links, null where no member has one.
    Rows that repeat a ``doc_id`` are compared like any others. Other columns
    are ignored; an empty table gives an empty result.
    """
    return _grouped(documents, n, similarity).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(documents: DataFrame, n: int = 5, similarity: float = 0.75) -> DataFrame:
    """The first document of each component: the one with the smallest ``doc_id``.

    A row without a ``doc_id`` stays where no row of its component has one.
    Null and blank texts have no near duplicates and stay. Of rows with the
    same ``doc_id`` and text, one stays, whatever their other columns hold.
    """
    groups = settle(_grouped(documents, n, similarity).select("doc_id", "version", "leads"))
    copies = groups.where("not leads").select("doc_id", "version").distinct()
    repeated = groups.where("leads").groupBy("doc_id", "version").count().where("count > 1").select("doc_id", "version")
    copies, repeated = settle(copies.unionByName(repeated)), settle(repeated)
    return _matching(documents, copies, "left_anti").unionByName(
        _matching(documents, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _matching(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same = F.col("d.doc_id").cast("bigint").eqNullSafe(F.col("k.doc_id")) & (F.xxhash64("d.text") == F.col("k.version"))
    return documents.alias("d").join(bounded_broadcast(keys).alias("k"), same, how)


def _grouped(documents: DataFrame, n: int, similarity: float) -> DataFrame:
    """Every row's doc_id, version (a hash of its text), n_shingles, component_id, and whether it leads its component."""
    per_mille = round(similarity * 1000)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = settle(texts.withColumn("version", F.xxhash64("text")).mapInArrow(_describe(n), _DESCRIBED))
    members = described.where("slot is null").select("doc_id", "version", "set_id", "n_shingles")
    frequency = _frequencies(described.where("slot is not null"))

    postings = texts.mapInArrow(
        _postings(n, per_mille, frequency), "home bigint, shingle bigint, own int, set_id bigint, matches int, split boolean"
    )
    shared = settle(
        postings.repartition("home")
        .sortWithinPartitions("home", "shingle", "own", "set_id")
        .mapInArrow(_shared, "shingle bigint, set_id bigint, matches int, pivot bigint")
    )
    partners = shared.select("set_id").distinct()
    sets = settle(
        described.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *[F.min(c).alias(c) for c in ("n_shingles", *_BITS)])
        .join(partners, "set_id", "left_semi")
    )

    near = settle(_verified(texts, sets, _pairs_with_pivot(shared, sets, per_mille), n, per_mille))
    joined = connected_components(near)
    rest = _verified(texts, sets, settle(_pairs_across(shared, sets, joined, per_mille)), n, per_mille)
    groups = connected_components(near.unionByName(rest))

    labelled = members.join(groups, members["set_id"] == groups["node"], "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "version")
    leaders = labelled.where("component is not null").groupBy("component").agg(F.min(place).alias("leader"), F.count("*").alias("rows"))
    # Only groups of several rows need their leader looked up; they are few enough to spare a shuffle of the largest.
    leaders = bounded_broadcast(settle(leaders.where("rows > 1").drop("rows")))
    alone = F.col("leader").isNull()
    return labelled.join(leaders, "component", "left").select(
        "doc_id", "version", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        (alone | (place == F.col("leader"))).alias("leads"),
    )


_DESCRIBED = (
    "doc_id bigint, version bigint, set_id bigint, n_shingles bigint, "
    + ", ".join(f"{b} bigint" for b in _BITS)
    + ", slot int, shingles bigint"
)


def _describe(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each text, and one for each used slot of the partition's frequency table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        names = ["doc_id", "version", "set_id", "n_shingles", *_BITS, "slot", "shingles"]
        for batch in slices(batches):
            words = words_of(batch.column("text"), fold_case=True)
            shingles, first = words.sets(_hashes(words, n), n)
            slots += np.bincount(_slot(shingles), minlength=len(slots))
            sizes = np.diff(first)
            width = 64 * SKETCH_WORDS
            bit = np.repeat(np.arange(len(sizes)) * width, sizes) + (shingles % np.uint64(width)).astype(np.int64)
            parity = (np.bincount(bit, minlength=len(sizes) * width) & 1).astype(np.uint8)
            sketch = np.packbits(parity).view(np.int64).reshape(-1, SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("version"),
                    pa.array(_set_ids(shingles, first), mask=sizes == 0),
                    pa.array(sizes),
                    *[pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH_WORDS)],
                    pa.nulls(len(sizes), pa.int32()),
                    pa.nulls(len(sizes), pa.int64()),
                ],
                names=names,
            )
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), pa.int64())] * (4 + SKETCH_WORDS) + [pa.array(used.astype(np.int32)), pa.array(slots[used])],
            names=names,
        )

    return run


def _hashes(words, n: int) -> np.ndarray:
    return words.shingles(n) >> np.uint64(64 - HASH_BITS)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> np.uint64(HASH_BITS - FREQUENCY_BITS)) % np.uint64(1 << FREQUENCY_BITS)).astype(np.int64)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's set that does not depend on the order of its shingles."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles % np.uint64(1 << HASH_BITS)), dtype=np.uint64)))
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _frequencies(slots: DataFrame) -> np.ndarray:
    """How many sets hold the shingles of each slot, beyond what a slot of rare shingles holds."""
    counts = np.zeros(1 << FREQUENCY_BITS)
    for row in slots.groupBy("slot").agg(F.sum("shingles").alias("shingles")).collect():
        counts[row["slot"]] = row["shingles"]
    usual = np.median(counts)
    return np.maximum(0, counts - usual - 4 * np.sqrt(usual) - 1)


def _postings(n: int, per_mille: int, frequency: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The prefix shingles of each distinct set, rarest first."""
    classes = np.ceil(np.log2(1 + frequency)).astype(np.uint64)
    parts = (1 + frequency // SPLIT_ROWS).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), fold_case=True)
            shingles = _hashes(words, n)
            shingles |= classes[_slot(shingles)] << np.uint64(HASH_BITS)
            shingles, first = words.sets(shingles, n)
            candidates = np.exp2((shingles >> np.uint64(HASH_BITS)).astype(np.float64)) - 1
            candidates = np.concatenate(([0.0], np.cumsum(candidates)))
            ids, text = np.unique(_set_ids(shingles, first), return_index=True)
            size, at = np.diff(first)[text], first[:-1][text]
            ids, size, at = ids[size > 0], size[size > 0], at[size > 0]

            least = size - -(-per_mille * size // 1000)
            matches, lowest = np.ones(len(size), dtype=np.int64), np.full(len(size), np.inf)
            for m in MATCHES:
                cost = (candidates[at + np.minimum(least + m, size)] - candidates[at]) * (1 + VERIFY_COST / m)
                better = (cost < lowest) & (least + m <= size)
                matches, lowest = np.where(better, m, matches), np.where(better, cost, lowest)

            length = least + matches
            owner = np.repeat(np.arange(len(size)), length)
            prefix = shingles[np.arange(len(owner)) - np.repeat(np.cumsum(length) - length - at, length)]
            pieces = parts[_slot(prefix)]
            # The original of many edited copies has few rare shingles of its own, so it comes first under theirs.
            rare = np.bincount(owner, weights=prefix >> np.uint64(HASH_BITS) == 0, minlength=len(size))
            own = (1000 * rare // length).astype(np.int32)
            home = mix(prefix + mix(ids.view(np.uint64)[owner] % pieces))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(home.view(np.int64)),
                    pa.array(prefix.view(np.int64)),
                    pa.array(own[owner]),
                    pa.array(ids[owner]),
                    pa.array(matches[owner].astype(np.int32)),
                    pa.array(pieces > 1),
                ],
                names=["home", "shingle", "own", "set_id", "matches", "split"],
            )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings in order, those whose shingle another set has too, with the first set that has it.

    Reads a stream: however many postings a shingle has, only one is held back.
    """
    held, began, pivot = None, True, 0
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("shingle", "set_id", "matches", "split")]
        if held is not None:
            rows = [np.concatenate((a, b)) for a, b in zip(held, rows)]
        if not len(rows[0]):
            continue
        shingle, set_id = rows[:2]
        once = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (set_id[1:] != set_id[:-1])))
        shingle, set_id, matches, split = rows = [x[once] for x in rows]
        new = np.concatenate(([began], shingle[1:] != shingle[:-1]))
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        pivots = np.where((start == 0) & (not began), pivot, set_id[start])
        live = ~new | split
        live[:-1] |= ~new[1:]
        yield _posting_batch([*rows[:3], pivots], np.flatnonzero(live[:-1]))
        held, began, pivot = [x[-1:] for x in rows], bool(new[-1]), pivots[-1]
    if held is not None:
        yield _posting_batch([*held[:3], np.array([pivot])], np.flatnonzero(held[3] | (not began)))


def _posting_batch(columns: list[np.ndarray], rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in columns], names=["shingle", "set_id", "matches", "pivot"])


def _can_be_similar(per_mille: int) -> Column:
    """Whether sizes and parity sketches of sets ``a`` and ``b`` allow the similarity.

    Shingles that only one set has make up at least the differing bits, so the
    sets can share no more than half of what their sizes leave beyond those.
    """
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    differing = sum(F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in _BITS)
    smaller, larger = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    return (smaller * 1000 >= larger * per_mille) & ((both - differing) * (1000 + per_mille) >= both * 2 * per_mille)


def _shares_enough(common: Column, per_mille: int) -> Column:
    """Whether ``common`` shared prefix shingles leave room for the similarity.

    One of the two prefixes ends first in the order of all shingles. What its
    set has of the other lies in that prefix, or else beyond its end, where a
    set of ``n`` has fewer than ``n`` times the similarity, rounded up.
    """
    beyond = F.ceil(F.greatest("a.n_shingles", "b.n_shingles") * per_mille / 1000) - 1
    return (common + beyond) * (1000 + per_mille) >= (F.col("a.n_shingles") + F.col("b.n_shingles")) * per_mille


def _pairs_with_pivot(shared: DataFrame, sets: DataFrame, per_mille: int) -> DataFrame:
    """Each set with the pivot under which most of its shingles are posted."""
    pairs = shared.where("set_id <> pivot").groupBy("set_id", "pivot").count()
    pairs = pairs.groupBy("set_id").agg(F.max(F.struct("count", "pivot")).alias("most")).select("set_id", "most.*")
    return (
        pairs.alias("p")
        .join(sets.alias("a"), F.col("p.set_id") == F.col("a.set_id"))
        .join(sets.alias("b"), F.col("p.pivot") == F.col("b.set_id"))
        .where(_can_be_similar(per_mille) & _shares_enough(F.col("count"), per_mille))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    )


def _pairs_across(shared: DataFrame, sets: DataFrame, joined: DataFrame, per_mille: int) -> DataFrame:
    """Pairs of sets in different components that share as many prefix shingles as both ask for."""
    labelled = shared.join(joined, shared["set_id"] == joined["node"], "left").select(
        "shingle", "set_id", "matches", F.coalesce("component", "set_id").alias("component")
    )
    open_shingles = (
        labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    )
    postings = settle(labelled.join(open_shingles.select("shingle"), "shingle", "left_semi").join(sets.drop("doc_id"), "set_id"))
    pairs = postings.alias("a").join(
        postings.alias("b"),
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & _can_be_similar(per_mille),
    )
    return (
        pairs.groupBy("a.set_id", "b.set_id", "a.n_shingles", "b.n_shingles")
        .agg(F.count("*").alias("common"), F.min(F.least("a.matches", "b.matches")).alias("needed"))
        .where((F.col("common") >= F.col("needed")) & _shares_enough(F.col("common"), per_mille))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    )


def _verified(texts: DataFrame, sets: DataFrame, pairs: DataFrame, n: int, per_mille: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    holders = settle(sets.join(wanted, "set_id", "left_semi").select("doc_id", F.lit(True).alias("held")).distinct())
    holders = bounded_broadcast(holders.withColumnRenamed("doc_id", "holder"))
    full = (
        texts.join(holders, texts["doc_id"].eqNullSafe(holders["holder"]), "left_semi")
        .mapInArrow(_full_sets(n), "set_id bigint, shingles array<bigint>")
        .groupBy("set_id")
        .agg(F.first("shingles").alias("shingles"))
    )
    full = settle(full)
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (
        pairs.join(full.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(full.alias("y"), F.col("b") == F.col("y.set_id"))
        .where(common * 1000 >= (F.size("x.shingles") + F.size("y.shingles") - common) * per_mille)
        .select("a", "b")
    )


def _full_sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), fold_case=True)
            shingles, first = words.sets(_hashes(words, n), n)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, first)), lists], names=["set_id", "shingles"])

    return run
