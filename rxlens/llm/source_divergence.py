"""An audit of how the sources of each language differ in the terms they use.

The terms worth comparing are those of many documents, but a corpus has far more
rare terms than frequent ones. They are found as in an iceberg query: first
short byte prefixes of terms are counted by the documents they occur in, and
prefixes of too few documents are discarded, with all terms that start so. Those
left are extended level by level until only complete terms remain.

A level is one pass over the texts, in which every task counts the prefixes of
its own documents. What a level keeps goes to the next one as a bitmap of fixed
size. Two prefixes that share a bit only keep each other for longer: the last
pass counts the terms themselves, and exactly.

All sums, shares and divergences are whole numbers, so results do not depend on
how the corpus is split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.words import NOT_LETTERS, Words, mix, slices, words_of
from rxlens.plans.broadcast import settle

# Bytes of the first level's prefixes; each level doubles them.
FIRST_BYTES = 8
# Bits of the map of kept prefixes (4 MB).
MAP_BITS = 25
# Bits in one row of Spark's bitmaps.
_BUCKET = 1 << 15
# Shares are given in parts of this many.
SCALE = 1_000_000_000
# Bits that number the texts of a slice while prefixes are counted; those above them hold the prefix.
_TEXT_BITS = 22
# Terms compared at a time.
RUN_TERMS = 2048


def frequent_terms(documents: DataFrame, least: int = 10) -> DataFrame:
    """How often each source uses the terms that stand in at least ``least`` documents of its language: lang, source, term, count.

    ``documents`` has text, lang and source; null ones count as empty, and other
    columns are ignored. A term is a run of ASCII letters and characters beyond
    ASCII, with A-Z in lower case. Every row is a document of its own. Sources
    without such a term have no rows.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    texts = documents.select(*filled).withColumns({"language": F.xxhash64("lang"), "group": F.xxhash64("lang", "source")})
    kept, length, longer = None, 0, True
    while longer:
        known, length = (kept, length), length * 2 or FIRST_BYTES
        counted = texts.mapInArrow(_prefixes(length, *known), "prefix bigint, documents bigint, longer boolean")
        frequent = counted.groupBy("prefix").agg(F.sum("documents").alias("documents"), F.max("longer").alias("longer")).where(F.col("documents") >= least)
        slot = F.pmod("prefix", F.lit(1 << MAP_BITS))
        maps = frequent.groupBy(F.floor(slot / _BUCKET).cast("int").alias("bucket"))
        kept, longer = np.zeros((1 << MAP_BITS) // 8, dtype=np.uint8), False
        for row in maps.agg(F.bitmap_construct_agg(slot % _BUCKET).alias("bits"), F.max("longer").alias("longer")).collect():
            kept[row["bucket"] * _BUCKET // 8 :][: _BUCKET // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
            longer |= row["longer"]

    terms = texts.mapInArrow(_terms(length, kept), "lang string, source string, term string, documents bigint, count bigint")
    sums = [F.sum(c).alias(c) for c in ("documents", "count")]
    terms = settle(terms.groupBy("lang", "source", "term").agg(*sums))
    frequent = terms.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    return terms.join(frequent.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", "term", "count")


def source_divergence(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """How each source differs from the others of its language, and by which terms: lang, source, part, item, value, rank.

    A term's share of a source is its count there plus 2, in billionths of all
    counts so smoothed, plus 1. Two shares p and q diverge by
    (p - q) * (p - q) / (p + q), rounded down. In part ``pair``, the item is
    another source of the language and the value adds up the divergences of all
    terms of ``frequent_terms``. In part ``term``, the item is one of the ``top``
    terms whose share exceeds that in the whole language by most. Ranks start at
    1 with the largest value, ties in the order of the items' bytes. A language
    without frequent terms has pairs of value 0; an empty table gives no rows.
    """
    counts = settle(frequent_terms(documents, least))
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = documents.select(*filled).distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
    whole = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("all_words"))
    groups = groups.join(whole, "lang", "left").fillna(0, ["words", "terms", "all_words"])
    smoothed = lambda words: F.col(words) + 2 * F.col("terms")
    groups = settle(groups.select("lang", "source", smoothed("words").alias("size"), smoothed("all_words").alias("whole")))

    ranked = _pairs(counts, groups).unionByName(_leading(counts, groups, top))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = ranked.withColumn("rank", F.row_number().over(order))
    return ranked.where(f"part = 'pair' or rank <= {int(top)}").select("lang", "source", "part", "item", "value", "rank")


def _leading(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms with a larger share of their source than of the language; at most ``top`` a source leave their task."""
    everywhere = counts.groupBy("lang", "term").agg(F.sum("count").alias("everywhere"))
    share = lambda count, size: F.expr(f"1 + (cast({SCALE} as decimal(38, 0)) * ({count} + 2)) div {size}")
    rows = counts.join(everywhere, ["lang", "term"]).join(groups, ["lang", "source"])
    rows = rows.select("lang", "source", "term", share("count", "size").alias("p"), share("everywhere", "whole").alias("q")).where("p > q")
    rows = rows.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).drop("place")


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every ordered pair of a language's sources with the divergences of all terms added up.

    The result lists all pairs of sources, so their list is short enough for every task.
    """
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        sizes[row["lang"]][row["source"]] = row["size"]
    terms = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "count")).alias("counts")).select("lang", "counts")
    sums = terms.mapInArrow(_diverged(dict(sizes)), "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _diverged(sizes: dict[str, dict[str, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over a task's terms for every pair of sources; a source without a term has the share of count 0."""
    places = {lang: {source: i for i, source in enumerate(sources)} for lang, sources in sizes.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, counts in zip(batch.column("lang").to_pylist(), batch.column("counts").to_pylist()):
                by_lang[lang].append(counts)
            for lang, terms in by_lang.items():
                place, size = places[lang], np.array(list(sizes[lang].values()), dtype=np.int64)
                total = sums.setdefault(lang, np.zeros((len(size), len(size)), dtype=np.int64))
                for at in range(0, len(terms), RUN_TERMS):
                    counted = np.zeros((len(terms[at : at + RUN_TERMS]), len(size)), dtype=np.int64)
                    for i, term in enumerate(terms[at : at + RUN_TERMS]):
                        for c in term:
                            counted[i, place[c["source"]]] = c["count"]
                    shares = share(counted, size)
                    for i in range(len(size)):
                        p, q = shares[:, i : i + 1], shares
                        total[i] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        rows = [
            (lang, source, item, int(total[i, j]))
            for lang, total in sums.items()
            for source, i in places[lang].items()
            for item, j in places[lang].items()
            if i != j
        ]
        names = ["lang", "source", "item", "value"]
        columns = zip(*rows) if rows else [[]] * 4
        types = (pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def share(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1 + SCALE * (counts + 2) / sizes, rounded down; divided in three steps of a thousand to stay within 64 bits."""
    whole, rest = np.divmod(counts + 2, sizes)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + more
    return whole + 1


def _letters(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The terms of a batch and the number of each one's text."""
    words = words_of(batch.column("text"), fold_case=True, blank=NOT_LETTERS)
    return words, np.repeat(np.arange(batch.num_rows), words.counts)


def _within(batch: pa.RecordBatch, column: str, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between the values of ``column``."""
    return mix(hashes + mix(batch.column(column).to_numpy(zero_copy_only=False).view(np.uint64))[text])


def _is_kept(hashes: np.ndarray, kept: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(_TEXT_BITS + 1) & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return (kept[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def _prefixes(length: int, kept: np.ndarray | None, known: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Prefixes of up to ``length`` bytes, of terms whose first ``known`` bytes were kept, with the texts they occur in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, text = _letters(batch)
            longer = (words.end - words.start > length).astype(np.uint64)
            hashes = [_within(batch, "language", h, text) for h in words.prefixes(*([known] if known else []), length)]
            # Texts without terms are not numbered, so the numbers of a slice are few enough.
            number = (np.cumsum(words.counts > 0) - 1)[text].astype(np.uint64)
            rows = hashes[-1] >> np.uint64(_TEXT_BITS + 1) << np.uint64(_TEXT_BITS + 1) | number << np.uint64(1) | longer
            if known:
                rows = rows[_is_kept(hashes[0], kept)]
            rows = np.sort(rows)
            prefix = rows >> np.uint64(_TEXT_BITS + 1)
            first = np.flatnonzero(_changes(prefix))
            once = _changes(rows >> np.uint64(1))
            documents = np.add.reduceat(once, first, dtype=np.int64) if len(first) else first
            longer = np.bitwise_or.reduceat(rows & np.uint64(1), first) == 1 if len(first) else first == 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[first].view(np.int64)), pa.array(documents), pa.array(longer)], names=["prefix", "documents", "longer"]
            )

    return run


def _terms(length: int, kept: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The terms that the last level kept, which are no longer than its ``length``, by language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, text = _letters(batch)
            left = np.flatnonzero((words.end - words.start <= length) & _is_kept(_within(batch, "language", words.hashes, text), kept))
            keys, text = _within(batch, "group", words.hashes[left], text[left]), text[left]
            order = np.argsort(keys)
            new = _changes(keys[order])
            first = np.flatnonzero(new)
            by_term = np.sort((np.cumsum(new) - 1) << 32 | text[order])
            documents = np.bincount((by_term >> 32)[_changes(by_term)], minlength=len(first))
            count = np.diff(first, append=len(keys))

            at, owner = left[order[first]], pa.array(text[order[first]])
            data = words.data.tobytes()
            terms = [data[a:b].lower().decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(owner), batch.column("source").take(owner), pa.array(terms, pa.string()), pa.array(documents), pa.array(count)],
                names=["lang", "source", "term", "documents", "count"],
            )

    return run
