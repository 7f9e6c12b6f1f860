"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language, or of a text, in
order. A text is given the language whose profile is nearest by the out-of-place
distance: how far each of the text's n-grams stands from its place there.
N-grams of one to three letters, with word edges as a letter of their own, are
counted in a table of 65,536 slots, so texts of any length take the same room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.words import slices
from rxlens.plans.broadcast import bounded_broadcast, settle

PROFILE = 400
UNDETERMINED = "und"
_SLOTS = 1 << 16
_EDGE = 1
_SLICE = 1 << 20


def learn_profiles(labelled: DataFrame, texts_per_language: int = 4000) -> dict[str, np.ndarray]:
    """The n-grams of each language of ``labelled`` (text, lang), most frequent first.

    About ``texts_per_language`` distinct texts of each language are read, chosen
    by a hash. Copies teach no more than one text does, and rows without a
    language or a text teach nothing.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).withColumnRenamed("lang", "of")
    sizes = bounded_broadcast(settle(sizes))
    chosen = F.pmod(F.xxhash64("text"), F.col("texts")) < texts_per_language
    counts = labelled.join(sizes, F.col("lang") == F.col("of")).where(chosen).select("text", "lang").distinct()
    counts = counts.mapInArrow(_count, "lang string, gram int, times bigint").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def identify_languages(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (1 for a profile in the same order, 0 for one with nothing in common).

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if no profile is given. Equal distances go to the language that
    sorts first. Columns of the two names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("text").cast("string").alias("text"))
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_identify(profiles), schema).select("row.*", "lang_pred", "score")


def _grams(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Slots of all n-grams of each text."""
    joined = "\0".join((t or "").replace("\0", " ") for t in texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.flatnonzero(codes == 0)
    letters = np.where(_letters()[codes], codes, _EDGE).astype(np.uint64)
    for text in np.split(letters, ends):
        text = np.concatenate(([np.uint64(_EDGE)], text, [np.uint64(_EDGE)]))
        inner = text != _EDGE
        text = text[inner | np.concatenate(([True], inner[:-1]))]
        inner = text != _EDGE
        pairs = text[:-1] << np.uint64(21) | text[1:]
        triples = (pairs[:-1] << np.uint64(21) | text[2:])[inner[1:-1]]
        keys = np.concatenate((text[inner], pairs, triples)) if inner.any() else text[:0]
        yield (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


class _Alphabet:
    letters: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if _Alphabet.letters is None:
        _Alphabet.letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _Alphabet.letters


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, size=_SLICE):
        for lang, grams in zip(batch.column("lang").to_pylist(), _grams(batch.column("text").to_pylist())):
            totals.setdefault(lang, np.zeros(_SLOTS, dtype=np.int64))
            totals[lang] += np.bincount(grams, minlength=_SLOTS)
    for lang, times in totals.items():
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(times[used])], names=["lang", "gram", "times"]
        )


def _identify(profiles: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = sorted(profiles)
    # Places of all n-grams in each profile; one that is missing counts as far off as can be.
    places = np.full((_SLOTS, len(names)), 2 * PROFILE, dtype=np.int32)
    for i, name in enumerate(names):
        places[profiles[name], i] = np.arange(len(profiles[name]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            found, scores = [], []
            for grams in _grams(batch.column("text").to_pylist()):
                times = np.bincount(grams, minlength=_SLOTS)
                used = np.flatnonzero(times)
                if not len(used) or not names:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                ranked = used[np.argsort(-times[used], kind="stable")[:PROFILE]]
                away = np.minimum(np.abs(places[ranked] - np.arange(len(ranked))[:, None]), PROFILE).sum(axis=0)
                best = int(np.argmin(away))
                found.append(names[best])
                scores.append(1 - float(away[best]) / (PROFILE * len(ranked)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["row", "lang_pred", "score"]
            )

    return run
