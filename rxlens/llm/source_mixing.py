"""Sources mixed to target weights along a time-varying curriculum.

Each source has a weight schedule over the course of training. Its integral sets
the source's share of all words, within a ceiling on repeats. The documents of a
source are laid end to end in a fixed random order and read round until the
share is used up; inverting the source's cumulative demand gives the point of
training at which each document is due. Sorted by that position, the sources
interleave as their schedules ask.

Running totals are built in two steps, within small buckets and over buckets, so
a source that holds a third of all documents is no task's burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.words import BLANK, WORD
from rxlens.plans.broadcast import bounded_broadcast, settle

# Documents of one source that one running total covers, on average.
BUCKET_ROWS = 2_000


def rotating_schedule(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), tilt: float = 0.5) -> DataFrame:
    """A schedule (source, progress, weight) that deals ``weights`` to the sources in turn.

    Sources are taken in code point order, a null source last. Over training,
    the weight of the first in each turn falls by ``tilt`` around its mean and
    that of the last rises as much; the mean is the weight itself.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = documents.select("source").distinct().select("source", turn.alias("turn"))
    slope = [tilt * (2 * i / max(1, len(weights) - 1) - 1) for i in range(len(weights))]
    knots = [
        F.struct(F.lit(float(at)).alias("progress"), _pick([w * (1 + s * (2 * at - 1)) for w, s in zip(weights, slope)]).alias("weight"))
        for at in (0, 1)
    ]
    return sources.select("source", F.inline(F.array(*knots)))


def _pick(values: list[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("turn") + 1)


def plan_mix(documents: DataFrame, schedule: DataFrame, ceiling: int = 3, slack: float = 0.0) -> DataFrame:
    """What the mix takes of each document, in training order.

    Returns doc_id, size (words), source_size, target (words due from its
    source), taken (words taken of the document, repeats counted), position (of
    its first reading, 0 to 1, null if it is not taken), version and before
    (words of the source ahead of it).

    ``schedule`` holds knots (source, progress from 0 to 1, weight) with straight
    lines between them; a source without one is not taken. Targets add up to all
    words there are, but stop at ``ceiling`` times their source's size, and what
    is cut off goes to the other sources by weight. Every document is read as
    often as the source goes round; only the last one read is cut short, unless
    the whole of it exceeds the target by no more than the share ``slack``. Null
    and blank texts have no words. The plan is the same on every run.
    """
    sized = settle(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.xxhash64("text").alias("version"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    buckets = F.ceil(F.col("rows") / BUCKET_ROWS)
    sources = settle(_targets(totals.withColumn("buckets", buckets), _segments(schedule), ceiling))

    order = F.xxhash64("doc_id", "version")
    known = bounded_broadcast(sources.withColumnRenamed("source", "name"))
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", F.pmod(order, F.col("buckets")))
    fill = rows.groupBy("name", "bucket").agg(F.sum("size").alias("filled"))
    ahead = F.sum("filled").over(Window.partitionBy("name").orderBy("bucket")) - F.col("filled")
    fill = fill.select(F.col("name").alias("of"), F.col("bucket").alias("at"), ahead.alias("ahead"))
    within = Window.partitionBy("name", "bucket").orderBy(order, "doc_id", "version").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("within", F.sum("size").over(within) - F.col("size"))
    rows = rows.join(fill, F.col("name").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))

    before, due = F.col("ahead") + F.col("within"), F.round("target").cast("bigint")
    rounds = F.coalesce(F.try_divide(due, F.col("source_size")).cast("bigint"), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), due - rounds * F.col("source_size") - before))
    last = F.when((last > 0) & (F.col("size") - last <= slack * due), F.col("size")).otherwise(last)
    taken = rounds * F.col("size") + last
    return rows.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.when(taken > 0, _due_at(before / due)).alias("position"),
        "version", before.alias("before"), "segments", "weight",
    ).orderBy(F.asc_nulls_last("position"), "doc_id", "version")


def _segments(schedule: DataFrame) -> DataFrame:
    """Each source's schedule as straight segments, with the integral before each and in all."""
    by_source = Window.partitionBy("source").orderBy("progress")
    after = lambda c: F.lead(c).over(by_source)
    knots = schedule.select(
        "source", "progress", F.col("weight").cast("double").alias("weight"),
        (after("progress") - F.col("progress")).alias("span"), after("weight").cast("double").alias("next"),
    )
    knots = knots.where("span > 0").withColumn("area", (F.col("weight") + F.col("next")) / 2 * F.col("span"))
    knots = knots.withColumn("before", F.sum("area").over(by_source) - F.col("area"))
    segment = F.struct("before", "progress", "span", "weight", "next")
    return knots.groupBy("source").agg(F.sum("area").alias("weight"), F.sort_array(F.collect_list(segment)).alias("segments"))


def _targets(totals: DataFrame, segments: DataFrame, ceiling: int) -> DataFrame:
    """Words due from each source: by weight, with what exceeds the ceiling shared out again.

    In order of ceiling to weight, sources reach their ceiling one after the
    other while the level that the rest would share still exceeds it.
    """
    rows = totals.join(segments.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.where("weight > 0").withColumn("most", F.col("source_size") * ceiling)
    everyone = Window.partitionBy(F.lit(0))
    earlier = everyone.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    # Words of sources without a schedule are not part of the mix.
    level = (F.sum("source_size").over(everyone) - so_far("most")) / (F.sum("weight").over(everyone) - so_far("weight"))
    rows = rows.withColumn("full", F.col("most") / F.col("weight") <= level)
    open_words = F.sum("source_size").over(everyone) - F.sum(F.expr("if(full, most, 0)")).over(everyone)
    open_weight = F.sum(F.expr("if(full, 0, weight)")).over(everyone)
    shared = F.try_divide(F.col("weight") * open_words, open_weight)
    return rows.withColumn("target", F.when(F.col("full"), F.col("most").cast("double")).otherwise(shared)).drop("full", "most")


def _due_at(share: Column) -> Column:
    """When the integral of the source's schedule reaches ``share`` of the whole."""
    reached = share * F.col("weight")
    segment = F.element_at(F.filter("segments", lambda s: s["before"] <= reached), -1)
    left = reached - segment["before"]
    root = F.sqrt(F.greatest(F.lit(0.0), segment["weight"] ** 2 + 2 * left * (segment["next"] - segment["weight"]) / segment["span"]))
    return F.least(F.lit(1.0), segment["progress"] + F.coalesce(F.try_divide(2 * left, segment["weight"] + root), F.lit(0.0)))


def mixed_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``documents`` as the plan takes them, sorted by training position.

    A document that is read again comes again at its later position, and the
    last one read of a source is cut after its last word due; its white space
    stays. Rows that repeat a document are taken for each row of it.
    """
    size, start = F.col("p.size"), F.col("p.before")
    readings = F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("p.taken") / size).cast("int") - 1),
        lambda i: F.struct((start + i * F.col("p.source_size")).alias("at"), F.least(size, F.col("p.taken") - i * size).alias("words")),
    )
    plan = plan.where("taken > 0").dropDuplicates(["doc_id", "version"]).alias("p")
    reading = plan.select("p.*", F.explode(readings).alias("reading"))
    reading = reading.withColumn("due", _due_at(F.col("reading.at") / F.round("target").cast("bigint")))
    reading = reading.select(F.struct("doc_id", "version", "size", "reading", "due").alias("_plan"))
    rows = documents.select(F.struct("*").alias("_row"))
    same = (F.col("_row.doc_id").eqNullSafe(F.col("_plan.doc_id"))) & (F.xxhash64("_row.text") == F.col("_plan.version"))
    words = F.regexp_extract_all("_row.text", F.lit(BLANK + WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_plan.reading.words").cast("int")), "")
    text = F.when(F.col("_plan.reading.words") < F.col("_plan.size"), cut).otherwise(F.col("_row.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in documents.columns]
    return rows.join(reading, same).orderBy("_plan.due", "_plan.doc_id").select(*columns)
