"""The monthly prescribing fact and the dictionary lookups it is built from.

Every dictionary join is a join against a small dimension, so Spark broadcasts
the dimension and streams the raw lines through a hash lookup without
shuffling them. The only shuffle is the final aggregation, which combines rows
map-side first, so a dominant trust or product adds one partial row per task
rather than a hot reducer.

Lookups use the raw, untrimmed product code. A repeated dictionary key (two
``vmp`` rows for one generic, a chapter with two labels) multiplies the raw
line, exactly as the joins say; ``dimension_key_repeats`` reports such keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.codes import (
    CUTOFF_PERIOD,
    NO_CD_STATUS,
    UNKNOWN_CHAPTER,
    chapter_prefix,
    generic_code,
    period_month,
    strip_space,
)
from rxlens.plans.broadcast import bounded_broadcast
from rxlens.sources.tables import Sources

RAW_COLUMNS = [
    "period", "bnf_code", "bnf_name", "hospital_trust_code",
    "total_quantity", "total_items", "total_actual_cost",
]


def since(raw: DataFrame, cutoff_period: int = CUTOFF_PERIOD) -> DataFrame:
    """Raw lines on or after the cut-off period, with the parsed month first.

    The filter compares the integer period itself, so Parquet statistics and
    row-group skipping apply.
    """
    return raw.where(F.col("period") >= F.lit(cutoff_period)).select(
        period_month("period").alias("month"), *RAW_COLUMNS
    )


def in_periods(raw: DataFrame, first_period: int | None, last_period: int | None) -> DataFrame:
    """Restrict raw lines to a period range (YYYYMM, inclusive); None leaves a side open."""
    cond = F.lit(True)
    if first_period is not None:
        cond = cond & (F.col("period") >= F.lit(first_period))
    if last_period is not None:
        cond = cond & (F.col("period") <= F.lit(last_period))
    return raw.where(cond)


def chapter_list(bnf: DataFrame) -> DataFrame:
    """Distinct chapter code and label pairs; a null label is a value of its own."""
    return bnf.select("chapter_code", "chapter").distinct()


def chapter_codes(bnf: DataFrame) -> DataFrame:
    """Chapter codes for semi- and anti-joins, where repeats on the lookup side change nothing."""
    return bounded_broadcast(bnf.select("chapter_code").distinct())


def normalised_codes(raw_codes: DataFrame, bnf_map: DataFrame) -> DataFrame:
    """Each raw code with its current code through one hop of the code changes, trimmed.

    ``raw_codes`` has one column, ``raw_code``.
    """
    m = bnf_map.select(F.col("former_bnf_code").alias("_former"), F.col("current_bnf_code").alias("_current"))
    joined = raw_codes.join(m, raw_codes["raw_code"] == m["_former"], "left")
    return joined.select(
        "raw_code",
        strip_space(F.coalesce(F.col("_current"), F.col("raw_code"))).alias("current_code"),
        F.col("_former").isNotNull().alias("mapped"),
    )


def cd_categories(raw_codes: DataFrame, vmp: DataFrame) -> DataFrame:
    """Controlled-drug category of each raw code, inherited from its generic product."""
    v = vmp.where(F.col("bnf_code").isNotNull()).select(
        F.col("bnf_code").alias("_generic"), F.col("controlinfo_cat").alias("raw_category")
    )
    keyed = raw_codes.select("raw_code", generic_code("raw_code").alias("generic_code"))
    joined = keyed.join(v, keyed["generic_code"] == v["_generic"], "left")
    return joined.select(
        "raw_code", "generic_code", "raw_category",
        F.coalesce(F.col("raw_category"), F.lit(NO_CD_STATUS)).alias("cd_category"),
    )


def chapter_assignment(raw_codes: DataFrame, bnf: DataFrame) -> DataFrame:
    """Chapter label of each raw code; codes of chapters missing from the dictionary drop out."""
    ch = chapter_list(bnf)
    keyed = raw_codes.select("raw_code", chapter_prefix("raw_code").alias("_prefix"))
    joined = keyed.join(ch, keyed["_prefix"] == ch["chapter_code"], "inner")
    return joined.select(
        "raw_code", "chapter_code",
        F.coalesce(F.col("chapter"), F.lit(UNKNOWN_CHAPTER)).alias("bnf_chapter"),
    )


def product_names(raw_pairs: DataFrame, bnf: DataFrame) -> DataFrame:
    """Display name of each raw (code, name) pair: the dictionary name, else the dispensed one."""
    b = bnf.select(F.col("presentation_code").alias("_code"), F.col("presentation").alias("_name"))
    joined = raw_pairs.join(b, raw_pairs["raw_code"] == b["_code"], "left")
    return joined.select("raw_code", "raw_name", F.coalesce(F.col("_name"), F.col("raw_name")).alias("bnf_name_out"))


def generic_codes(raw_codes: DataFrame, vmp: DataFrame) -> DataFrame:
    """Derived generic code of each raw code, whether it is itself generic, and its vmp rows."""
    counts = (
        vmp.where(F.col("bnf_code").isNotNull())
        .groupBy(F.col("bnf_code").alias("_generic"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keyed = raw_codes.select("raw_code", generic_code("raw_code").alias("generic_code"))
    joined = keyed.join(counts, keyed["generic_code"] == counts["_generic"], "left")
    return joined.select(
        "raw_code", "generic_code",
        (F.col("raw_code") == F.col("generic_code")).alias("is_generic"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("vmp_rows"),
    )


def classified_lines(raw_since: DataFrame, sources: Sources) -> DataFrame:
    """Raw lines joined to the four dictionaries, before aggregation.

    The inner chapter join runs first because it is the only one that removes
    lines. Output keeps the raw controlled-drug category (``_raw_category``)
    because the fact groups on it before the default text is applied.

    The dictionaries are broadcast up to a number of rows. Left to their file
    size, a larger one would have all lines shuffled, once for each dictionary.
    """
    ch = chapter_list(sources.bnf).select(
        F.col("chapter_code").alias("_chapter_code"), F.col("chapter").alias("_chapter")
    )
    m = sources.bnf_map.select(F.col("former_bnf_code").alias("_former"), F.col("current_bnf_code").alias("_current"))
    v = sources.vmp.where(F.col("bnf_code").isNotNull()).select(
        F.col("bnf_code").alias("_generic"), F.col("controlinfo_cat").alias("_raw_category")
    )
    b = sources.bnf.select(F.col("presentation_code").alias("_pcode"), F.col("presentation").alias("_pname"))
    ch, m, v, b = (bounded_broadcast(dictionary) for dictionary in (ch, m, v, b))
    rx = raw_since
    joined = (
        rx.join(ch, chapter_prefix(rx["bnf_code"]) == ch["_chapter_code"], "inner")
        .join(m, rx["bnf_code"] == m["_former"], "left")
        .join(v, generic_code(rx["bnf_code"]) == v["_generic"], "left")
        .join(b, rx["bnf_code"] == b["_pcode"], "left")
    )
    return joined.select(
        "month",
        F.coalesce(F.col("_pname"), rx["bnf_name"]).alias("bnf_name"),
        strip_space(F.coalesce(F.col("_current"), rx["bnf_code"])).alias("bnf_code"),
        F.col("_raw_category"),
        F.coalesce(F.col("_chapter"), F.lit(UNKNOWN_CHAPTER)).alias("bnf_chapter"),
        rx["hospital_trust_code"].alias("hospital"),
        "total_quantity", "total_items", "total_actual_cost",
    )


def aggregate_fact(lines: DataFrame) -> DataFrame:
    """Sum classified lines into the monthly fact (null when every input is null)."""
    grouped = lines.groupBy("month", "bnf_name", "bnf_code", "hospital", "bnf_chapter", "_raw_category").agg(
        F.sum("total_quantity").alias("quantity"),
        F.sum("total_items").alias("items"),
        F.sum("total_actual_cost").alias("actual_cost"),
    )
    return grouped.select(
        "month", "bnf_name", "bnf_code",
        F.coalesce(F.col("_raw_category"), F.lit(NO_CD_STATUS)).alias("cd_category"),
        "bnf_chapter", "hospital",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("items").cast("bigint").alias("items"),
        F.col("actual_cost").cast("decimal(28,5)").alias("actual_cost"),
    )


def build_fact(sources: Sources, first_period: int | None = None, last_period: int | None = None) -> DataFrame:
    """The monthly prescribing fact from January 2019 onward.

    ``first_period``/``last_period`` (YYYYMM) restrict the raw scan to a range of
    months when a caller needs only those months; the rows of each month are
    the same as in the full build.
    """
    raw = in_periods(sources.raw_rx, first_period, last_period)
    return aggregate_fact(classified_lines(since(raw), sources))


def fact_by_month(lines: DataFrame) -> DataFrame:
    """The fact of classified lines, ranged by month, hospital and product for writing.

    No month or hospital is bound to one task. The lines themselves are ranged,
    and each task sums its own, so they are shuffled once and not again as sums.
    Sorted by product, they repeat its texts in a row and take far less room on their way.
    """
    keys = ["month", "hospital", "bnf_code"]
    by_product = lines.sortWithinPartitions("bnf_code", "bnf_name", "month", "hospital")
    return aggregate_fact(by_product.repartitionByRange(*keys)).sortWithinPartitions(*keys)


def build_fact_by_month(sources: Sources) -> DataFrame:
    """The rows of ``build_fact``, arranged for writing."""
    return fact_by_month(classified_lines(since(sources.raw_rx), sources))


def kept_lines(raw_since: DataFrame, bnf: DataFrame) -> DataFrame:
    """Raw lines whose chapter prefix is a known chapter code, each counted once."""
    codes = chapter_codes(bnf)
    return raw_since.join(codes, chapter_prefix(raw_since["bnf_code"]) == codes["chapter_code"], "left_semi")


def unmatched_chapter_lines(raw_since: DataFrame, bnf: DataFrame) -> DataFrame:
    """Raw lines the fact drops because no chapter code matches their prefix."""
    codes = chapter_codes(bnf)
    dropped = raw_since.join(codes, chapter_prefix(raw_since["bnf_code"]) == codes["chapter_code"], "left_anti")
    return dropped.select(*RAW_COLUMNS, chapter_prefix("bnf_code").alias("chapter_prefix"))


def fact_month_bounds(sources: Sources) -> DataFrame:
    """First and last month of the fact, computed without building it.

    A fact row exists for a month exactly when some raw line of that month
    passes the cut-off and has a known chapter prefix, so this reads two
    columns of the raw lines and no dictionary but the chapter codes.
    """
    raw = sources.raw_rx.where(F.col("period") >= F.lit(CUTOFF_PERIOD)).select(
        period_month("period").alias("month"), "bnf_code"
    )
    kept = kept_lines(raw, sources.bnf)
    return kept.agg(F.min("month").alias("min_month"), F.max("month").alias("max_month"))
