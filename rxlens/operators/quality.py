"""Checks on the inputs: rows a careful load should quarantine, and keys that multiply sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.codes import chapter_prefix, strip_space
from rxlens.operators.fact import RAW_COLUMNS, chapter_codes, chapter_list
from rxlens.operators.organisations import with_closed_date
from rxlens.operators.scope import prefix_matches
from rxlens.plans.broadcast import bounded_broadcast, settle

MEASURES = ["total_quantity", "total_items", "total_actual_cost"]

# Lines whose distinct values one task holds.
TASK_LINES = 500_000


def raw_rx_validation(raw: DataFrame) -> DataFrame:
    """Raw lines that break at least one check, with the sorted names of the checks."""
    checks = [
        ("null_hospital", F.col("hospital_trust_code").isNull()),
        ("untrimmed_hospital", F.col("hospital_trust_code") != strip_space("hospital_trust_code")),
        ("null_name", F.col("bnf_name").isNull()),
        ("null_measure", F.greatest(*[F.col(m).isNull() for m in MEASURES])),
        ("negative_measure", F.greatest(*[F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES])),
        ("bad_code_length", ~F.length("bnf_code").isin(11, 15)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    reasons = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    flagged = raw.select(*RAW_COLUMNS, reasons.alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw lines occurring more than once, nulls equal to nulls.

    Almost all lines differ, so adding up copies before the shuffle would only
    hold them in memory twice. Lines are dealt to as many tasks as keep each
    task's share the same size, however long the table is.
    """
    # A double is no key here: grouping treats its zeros alike and would shuffle again.
    exact = [c for c in RAW_COLUMNS if c != "total_quantity"]
    raw = raw.repartition(1 + raw.count() // TASK_LINES, *exact)
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def _key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    cols = df.columns
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2).select(F.lit(table).alias("table_name"), "key_value", "rows", "distinct_rows")


def dimension_key_repeats(bnf: DataFrame, bnf_map: DataFrame, vmp: DataFrame, ods: DataFrame) -> DataFrame:
    parts = [
        _key_repeats(bnf, "bnf", "presentation_code"),
        _key_repeats(bnf_map, "bnf_map", "former_bnf_code"),
        _key_repeats(vmp.where(F.col("bnf_code").isNotNull()), "vmp", "bnf_code"),
        _key_repeats(ods, "ods", "ods_code"),
        _key_repeats(chapter_list(bnf), "bnf_chapter", "chapter_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_conservation(raw_since: DataFrame, bnf: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw, kept and fact totals per month, and whether the fact balances the kept lines."""
    zero_cost = F.lit(0).cast("decimal(38,5)")

    def sums(items, cost, prefix):
        return [
            F.coalesce(F.sum(items), F.lit(0)).cast("bigint").alias(f"{prefix}_items"),
            F.coalesce(F.sum(cost).cast("decimal(38,5)"), zero_cost).alias(f"{prefix}_cost"),
        ]

    codes = chapter_codes(bnf)
    lines = raw_since.join(codes, chapter_prefix(raw_since["bnf_code"]) == codes["chapter_code"], "left")
    when_kept = lambda column: F.when(F.col("chapter_code").isNotNull(), F.col(column))
    raw = lines.groupBy("month").agg(
        *sums("total_items", "total_actual_cost", "raw"), *sums(when_kept("total_items"), when_kept("total_actual_cost"), "kept")
    )
    built = fact.groupBy("month").agg(*sums("items", "actual_cost", "fact"))
    out = raw.join(built, "month", "left")
    filled = {
        "kept_items": F.coalesce("kept_items", F.lit(0)).cast("bigint"),
        "kept_cost": F.coalesce(F.col("kept_cost"), zero_cost),
        "fact_items": F.coalesce("fact_items", F.lit(0)).cast("bigint"),
        "fact_cost": F.coalesce(F.col("fact_cost"), zero_cost),
    }
    out = out.withColumns(filled)
    balanced = (F.col("fact_items") == F.col("kept_items")) & (F.col("fact_cost") == F.col("kept_cost"))
    return out.select(
        "month", "raw_items", "raw_cost", "kept_items", "kept_cost", "fact_items", "fact_cost", balanced.alias("balanced")
    )


def unmapped_hospitals(fact: DataFrame, ods: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Fact hospitals that start with no organisation code, with their volume.

    ``hospitals`` is any superset of the fact's hospital codes (the distinct raw
    codes); the matched set comes from it, so the fact is filtered by a
    broadcast anti-join instead of being shuffled.
    """
    codes = ods.select("ods_code").where(F.col("ods_code").isNotNull()).distinct()
    matched = prefix_matches(hospitals, "hospital", codes).select(F.col("hospital").alias("_matched")).distinct()
    matched = bounded_broadcast(settle(matched))
    rows = fact.where(F.col("hospital").isNotNull())
    rows = rows.join(matched, rows["hospital"] == matched["_matched"], "left_anti")
    return rows.groupBy("hospital").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("actual_cost").cast("decimal(38,5)").alias("actual_cost"),
    )


def closed_site_rows(scoped_fact: DataFrame, ods: DataFrame, succession: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Scoped hospitals, not themselves predecessors, that start with no open organisation code.

    These are shown under their own code, with ``trust_code`` the longest
    organisation code that they start with.

    The closed sites are found among ``hospitals`` (a superset of the fact's
    codes) and joined back to the fact as a broadcast.
    """
    status = with_closed_date(ods)
    codes = status.groupBy("ods_code").agg(F.max(F.col("closed_date").isNull()).alias("_has_open"))
    candidates = hospitals.join(
        succession.select(F.col("predecessor").alias("hospital")), "hospital", "left_anti"
    )
    matches = prefix_matches(candidates, "hospital", codes)
    longest = matches.groupBy("hospital").agg(
        F.max_by("ods_code", "prefix_length").alias("trust_code"), F.max("_has_open").alias("_open")
    )
    closed_sites = bounded_broadcast(settle(longest.where(~F.col("_open")).select("hospital", "trust_code")))
    rows = scoped_fact.join(closed_sites, "hospital")
    return rows.groupBy("hospital", "trust_code").agg(
        F.sum("items").cast("bigint").alias("items"), F.sum("actual_cost").cast("decimal(38,5)").alias("actual_cost")
    )


def orphan_code_map_entries(bnf_map: DataFrame, bnf: DataFrame) -> DataFrame:
    """Code changes whose former or current code the dictionary does not list, or that chain."""
    pairs = bnf_map.select("former_bnf_code", "current_bnf_code").distinct().withColumn(
        "current_trimmed", strip_space("current_bnf_code")
    )
    listed = bnf.select(F.col("presentation_code").alias("_code")).distinct()
    formers = bnf_map.select(F.col("former_bnf_code").alias("_former")).distinct()
    out = (
        pairs.join(_flag_set(listed, "_code", "_fl"), pairs["former_bnf_code"] == F.col("_fl_key"), "left").drop("_fl_key")
        .join(_flag_set(listed, "_code", "_cl"), F.col("current_trimmed") == F.col("_cl_key"), "left").drop("_cl_key")
        .join(_flag_set(formers, "_former", "_ch"), F.col("current_trimmed") == F.col("_ch_key"), "left").drop("_ch_key")
    )
    out = out.select(
        "former_bnf_code", "current_bnf_code", "current_trimmed",
        F.col("_fl").isNotNull().alias("former_listed"),
        F.col("_cl").isNotNull().alias("current_listed"),
        F.col("_ch").isNotNull().alias("chained"),
    )
    return out.where(~F.col("former_listed") | ~F.col("current_listed") | F.col("chained"))


def _flag_set(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(f"{flag}_key"), F.lit(True).alias(flag))


def ods_successor_validation(ods: DataFrame) -> DataFrame:
    """Organisation rows whose successor data cannot be followed cleanly.

    Flags are worked out once per distinct successor list, then joined back,
    so every organisation row (repeats included) keeps its own output row.
    """
    status = with_closed_date(ods)
    code_stats = status.groupBy("ods_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("closed_date").isNull()).alias("_has_open")
    )
    lists = status.select("successors").distinct()
    elements = lists.select("successors", F.explode("successors").alias("_succ"))
    flagged = elements.join(code_stats, elements["_succ"] == code_stats["ods_code"], "left").groupBy("successors").agg(
        F.max(F.col("ods_code").isNull()).alias("_unknown"),
        F.max(F.col("ods_code").isNotNull() & ~F.col("_has_open")).alias("_closed_succ"),
    )
    rows = status.join(flagged, "successors", "left").join(
        code_stats.select("ods_code", "_rows"), "ods_code", "left"
    )
    is_open = F.col("closed_date").isNull()
    n = F.size("successors")
    checks = [
        ("closed_no_successor", ~is_open & (n == 0)),
        ("open_with_successor", is_open & (n > 0)),
        ("unknown_successor", F.coalesce(F.col("_unknown"), F.lit(False))),
        ("closed_successor", F.coalesce(F.col("_closed_succ"), F.lit(False))),
        ("self_successor", F.array_contains("successors", F.col("ods_code"))),
        ("repeated_code", F.col("_rows") >= 2),
    ]
    issues = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull()))
    out = rows.select("ods_code", "ods_name", "closed_date", "ultimate_successors", issues.alias("issues"))
    return out.where(F.size("issues") > 0)


def former_code_usage(raw_since: DataFrame, bnf_map: DataFrame) -> DataFrame:
    """Volume still dispensed under former product codes, per former and current code.

    Shows how much of the history depends on the code-change table; a line
    whose code has two current codes counts under each, as in the fact.
    """
    changes = bnf_map.select(
        F.col("former_bnf_code"), strip_space("current_bnf_code").alias("current_bnf_code")
    )
    lines = raw_since.join(changes, raw_since["bnf_code"] == changes["former_bnf_code"], "inner")
    return lines.groupBy("former_bnf_code", "current_bnf_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("total_items").cast("bigint").alias("items"),
        F.sum("total_actual_cost").cast("decimal(38,5)").alias("actual_cost"),
    )
