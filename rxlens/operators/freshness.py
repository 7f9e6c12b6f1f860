"""Landing months, the loaded month, freshness, store refresh and month upsert.

The refresh compares two one-row results (the newest landed month from file
names, the newest stored month) and rebuilds only when they differ. Writes go
organisations first and the fact last, so an interrupted rebuild leaves the
old month in place and the next run rebuilds again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.codes import landing_counts, landing_month_text, month_key, period_month
from rxlens.operators.fact import build_fact_by_month, classified_lines, kept_lines, since
from rxlens.operators.month_changes import month_changes
from rxlens.operators.organisations import normalise_dates
from rxlens.plans.broadcast import settle
from rxlens.sources import store as store_io
from rxlens.sources.schemas import FACT_COLUMNS, PRESCRIBING
from rxlens.sources.tables import Sources


def landing_name_months(listing: DataFrame) -> DataFrame:
    return listing.select(
        "name", "size_bytes", "updated",
        landing_month_text("name").alias("month_text"),
        F.coalesce(landing_counts("name"), F.lit(False)).alias("counted"),
    )


def latest_landed_month(listing: DataFrame) -> DataFrame:
    """Greatest counted six-digit month (null if none) and how many names count."""
    counted = listing.where(landing_counts("name"))
    return counted.agg(
        F.max(landing_month_text("name")).alias("landed_month"), F.count(F.lit(1)).cast("bigint").alias("files")
    )


def loaded_month(bounds: DataFrame) -> DataFrame:
    """The fact's last month as text; ``bounds`` comes from ``fact_month_bounds``."""
    return bounds.select(month_key("max_month").alias("loaded_month"))


def freshness_status(listing: DataFrame, bounds: DataFrame) -> DataFrame:
    loaded = loaded_month(bounds).scalar()
    landed = latest_landed_month(listing).select("landed_month", loaded.alias("loaded_month"))
    return landed.select(
        "landed_month", "loaded_month", F.col("landed_month").eqNullSafe(F.col("loaded_month")).alias("fresh")
    )


def load_ods_mapping(ods: DataFrame) -> DataFrame:
    """The organisation snapshot with every timestamp column reduced to a date."""
    return normalise_dates(ods)


def refresh_store(
    spark: SparkSession, listing: DataFrame, sources: Sources, ods: DataFrame, store: str
) -> DataFrame:
    """Rebuild the stored tables unless both exist and hold the newest landed month.

    Returns one row: the landed month, the stored month found before writing,
    and whether a rebuild ran. Nothing is written when the store is fresh.
    """
    landed = latest_landed_month(listing).first()["landed_month"]
    return refresh_for_month(spark, landed, sources, ods, store)


def refresh_for_month(
    spark: SparkSession, landed: str | None, sources: Sources, ods: DataFrame, store: str
) -> DataFrame:
    """The refresh decision and rebuild for a known landed month (YYYYMM text or None).

    A rebuild is marked as started before anything is written and as finished
    after the fact is written, so a store whose last rebuild was cut short is
    never taken as fresh, and the next run rebuilds it. A store without a mark
    is judged by its tables alone.
    """
    present = store_io.tables_present(spark, store)
    stored = store_io.stored_month(spark, store)
    fresh = present and landed == stored and store_io.refresh_complete(spark, store)
    if not fresh:
        store_io.mark_refresh(spark, store, landed, complete=False)
        store_io.materialise(load_ods_mapping(ods), store_io.table_path(store, store_io.ODS_TABLE))
        store_io.write_fact(build_fact_by_month(sources), store)
        store_io.mark_refresh(spark, store, landed, complete=True)
    return spark.createDataFrame(
        [(landed, stored, not fresh)], "landed_month string, stored_month string, rebuilt boolean"
    )


def refresh_changed_months(spark: SparkSession, sources: Sources, store: str) -> DataFrame:
    """Rewrite the stored months that differ from a fresh build, and report every month as it was found.

    The comparison is written down before the store is touched. A run that was
    stopped half-way leaves some months different, and the next one rewrites those.
    """
    stored = store_io.read_fact(spark, store) if store_io.fact_present(spark, store) else spark.createDataFrame([], PRESCRIBING)
    changes = settle(month_changes(stored, classified_lines(since(sources.raw_rx), sources)))
    different = changes.where("action <> 'unchanged'").select("month").collect()
    upsert_months(spark, sources, store, [r["month"] for r in different])
    return changes


def upsert_months(spark: SparkSession, sources: Sources, store: str, months: list) -> DataFrame:
    """Replace the listed months of the stored fact with a fresh build of those months.

    Months that still have rows are overwritten in one job with dynamic
    partition overwrite, which leaves every other month folder untouched. A
    listed month that now has no rows is overwritten with zero rows through its
    own folder. Rerunning after a stop repeats the same overwrites, so the
    store ends the same.
    """
    if not months:
        return store_io.read_fact(spark, store)
    location = store_io.table_path(store, store_io.FACT_TABLE)
    months = sorted(set(months))
    periods = [m.year * 100 + m.month for m in months]
    listed = replace(sources, raw_rx=sources.raw_rx.where(F.col("period").isin(*periods)))
    build_fact_by_month(listed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format("parquet").partitionBy(
        "month"
    ).save(location)
    bounds = kept_lines(
        sources.raw_rx.where(F.col("period").isin(*periods)).select(period_month("period").alias("month"), "bnf_code"),
        sources.bnf,
    )
    still_there = {r["month"] for r in bounds.select("month").distinct().collect()}
    columns = [c for c in FACT_COLUMNS if c != "month"]
    for m in months:
        if m not in still_there:
            empty = spark.createDataFrame([], PRESCRIBING).select(*columns)
            empty.write.mode("overwrite").format("parquet").save(f"{location}/month={m.isoformat()}")
    return store_io.read_fact(spark, store)


