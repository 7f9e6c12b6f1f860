"""The unselected report: window, detail, labels, rankings and trend.

The default window and the first month are looked up once as literals, so the
raw scan is limited to the window's periods by Parquet statistics. Detail and
trends are aggregated straight from the classified raw lines at the grain the
report needs: the sums equal those of the stored fact regrouped, with one
shuffle instead of two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.codes import NO_CD_STATUS
from rxlens.operators.scope import prefix_matches

DETAIL_KEYS = ["bnf_name", "hospital", "cd_category", "bnf_chapter"]


def default_window(bounds: DataFrame) -> DataFrame:
    """The last month and the three before it; no row for an empty fact."""
    return bounds.where(F.col("max_month").isNotNull()).select(
        F.add_months("max_month", -3).alias("window_start"), F.col("max_month").alias("window_end")
    )


def window_of(max_month: dt.date | None) -> tuple[dt.date, dt.date] | None:
    if max_month is None:
        return None
    y, m = divmod(max_month.year * 12 + max_month.month - 1 - 3, 12)
    return dt.date(y, m + 1, 1), max_month


def first_period_on_or_after(day: dt.date) -> int:
    """The first YYYYMM period whose first day is on or after ``day``."""
    y, m = day.year, day.month
    if day.day != 1:
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return y * 100 + m


def last_period_on_or_before(day: dt.date) -> int:
    return day.year * 100 + day.month


def sum_measures(df: DataFrame, keys: list, cost: str = "total_actual_cost", items: str = "total_items") -> DataFrame:
    """Sums of items and cost per group; null when every input is null."""
    return df.groupBy(*keys).agg(
        F.sum(cost).cast("decimal(38,5)").alias("actual_cost"), F.sum(items).cast("bigint").alias("items")
    )


def product_detail(lines: DataFrame) -> DataFrame:
    """Cost and items per product, hospital, category and chapter of in-scope, in-window lines."""
    visible = lines.withColumn("cd_category", F.coalesce(F.col("_raw_category"), F.lit(NO_CD_STATUS)))
    return sum_measures(visible, DETAIL_KEYS)


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Items and cost per month that has rows; no month is filled in."""
    return lines.groupBy("month").agg(
        F.sum("total_items").cast("bigint").alias("items"),
        F.sum("total_actual_cost").cast("decimal(38,5)").alias("actual_cost"),
    )


def hospital_labels(hospitals: DataFrame, succession: DataFrame, names: DataFrame) -> DataFrame:
    """Display label of each distinct hospital code.

    First a closed organisation's exact code is credited to its successor
    (``hospital_code``); a site code of a closed trust stays as it is. Then the
    name of the open organisation with that code, else of the longest open code
    that is a prefix of it, else the code itself (``display``).
    """
    h = hospitals.select("hospital").where(F.col("hospital").isNotNull()).distinct()
    relabelled = h.join(succession, h["hospital"] == succession["predecessor"], "left").select(
        "hospital", F.coalesce(F.col("successor"), F.col("hospital")).alias("hospital_code")
    )
    matches = prefix_matches(relabelled.select("hospital_code"), "hospital_code", names.select("ods_code", "ods_name"))
    best = matches.groupBy("hospital_code").agg(
        F.max_by("ods_name", "prefix_length").alias("_name"), F.lit(True).alias("_matched")
    )
    labelled = relabelled.join(best, "hospital_code", "left")
    return labelled.select(
        "hospital", "hospital_code",
        F.when(F.col("_matched"), F.col("_name")).otherwise(F.col("hospital_code")).alias("display"),
    )


def labelled_detail(detail: DataFrame, labels: DataFrame) -> DataFrame:
    """Detail rows with the credited code and display name; rows are not re-summed."""
    joined = detail.join(labels, "hospital", "inner")
    return joined.select(
        "bnf_name", "hospital_code", F.col("display").alias("hospital"),
        "cd_category", "bnf_chapter", "actual_cost", "items",
    )


def product_options(labelled: DataFrame) -> DataFrame:
    """Distinct names, categories and chapters, from one pass over the detail."""
    names = ("bnf_name", "cd_category", "bnf_chapter")
    facets = F.array(*[F.struct(F.lit(name).alias("facet"), F.col(name).alias("value")) for name in names])
    out = labelled.select(F.inline(facets))
    return out.where(F.col("value").isNotNull()).distinct()


def product_totals(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Totals per product name (null names dropped); all-null sums become 0."""
    keys = keys or []
    return (
        labelled.where(F.col("bnf_name").isNotNull())
        .groupBy(*keys, "bnf_name")
        .agg(
            F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
            F.coalesce(F.sum("actual_cost"), F.lit(0)).cast("decimal(38,5)").alias("actual_cost"),
        )
    )


def top_products(totals: DataFrame, n: int = 20, by: str = "cost") -> DataFrame:
    """The n largest products by cost or items, ties by name; rank from 1.

    ``orderBy().limit()`` plans a distributed top-k: each task keeps its n best
    rows and only those are merged, so the final window sees at most n rows.
    """
    metric = "actual_cost" if by.lower() == "cost" else "items"
    order = [F.col(metric).desc(), F.col("bnf_name").asc()]
    top = totals.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "bnf_name", "items", "actual_cost")


def trust_count(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    counted = labelled.groupBy(*keys).agg(F.count_distinct("hospital").cast("bigint").alias("trust_count"))
    return counted.withColumn("single_trust", F.col("trust_count") == 1)


def breakdown_order(metric: str) -> list:
    other = "items" if metric == "actual_cost" else "actual_cost"
    return [
        F.col(metric).desc_nulls_last(), F.col("hospital").asc_nulls_last(), F.col(other).desc_nulls_last(),
        F.col("cd_category").asc_nulls_last(), F.col("bnf_chapter").asc_nulls_last(),
    ]


def trust_breakdown(labelled: DataFrame, top: DataFrame, counted: DataFrame, by: str = "cost") -> DataFrame:
    """Every detail row of each top product, largest first; nothing for a single trust.

    The top list has at most n rows, so it is broadcast. Each window partition
    holds one product's rows, one per hospital, category and chapter.
    """
    metric = "actual_cost" if by.lower() == "cost" else "items"
    several = counted.select((~F.col("single_trust")).alias("_several")).scalar()
    picked = labelled.join(F.broadcast(top.select(F.col("rank").alias("product_rank"), "bnf_name")), "bnf_name")
    w = Window.partitionBy("product_rank").orderBy(*breakdown_order(metric))
    ranked = picked.where(several).withColumn("row_rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "product_rank", "bnf_name", "row_rank", "hospital", "cd_category", "bnf_chapter", "actual_cost", "items"
    )
