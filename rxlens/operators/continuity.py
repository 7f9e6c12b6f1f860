"""Unbroken series: every dispensing line under the product and the trust that carry it today.

Product codes change and trusts merge, so figures under the codes of their time
break off. Here chains of code changes and of successions are followed to their
end, once per code, and the ends are joined to the lines as plain keys. Unlike in
the prescribing fact, each line counts exactly once, whatever the dictionaries
repeat or lack.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.codes import strip_space
from rxlens.operators.organisations import open_codes
from rxlens.operators.scope import prefix_matches
from rxlens.plans.broadcast import bounded_broadcast, settle
from rxlens.plans.graph import follow_links

MONEY = "decimal(38,5)"


def code_map_closure(bnf_map: DataFrame) -> DataFrame:
    """Each former product code with the end of its chain of changes (null for a cycle)."""
    links = bnf_map.groupBy(F.col("former_bnf_code").alias("src")).agg(F.max(strip_space("current_bnf_code")).alias("dst"))
    walked = follow_links(links)
    return walked.select(F.col("start").alias("former_bnf_code"), F.col("final").alias("final_code"), "hops", "cyclic")


def successor_closure(status: DataFrame, succession: DataFrame) -> DataFrame:
    """Each closed organisation with the one at the end of its successions (null for a cycle)."""
    walked = follow_links(succession.select(F.col("predecessor").alias("src"), F.col("successor").alias("dst")))
    opened = open_codes(status).select(F.col("ods_code").alias("_open"))
    found = walked.join(opened, walked["final"] == opened["_open"], "left")
    return found.select(
        F.col("start").alias("ods_code"), F.col("final").alias("final_code"), "hops", "cyclic",
        F.col("_open").isNotNull().alias("final_is_open"),
    )


def with_present_code(lines: DataFrame, bnf_map: DataFrame) -> DataFrame:
    """``lines`` with ``product``, the code that the product of ``bnf_code`` has today."""
    ends = code_map_closure(bnf_map).select(F.col("former_bnf_code").alias("_former"), F.col("final_code").alias("_final"))
    found = lines.join(bounded_broadcast(settle(ends)), lines["bnf_code"] == F.col("_former"), "left")
    return found.withColumn("product", F.coalesce("_final", strip_space("bnf_code"))).drop("_former", "_final")


def _sums(quantity: str, items: str, cost: str) -> list:
    return [
        F.sum(quantity).alias("quantity"), F.sum(items).cast("bigint").alias("items"), F.sum(cost).cast(MONEY).alias("actual_cost")
    ]


def product_history(lines: DataFrame, bnf: DataFrame, bnf_map: DataFrame) -> DataFrame:
    """One monthly series per product, with all its former codes under its present code and name.

    The name is the dictionary's, or else the greatest that any of its lines
    has, so it is the same in every month. ``lines`` are raw lines with their
    month; they are summed per raw code first, and only those sums are regrouped.
    """
    lines = with_present_code(lines, bnf_map)
    per_code = lines.groupBy("month", "product", "bnf_code").agg(
        *_sums("total_quantity", "total_items", "total_actual_cost"), F.max("bnf_name").alias("name")
    )
    per_code = settle(per_code)
    listed = bnf.groupBy(F.col("presentation_code").alias("product")).agg(F.max("presentation").alias("_listed"))
    names = per_code.groupBy("product").agg(F.max("name").alias("_dispensed")).join(listed, "product", "left")
    months = per_code.groupBy("month", "product").agg(*_sums("quantity", "items", "actual_cost"), F.count("*").alias("raw_codes"))
    return months.join(names, "product").select(
        "month", F.col("product").alias("bnf_code"), F.coalesce("_listed", "_dispensed").alias("bnf_name"),
        "quantity", "items", "actual_cost", "raw_codes",
    )


def present_trusts(hospitals: DataFrame, status: DataFrame, succession: DataFrame) -> DataFrame:
    """``hospital`` and the ``trust`` that carries its dispensing today.

    A hospital belongs to the longest organisation code that it starts with. If
    that organisation has closed, the one at the end of its successions takes
    over all its sites. Codes of no organisation stay as they are.
    """
    codes = status.groupBy("ods_code").agg(F.max(F.col("closed_date").isNull()).alias("is_open"))
    owners = prefix_matches(hospitals, "hospital", codes).groupBy("hospital").agg(
        F.max_by(F.struct("ods_code", "is_open"), "prefix_length").alias("owner")
    )
    ends = successor_closure(status, succession).select(F.col("ods_code").alias("_closed"), "final_code")
    found = owners.join(ends, (F.col("owner.ods_code") == F.col("_closed")) & ~F.col("owner.is_open"), "left")
    return found.select("hospital", F.coalesce("final_code", "owner.ods_code").alias("trust"))


def present_day_fact(lines: DataFrame, bnf_map: DataFrame, trusts: DataFrame) -> DataFrame:
    """Lines summed per month, present trust and present product.

    ``trusts`` comes from ``present_trusts`` for all hospital codes of the lines.
    """
    trusts = bounded_broadcast(settle(trusts))
    lines = with_present_code(lines, bnf_map)
    lines = lines.join(trusts, lines["hospital_trust_code"] == trusts["hospital"], "left")
    grouped = lines.groupBy("month", F.coalesce("trust", "hospital_trust_code").alias("trust_code"), F.col("product").alias("bnf_code"))
    return grouped.agg(F.count("*").alias("lines"), *_sums("total_quantity", "total_items", "total_actual_cost"))


def cost_change_drivers(history: DataFrame, last_month: dt.date | None) -> DataFrame:
    """How each product's cost changed between two successive years, and how much of it comes from volume and from price.

    ``history`` comes from ``product_history``; the later year ends with
    ``last_month``. The volume effect is what the change in quantity would have
    cost at the earlier price, and the price effect is the rest. Both need a
    quantity in each year.
    """
    after = F.col("month") > F.add_months(F.lit(last_month).cast("date"), -12)
    rows = history.where(F.col("month") > F.add_months(F.lit(last_month).cast("date"), -24)).withColumn("after", after)

    def total(column: str, when, kind: str, name: str):
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast(kind).alias(name)

    years = rows.groupBy("bnf_code").agg(
        F.max("bnf_name").alias("bnf_name"),
        F.when(F.min("after"), "new").when(~F.max("after"), "gone").otherwise("continued").alias("status"),
        total("quantity", ~F.col("after"), "double", "quantity_before"), total("quantity", F.col("after"), "double", "quantity_after"),
        total("actual_cost", ~F.col("after"), MONEY, "cost_before"), total("actual_cost", F.col("after"), MONEY, "cost_after"),
    )
    change = (F.col("cost_after") - F.col("cost_before")).cast(MONEY)
    both = (F.col("quantity_before") > 0) & (F.col("quantity_after") > 0)
    volume = (F.col("quantity_after") - F.col("quantity_before")) * F.col("cost_before").cast("double") / F.col("quantity_before")
    years = years.withColumn("cost_change", change).withColumn("volume_effect", F.when(both, volume))
    return years.withColumn("price_effect", F.col("cost_change").cast("double") - F.col("volume_effect"))


def trust_cost_standing(fact: DataFrame, trusts: DataFrame) -> DataFrame:
    """Each month, every trust's cost against what its products cost all trusts on average, and its place among them.

    ``fact`` comes from ``present_day_fact``; ``trusts`` has the ``ods_code`` of
    the trusts to compare. A trust at percentile 90 has a higher ratio than nine
    tenths of the others.
    """
    rows = fact.join(trusts.select(F.col("ods_code").alias("trust_code")).distinct(), "trust_code", "left_semi")
    rows = settle(rows.where("items is not null and actual_cost is not null").select("month", "trust_code", "bnf_code", "items", "actual_cost"))
    prices = rows.groupBy("month", "bnf_code").agg(F.sum("items").alias("_items"), F.sum("actual_cost").cast("double").alias("_cost"))
    prices = prices.where("_items > 0").select("month", "bnf_code", (F.col("_cost") / F.col("_items")).alias("price"))
    monthly = rows.join(prices, ["month", "bnf_code"]).groupBy("month", "trust_code").agg(
        F.sum("actual_cost").cast(MONEY).alias("actual_cost"), F.sum(F.col("items") * F.col("price")).alias("expected_cost")
    )
    ratio = F.when(F.col("expected_cost") > 0, F.round(F.col("actual_cost").cast("double") / F.col("expected_cost"), 6))
    compared = Window.partitionBy("month", F.col("cost_ratio").isNull())
    below = F.rank().over(compared.orderBy("cost_ratio")) - 1
    others = F.count("*").over(compared) - 1
    place = F.when(F.col("cost_ratio").isNotNull(), F.coalesce(F.try_divide(100.0 * below, others), F.lit(0.0)))
    return monthly.withColumn("cost_ratio", ratio).withColumn("percentile", place)
