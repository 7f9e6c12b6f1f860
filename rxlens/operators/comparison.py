"""Fair comparison of trusts: which ones dispense alike, and what switching to generics would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.codes import generic_code
from rxlens.operators.profiles import most_alike
from rxlens.plans.broadcast import settle

# Characters of a product code that name its chemical substance.
CHEMICAL = 9
# Trusts of a block, on average: two blocks of profiles fit in a task.
BLOCK_TRUSTS = 8_000


def trust_peers(lines: DataFrame, matched: DataFrame, n: int = 10) -> DataFrame:
    """For each trust, the ``n`` others whose mix of chemicals is most like its own, with both costs per item.

    ``lines`` are classified lines, and ``matched`` pairs each trust with the
    hospitals in its scope. Likeness is the cosine between the trusts' items per
    chemical. Trusts are dealt into blocks, and each two blocks meet in one task,
    which compares their trusts and passes on only the best peers of each.
    """
    chemical = F.substring("bnf_code", 1, CHEMICAL).alias("chemical")
    sums = [F.sum("total_items").alias("items"), F.sum("total_actual_cost").alias("cost")]
    per_hospital = lines.groupBy("hospital", chemical).agg(*sums)
    use = per_hospital.join(matched, "hospital").groupBy("trust", "chemical").agg(F.sum("items").alias("items"), F.sum("cost").alias("cost"))
    use = settle(use)

    per_item = F.try_divide(F.sum("cost").cast("double"), F.sum("items").cast("double"))
    costs = use.groupBy("trust").agg(per_item.alias("cost_per_item"))
    index = use.where("items > 0").select("trust", "chemical", "items")
    blocks = 1 + costs.count() // BLOCK_TRUSTS
    block = F.pmod(F.xxhash64("trust"), F.lit(blocks)).cast("int")
    # Profiles in order of their chemicals take far less room on their way.
    dealt = index.sortWithinPartitions("chemical", "trust").select(
        "*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("met")
    )
    meeting = dealt.withColumns({"one": F.least("block", "met"), "other": F.greatest("block", "met")}).drop("met")
    pairs = meeting.groupBy("one", "other").applyInArrow(lambda rows: most_alike(rows, n), "trust string, peer string, similarity double")

    best = Window.partitionBy("trust").orderBy(F.desc("similarity"), "peer")
    ranked = pairs.withColumn("peer_rank", F.row_number().over(best)).where(F.col("peer_rank") <= n)
    ranked = ranked.join(costs, "trust").join(costs.select(F.col("trust").alias("peer"), F.col("cost_per_item").alias("peer_cost_per_item")), "peer")
    return ranked.select(
        F.col("trust").alias("ods_code"), "peer_rank", F.col("peer").alias("peer_code"), "similarity", "cost_per_item", "peer_cost_per_item"
    )


def generic_switch_savings(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """What each hospital's branded products would have cost less at the unit price of their generic equivalents.

    ``fact`` holds the fact rows to judge, and ``labels`` the display name of
    every hospital code. The unit price of a generic comes from its own rows at
    all hospitals. Where brands were cheaper, the saving is negative.
    """
    rows = fact.where("quantity is not null and actual_cost is not null").withColumnRenamed("actual_cost", "cost")
    rows = rows.withColumn("generic_code", generic_code("bnf_code"))
    sums = [F.sum("quantity").alias("quantity"), F.sum("cost").cast("decimal(38,5)").alias("cost")]
    is_generic = F.col("bnf_code") == F.col("generic_code")
    rows = settle(rows.groupBy("hospital", "generic_code", is_generic.alias("generic")).agg(*sums))

    prices = rows.where("generic").groupBy("generic_code").agg(*sums).where("quantity > 0")
    prices = prices.select("generic_code", (F.col("cost").cast("double") / F.col("quantity")).alias("unit_cost"))
    brands = rows.where("not generic").join(labels.select("hospital", "display"), "hospital").groupBy("display", "generic_code").agg(*sums)
    brands = brands.withColumnsRenamed({"quantity": "brand_quantity", "cost": "brand_cost"})
    saving = F.col("brand_cost").cast("double") - F.col("brand_quantity") * F.col("unit_cost")
    return brands.join(prices, "generic_code").select(
        F.col("display").alias("hospital"), "generic_code", "brand_quantity", "brand_cost", "unit_cost", saving.alias("saving")
    )
