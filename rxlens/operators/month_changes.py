"""Finding the months whose figures have changed, whatever their names or dates say.

A restated month does not announce itself: the newest landed month stays the
same. So the stored fact is compared with a fresh build, month by month, as
multisets of rows. Grouping puts both sides of each row next to one another; no
row is looked up in the other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.functions.codes import NO_CD_STATUS

# Quantities are sums of doubles, whose last digits depend on the order of adding.
TOLERANCE = 1e-9
_NAMES = ["bnf_name", "bnf_code", "bnf_chapter", "hospital", "cd_category"]


def _alike(x: Column, y: Column) -> Column:
    near = F.abs(x - y) <= TOLERANCE * F.greatest(F.abs(x), F.abs(y))
    return F.when(x.isNull() | y.isNull(), x.isNull() & y.isNull()).otherwise(near)


def month_changes(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per month of either fact: month, action, and the month's items and cost in both.

    ``stored`` is a fact, and ``lines`` are the classified lines of the current
    one. ``action`` is ``added`` or ``removed`` where only the current or only the
    stored fact has the month, ``changed`` where their rows differ, else
    ``unchanged``. Repeated rows count, their order does not, and quantities may
    differ by a billionth.

    Products and hospitals are compared by a 128-bit hash of their names, and
    each line and stored row is shuffled once: rows that could be equal are in
    the same task from then on.
    """
    shown = F.coalesce("_raw_category", F.lit(NO_CD_STATUS)).alias("cd_category")
    measures = ["quantity", "items", "actual_cost"]
    current = lines.withColumnsRenamed({f"total_{c}": c for c in measures}).select("month", *_NAMES[:-1], shown, F.col("_raw_category").isNull().alias("_part"), *measures)
    sides = [_hashed(stored, F.monotonically_increasing_id()), _hashed(current, F.when(F.col("_part"), -1).otherwise(-2).cast("bigint"))]
    both = sides[0].unionByName(sides[1]).repartition("_a", "_b")

    # A stored row has a number of its own; lines add up to at most two rows that look the same.
    sums = [F.sum("quantity").alias("quantity"), F.sum("items").cast("bigint").alias("items"), F.sum("actual_cost").cast("decimal(28,5)").alias("actual_cost")]
    rows = both.groupBy("month", "_a", "_b", "_row").agg(*sums)
    side = {"stored": F.col("_row") >= 0, "current": F.col("_row") < 0}
    of = lambda name, value: F.when(side[name], value)
    groups = rows.groupBy("month", "_a", "_b", "items", "actual_cost").agg(
        *[F.count(of(name, F.lit(1))).alias(name) for name in side],
        *[F.count(of(name, F.col("quantity"))).alias(f"{name}_known") for name in side],
        *[pick(of(name, F.col("quantity"))).alias(f"{name}_{end}") for name in side for end, pick in (("least", F.min), ("most", F.max))],
    )
    # With equal counts of no more than two, the least and the greatest are all there are.
    same = (F.col("stored") == F.col("current")) & (F.col("stored_known") == F.col("current_known"))
    for end in ("least", "most"):
        same = same & _alike(F.col(f"stored_{end}"), F.col(f"current_{end}"))

    def total(column: str, name: str, kind: str) -> Column:
        return F.sum(F.when(F.col(name) > 0, F.col(column) * F.col(name))).cast(kind).alias(f"{name}_{'items' if column == 'items' else 'cost'}")

    months = groups.withColumn("_same", same).groupBy("month").agg(
        *[F.max(F.col(name) > 0).alias(f"_{name}") for name in side],
        F.min("_same").alias("_same"),
        *[total("items", name, "bigint") for name in side],
        *[total("actual_cost", name, "decimal(38,5)") for name in side],
    )
    action = F.when(~F.col("_stored"), "added").when(~F.col("_current"), "removed").when(F.col("_same"), "unchanged").otherwise("changed")
    return months.select("month", action.alias("action"), "stored_items", "current_items", "stored_cost", "current_cost")


def _hashed(rows: DataFrame, row: Column) -> DataFrame:
    """Rows with their names as two hashes, in which a null differs from any text."""
    names = [value for c in _NAMES for value in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *names).alias(name) for seed, name in enumerate(("_a", "_b"))]
    return rows.select("month", *hashes, row.alias("_row"), "quantity", "items", F.col("actual_cost").cast("decimal(28,5)").alias("actual_cost"))
