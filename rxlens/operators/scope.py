"""Organisation scope and the hospital-code prefix match.

A fact row belongs to an organisation when its hospital code starts with the
organisation code (a trust's sites carry the trust code plus digits). A prefix
test has no equality key, and testing every fact row against every code would
be a nested loop that grows with the fact. Instead the distinct hospital codes
(thousands, however large the fact) are expanded into their prefixes and
equi-joined to the scope codes; the fact is then filtered by an equality
semi-join on the matched codes, which Spark runs as a broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.codes import prefixes
from rxlens.operators.organisations import open_codes, open_orgs


def prefix_matches(values: DataFrame, value_col: str, codes: DataFrame, code_col: str = "ods_code") -> DataFrame:
    """Pairs of a distinct non-null value and each code that is a prefix of it.

    Output: ``value_col``, every column of ``codes`` and ``prefix_length``.
    Codes of any length match, the empty code included.
    """
    distinct_values = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    exploded = distinct_values.select(
        value_col, F.posexplode(prefixes(value_col)).alias("prefix_length", "_prefix")
    )
    return exploded.join(codes, exploded["_prefix"] == codes[code_col], "inner").drop("_prefix")


def widen_with_predecessors(selected: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Adds, per key group, every predecessor naming a selected code as a successor.

    ``selected`` has ``keys`` and ``ods_code``; ``edges`` has ``predecessor`` and
    ``successor``. A split organisation enters through any of its successors.
    Output: ``keys``, ``ods_code`` and ``via_successor`` (not itself selected).
    """
    sel = selected.select(*keys, "ods_code").distinct()
    links = edges.select("predecessor", "successor").distinct()
    added = links.join(sel.withColumnRenamed("ods_code", "successor"), "successor").select(
        *keys, F.col("predecessor").alias("ods_code")
    )
    both = sel.withColumn("_selected", F.lit(True)).unionByName(added.withColumn("_selected", F.lit(False)))
    return both.groupBy(*keys, "ods_code").agg((~F.max("_selected")).alias("via_successor"))


def scope_all(status: DataFrame, edges: DataFrame) -> DataFrame:
    """Every open code plus the closed organisations they absorbed."""
    return widen_with_predecessors(open_codes(status), edges, [])


def hospitals_in_scope(hospitals: DataFrame, scope: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct (keys..., hospital) where the hospital starts with a code of the key's scope.

    ``hospitals`` has a ``hospital`` column (a superset of the codes of interest is
    fine); ``scope`` has ``keys`` and ``ods_code``.
    """
    keys = keys or []
    matched = prefix_matches(hospitals, "hospital", scope.select(*keys, "ods_code"))
    return matched.select(*keys, "hospital").distinct()


def in_scope(facts: DataFrame, matched_hospitals: DataFrame, fact_col: str = "hospital") -> DataFrame:
    """Rows of ``facts`` whose hospital is one of ``matched_hospitals`` (counted once).

    ``matched_hospitals`` should already carry its broadcast decision
    (``bounded_broadcast``); a semi-join never repeats a fact row.
    """
    keys = matched_hospitals.select(F.col("hospital").alias("_matched"))
    return facts.join(keys, facts[fact_col] == keys["_matched"], "left_semi")


def level_scopes(status: DataFrame, edges: DataFrame) -> DataFrame:
    """Scopes of the whole country and of every region, care board and open trust: level, value, ods_code, via_successor."""
    levels = {"all": F.lit("all"), "region": F.col("region"), "icb": F.col("icb"), "trust": F.col("ods_code")}
    named = F.array(*[F.struct(F.lit(level).alias("level"), value.alias("value")) for level, value in levels.items()])
    selected = open_orgs(status).select("ods_code", F.inline(named)).where(F.col("value").isNotNull())
    return widen_with_predecessors(selected, edges, ["level", "value"])


def trust_scopes(status: DataFrame, edges: DataFrame) -> DataFrame:
    """For each open code T: T itself and the closed codes that name T as a successor."""
    trusts = open_codes(status).select(F.col("ods_code").alias("trust"), "ods_code")
    return widen_with_predecessors(trusts, edges, ["trust"])
