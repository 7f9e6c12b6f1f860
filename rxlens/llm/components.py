"""Connected components of an undirected graph, as rounds of joins and aggregations.

Every round points each node at the smallest node in its neighbourhood, first
from its larger neighbours and then from its smaller ones (the large-star and
small-star steps of Kiveris et al., 2014), until every component is one star.
Neighbourhoods are only ever reduced to their minimum, so a node of any degree
costs one partial row per task. Each step is written as a table, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.plans.broadcast import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b`` of one type. Repeated edges and
    self-links do no harm, edges with a null end are ignored, and nodes without
    an edge to another node are not returned.
    """
    links = settle(_ordered(edges.where("a is not null and b is not null")))
    seen = _print_of(links)
    while seen[0]:
        links = settle(_star(_star(links, larger=True), larger=False))
        now = _print_of(links)
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it can see."""
    if larger:
        near = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            links.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = near.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        near = links.select(F.col("high").alias("u"), F.col("low").alias("v"))
        smallest = near.groupBy("u").agg(F.min("v").alias("m"))
        moved = near.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _ordered(moved)


def _print_of(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when any of them does."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
    return tuple(row)
