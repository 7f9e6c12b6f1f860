"""Following links in a functional graph (each node has at most one outgoing link).

Used for chains of product-code changes and of organisation successions. Each
walk is one row; every round advances all unfinished walks by one link through
an equi-join with the link table and stops a walk at a node with no link or at
the first repeated node. Rounds run until no walk is active. Lineage is cut by
``checkpoint()`` every few rounds so long chains do not build a deep plan; the
checkpoint folder is the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.session import checkpoint_root

CHECKPOINT_EVERY = 4


def follow_links(links: DataFrame) -> DataFrame:
    """Walk from every source node of ``links`` (columns ``src``, ``dst``).

    Returns ``start``, ``final`` (null when the walk is cyclic), ``hops`` (links
    followed, up to the first repeat for cycles) and ``cyclic``.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = links.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"))
    walks = links.select(
        F.col("src").alias("start"),
        F.col("src").alias("current"),
        F.array(F.col("src")).alias("path"),
        F.lit(0).alias("hops"),
        F.lit(False).alias("done"),
        F.lit(False).alias("cyclic"),
    )
    rounds = 0
    while True:
        active = walks.where(~F.col("done"))
        if active.isEmpty():
            break
        finished = walks.where(F.col("done"))
        stepped = active.join(edges, active["current"] == edges["_src"], "left")
        nxt = F.col("_dst")
        ended = nxt.isNull()
        repeat = F.array_contains("path", nxt)
        stepped = stepped.select(
            "start",
            F.when(ended | repeat, F.col("current")).otherwise(nxt).alias("current"),
            F.when(ended | repeat, F.col("path")).otherwise(F.array_append("path", nxt)).alias("path"),
            F.when(ended, F.col("hops")).otherwise(F.col("hops") + 1).alias("hops"),
            (ended | repeat).alias("done"),
            F.coalesce(~ended & repeat, F.lit(False)).alias("cyclic"),
        )
        walks = finished.unionByName(stepped)
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            walks = walks.checkpoint()
    return walks.select(
        "start",
        F.when(F.col("cyclic"), F.lit(None)).otherwise(F.col("current")).alias("final"),
        F.col("hops").cast("int").alias("hops"),
        "cyclic",
    )
