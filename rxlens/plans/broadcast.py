"""Broadcast a join side only when its size has been checked.

Dimension tables are left to Spark's own size-based choice
(``spark.sql.autoBroadcastJoinThreshold`` uses file sizes, an upper bound for a
scan). Sides derived from the large table, such as the set of hospital codes in
scope, carry a size estimate as large as that table, so Spark would shuffle the
large side to join them. For those, count the rows first and broadcast below a
bound; above it, leave the join to a shuffle with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.session import scratch_location, shuffles_freed

# Rows below which a derived key set is broadcast (a few tens of MB of short keys).
DEFAULT_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def settle(df: DataFrame) -> DataFrame:
    """Write a small, often-reused intermediate result as a table and read it back.

    Later plans start from the written table instead of re-deriving it, which
    keeps query plans small when one result feeds many joins, and lets work
    lost with an executor be re-read rather than recomputed. The table goes to
    a new folder under the session's shared ``spark.checkpoint.dir``; it is
    computed once (``DataFrame.checkpoint`` would compute it twice).
    """
    spark = df.sparkSession
    location = scratch_location(spark, "settled")
    with shuffles_freed(spark):
        df.write.mode("errorifexists").format("parquet").save(location)
    return spark.read.format("parquet").schema(df.schema).load(location)
