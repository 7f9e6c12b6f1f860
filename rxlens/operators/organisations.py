"""Organisation status, succession and selection options.

Organisations are a snapshot dimension (thousands of rows), so these operators
are small jobs; they feed the scope of the large fact through joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions.text import trust_label


def normalise_dates(df: DataFrame) -> DataFrame:
    """Reduce every timestamp column to its calendar date, chosen by type, not name."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.col(field.name).cast("date").alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def with_closed_date(ods: DataFrame) -> DataFrame:
    """Adds ``closed_date`` (earlier non-null closing date) and ``successors`` (never null)."""
    return ods.withColumns(
        {
            "closed_date": F.least(
                F.col("legal_closed_date").cast("date"), F.col("operational_closed_date").cast("date")
            ),
            "successors": F.coalesce(F.col("ultimate_successors"), F.array().cast("array<string>")),
        }
    )


def organisation_status(ods: DataFrame) -> DataFrame:
    s = with_closed_date(ods)
    return s.select(
        "ods_code", "ods_name", "closed_date",
        F.col("closed_date").isNull().alias("is_open"),
        F.size("successors").cast("int").alias("successor_count"),
    )


def open_orgs(status: DataFrame) -> DataFrame:
    """Rows with no closing date; any date, even a future one, means closed."""
    return status.where(F.col("closed_date").isNull())


def closed_orgs(status: DataFrame) -> DataFrame:
    return status.where(F.col("closed_date").isNotNull())


def open_codes(status: DataFrame) -> DataFrame:
    return open_orgs(status).select("ods_code").distinct()


def successor_map(status: DataFrame) -> DataFrame:
    """Closed code to the successor credited with its dispensing: the last one listed.

    When repeated rows of a code disagree, the greatest candidate wins.
    """
    candidates = closed_orgs(status).select(
        "ods_code", F.try_element_at("successors", F.lit(-1)).alias("candidate")
    )
    return (
        candidates.where(F.col("candidate").isNotNull())
        .groupBy(F.col("ods_code").alias("predecessor"))
        .agg(F.max("candidate").alias("successor"))
    )


def open_org_names(status: DataFrame) -> DataFrame:
    """One display name per open code: the greatest of its names."""
    return open_orgs(status).groupBy("ods_code").agg(F.max("ods_name").alias("ods_name"))


def hierarchy_options(status: DataFrame) -> DataFrame:
    """Regions, and care boards within regions, on offer among open organisations."""
    o = open_orgs(status)
    regions = o.where(F.col("region").isNotNull()).select(
        F.lit("region").alias("level"), F.col("region"), F.col("region").alias("value")
    )
    icbs = o.where(F.col("icb").isNotNull()).select(F.lit("icb").alias("level"), F.col("region"), F.col("icb").alias("value"))
    return regions.unionByName(icbs).distinct()


def trust_options(status: DataFrame) -> DataFrame:
    o = open_orgs(status).select("region", "icb", "ods_code", "ods_name").distinct()
    return o.withColumn("label", trust_label("ods_name", "ods_code"))


def successor_edges(status: DataFrame, earliest_month) -> DataFrame:
    """(predecessor, successor, closed_date) for closed rows that closed on or after the first month.

    ``earliest_month`` is a Column or a date; a closed organisation that closed
    before the data begins cannot carry any of it and is never added to a scope.
    """
    closed = closed_orgs(status).where(F.col("closed_date") >= earliest_month)
    return closed.select(
        F.col("ods_code").alias("predecessor"),
        F.explode("successors").alias("successor"),
        "closed_date",
    ).where(F.col("successor").isNotNull())


def predecessor_edges(status: DataFrame, earliest_month) -> DataFrame:
    edges = successor_edges(status, earliest_month).distinct()
    credited = successor_map(status).select(
        F.col("predecessor").alias("_p"), F.col("successor").alias("_s")
    )
    joined = edges.join(
        credited, (edges["predecessor"] == credited["_p"]) & (edges["successor"] == credited["_s"]), "left"
    )
    return joined.select(
        F.col("successor").alias("successor_code"),
        F.col("predecessor").alias("predecessor_code"),
        "closed_date",
        F.col("_p").isNotNull().alias("credited"),
    )
