"""The table store: the stored fact and organisation tables under one folder.

Tables are Parquet folders. The fact is partitioned by month so that month
filters prune whole folders, and so that single months can be replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.session import shuffles_freed
from rxlens.sources import schemas

FACT_TABLE = "prescribing"
ODS_TABLE = "ods_mapping"
STATE_TABLE = "refresh_state"


def table_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def materialise(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Replace a stored table in full."""
    writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        writer.save(location)


def write_fact(fact: DataFrame, store: str) -> None:
    """Replace the stored fact, one folder per month.

    ``fact`` should come ranged by month (``fact.build_fact_by_month``), so that
    each write task holds a contiguous slice of months and writes about one
    file, instead of every task writing a small file into every month folder.
    """
    materialise(fact, table_path(store, FACT_TABLE), ["month"])


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a table folder exists, even one written with no rows.

    A declared schema makes Spark resolve the path without inferring a schema
    from files, so an empty table still counts as present.
    """
    try:
        spark.read.format("parquet").schema("_present string").load(location).schema
        return True
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            return False
        raise


def tables_present(spark: SparkSession, store: str) -> bool:
    """Whether both stored tables exist and can be read."""
    return path_exists(spark, table_path(store, ODS_TABLE)) and fact_present(spark, store)


def fact_present(spark: SparkSession, store: str) -> bool:
    return path_exists(spark, table_path(store, FACT_TABLE))


def read_fact(spark: SparkSession, store: str) -> DataFrame:
    """The stored fact with its declared schema and column order."""
    df = spark.read.format("parquet").schema(schemas.PRESCRIBING).load(table_path(store, FACT_TABLE))
    return df.select(*schemas.FACT_COLUMNS)


def read_ods_mapping(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.format("parquet").load(table_path(store, ODS_TABLE))


def stored_month(spark: SparkSession, store: str) -> str | None:
    """Last stored month as YYYYMM text; None when missing, empty or unreadable."""
    try:
        row = read_fact(spark, store).agg(F.date_format(F.max("month"), "yyyyMM").alias("m")).first()
    except Exception:
        return None
    return None if row is None else row["m"]


def mark_refresh(spark: SparkSession, store: str, landed: str | None, complete: bool) -> None:
    """Record a refresh as started (``complete`` false) or finished, replacing the previous mark."""
    state = spark.createDataFrame([(landed, complete)], "landed_month string, complete boolean")
    materialise(state.coalesce(1), table_path(store, STATE_TABLE))


def refresh_complete(spark: SparkSession, store: str) -> bool:
    """Whether no refresh of the store was cut short. A store without a mark was written whole."""
    location = table_path(store, STATE_TABLE)
    if not path_exists(spark, location):
        return True
    row = spark.read.schema("landed_month string, complete boolean").parquet(location).first()
    return bool(row is not None and row["complete"])
