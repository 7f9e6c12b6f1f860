"""Readers for the input tables.

Each input is one table under a data folder: ``<folder>/<name>.parquet``. The
format defaults to Parquet; any Spark file format can be named instead.
"""

from __future__ import annotations

from urllib.parse import unquote

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.sources import schemas


def table_location(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_location(data_dir, name, fmt))


@dataclass(frozen=True)
class Sources:
    """Raw dispensing lines and the three product dictionaries."""

    raw_rx: DataFrame
    bnf: DataFrame
    bnf_map: DataFrame
    vmp: DataFrame


def read_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Sources:
    """Scan the raw facts and the product dictionaries with declared schemas."""
    return Sources(
        raw_rx=read_table(spark, data_dir, "hospital_rx", schemas.RAW_RX, fmt),
        bnf=read_table(spark, data_dir, "bnf", schemas.BNF, fmt),
        bnf_map=read_table(spark, data_dir, "bnf_map", schemas.BNF_MAP, fmt),
        vmp=read_table(spark, data_dir, "vmp", schemas.VMP, fmt),
    )


def read_organisations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """A full snapshot of the organisation table, extra columns kept.

    The columns the reports rely on must be present with their expected types;
    ``operational_closed_date`` may be a date or either kind of timestamp.
    """
    ods = read_table(spark, data_dir, "ods", None, fmt)
    types = dict((f.name, f.dataType) for f in ods.schema.fields)
    for name, expected in schemas.ODS_REQUIRED.items():
        if name not in types:
            raise ValueError(f"organisation table lacks column {name}")
        if types[name] != expected:
            raise ValueError(f"organisation column {name} is {types[name].simpleString()}, expected {expected.simpleString()}")
    if "operational_closed_date" not in types:
        raise ValueError("organisation table lacks column operational_closed_date")
    if not isinstance(types["operational_closed_date"], (T.DateType, T.TimestampType, T.TimestampNTZType)):
        raise ValueError("operational_closed_date must be a date or timestamp")
    return ods


def read_requests(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "report_requests", schemas.REPORT_REQUESTS, fmt)


def read_landing_listing(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The listing of the landing folder as a table of object names, sizes and times."""
    return read_table(spark, data_dir, "landing_files", schemas.LANDING_FILES, fmt)


def list_landing_files(spark: SparkSession, root: str, prefix: str = "landing/hosp-rx/", filled: bool = False) -> DataFrame:
    """Names of the files under ``<root>/<prefix>``, as object names starting with ``prefix``.

    Only names are listed, never contents: Spark's file index lists the folder
    and ``inputFiles`` returns every file in it, zero-byte uploads included
    (scanning the files would skip empty ones). Hidden files (``_``, ``.``)
    are not listed. A missing folder lists nothing. With ``filled``, files
    without content are left out.
    """
    location = f"{root.rstrip('/')}/{prefix.strip('/')}"
    try:
        found = spark.read.format("binaryFile").load(location)
        files = [r["path"] for r in found.where("length > 0").select("path").collect()] if filled else found.inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        files = []
    names = sorted(prefix.rstrip("/") + "/" + unquote(f.rstrip("/").rsplit("/", 1)[-1]) for f in files)
    return spark.createDataFrame([(n,) for n in names], "name string")
