"""Loading the monthly CSV files that have landed.

A month can land more than once: a restated file carries a version (``_v2``) and
replaces the earlier ones whole. Lines that do not fit the columns are set aside
with the name of their file, so that one bad line never stops a load and never
gets lost.

A file whose quoted names hold line breaks has to be read as one piece. All
others are split over many tasks, so a look at the quotes decides for each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rxlens.sources.schemas import RAW_RX
from rxlens.sources.tables import list_landing_files

# Month and version (none for the first file) of a monthly file's name.
VERSION_PATTERN = r"_(\d{6})(?:_v(\d+))?\.csv\z"
UNREADABLE = "unreadable_line"
# Text that stands for an unquoted empty value while reading, so that a quoted one stays an empty text.
_NULL = "\x00"

CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _with_text(*names: str) -> StructType:
    return StructType([*RAW_RX.fields, *[StructField(name, StringType()) for name in names]])


def files_that_count(names: DataFrame) -> DataFrame:
    """The newest version of each month's file: name, month_text, version. Other names are left out."""
    month, version = (F.regexp_extract("name", VERSION_PATTERN, i) for i in (1, 2))
    files = names.select("name", month.alias("month_text"), F.coalesce(version.try_cast("int"), F.lit(1)).alias("version"))
    newest = Window.partitionBy("month_text").orderBy(F.desc("version"), "name")
    return files.where("month_text <> ''").withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place")


def read_landed_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    """The lines of monthly CSV files with a header: the raw columns, ``source_file`` and ``unreadable_line``.

    Values come back exactly as written: white space, line breaks and quotes in
    names are kept, an unquoted empty value is null and a quoted one an empty
    text. A line that does not fit the columns is in ``unreadable_line``, which
    is null for all others.
    """
    schema = _with_text(UNREADABLE)
    if not locations:
        return spark.createDataFrame([], _with_text(UNREADABLE, "source_file"))
    file = F.col("_metadata.file_name").alias("source_file")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    text = spark.read.option("lineSep", "\n").text(locations)
    broken = {r["path"] for r in text.where(quotes % 2 == 1).select(F.col("_metadata.file_name").alias("path")).distinct().collect()}

    parts = []
    for whole in (False, True):
        chosen = [p for p in locations if (p.rsplit("/", 1)[-1] in broken) == whole]
        if chosen:
            reader = spark.read.schema(schema).options(header=True, lineSep="\n", multiLine=whole, nullValue=_NULL, **CSV_OPTIONS)
            reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE)
            parts.append(reader.csv(chosen).select(*schema.names, file))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def load_landed_files(spark: SparkSession, root: str, prefix: str, table: str, quarantine: str) -> DataFrame:
    """Replace ``table`` with the lines of all months that have landed under ``<root>/<prefix>``, and return it.

    Unreadable lines, with their file names and what could be read of them,
    replace ``quarantine``. Files still without content are uploads in progress
    and are ignored.
    """
    names = files_that_count(list_landing_files(spark, root, prefix, filled=True))
    folder = f"{root.rstrip('/')}/{prefix.strip('/')}"
    lines = read_landed_files(spark, sorted(f"{folder}/{r['name'].rsplit('/', 1)[-1]}" for r in names.collect()))
    lines.where(F.col(UNREADABLE).isNotNull()).write.mode("overwrite").parquet(quarantine)
    lines.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE).write.mode("overwrite").parquet(table)
    return spark.read.schema(_with_text("source_file")).parquet(table)
