"""Declared schemas of the inputs.

Raw dispensing lines and the three product dictionaries are read with these
schemas so that a drifted upstream type fails at read time instead of silently
changing sums. Organisations are read as they are, because later snapshots may
add columns that must pass through.
"""

from pyspark.sql import types as T

RAW_RX = T.StructType(
    [
        T.StructField("period", T.IntegerType()),
        T.StructField("bnf_code", T.StringType()),
        T.StructField("bnf_name", T.StringType()),
        T.StructField("hospital_trust_code", T.StringType()),
        T.StructField("total_quantity", T.DoubleType()),
        T.StructField("total_items", T.LongType()),
        T.StructField("total_actual_cost", T.DecimalType(18, 5)),
    ]
)

BNF = T.StructType(
    [
        T.StructField("presentation_code", T.StringType()),
        T.StructField("presentation", T.StringType()),
        T.StructField("chapter_code", T.StringType()),
        T.StructField("chapter", T.StringType()),
    ]
)

BNF_MAP = T.StructType(
    [
        T.StructField("former_bnf_code", T.StringType()),
        T.StructField("current_bnf_code", T.StringType()),
    ]
)

VMP = T.StructType(
    [
        T.StructField("vpid", T.LongType()),
        T.StructField("nm", T.StringType()),
        T.StructField("bnf_code", T.StringType()),
        T.StructField("controlinfo_cat", T.StringType()),
    ]
)

ODS_REQUIRED = {
    "ods_code": T.StringType(),
    "ods_name": T.StringType(),
    "region": T.StringType(),
    "icb": T.StringType(),
    "legal_closed_date": T.DateType(),
    "ultimate_successors": T.ArrayType(T.StringType()),
}

LANDING_FILES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("updated", T.TimestampType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("regions", T.ArrayType(T.StringType())),
        T.StructField("icbs", T.ArrayType(T.StringType())),
        T.StructField("trusts", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("sort_by", T.StringType()),
        T.StructField("cd_categories", T.ArrayType(T.StringType())),
        T.StructField("chapters", T.ArrayType(T.StringType())),
        T.StructField("bnf_names", T.ArrayType(T.StringType())),
    ]
)

PRESCRIBING = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("bnf_name", T.StringType()),
        T.StructField("bnf_code", T.StringType()),
        T.StructField("cd_category", T.StringType()),
        T.StructField("bnf_chapter", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("items", T.LongType()),
        T.StructField("actual_cost", T.DecimalType(28, 5)),
    ]
)

FACT_COLUMNS = [f.name for f in PRESCRIBING.fields]
