"""Compare a query's rows with expected-rows SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["hospital_rx", "bnf", "bnf_map", "vmp", "ods", "landing_files", "report_requests"]
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "rxlens", "sql")


def expected_sql(name: str) -> str | None:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return f.read()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.quantize(decimal.Decimal("0.00001"))))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).quantize(decimal.Decimal("0.00001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def compare(spark_cols, spark_rows, ref_cols, ref_rows) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a, b = as_multiset(spark_rows), as_multiset(ref_rows)
    if a == b:
        return None
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return f"rows differ ({sum(a.values())} vs {sum(b.values())}); only in query: {only_a}; only in SQL: {only_b}"
