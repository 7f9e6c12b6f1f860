"""Small hand-made input tables covering the awkward cases, one row per case.

All codes, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from rxlens.sources import schemas

D = dt.date

ODS = [
    # code, name, region, icb, legal closed, operational closed, successors
    ("RAA", "Alpha", "North", "N1", None, None, None),
    ("RAA1", "Alpha Annex", "North", "N1", None, None, []),
    ("RBB", "Beta", "North", "N2", None, None, []),
    ("RCC", "Gamma", "South", "S1", None, None, []),
    ("RHH", "Theta", None, None, None, None, []),
    ("RDD", "Delta", "North", "N1", D(2020, 6, 1), dt.datetime(2020, 3, 31), ["RAA"]),
    ("REE", "Epsilon", "South", "S1", None, dt.datetime(2019, 1, 1), ["RAA", "RCC"]),
    ("RFF", "Phi", "North", "N2", D(2018, 12, 31), None, ["RBB"]),
    ("RGG", "Eta", "South", "S1", D(2021, 1, 1), None, None),
]
ODS_DDL = (
    "ods_code string, ods_name string, region string, icb string, legal_closed_date date, "
    "operational_closed_date timestamp_ntz, ultimate_successors array<string>"
)

BNF = [
    ("0407020Q0AAABAB", "Morph 10mg", "04", "CNS"),
    ("0407020Q0BBACAB", "Brand M 10mg", "04", "CNS"),
    ("0103050P0AAAAAA", "Omep 20mg", "01", "Gastro"),
    ("0103050X0AAAAAA", "Omep 20mg", "01", "Gastro"),
    ("21010000101", None, "21", None),
]

BNF_MAP = [
    ("0103050X0AAAAAA", "0103050P0AAAAAA "),
    ("0103050Y0AAAAAA", "0103050P0AAAAAA"),
]

VMP = [
    (1, "Morph", "0407020Q0AAABAB", "Schedule 2"),
    (2, "Omep", "0103050P0AAAAAA", "No Controlled Drug Status"),
]


def _rx(period, code, name, hospital, qty, items, cost):
    return (period, code, name, hospital, None if qty is None else float(qty), items, None if cost is None else Decimal(cost))


RAW_RX = [
    _rx(201812, "0407020Q0AAABAB", "MORPH", "RAA", 10, 1, "10.00"),
    _rx(201901, "0407020Q0AAABAB", "MORPH", "RAA", 20, 2, "20.00"),
    _rx(201902, "0407020Q0AAABAB", "MORPH", "RAA", 30, 3, "30.00"),
    _rx(201902, "0407020Q0AAABAB", "MORPH TABS", "RAA", 10, 1, "10.00"),
    _rx(201903, "21010000101", None, "RCC", 110, 11, "999.00"),
    _rx(201905, "0407020Q0AAABAB", "MORPH", "RDD", 40, 4, "40.00"),
    _rx(201905, "0407020Q0AAABAB", "MORPH", "RDD01", 50, 5, "50.00"),
    _rx(201905, "0407020Q0AAABAB", "MORPH", "REE", 60, 6, "60.00"),
    _rx(201905, "0407020Q0BBACAB", "BRAND M", "RAA12", 70, 7, "1234.50"),
    _rx(201905, "0103050P0AAAAAA", "OMEP", "RBB", 80, 8, "8.00"),
    _rx(201905, "0103050X0AAAAAA", "OMEP", "RBB", 90, 9, "9.00"),
    _rx(201905, "0103050Y0AAAAAA", "OMEP OLD", "RBB", 170, 17, "17.00"),
    _rx(201905, "9901010A0AAAAAA", "NO CHAPTER", "RAA", 120, 12, "12.00"),
    _rx(201905, "0407020Q0AAABAB", "MORPH", "RFF", 130, 13, "13.00"),
    _rx(201905, "0407020Q0AAABAB", "MORPH", "RGG", 140, 14, "14.00"),
    _rx(201905, "0407020Q0AAABAB", "MORPH", None, 150, 15, "15.00"),
    _rx(201905, "0101010A0AAAAAA", "NO COST", "RHH", None, None, None),
]

LANDING = [
    ("landing/hosp-rx/HOSP_RX_MONTHLY_201904.csv", 10, dt.datetime(2019, 6, 1)),
    ("landing/hosp-rx/HOSP_RX_MONTHLY_201905.csv", 10, dt.datetime(2019, 7, 1)),
    ("landing/hosp-rx/HOSP_RX_MONTHLY_201906.csv.bak", 10, dt.datetime(2019, 8, 1)),
]

REQUESTS_DDL = (
    "request_id bigint, requested_at timestamp, regions array<string>, icbs array<string>, trusts array<string>, "
    "start_date date, end_date date, top_n int, sort_by string, cd_categories array<string>, "
    "chapters array<string>, bnf_names array<string>"
)
REQUESTS = [
    # nothing selected, default window, by cost
    (1, dt.datetime(2025, 1, 1), None, [], None, None, None, 20, "Cost", None, None, None),
    # trust RAA (absorbs RDD and REE), by items
    (2, dt.datetime(2025, 1, 1), [], [], ["RAA"], None, None, 5, "Items", [], [], []),
    # trust RBB only: a single display name
    (3, dt.datetime(2025, 1, 1), [], [], ["RBB"], None, None, 5, "Cost", [], [], []),
    # stale choices: a region not on offer and a closed trust fall away, leaving the ICB
    (4, dt.datetime(2025, 1, 1), ["Nowhere"], ["N1"], ["RDD"], D(2019, 1, 15), D(2019, 5, 1), 10, "Cost",
     ["Schedule 2", "Not a category"], ["CNS"], ["Nothing like it"]),
]


def write_edge_tables(spark: SparkSession, folder: str, raw_rows=None, vmp_rows=None, landing_rows=None) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {
        "hospital_rx": (RAW_RX if raw_rows is None else raw_rows, schemas.RAW_RX),
        "bnf": (BNF, schemas.BNF),
        "bnf_map": (BNF_MAP, schemas.BNF_MAP),
        "vmp": (VMP if vmp_rows is None else vmp_rows, schemas.VMP),
        "ods": (ODS, ODS_DDL),
        "landing_files": (LANDING if landing_rows is None else landing_rows, schemas.LANDING_FILES),
        "report_requests": (REQUESTS, REQUESTS_DDL),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
