"""Each query with expected-rows SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from rxlens import jobs
from tests import oracle

NAMES = sorted(f[:-4] for f in os.listdir(oracle.SQL_DIR) if f.endswith(".sql"))
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = oracle.duckdb_rows(data_dir, oracle.expected_sql(name))
    diff = oracle.compare(df.columns, got, ref_cols, ref_rows)
    assert diff is None, diff
