"""Requests that cover the same lines do not copy them."""

import datetime as dt

import pytest

from rxlens import jobs, workspace
from rxlens.sources import schemas
from tests import edge_tables

# Made up for the test: every request covers the whole country, each up to another day.
REQUESTS = [
    (i, dt.datetime(2025, 1, 1), [], [], [], dt.date(2019, 1, 1), dt.date(2024, 1, 1) + dt.timedelta(i), 1, "Cost", [], [], []) for i in range(60)
]
QUERIES = [
    "approx_trust_count",
    "report_pages_from_store",
    "request_report_summary",
    "request_reports_on_arrival",
    "request_top_products",
    "request_trust_breakdown",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_line_is_written_for_each_request(spark, scratch, monkeypatch, name):
    edge_tables.write_edge_tables(spark, scratch)
    requests = spark.createDataFrame(REQUESTS, schemas.REPORT_REQUESTS)
    requests.write.mode("overwrite").parquet(f"{scratch}/report_requests.parquet")
    written, settle = [], workspace.settle

    def counted(df):
        table = settle(df)
        written.append((table.columns, table.count()))
        return table

    monkeypatch.setattr(workspace, "settle", counted)
    assert {r["request_id"] for r in getattr(jobs, name)(spark, scratch).collect()} == set(range(60))
    # One row a request at most: its settings, its count or its best product.
    assert max(rows for _, rows in written) <= 60, written
