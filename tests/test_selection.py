"""A single selection gives the same answers as the saved request it equals, and literal filters."""

from __future__ import annotations

import datetime as dt

import pytest

from rxlens import jobs
from rxlens.operators import selection as sel
from rxlens.workspace import Workspace
from tests.edge_tables import write_edge_tables


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge-selection")))


def test_selection_report_matches_saved_request(spark, edge_dir):
    choice = sel.Selection(trusts=("RAA",), top_n=5, sort_by="Items")
    report = jobs.selection_report(spark, edge_dir, choice)
    got = [(r["rank"], r["bnf_name"]) for r in report["ranking"].orderBy("rank").collect()]
    assert got == [(1, "Morph 10mg"), (2, "Brand M 10mg")]
    lines = sorted(r["line"] for r in report["predecessors"].collect())
    assert lines == ["- Delta (closed: 31 March 2020)", "- Epsilon (closed: 1 January 2019)"]


def test_literal_filters_and_empty_lists(spark, edge_dir):
    ws = Workspace(spark, edge_dir)
    assert sel.selected_codes(ws.status).count() == 5
    assert {r["ods_code"] for r in sel.selected_codes(ws.status, regions=["North"], icbs=["N1"]).collect()} == {"RAA", "RAA1"}
    assert sel.selected_codes(ws.status, trusts=["RBB"]).count() == 1
    detail = ws.labelled
    assert sel.filter_products(detail).count() == detail.count()
    assert sel.filter_products(detail, categories=["Schedule 2"]).count() == 5
    fact = ws.fact()
    assert sel.in_date_range(fact, dt.date(2019, 2, 1), dt.date(2019, 3, 1)).count() == 2


def test_formatted_export(spark, edge_dir):
    top = jobs.top_by_cost(spark, edge_dir)
    out = sel.format_report(top).orderBy("rank").collect()
    assert out[0]["BNF Name"] == "Brand M 10mg"
    assert out[0]["Actual Cost"] == "£1,234.50"
    assert out[0]["Items"] == "7"
    label = sel.ranking_labels(top).orderBy("rank").first()["label"]
    assert label == "Brand M 10mg — £1,234.50 (7 items)"
