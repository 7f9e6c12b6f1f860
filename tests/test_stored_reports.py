"""Reports from the store, and the refresh of months whose figures have changed."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rxlens import jobs
from rxlens.workspace import StoredWorkspace, Workspace
from tests.edge_tables import RAW_RX, _rx, write_edge_tables
from tests.oracle import as_multiset

D = dt.date


def test_pages_agree_with_the_request_reports(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    pages = {r.request_id: r for r in jobs.report_pages_from_store(spark, folder, scratch).collect()}
    requests = Workspace(spark, folder).request_set()
    summary = {r.request_id: r for r in requests.summary.collect()}
    assert set(pages) == set(summary)
    found: dict = {i: ([], [], []) for i in pages}
    for part, rows in enumerate((requests.top.orderBy("rank"), requests.trend.orderBy("month"), requests.notice)):
        for r in rows.collect():
            found[r.request_id][part].append(r.line if part == 2 else tuple(r)[-3:])
    for i, page in pages.items():
        top, trend, lines = found[i]
        assert (page.heading, page.single_trust) == (summary[i].heading, summary[i].single_trust)
        assert [tuple(p) for p in page.products] == top and [tuple(m) for m in page.trend] == trend
        noun = "organisation" if len(lines) == 1 else "organisations"
        assert page.notice == ("\n".join([f"Also includes predecessor {noun}:", *sorted(lines)]) if lines else None)
    assert {len(x[2]) > 0 for x in found.values()} == {True, False}


def test_a_fresh_store_is_served_as_found(spark, tmp_path):
    folder, store = write_edge_tables(spark, str(tmp_path / "in")), str(tmp_path / "store")
    before = jobs.report_pages_from_store(spark, folder, store).collect()
    assert {r.notice for r in before if r.request_id == 3} == {None}
    write_edge_tables(spark, folder, raw_rows=RAW_RX + [_rx(201905, "0103050P0AAAAAA", "OMEP", "RBB", 1, 1000, "1000.00")])
    assert as_multiset(jobs.report_pages_from_store(spark, folder, store).collect()) == as_multiset(before)


def test_a_range_of_months_reads_only_their_folders(spark, tmp_path):
    folder, store = write_edge_tables(spark, str(tmp_path / "in")), str(tmp_path / "store")
    jobs.build_prescribing_fact(spark, folder, store)
    lines = StoredWorkspace(spark, store).lines(201902, 201903)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert {r.month for r in lines.collect()} == {D(2019, 2, 1), D(2019, 3, 1)}


def actions(changes):
    return {r.month.month: r.action for r in changes.collect()}


def test_only_changed_months_are_rewritten(spark, tmp_path):
    folder, store = write_edge_tables(spark, str(tmp_path / "in")), str(tmp_path / "store")
    jobs.build_prescribing_fact(spark, folder, store)
    assert set(actions(jobs.refresh_changed_months(spark, folder, store)).values()) == {"unchanged"}
    stamp = lambda month: {f: os.stat(f"{store}/prescribing/month=2019-{month}-01/{f}").st_mtime_ns for f in os.listdir(f"{store}/prescribing/month=2019-{month}-01")}
    untouched = stamp("05")

    # January loses a line that was loaded twice, February goes, April comes, and March differs in a quantity alone.
    rows = [r for r in RAW_RX if r[0] != 201902]
    rows = [(*r[:4], r[4] + 0.001, *r[5:]) if r[0] == 201903 else r for r in rows]
    rows += [_rx(201901, "0407020Q0AAABAB", "MORPH", "RAA", 20, 2, "20.00"), _rx(201904, "0103050P0AAAAAA", "OMEP", "RBB", None, None, None)]
    write_edge_tables(spark, folder, raw_rows=rows)
    changes = jobs.refresh_changed_months(spark, folder, store)
    assert actions(changes) == {1: "changed", 2: "removed", 3: "changed", 4: "added", 5: "unchanged"}
    sums = {r.month.month: tuple(map(lambda x: x if x is None else int(x), r[2:])) for r in changes.collect()}
    assert sums[1] == (2, 4, 20, 40) and sums[2] == (4, None, 40, None) and sums[4] == (None,) * 4
    assert stamp("05") == untouched
    stored = as_multiset(StoredWorkspace(spark, store).fact().collect())
    assert stored == as_multiset(jobs.prescribing_fact(spark, folder).collect())
    assert set(actions(jobs.refresh_changed_months(spark, folder, store)).values()) == {"unchanged"}


@pytest.mark.parametrize("present", [True, False])
def test_missing_and_empty_stores(spark, tmp_path, present):
    folder, store = write_edge_tables(spark, str(tmp_path / "in")), str(tmp_path / "store")
    if present:
        empty = write_edge_tables(spark, str(tmp_path / "none"), raw_rows=[])
        jobs.build_prescribing_fact(spark, empty, store)
    assert set(actions(jobs.refresh_changed_months(spark, folder, store)).values()) == {"added"}
    assert StoredWorkspace(spark, store).fact().count() == 14
