"""Each awkward rule of the reports, checked on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxlens import jobs
from tests.edge_tables import VMP, write_edge_tables

D = dt.date


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_fact_keeps_rows_from_cutoff_and_known_chapters(spark, edge_dir):
    fact = jobs.prescribing_fact(spark, edge_dir)
    got = rows(fact)
    assert len(got) == 14
    assert sum(r["items"] or 0 for r in got) == 115
    assert sum(r["actual_cost"] or 0 for r in got) == Decimal("2519.50")
    # two rows look alike: one with the category from the dictionary, one defaulted
    omep = [r for r in got if r["bnf_name"] == "Omep 20mg"]
    assert len(omep) == 2
    assert {(r["bnf_code"], r["cd_category"]) for r in omep} == {("0103050P0AAAAAA", "No Controlled Drug Status")}
    # a renamed code keeps its dispensed name, because names are looked up by the raw code
    assert any(r["bnf_name"] == "OMEP OLD" and r["bnf_code"] == "0103050P0AAAAAA" for r in got)
    # a known chapter with no label gets the fallback text; an unknown chapter is dropped
    assert any(r["bnf_chapter"] == "Unknown chapter" for r in got)
    assert not any(r["bnf_name"] == "NO CHAPTER" for r in got)


def test_repeated_dictionary_key_multiplies_lines(spark, tmp_path):
    folder = write_edge_tables(spark, str(tmp_path / "fanout"), vmp_rows=VMP + [VMP[0]])
    fact = jobs.prescribing_fact(spark, folder)
    assert sum(r["items"] or 0 for r in rows(fact)) == 185


def test_bounds_and_default_window(spark, edge_dir):
    assert rows(jobs.date_bounds(spark, edge_dir)) == [{"min_month": D(2019, 1, 1), "max_month": D(2019, 5, 1)}]
    assert rows(jobs.default_window(spark, edge_dir)) == [{"window_start": D(2019, 2, 1), "window_end": D(2019, 5, 1)}]


def test_closed_dates_and_successors(spark, edge_dir):
    status = {r["ods_code"]: r["closed_date"] for r in rows(jobs.organisation_status(spark, edge_dir))}
    assert status["RDD"] == D(2020, 3, 31)
    assert status["REE"] == D(2019, 1, 1)
    assert status["RFF"] == D(2018, 12, 31)
    assert status["RGG"] == D(2021, 1, 1)
    assert status["RAA"] is None
    succ = {r["predecessor"]: r["successor"] for r in rows(jobs.successor_map(spark, edge_dir))}
    assert succ == {"RDD": "RAA", "REE": "RCC", "RFF": "RBB"}


def test_scope_with_nothing_selected(spark, edge_dir):
    scope = {r["ods_code"]: r["via_successor"] for r in rows(jobs.scope_all(spark, edge_dir))}
    assert scope == {
        "RAA": False, "RAA1": False, "RBB": False, "RCC": False, "RHH": False, "RDD": True, "REE": True,
    }


def test_detail_and_labels(spark, edge_dir):
    detail = rows(jobs.labelled_detail(spark, edge_dir))
    assert len(detail) == 9
    by_code = {r["hospital_code"]: r["hospital"] for r in detail}
    assert by_code["RAA12"] == "Alpha Annex"  # longest open code that is a prefix
    assert by_code["RDD01"] == "RDD01"  # a closed trust's site keeps its code
    assert by_code["RCC"] == "Gamma"
    credited = {(r["hospital_code"], r["items"]) for r in detail if r["bnf_name"] == "Morph 10mg"}
    assert credited == {("RAA", 4), ("RAA", 4), ("RDD01", 5), ("RCC", 6)}


def test_rankings(spark, edge_dir):
    by_cost = [(r["bnf_name"], r["items"], r["actual_cost"]) for r in rows(jobs.top_by_cost(spark, edge_dir))]
    assert by_cost == [
        ("Brand M 10mg", 7, Decimal("1234.50000")),
        ("Morph 10mg", 19, Decimal("190.00000")),
        ("OMEP OLD", 17, Decimal("17.00000")),
        ("Omep 20mg", 17, Decimal("17.00000")),
        ("NO COST", 0, Decimal("0E-5")),
    ]
    by_items = [r["bnf_name"] for r in rows(jobs.top_by_items(spark, edge_dir))]
    assert by_items == ["Morph 10mg", "OMEP OLD", "Omep 20mg", "Brand M 10mg", "NO COST"]


def test_breakdown_and_trust_count(spark, edge_dir):
    assert rows(jobs.trust_count(spark, edge_dir)) == [{"trust_count": 6, "single_trust": False}]
    morph = [
        (r["hospital"], r["items"]) for r in sorted(rows(jobs.trust_breakdown(spark, edge_dir)), key=lambda r: r["row_rank"])
        if r["bnf_name"] == "Morph 10mg"
    ]
    assert morph == [("Gamma", 6), ("RDD01", 5), ("Alpha", 4), ("Alpha", 4)]


def test_monthly_totals_leave_gaps(spark, edge_dir):
    got = sorted((r["month"], r["items"], r["actual_cost"]) for r in rows(jobs.monthly_totals(spark, edge_dir)))
    assert got == [
        (D(2019, 1, 1), 2, Decimal("20.00000")),
        (D(2019, 2, 1), 4, Decimal("40.00000")),
        (D(2019, 3, 1), 11, Decimal("999.00000")),
        (D(2019, 5, 1), 56, Decimal("1418.50000")),
    ]


def test_valid_selection_drops_stale_choices(spark, edge_dir):
    got = {r["request_id"]: r for r in rows(jobs.valid_selection(spark, edge_dir))}
    assert (got[1]["level"], got[1]["valid_trusts"]) == ("all", [])
    assert (got[2]["level"], got[2]["valid_trusts"]) == ("trust", ["RAA"])
    assert (got[4]["level"], got[4]["valid_regions"], got[4]["valid_icbs"], got[4]["valid_trusts"]) == ("icb", [], ["N1"], [])


def test_request_scope_rankings_and_notices(spark, edge_dir):
    scope = {}
    for r in rows(jobs.scope_per_request(spark, edge_dir)):
        scope.setdefault(r["request_id"], set()).add(r["ods_code"])
    assert scope[2] == {"RAA", "RDD", "REE"}
    assert scope[3] == {"RBB"}
    assert scope[4] == {"RAA", "RAA1", "RDD", "REE"}
    top = {}
    for r in rows(jobs.request_top_products(spark, edge_dir)):
        top.setdefault(r["request_id"], []).append((r["rank"], r["bnf_name"]))
    assert sorted(top[2]) == [(1, "Morph 10mg"), (2, "Brand M 10mg")]
    assert sorted(top[3]) == [(1, "OMEP OLD"), (2, "Omep 20mg")]
    assert sorted(top[4]) == [(1, "Brand M 10mg"), (2, "Morph 10mg")]
    notice = sorted((r["request_id"], r["line"]) for r in rows(jobs.request_predecessor_notice(spark, edge_dir)))
    assert notice == [
        (2, "- Delta (closed: 31 March 2020)"), (2, "- Epsilon (closed: 1 January 2019)"),
        (4, "- Delta (closed: 31 March 2020)"), (4, "- Epsilon (closed: 1 January 2019)"),
    ]
    summary = {r["request_id"]: r for r in rows(jobs.request_report_summary(spark, edge_dir))}
    assert summary[4]["heading"] == "Top 10 by cost — Jan 2019 to May 2019"
    assert (summary[3]["trust_count"], summary[3]["single_trust"]) == (1, True)
    assert summary[2]["predecessor_count"] == 2
    breakdown_requests = {r["request_id"] for r in rows(jobs.request_trust_breakdown(spark, edge_dir))}
    assert 3 not in breakdown_requests and 2 in breakdown_requests


@pytest.mark.parametrize(
    "names, fresh",
    [
        (["landing/hosp-rx/HOSP_RX_MONTHLY_201904.csv", "landing/hosp-rx/HOSP_RX_MONTHLY_201905.csv",
          "landing/hosp-rx/HOSP_RX_MONTHLY_201906.csv.bak"], True),
        (["landing/hosp-rx/HOSP_RX_MONTHLY_201906.csv"], False),
        (["landing/hosp-rx/HOSP_RX_MONTHLY_201904.csv"], False),
        ([], False),
    ],
)
def test_freshness_is_month_equality(spark, tmp_path, names, fresh):
    listing = [(n, 10, dt.datetime(2019, 8, 1)) for n in names]
    folder = write_edge_tables(spark, str(tmp_path / "landing"), landing_rows=listing)
    assert rows(jobs.freshness_status(spark, folder))[0]["fresh"] is fresh


def test_refresh_writes_only_when_stale(spark, tmp_path, edge_dir):
    store = str(tmp_path / "store")
    first = rows(jobs.refresh_store(spark, edge_dir, store))[0]
    assert first == {"landed_month": "201905", "stored_month": None, "rebuilt": True}
    second = rows(jobs.refresh_store(spark, edge_dir, store))[0]
    assert second == {"landed_month": "201905", "stored_month": "201905", "rebuilt": False}
    stored = spark.read.parquet(f"{store}/prescribing")
    assert stored.count() == 14


def test_empty_fact_gives_null_months_and_no_window(spark, tmp_path):
    folder = write_edge_tables(spark, str(tmp_path / "empty"), raw_rows=[], landing_rows=[])
    assert rows(jobs.date_bounds(spark, folder)) == [{"min_month": None, "max_month": None}]
    assert rows(jobs.default_window(spark, folder)) == []
    assert rows(jobs.top_by_cost(spark, folder)) == []
    assert rows(jobs.freshness_status(spark, folder))[0]["fresh"] is True


def test_refresh_cut_short_is_finished_by_the_next_run(spark, tmp_path, edge_dir):
    from rxlens.sources import store as store_io

    store = str(tmp_path / "store")
    jobs.refresh_store(spark, edge_dir, store)
    # a rebuild that stopped after marking itself started leaves complete tables behind
    store_io.mark_refresh(spark, store, "201905", complete=False)
    again = rows(jobs.refresh_store(spark, edge_dir, store))[0]
    assert again == {"landed_month": "201905", "stored_month": "201905", "rebuilt": True}
    assert rows(jobs.refresh_store(spark, edge_dir, store))[0]["rebuilt"] is False


def test_refresh_of_an_empty_fact_is_fresh_the_second_time(spark, tmp_path):
    folder = write_edge_tables(spark, str(tmp_path / "empty-store"), raw_rows=[], landing_rows=[])
    store = str(tmp_path / "store")
    first = rows(jobs.refresh_store(spark, folder, store))[0]
    assert first == {"landed_month": None, "stored_month": None, "rebuilt": True}
    second = rows(jobs.refresh_store(spark, folder, store))[0]
    assert second == {"landed_month": None, "stored_month": None, "rebuilt": False}


def test_store_without_a_mark_is_judged_by_its_tables(spark, tmp_path, edge_dir):
    from rxlens.operators.fact import build_fact
    from rxlens.sources import store as store_io
    from rxlens.workspace import Workspace

    store, ws = str(tmp_path / "store"), Workspace(spark, edge_dir)
    store_io.write_fact(build_fact(ws.sources), store)
    stored = {"landed_month": "201905", "stored_month": "201905"}
    assert rows(jobs.refresh_store(spark, edge_dir, store)) == [stored | {"rebuilt": True}]  # organisations were missing

    whole = str(tmp_path / "whole")
    store_io.write_fact(build_fact(ws.sources), whole)
    store_io.materialise(jobs.load_ods_mapping(spark, edge_dir), store_io.table_path(whole, store_io.ODS_TABLE))
    assert rows(jobs.refresh_store(spark, edge_dir, whole)) == [stored | {"rebuilt": False}]


def test_anomalies_of_flat_short_and_varied_histories(spark):
    from rxlens.operators.trends import spend_anomaly_months

    # Costs made up for the test: a flat trust with one spike, a short history, and one that varies evenly.
    costs = {"FLAT": [100] * 11 + [1_000_000], "SHORT": [10, 11, 12, 11, 500], "EVEN": [10, 12, 14, 16, 18, 20], "SAME": [5] * 4}
    months = [(t, D(2020, i + 1, 1), Decimal(c)) for t, series in costs.items() for i, c in enumerate(series)]
    monthly = spark.createDataFrame(months, "ods_code string, month date, actual_cost decimal(38,5)")
    got = sorted((r["ods_code"], r["month"].month, r["direction"]) for r in rows(spend_anomaly_months(monthly)))
    assert got == [("FLAT", 12, "high"), ("SHORT", 5, "high")]


def test_conservation_counts_dropped_lines(spark, edge_dir):
    got = {r["month"]: r for r in rows(jobs.fact_conservation_check(spark, edge_dir))}
    may = got[D(2019, 5, 1)]
    assert (may["raw_items"], may["kept_items"], may["fact_items"], may["balanced"]) == (110, 98, 98, True)
    assert may["raw_cost"] - may["kept_cost"] == 12 and all(r["balanced"] for r in got.values())


def test_product_options_come_from_the_labelled_detail(spark, edge_dir):
    got = {(r["facet"], r["value"]) for r in rows(jobs.product_options(spark, edge_dir))}
    assert got == {
        *[("bnf_name", n) for n in ("Morph 10mg", "Brand M 10mg", "Omep 20mg", "OMEP OLD", "NO COST")],
        *[("cd_category", c) for c in ("Schedule 2", "No Controlled Drug Status")],
        *[("bnf_chapter", c) for c in ("CNS", "Gastro", "Unknown chapter")],
    }
