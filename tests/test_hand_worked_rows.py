"""Trends, scopes and checks whose rows were worked out by hand from the edge tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxlens import jobs
from rxlens.operators import organisations as org_ops
from rxlens.operators import quality as quality_ops
from tests.edge_tables import ODS_DDL, RAW_RX, _rx, write_edge_tables

D = dt.date
JAN, FEB, MAR, MAY = (D(2019, m, 1) for m in (1, 2, 3, 5))
ALPHA = {(JAN, 2, 20), (FEB, 4, 40), (MAY, 22, Decimal("1384.5"))}
NO_CD = "No Controlled Drug Status"


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    rows = RAW_RX + [_rx(201905, "0407020Q0AAABAB", "MORPH", "ZZZ1", 10, 3, "3.00")]
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("hand")), raw_rows=rows)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_request_trend(spark, edge_dir):
    trend = rows(jobs.request_monthly_trend(spark, edge_dir))
    assert {r[1:] for r in trend if r[0] == 2} == ALPHA
    assert {r[1:] for r in trend if r[0] == 3} == {(MAY, 34, 34)}


def test_trends_per_trust_and_their_fit(spark, edge_dir):
    trend = rows(jobs.monthly_totals_per_trust(spark, edge_dir))
    expected = {("RAA", *r) for r in ALPHA} | {("RAA1", MAY, 7, Decimal("1234.5")), ("RBB", MAY, 34, 34), ("RHH", MAY, None, None)}
    assert trend == expected | {("RCC", MAR, 11, 999), ("RCC", MAY, 6, 60)}
    (fit,) = jobs.items_trend_fit(spark, edge_dir).collect()
    assert (fit.ods_code, fit.months) == ("RAA", 3)
    assert (fit.slope, fit.intercept, fit.r2) == pytest.approx((68 / 13, 8 / 13, 0.977177), rel=1e-5)


def test_trends_per_category_and_chapter(spark, edge_dir):
    controlled = {(JAN, "Schedule 2", 2, 20), (FEB, "Schedule 2", 4, 40), (MAY, "Schedule 2", 22, Decimal("1384.5"))}
    assert rows(jobs.controlled_drug_monthly_totals(spark, edge_dir)) == controlled | {(MAR, NO_CD, 11, 999), (MAY, NO_CD, 34, 34)}
    chapters = {(m, "CNS", *rest) for m, _, *rest in controlled} | {(MAR, "Unknown chapter", 11, 999), (MAY, "Gastro", 34, 34)}
    assert rows(jobs.chapter_monthly_totals(spark, edge_dir)) == chapters


def test_rankings_per_region(spark, edge_dir):
    north = [("Brand M 10mg", 7, Decimal("1234.5")), ("Morph 10mg", 19, 190), ("OMEP OLD", 17, 17), ("Omep 20mg", 17, 17)]
    expected = {("North", i, *r) for i, r in enumerate(north, 1)} | {("South", 1, "Morph 10mg", 6, 60)}
    assert rows(jobs.top_products_per_region(spark, edge_dir)) == expected


def test_predecessors_and_the_end_of_successions(spark, edge_dir):
    assert rows(jobs.predecessor_edges(spark, edge_dir)) == {
        ("RAA", "RDD", D(2020, 3, 31), True), ("RAA", "REE", D(2019, 1, 1), False), ("RCC", "REE", D(2019, 1, 1), True)
    }
    assert rows(jobs.successor_closure(spark, edge_dir)) == {
        ("RDD", "RAA", 1, False, True), ("REE", "RCC", 1, False, True), ("RFF", "RBB", 1, False, True)
    }


def test_hospitals_in_and_out_of_scope(spark, edge_dir):
    scoped = jobs.scoped_facts(spark, edge_dir)
    assert {r.hospital for r in scoped.collect()} == {"RAA", "RAA12", "RBB", "RCC", "RDD", "RDD01", "REE", "RHH"}
    assert rows(jobs.unmapped_hospitals(spark, edge_dir)) == {("ZZZ1", 1, 3, 3)}
    assert rows(jobs.closed_site_rows(spark, edge_dir)) == {("RDD01", "RDD", 5, 50)}


def test_a_site_with_an_open_prefix_is_not_a_closed_site(spark):
    closed = dt.datetime(2022, 1, 1)
    ods = [("RA", "Open", None, None, None, None, None), ("RA1", "Closed", None, None, None, closed, ["RA"]), ("RB", "Gone", None, None, None, closed, ["RA"])]
    ods = spark.createDataFrame(ods, ODS_DDL)
    fact = spark.createDataFrame([("RA105", 1, 1), ("RB07", 2, 2), ("RB", 4, 4)], "hospital string, items bigint, actual_cost int")
    succession = org_ops.successor_map(org_ops.with_closed_date(ods))
    assert rows(quality_ops.closed_site_rows(fact, ods, succession, fact.select("hospital"))) == {("RB07", "RB", 2, 2)}


def test_code_changes_the_dictionary_cannot_follow(spark, edge_dir):
    found = {r.former_bnf_code: tuple(r)[3:] for r in jobs.orphan_code_map_entries(spark, edge_dir).collect()}
    # The change from a listed code to a listed one is in order.
    assert found == {"0103050Y0AAAAAA": (False, True, False)}


def test_small_lists_come_sorted(spark, edge_dir):
    months = [r.month for r in jobs.monthly_totals(spark, edge_dir).collect()]
    options = [tuple(r) for r in jobs.product_options(spark, edge_dir).collect()]
    assert months == sorted(months) and options == sorted(options)
